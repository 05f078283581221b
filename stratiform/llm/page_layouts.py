"""Labelled pages to learn from: common page layouts with known main text."""

from __future__ import annotations

import random

_ROLES = {
    "menu": [("nav", ""), ("nav", "main-menu"), ("div", "navbar"), ("ul", "menu"), ("div", "breadcrumb"), ("div", "nav")],
    "header": [("header", ""), ("header", "site-header"), ("div", "masthead"), ("div", "header top")],
    "footer": [("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright")],
    "side": [("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related-posts"), ("div", "widget")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("section", "consent banner"), ("div", "newsletter popup")],
    "advert": [("div", "ad"), ("div", "advert"), ("aside", "sponsored"), ("div", "promo"), ("section", "ads")],
    "form": [("form", ""), ("form", "search"), ("div", "login"), ("form", "subscribe")],
    "comments": [("section", "comments"), ("div", "comment-list"), ("div", "comments"), ("ol", "comments")],
    "article": [("article", ""), ("article", ""), ("article", ""), ("main", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article-body"), ("div", "entry-content")],
}
"""Elements and class names that pages commonly use for each part."""


def _words(draw: random.Random, low: int, high: int) -> str:
    count = round(low * (high / low) ** draw.random())
    text = " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(1, 9))) for _ in range(count))
    return text.capitalize() + draw.choice([".", ".", ".", "", "!"])


def _part(draw: random.Random, role: str) -> str:
    tag, name = draw.choice(_ROLES[role])
    named = f' {draw.choice(["class", "class", "id"])}="{name}"' if name else ""
    if role in ("menu", "footer", "side") and draw.random() < 0.7:
        items = [f'<li><a href="/">{_words(draw, 1, 5)}</a></li>' for _ in range(draw.randint(2, 8))]
        inner = "".join(items) if tag == "ul" else f"<ul>{''.join(items)}</ul>"
    elif draw.random() < 0.4:
        inner = _words(draw, 2, 40)
    else:
        inner = "".join(f"<p>{_words(draw, 2, 60)}</p>" for _ in range(draw.randint(1, 5)))
    return f"<{tag}{named}>{inner}</{tag}>"


def labelled_page(seed: int) -> tuple[str, list[str]]:
    """A page and the blocks of its main text."""
    draw = random.Random(seed)
    blocks, body = [], []
    for place in range(draw.randint(1, 12)):
        kind = "h1" if place == 0 and draw.random() < 0.8 else draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "td"])
        text = _words(draw, 1, 12 if kind[0] == "h" else 150)
        blocks.append(text)
        wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}
        body.append(wrap.get(kind, f"<{kind}>{{}}</{kind}>").format(text))
        if draw.random() < 0.06:
            body.append(_part(draw, draw.choice(["advert", "side", "form", "notice"])))
    if draw.random() < 0.25:
        body.append(_part(draw, "comments"))
    tag, name = draw.choice(_ROLES["article"])
    chance = draw.random()
    if chance < 0.15:
        article = "".join(body)
    elif chance < 0.4:
        # A container whose name says nothing.
        name = "-".join("".join(draw.choices("abdeiklmorstu", k=draw.randint(3, 9))) for _ in range(draw.randint(0, 3)))
        tag = draw.choice(["div", "div", "section", tag])
        article = f'<{tag} id="{name}">{"".join(body)}</{tag}>'
    else:
        article = f'<{tag} class="{name}">{"".join(body)}</{tag}>'
    before = [_part(draw, r) for r in ("header", "menu", "notice", "advert") if draw.random() < 0.6]
    after = [_part(draw, r) for r in ("comments", "side", "form", "advert", "footer") if draw.random() < 0.5]
    page = "".join([*before, article, *after])
    if draw.random() < 0.3:
        page = f'<div id="page">{page}</div>'
    return f"<html><body>{page}</body></html>", blocks
