"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not. What a node looks like gives its own
potential, and each parent and child share one. Sum-product messages, upward and then downward, give each
node's exact marginal. The potentials are fitted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratiform.llm.html_tree import Node, PageTree
from stratiform.llm.page_layouts import labelled_page
from stratiform.sources.tables import read_table

TRAINING_PAGES = 250
STEPS = 120

_MAIN_NAMES = set("article content post entry story main body text".split())
_OTHER_NAMES = [
    set(names.split())
    for names in (
        "nav navbar navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar tabs",
        "header masthead logo topbar",
        "footer copyright legal colophon",
        "side sidebar aside related widget widgets recommended recommendations share sharing social tags",
        "cookie cookies notice consent alert popup modal newsletter gdpr banner",
        "ad ads advert adverts advertisement sponsor sponsored promo promotion",
        "form search login signup subscribe",
        "comment comments disqus reply replies respond responses",
    )
]
"""Words in class and id names that tell what an element is for."""
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_TAGS = [
    {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"article", "main"},
    {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl", "dt", "dd"},
    {"table", "tbody", "tr", "td", "th"}, {"div", "section"}, {"html", "body"},
]
FEATURES = 1 + len(_TAGS) + 1 + len(_OTHER_NAMES) + 5


@cache
def _looks(tag: str, hints: str) -> tuple[float, ...]:
    parts = {part.lower() for part in _NAME_PART.findall(hints)}
    other = [float(bool(parts & names)) for names in _OTHER_NAMES]
    main = float(bool(parts & _MAIN_NAMES) and not any(other))
    return (1.0, *(float(tag in group) for group in _TAGS), main, *other)


def node_features(node: Node) -> tuple[float, ...]:
    """A node's own properties: element, names, amount of text, share of it in links, text outside any container."""
    linked = node.linked / node.letters if node.letters else 0.0
    looks = _looks if len(node.hints) < 200 else _looks.__wrapped__
    text_alone = float(node.outer and any(node.tag in group for group in _TAGS[6:8]))
    return (*looks(node.tag, node.hints), text_alone, float(node.letters > 0), min(math.log1p(node.letters) / 8, 1.5), linked, linked * linked)


def marginals(parents: list[int], own: list[float], pair: list[float]) -> list[tuple[float, float, float]]:
    """Per node: the probability of main text, and those of (parent no, self yes) and (yes, yes).

    ``parents`` come before their children; the root has none (-1). ``own`` is each node's log-odds and
    ``pair`` the log potentials of (parent, child) as (no, no), (no, yes), (yes, no), (yes, yes).
    """
    e00, e01, e10, e11 = (math.exp(x) for x in pair)
    count = len(parents)
    up = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in own]
    yes, no = up[:], [1 - x for x in up]
    to_no, to_yes = [1.0] * count, [1.0] * count
    for i in range(count - 1, 0, -1):
        a, b = e00 * no[i] + e01 * yes[i], e10 * no[i] + e11 * yes[i]
        a, b = a / (a + b), b / (a + b)
        to_no[i], to_yes[i] = a, b
        p = parents[i]
        n, y = no[p] * a, yes[p] * b
        no[p], yes[p] = n / (n + y), y / (n + y)
    out = [(yes[0] / (yes[0] + no[0]), 0.0, 0.0)] * count
    for i in range(1, count):
        at = out[parents[i]][0]
        n, y = (1 - at) / to_no[i], at / to_yes[i]
        n01, n11 = n * e01 * yes[i], y * e11 * yes[i]
        total = n * e00 * no[i] + n01 + y * e10 * no[i] + n11
        out[i] = ((n01 + n11) / total, n01 / total, n11 / total)
    return out


def _labels(tree: PageTree, main: Iterable[str]) -> list[float]:
    """A node is main text if most of its own letters are; without any, if most of those below it are.

    The page as a whole never is, whatever its share of main text.
    """
    wanted = set(main)
    good = [sum(len(tree.blocks[b]) for b in n.blocks if tree.blocks[b] in wanted) for n in tree.nodes]
    every = [n.letters for n in tree.nodes]
    labels = [0.0] * len(good)
    for i in range(len(good) - 1, -1, -1):
        own = sum(len(tree.blocks[b]) for b in tree.nodes[i].blocks)
        kept = sum(len(tree.blocks[b]) for b in tree.nodes[i].blocks if tree.blocks[b] in wanted)
        whole = tree.nodes[i].tag in ("html", "body")
        labels[i] = float(2 * kept > own if own else 2 * good[i] > every[i] and not whole)
        if i:
            good[tree.nodes[i].parent] += good[i]
            every[tree.nodes[i].parent] += every[i]
    return labels


def fit_content_model(pages: Iterable[tuple[str, Iterable[str]]], steps: int = STEPS) -> np.ndarray:
    """Weights of node features and the four pair potentials, from (html, main text blocks) pairs.

    Maximizes the labels' likelihood, with exact marginals, by gradient steps of adapted length.
    """
    trees = [(tree := PageTree(html), _labels(tree, main)) for html, main in pages]
    parents = [[n.parent for n in tree.nodes] for tree, _ in trees]
    rows = np.array([node_features(n) for tree, _ in trees for n in tree.nodes])
    truth = np.array([label for _, labels in trees for label in labels])
    seen = np.zeros(4)
    for (_, labels), above in zip(trees, parents, strict=True):
        for label, parent in zip(labels[1:], above[1:], strict=True):
            seen[int(2 * labels[parent] + label)] += 1
    weights, first, second = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, steps + 1):
        own, at, found = (rows @ weights[:FEATURES]).tolist(), 0, []
        for above in parents:
            found += marginals(above, own[at : at + len(above)], weights[FEATURES:].tolist())
            at += len(above)
        chance = np.array(found)
        roots = len(parents)
        expected01, expected11 = chance[:, 1].sum(), chance[:, 2].sum()
        parent_yes = sum(chance[start + p, 0] for start, above in _starts(parents) for p in above[1:])
        edges = len(rows) - roots
        expected = np.array([edges - parent_yes - expected01, expected01, parent_yes - expected11, expected11])
        slope = np.concatenate([rows.T @ (truth - chance[:, 0]), seen - expected]) / len(rows) - 2e-4 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights += 0.4 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _starts(parents: list[list[int]]) -> Iterator[tuple[int, list[int]]]:
    at = 0
    for above in parents:
        yield at, above
        at += len(above)


def main_text(html: str, weights: np.ndarray) -> str:
    """The page's blocks that are more likely main text than not, parted by an empty line."""
    tree = PageTree(html)
    own = np.array([node_features(n) for n in tree.nodes]) @ weights[:FEATURES]
    chance = marginals([n.parent for n in tree.nodes], own.tolist(), weights[FEATURES:].tolist())
    places = sorted(b for n, (yes, _, _) in zip(tree.nodes, chance, strict=True) if yes > 0.5 for b in n.blocks)
    return "\n\n".join(tree.blocks[b] for b in places)


def extract_main_text(pages: DataFrame, weights: np.ndarray, html_column: str = "html") -> DataFrame:
    """``pages`` with its main text as ``text`` instead of the HTML column.

    Null and empty pages, and pages without main text, have an empty text. All other columns are kept,
    except one already named ``text``, which is replaced.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "", weights) for html in column], pa.string())

    return pages.withColumn("text", extract(F.col(f"`{html_column}`"))).drop(html_column)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``pages`` with its length in characters."""
    weights = fit_content_model(labelled_page(seed) for seed in range(TRAINING_PAGES))
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"), weights)
    return found.withColumn("n_chars", F.length("text").cast("long"))
