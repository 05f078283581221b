"""Page operators, on small pages made up for the tests."""

import base64
import gzip
import hashlib
from dataclasses import replace
from datetime import datetime

import pytest

from stratiform.llm.html_content import extract_main_text, fit_content_model, main_text, node_features
from stratiform.llm.html_tree import PageTree
from stratiform.llm.page_layouts import labelled_page
from stratiform.llm.url_lists import judge_captures
from stratiform.llm.warc_archive import (
    archive_warc_files,
    archived_pages,
    read_records,
    read_warc_files,
    warc_records,
    with_revisited_payloads,
    write_archive,
    write_warc_files,
)


def test_main_text_of_unseen_pages(spark):
    weights = fit_content_model((labelled_page(seed) for seed in range(250)))
    story = "A long first paragraph of the story, " * 8 + "which ends here."
    more = "And &amp; more of it, with further details, names and places. " * 4
    page = (
        '<html><head><title>T</title><script>var t="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="ad">Buy now</div><article><h1>Caf&eacute;  news</h1><p><b>' + story.replace("long first", "long\n first") + '<br><p>' + more + '</p>'
        '<div class="comments"><p>Reader says hi</p></div></article><footer>&copy; site</footer></body></html>'
    )
    unseen = [labelled_page(seed) for seed in range(1000, 1100)]
    rows = [(i, html, 1) for i, html in enumerate([page, None, "", "<", "<p", *(html for html, _ in unseen)])]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text int"), weights).collect()}
    assert found[0] == f"Café news\n\n{story}\n\n{more.replace('&amp;', '&').strip()}"
    assert found[1] == found[2] == ""
    assert sum(found[i + 5] == "\n\n".join(blocks) for i, (_, blocks) in enumerate(unseen)) >= 80


def test_articles_are_found_whatever_their_container_is_called():
    weights = fit_content_model(labelled_page(seed) for seed in range(250))
    long = "Words of a long paragraph that goes on for the reader, with commas, and more of them. " * 6
    blocks = ["A heading here", f"{long}one", f"{long}two"]
    body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p><p>{blocks[2]}</p>"
    menu, footer = '<nav><ul><li><a href="/">Home</a></li><li><a href="/">News</a></li></ul></nav>', "<footer><p>Copyright us</p></footer>"
    containers = ['<article id="president-visits-platform">{}</article>', '<div class="information">{}</div>', '<div id="zq81">{}</div>', "{}"]
    for container in containers:
        for page in ("{}", menu + "{}" + footer):
            html = f"<html><body>{page.format(container.format(body))}</body></html>"
            assert main_text(html, weights).split("\n\n") == blocks


def test_only_hidden_parts_are_left_out():
    blocks = lambda html: PageTree(html).blocks
    assert blocks("<p>Mass is <math><mi>m</mi><mo>=</mo><mn>2</mn></math> here</p>") == ["Mass is m=2 here"]
    assert blocks("<head><title>T</title><p>One</p><p>Two</p>") == ["One", "Two"]
    assert blocks("<head><title>T</title></head><p>One</p>") == ["One"]
    for tag in ("button", "select", "svg", "object", "video"):
        assert blocks(f"<body><div><{tag}>x</div><p>One</p></body>") == ["One"]
        assert blocks(f"<body><{tag}>x<svg>y</svg>z<p>One</p></body>") == ["One"]
        assert blocks(f"<body><{tag}>x<p>One</p><p>Two</p></body>") == ["One", "Two"]
        assert blocks(f"<body><{tag}>x<div>y</div></{tag}><p>One</p></body>") == ["One"]


def test_long_names_count_whole():
    node = PageTree(f'<div class="{"x " * 150}sidebar">text</div>').nodes[1]
    assert node_features(node) != node_features(replace(node, hints="x"))


def test_archive_round_trip(spark, tmp_path):
    bodies = {5: "same", 2: "same", 9: "same", 1: None, 3: "", 4: "ünï\r\n\r\ncode"}
    pages = spark.createDataFrame([(i, "http://a/", b, "x") for i, b in bodies.items()], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archive")
    write_archive(pages, path)
    rows = {r["id"]: r for r in read_records(spark, path).collect()}
    assert {i: bytes(r["payload"]).decode() for i, r in rows.items()} == {i: b or "" for i, b in bodies.items()}
    assert {i for i, r in rows.items() if "WARC-Type: revisit" in r["header"]} == {5, 9, 3}
    assert "<urn:capture:2>" in rows[9]["header"]
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    write_warc_files(spark, path, str(tmp_path / "warc"))
    text = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    assert text.count(b"WARC/1.1\r\n") == 6 and text.endswith(b"\r\n\r\n")
    again = with_revisited_payloads(read_warc_files(spark, str(tmp_path / "warc"))).collect()
    assert sorted((r["header"], bytes(r["payload"])) for r in again) == sorted((r["header"], bytes(r["payload"])) for r in rows.values())


def test_given_warc_files_survive_byte_by_byte(spark, tmp_path):
    # Records made up for the test: other field order and case, bytes that are no UTF-8, record ends in the content.
    bodies = [b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe\r\n\r\nWARC/1.0\r\n", b"", b"x\n", b"x\n", b"HTTP/1.1 304 Not Modified\r\n\r\n"]
    kinds = ["response", "metadata", "resource", "resource", "revisit"]
    records = [
        f"WARC/1.0\r\ncontent-length:{len(body)}\r\nX-Odd: {i} \r\nWARC-Type: {kind}\r\n\r\n".encode() + body
        for i, (kind, body) in enumerate(zip(kinds, bodies, strict=True))
    ]
    given = tmp_path / "given"
    given.mkdir()
    # One compressed member for each record, and a plain file.
    (given / "a.warc.gz").write_bytes(b"".join(gzip.compress(record + b"\r\n\r\n") for record in records[:3]))
    (given / "b.warc").write_bytes(b"".join(record + b"\r\n\r\n" for record in records[3:]))
    archive_warc_files(spark, str(given), str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 4
    write_warc_files(spark, str(tmp_path / "archive"), str(tmp_path / "out"))
    files = [f.read_bytes() for f in (tmp_path / "out").glob("*.gz")]
    assert sorted(header + body for file in files for header, body in warc_records(file)) == sorted(records)
    with pytest.raises(ValueError, match="cut off"):
        list(warc_records(records[0][:-1]))
    with pytest.raises(ValueError, match="not a WARC record"):
        list(warc_records(b"<html>"))


def test_archived_pages_say_what_the_pages_hold(spark, tmp_path):
    pages = [(i, f"http://a/{i}", "copy" if i % 3 else f"page {i}\r\n\r\nü") for i in range(1, 60)] + [(60, None, None), (61, "http://b", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5).write.parquet(str(tmp_path / "pages.parquet"))
    first = {}
    for number, _, html in pages:
        first.setdefault(html or "", number)

    def expected(number: int, html: str) -> tuple:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        new = first[html] == number
        return number, len(html.encode()), digest, "response" if new else "revisit", None if new else first[html]

    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == [expected(i, html or "") for i, _, html in pages]
    odd = [(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (2, "u", "a"), (3, "u", "b"), (None, "u", "c")]
    spark.createDataFrame(odd, "page_id long, url string, html string").write.parquet(str(tmp_path / "odd" / "pages.parquet"))
    found = [(r["page_id"], r["refers_to"]) for r in archived_pages(spark, str(tmp_path / "odd")).collect()]
    assert sorted(found, key=repr) == [(1, None), (1, None), (1, None), (2, 1), (3, 1), (None, None)]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_lists_count_as_of_the_capture(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = [("spam", "B.org", True, day(5)), ("spam", "b.org", False, day(10)), ("ads", "a.b.org/x", True, day(7)), ("ads", None, True, day(1))]
    captures = [(1, "http://a.b.org/x/y?q", day(4)), (2, "http://A.b.org:80/x/y", day(8)), (3, "http://a.b.org/z", day(5)), (4, "http://b.org", day(10)), (5, None, day(6)), (6, "http://b.org", None)]
    found = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, pattern string, listed boolean, dated timestamp"),
    )
    assert {r["page_id"]: r["lists"] for r in found.collect()} == {1: [], 2: ["ads", "spam"], 3: ["spam"], 4: [], 5: [], 6: []}
