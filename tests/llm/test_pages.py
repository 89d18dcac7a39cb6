"""Visible text of made-up pages, and archives that are written and read back."""

import gzip
import time

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.page_text import extract_text, visible_text
from ledgerspark.llm.web_archives import convert_arc, digest, parse_arc, read_warc

PAGES = {
    "<p>One<p>two <b>bold</b>\n text<div>three</div>four": "One\n\ntwo bold text\n\nthree\nfour",
    "<head><title>t</title><style>x</style></head><body>a<script>b</script><p hidden>c</p><p style='display: none'>d</p>e": "ae",
    "<html><head><title>t</title><p>Text": "Text", "<head>\n<meta name=a><title>t</title>\n<script>b</script>\nText <b>c</b>": "Text c",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>f": "  - a\n  - b\n     3. c\n     4. d\n  - e\n\nf",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>x<td>22</table>": "Name       N\nlong name  1\nx          22",
    "<table><tr><td>Menu<td><h1>Title</h1><p>One paragraph.<ul><li>a<li>b</ul><p>Two.</table>end": "Menu\n\nTitle\n\nOne paragraph.\n\n  - a\n  - b\n\nTwo.\n\nend",
    "<table><tr><td colspan=2>Both<td>c<tr><td>1<td>2<td>3<tr><td rowspan=2>x<td>y<td>z<tr><td>v<br>w</table>": "Both    c\n1  2    3\nx  y    z\n   v w",
    "<body><svg width=1/><p>text<svg><path d=a /><text>b</text></svg>c": "textc",
    "a<br>b &amp; c&nbsp;d<pre>  x\n    y</pre>": "a\nb & c\xa0d\n\n  x\n    y",
    "": "", "no tags": "no tags", "<p>unclosed <b>bold": "unclosed bold", "</div></p>x": "x",
}


@pytest.mark.parametrize("html, text", PAGES.items())
def test_layout(html, text):
    assert visible_text(html) == text


def test_a_long_cell_does_not_widen_its_column():
    rows = "".join(f"<tr><td>{'long ' * 2000 if i == 5 else i}<td>b" for i in range(3000))
    assert len(visible_text(f"<table>{rows}</table>")) < 250_000
    many = "<table><tr>" + "<td>x" * 1000 + "<tr><td colspan=1000>a<td>b" * 10_000
    assert len(visible_text(many)) < len(many)


@pytest.mark.parametrize("piece", ["<font>x ", "<p><font>x", "<ul><li>x", "<table><tr><td>x", "<b></i>x", "<button><div>"])
def test_time_grows_with_the_length_of_a_page_of_unclosed_tags(piece):
    start = time.process_time()
    text = visible_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20 and text.count("x") == piece.count("x") * (1_000_000 // len(piece))


def test_deep_nesting_and_nulls(spark):
    deep = "<div><b>" * 20_000 + "x"
    pages = spark.createDataFrame([(1, None, 5), (2, deep, 5)], "page_id long, html string, text int")
    assert [(r["page_id"], r["text"]) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, None), (2, "x")]


def arc(version, records):
    """A made-up ARC file."""
    first, names, more = {1: ("1 0 Made-up", "URL IP-address Archive-date Content-type Archive-length", ""),
                          2: ("2 0 Made-up", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", " 200 - - 0 f")}[version]
    about = f"{first}\n{names}\n".encode()
    out = f"filedesc://f 0.0.0.0 20010203 text/plain{more} {len(about)}\n".encode() + about
    for url, block in records:
        out += f"\n{url} 192.0.2.7 20010203040506 text/html{more} {len(block)}\n".encode() + block
    return out


def test_archives_round_trip(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n"
    bodies = [b"\r\n\r\nWARC/1.1\r\n", b"", b"same", b"\x00\xff\xfe raw \n", b"same", b"x" * 100_000]
    blocks = [(f"http://example.org/{i} b", http % len(b) + b) for i, b in enumerate(bodies)] + [("dns:example.org", b"same")]
    files = [("one", arc(1, blocks[:3])), ("two", gzip.compress(arc(2, blocks[3:]))), ("none", None), ("bare", arc(1, []))]
    archives = spark.createDataFrame(files, "path string, content binary").repartition(2)
    convert_arc(archives, f"{tmp_path}/warc", F.struct(F.col("url") == "dns:example.org", "url"))
    rows = {r["url"]: r for r in read_warc(spark, f"{tmp_path}/warc").collect()}
    assert len(rows) == len(blocks)
    for (url, _), body in zip(blocks, [*bodies, b"same"], strict=True):
        r = rows[url]
        assert (r["payload_bytes"], r["payload_digest"], r["date"]) == (len(body), digest(body), "2001-02-03T04:05:06Z")
        again = url in (blocks[4][0], "dns:example.org")
        assert r["record_type"] == ("revisit" if again else "response") and bytes(r["payload"]) == (b"" if again else body)
        assert r["refers_to"] == (rows[blocks[2][0]]["record_id"] if again else None)
    assert read_warc(spark, f"{tmp_path}/warc", payloads=False).filter("payload IS NULL").select("record_id").distinct().count() == len(blocks)


def test_a_cut_archive_is_an_error(spark):
    broken = spark.createDataFrame([("cut", arc(1, [("http://example.org", b"12345")])[:-2])], "path string, content binary")
    with pytest.raises(Exception, match="declares 5 bytes"):
        parse_arc(broken).collect()
