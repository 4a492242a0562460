"""Web pages: article extraction and archives."""

import gzip
import hashlib
import re
import time
import zlib

import pytest

from cartflow.llm import html, warc

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{margin:0}</style></head><body class="has-sidebar">
<header><h1>Site</h1><p>The best news, every day, for all of you.</p></header>
<div id="cookie-notice">We use cookies. They are good, and this is a long text, so read it.</div><script>var t = "</p>";</script>
<div class="layout"><div class="x1"><h1>A &amp; B</h1><p>First   paragraph,
with some words. It is long enough to be text.<p>Short.</p><!-- <p>no</p> --><ul><li>one<li>two</ul><blockquote>Quoted <b>text</b> here.</blockquote></div>
<div class="x2"><a href="1">Link one</a> <a href="2">Link two</a></div></div>
<section id="comments"><p>I think that this article is very long, and good, and so on. Nice!</p></section>
<form>Name <input> <button>Send</button></form><aside>More.</aside><footer>&copy; bye</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html.main_text(PAGE) == "A & B\n\nFirst paragraph, with some words. It is long enough to be text.\n\nShort.\n\none\n\ntwo\n\nQuoted text here."


@pytest.mark.parametrize(("page", "text"), [(None, ""), ("", ""), ("plain &lt; text", "plain < text"), ("<p>a<p>b", "a\n\nb"), ("<nav>menu</nav>", ""), ("<div" * 3, "<div<div<div"), ("<div>" * 3000 + "deep.", "deep.")])
def test_odd_pages(page, text):
    assert html.main_text(page) == text


STORY = "<h1>A story</h1><p>It begins here, with some words, and goes on.</p><p>Then it ends, as all stories do, some day.</p>"
TOLD = "A story\n\nIt begins here, with some words, and goes on.\n\nThen it ends, as all stories do, some day."


@pytest.mark.parametrize("around", ['<div class="site has-sidebar">{}</div>', '<div class="no-sidebar">{}</div>', '<div id="sidebar-layout">{}</div>', '<form id="aspnetForm" action="/">{}</form>', '<main><form>{}</form></main>', '<div aria-hidden="false">{}</div>', '<div class="comments-open">{}</div>'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_within_a_declared_element(around, tag):
    beside = '<div class="sidebar"><p>Some more, if you like.</p></div><form>Mail, please: <input></form><div id="comments"><p>' + "I liked this, and that, too. " * 20 + "</p></div>"
    assert html.main_text("<body>" + around.format(f"<{tag}>{STORY}</{tag}>{beside}") + "<footer>Bye.</footer></body>") == TOLD


def test_parts_of_an_article_named_like_its_surroundings():
    more = '<h2 id="search">Search</h2><p>We looked, in vain, for more.</p><section id="related-work"><h2>Related work</h2><p>Others wrote stories, too, and <a href="#1">some</a> were good.</p></section>'
    links = '<section id="related"><h2>Related</h2><h3><a href="/2">Another story</a></h3><p>It begins there, with other words, and goes on.</p></section>'
    found = html.main_text(f"<article>{STORY}{more}{links}</article>")
    assert found == TOLD + "\n\nSearch\n\nWe looked, in vain, for more.\n\nRelated work\n\nOthers wrote stories, too, and some were good."


def test_ratios_tell_the_article_on_a_page_without_names():
    notice, told = "<div>Buy two, and save.</div>", "<p>It went on, with more words, for a while.</p>" * 12
    found = html.main_text(f"<body>{notice}<div>{STORY}{told}</div><div><a href='/'>Home</a></div></body>")
    assert found == TOLD + "\n\nIt went on, with more words, for a while." * 12


def test_a_short_part_of_a_long_article_stays():
    told = "<p>It went on, with more words, for a while.</p>" * 100
    found = html.main_text(f'<article><div class="lead"><p>In short, it ends well.</p></div><div class="text">{told}</div></article>')
    assert found.startswith("In short, it ends well.\n\nIt went on")


def test_stored_pages_keep_their_text_without_names(spark, sf001):
    def bare(page):
        return re.sub(r"""\s(?:class|id|role)=(?:"[^"]*"|'[^']*'|[^\s>]+)""", "", re.sub(r"<(/?)(?:article|main)\b", r"<\1div", page))

    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").where("html is not null").select("html").collect()]
    same = [html.main_text(bare(page)) == html.main_text(page) for page in pages]
    assert sum(same) > 0.9 * len(same)  # the others are so short that the advert beside them has as much text


def test_a_megabyte_of_unclosed_tags_takes_no_longer_than_text():
    started = time.perf_counter()
    html.main_text("<p>Some words stand before the damage.</p>" + "<a " * 350_000 + "<!-- x")
    assert time.perf_counter() - started < 5


def test_words_within_a_line():
    line = '<p>We found <a href="/hidden-gems">many gems</a>, <b aria-hidden="false">all</b> under <span class="menu">File</span>, at once.</p><p><a class="share" href="/">Tell others</a> </p>'
    assert html.main_text(f"<article>{line}</article>") == "We found many gems, all under File, at once."


def test_extraction_keeps_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (None, None, None)], "page_id long, url string, html string")
    found = html.extract_main_text(pages, keep=("url",)).collect()
    assert sorted(len(r.text) for r in found) == [0, *[len(html.main_text(PAGE))] * 2]


def arc(version, captures):
    """A small archive of made-up captures: (url, number, payload)."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    about = f"{version} 0 test\n{names}\n".encode()
    middle = "" if version == 1 else " 200 - - 0 x.arc"
    line = lambda url, kind, content: f"{url} 192.0.2.1 20010203040506 {kind}{middle} {len(content)}\n".encode() + content + b"\n"
    out = line("filedesc://x.arc", "text/plain", about)
    for url, number, payload in captures:
        out += line(url, "text/html", payload if number is None else f"HTTP/1.1 200 OK\r\nX-Capture-Number: {number}\r\n\r\n".encode() + payload)
    return out


def test_both_arc_versions_become_warc(spark, tmp_path):
    big, small, odd = b"<p>" + b"x" * 200, b"tiny", b"\r\n\r\nWARC/1.1\r\n\xff\x00" * 9
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1, [("http://a/ b", 5, big), ("http://b/", 3, big), ("http://c/", 4, small), ("dns:a", None, b"a 192.0.2.1")]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc(2, [("http://d/", 9, big), ("http://e/", 6, small), ("http://f/", 7, odd), ("http://g/", 8, b"")])))
    warc.convert_archives(warc.archive_files(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    found = {r.url: r for r in warc.warc_records(spark, str(tmp_path / "warc")).collect()}
    kept = found["http://b/"]
    assert {url: r.record_type for url, r in found.items()} == {"http://a/ b": "revisit", "http://d/": "revisit", "dns:a": "resource"} | dict.fromkeys([f"http://{x}/" for x in "bcefg"], "response")
    assert found["http://a/ b"].refers_to == found["http://d/"].refers_to == kept.record_id
    assert found["http://a/ b"].payload is None
    assert bytes(found["http://f/"].payload) == odd
    assert bytes(found["dns:a"].payload) == b"a 192.0.2.1"
    assert found["http://d/"].digest == hashlib.sha256(big).hexdigest()
    assert kept.captured == "2001-02-03T04:05:06Z"


def test_each_record_is_compressed_by_itself(spark, tmp_path):
    captures = [("http://a/", 1, b"a" * 200), ("http://b/", 2, b"a" * 200), ("http://c/", 3, bytes(17 << 20)), ("http://d/", 4, b"")]
    archives = spark.createDataFrame([(arc(1, captures),), (arc(1, captures[:1]),)], "content binary")
    warc.convert_archives(archives, str(tmp_path / "warc"))
    starts = []
    for path in (tmp_path / "warc").glob("part-*"):
        data = path.read_bytes()
        while data:
            member = zlib.decompressobj(31)
            starts.append(member.decompress(data)[:10])
            data = member.unused_data
    assert set(starts) == {b"WARC/1.1\r\n", b""}
    assert starts.count(b"") == 1  # after the record of 17 MB
    found = warc.warc_records(spark, str(tmp_path / "warc")).collect()
    assert sorted((r.url, r.record_type, r.payload and len(r.payload)) for r in found) == [("http://a/", "response", 200)] * 2 + [("http://b/", "revisit", None), ("http://c/", "response", 17 << 20), ("http://d/", "response", b"")]


def test_no_archives_give_no_records(spark, tmp_path):
    warc.convert_archives(spark.createDataFrame([], "content binary"), str(tmp_path / "warc"))
    assert warc.warc_records(spark, str(tmp_path / "warc")).count() == 0


def test_damaged_archives_are_reported():
    whole = arc(1, [("http://a/", 1, b"x" * 50)])
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_arc(whole[:-20]))
    with pytest.raises(ValueError, match="not an ARC"):
        list(warc.read_arc(whole + b"what is this\n"))
