"""Web archives, URL rules and main texts on small tables."""

from __future__ import annotations

import hashlib
import re

import pytest

from reportkit.llm.main_text import extract_main_text, main_text
from reportkit.llm.url_filter import Automaton, Rule, filter_urls
from reportkit.llm.web_archive import find_captures, read_captures, url_key, write_archives, write_index

PAGES = "page_id long, url string, html string"


def test_archive_round_trip(spark, scratch):
    big, other = "<p>" + "é" * 600, "x" * 1000
    rows = [(1, "http://a.org/x", big), (2, "http://A.org/x#top", big), (9, "https://b.a.org:80/?q=1", big), (3, None, None), (4, "odd url\n\t", "small"), (5, "http://c.org", "small"), (6, "http://a.org/x", other), (None, "http://a.org/y", big), (None, "http://z.org/", "")]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    captures = write_archives(pages, f"{scratch}/records")
    index = write_index(captures, f"{scratch}/index")
    keys = pages.select(url_key(pages["url"]).alias("url_key"))
    found = read_captures(find_captures(keys, index)).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == big and page_id != 9
        want.append((page_id, "revisit" if revisit else "response", 9 if revisit else None, len(data), hashlib.sha1(data).hexdigest(), None if revisit else data))
    shown = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], None if r["payload"] is None else bytes(r["payload"])) for r in found]
    assert sorted(map(str, shown)) == sorted(map(str, want))
    one = find_captures(spark.createDataFrame([("org,a)/x",), ("org,none)/",), (None,)], "url_key string"), index)
    assert sorted(r["page_id"] for r in one.collect()) == [1, 2, 6]


def test_escaped_urls_over_several_blocks(spark, scratch):
    # A space sorts before "!" but its escape after it.
    urls = [f"http://a.org/{mark}{i}" for mark in (" ", "!", "%20", "~") for i in range(1500)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES)
    index = write_index(write_archives(pages, f"{scratch}/records"), f"{scratch}/index")
    found = find_captures(pages.select(url_key(pages["url"]).alias("url_key")), index)
    assert sorted(r["page_id"] for r in found.collect()) == list(range(len(urls)))


def test_archive_of_no_pages(spark, scratch):
    none = spark.createDataFrame([], PAGES)
    index = write_index(write_archives(none, f"{scratch}/records"), f"{scratch}/index")
    assert index.shards == [] and read_captures(find_captures(none.select(url_key(none["url"]).alias("url_key")), index)).count() == 0


def test_globs_of_several_words():
    globs = ["a*c", "**", "*.org/**/x", "", "a" * 90 + "*b", "**b**b", "é*"]
    texts = ["", "abc", "a/c", "ac", "x.org/1/2/x", "x.org//x", "a/x.org/1/x", "a" * 95 + "b", "ab", "abb", "éa", "b/b"]
    pattern = lambda g: "".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", g))
    found = Automaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[re.fullmatch(pattern(g), t, re.S) is not None for g in globs] for t in texts]


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://ORG", "http://a.ORG/", "http://example.org/es/1?x", "http://www.example.org/en/19", "http://badexample.org/es/", "http://x.com/a.org/", "http://spam.net/x", "http://fr.com/fr/#a", "http://", "a://b.org/ü?://c"]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, rule int")).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow"), ("a.org", "/", "org/", "allow"),
        ("example.org", "/es/1", "example.org/es/", "block"), ("www.example.org", "/en/19", "example.org/en/1", "block"),
        ("badexample.org", "/es/", "org/", "allow"), ("x.com", "/a.org/", None, "allow"), ("spam.net", "/x", None, "block"),
        ("fr.com", "/fr/", "com/fr/", "allow"), ("", "", None, "allow"), ("b.org", "/ü", "org/", "allow"),
    ]
    hosts = {"pillsbury.net": "allow", "cheap-pills.net:80": "block", "pills": "block", "a.PILLS.net": "block", "spammer.net": "allow"}
    judged = filter_urls(spark.createDataFrame([(i, f"http://{h}/spam") for i, h in enumerate(hosts)], "page_id long, url string")).orderBy("page_id").collect()
    assert [r["verdict"] for r in judged] == list(hosts.values())
    assert filter_urls(spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), (Rule("b", "/c", "block"),), ()).first()["verdict"] == "block"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain  text &amp; more", "plain text & more"),
        ("<script>x</script><style>p{}</style>", ""),
        ("<body><nav><a href=1>A menu</a></nav><article><h1>Title</h1><p>One<br>two <b>three<p>Four &lt;b&gt;</article><footer>Foot</footer>", "Title\nOne two three\nFour <b>"),
        ("<div class='cookie-notice'><p>We use cookies on this page and ask you to accept them.</div><div id=main><p>The first paragraph of the text.<p>The second one.</div><div id=comments><p>A reader says a lot about the text here.</div>", "The first paragraph of the text.\nThe second one."),
        ("<div id=page class=has-sidebar><form action=/><main><p>Inside a form that holds the page.</main></form><aside>Side</aside></div>", "Inside a form that holds the page."),
        ("<body><form id=form1><input type=hidden><div><a href=/>Home</a></div><div id=content><h1>Title</h1><p>The first paragraph of the text.<p>The second one.</div></form>", "Title\nThe first paragraph of the text.\nThe second one."),
        ("<body><form>A page of plain text<br>in a form</form>", "A page of plain text in a form"),
        ("<div><h1>Title</h1><p>The first paragraph of the text.<p>The second one.<form><label>Find</label><input></form></div>", "Title\nThe first paragraph of the text.\nThe second one."),
        ("<article><p>A short text.</article><form><p>All that a reader agrees to by sending this.<p>And a lot more of it.</form>", "A short text."),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_main_text_of_a_table(spark):
    rows = [(1, None, None), (None, "u", "<p>a</p>" * 3000), (2, "v", "<div>" * 5000 + "deep")]
    found = {r["url"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {None: "", "u": "\n".join("a" * 3000), "v": "deep"}
