"""Web page operators on small made-up pages and URLs."""

import random
import re
import time

import support
from strata.llm import queries, url_rules
from strata.llm.main_text import extract, main_text
from pyspark.sql import functions as F

PROSE = "The cat is on the mat and it was not the dog that sat with it in the house of the man."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
        <div class="ad">{PROSE}</div><article><h1>A &amp; B</h1><p>{PROSE}<p>Short <b>b</b>old.<br>Next
        <form><input>{PROSE}</form></article><div id="comments"><div>{PROSE}</div>{PROSE}</div><footer>&copy; x</footer></body></html>"""
    assert extract(page) == f"A & B {PROSE} Short bold. Next"


def test_short_blocks_follow_their_neighbours():
    page = f"<div><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p><ul><li><a href=x>One link</a><li><a href=y>Two</a></ul><p>Tail</p></div>"
    assert extract(page) == f"Heading {PROSE} Short. {PROSE}"


def test_text_without_an_article_element(spark):
    pages = [r.html or "" for r in spark.read.parquet(f"{support.data_dir('sf0.01')}/pages.parquet").select("html").collect()]
    whole = [extract(p) for p in pages]
    plain = [extract(re.sub(r"<(/?)article\b", r"<\1div", p)) for p in pages]
    assert [bool(t) for t in plain] == [bool(t) for t in whole]
    assert sum(map(len, plain)) > 0.97 * sum(map(len, whole))


def test_density_is_weighed_with_the_place():
    menu, labels = "<p><a href=x>Some link</a></p>", "red | green | blue | " * 12
    few = "Ancient river valleys hold deep layers of gravel, sand, clay, peat, shells, bones. "
    assert extract(f"<div><p>Short one.</p><p>Short two.</p></div>{menu}") == "Short one. Short two."
    assert extract(f"{menu}<p>{few}</p><p>Short.</p><p>{PROSE}</p>") == f"{few}Short. {PROSE}"
    # Polish, whose stop words are not listed.
    polish = "Wczoraj wieczorem poszliśmy nad rzekę, gdzie dzieci karmiły kaczki. " * 5
    assert extract(f"{menu}<p>{polish}</p>{menu}") == polish.strip()
    assert extract(f"<p>{PROSE}</p><p>{labels}</p>") == PROSE
    assert extract(f"<article><p>{PROSE}</p><p>{labels}</p></article>") == f"{PROSE} {labels}".strip()
    assert extract(f"<article><p>{PROSE}</p>{menu}<p>{labels}</p>{menu}</article>") == PROSE


def test_stray_quotes_leave_no_markup():
    for tag in ("<a href=x title=Bob's>", '<a href="x" ">', "<a href=x title=\"a>b\" '>", "<a data-x = 'a>b' b=>", '<a href="x"title="y">'):
        assert extract(f"<article><p>{PROSE} {tag}Link</a> end.</p></article>") == f"{PROSE} Link end.", tag
    assert extract(f'<article><p>{PROSE}</p><p title="cut off>More text. And more.</p></article>').startswith(PROSE)


def test_linked_sentences_of_an_article_stay():
    linked = "<p><a href=x>Read here how it went on.</a></p>"
    assert extract(f"<article><p>{PROSE}</p>{linked}<p>{PROSE}</p></article>") == f"{PROSE} Read here how it went on. {PROSE}"


def test_time_grows_with_the_page():
    for part in ('<a b="', '<a b=">"', "<a b='", "<", "<a ", '="', "<a =", "<!", "</"):
        def seconds(n):
            begin = time.process_time()
            extract(part * n)
            return time.process_time() - begin

        seconds(10)
        assert seconds(100_000) < 30 * max(seconds(10_000), 0.05), part


def test_missing_end_tags_end_nothing_else():
    for page in (f"<html><head><title>T</title><meta charset=x><body><p>{PROSE}</p></body></html>", f"<head><title>T<p>{PROSE}",
                 f'<p class="notice">Note<p>{PROSE}</p>', f'<p class="notice">Note<div>{PROSE}</div>',
                 f'<ul><li class="ad">Ad<div>more</div><li>{PROSE}</ul>', f'<ul><li class="ad">Ad</ul><p>{PROSE}</p>',
                 f'<li class="ad">Ad<p>{PROSE}</p>', f"<body><nav>Menu<p>{PROSE}</p></body>",
                 f'<table><tr><td class="ad">Ad<td>{PROSE}</table>', f"<button>Go<p>{PROSE}</p><button>Stop</button>",
                 f'<p>{PROSE}</p><div id="comments"><p>{PROSE}</p><p>{PROSE}'):
        assert extract(page) == PROSE, page
    assert extract(f'<p class="notice">Note<p>{PROSE}</p><p>{PROSE}</p>') == f"{PROSE} {PROSE}"


def test_names_of_unwanted_parts():
    for name in ("content has-sidebar", "elementor-widget", "no-comments post", "nav-open", "sidebar", "widget main"):
        assert extract(f'<div class="{name}"><article><p>{PROSE}</p></article></div>') == PROSE, name
        assert extract(f'<article class="{name}"><p>{PROSE}</p></article>') == PROSE, name
    for name in ("content has-sidebar", "elementor-widget", "comments-open"):
        assert extract(f'<div class="{name}"><p>{PROSE}</p></div>') == PROSE, name
    for name in ("ad", "left sidebar", "cookie-banner", "site-footer", "comments-area", "related-posts", "share_buttons", "header"):
        assert extract(f'<div class="{name}"><p>{PROSE}</p></div><article>Text</article>') == "Text", name
    comments = f'<div id="comments"><article class="comment-body">{PROSE}</article></div>'
    assert extract(f"<article>Text</article>{comments}") == "Text"
    assert extract(f"<main><p>{PROSE}</p><p>{PROSE}</p>{comments}</main>") == f"{PROSE} {PROSE}"
    assert extract(f"<form><div>Short</div><main>{PROSE}</main></form>").endswith(PROSE)


def test_odd_pages(spark):
    pages = [None, "", "<", "<article>", "<article><p>cut of", "<!-- x", "<p title='a>b'>" + "x " * 50_000]
    got = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select(main_text(F.col("html")).alias("t")).collect()
    assert [r.t for r in got] == ["", "", "", "", "cut of", "", ""]


def test_url_verdicts(spark):
    urls = {None: (None, "allow"), "no scheme": (None, "allow"), "http://Example.com/en/1": ("example.com/en/", "block"),
            "http://www.example.com/en/?x": ("www.example.com/en/", "allow"), "http://a.net/es/x": ("net/es/", "block"),
            "http://b.com": (None, "allow"), "http://b.com/": ("com/", "allow"), "http://xcom/": (None, "allow"),
            "http://spam-farm.example.org/en/": (None, "block"), "http://x.org/casino": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [url_rules.site_rule(v, s) for v, s in queries.LISTED_SITES] + url_rules.UNWANTED_HOSTS
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_index_finds_what_testing_all_rules_finds():
    rules = [url_rules.site_rule(v, s) for v, s in queries.LISTED_SITES] + url_rules.UNWANTED_HOSTS
    index, all_ = url_rules.RuleIndex(rules, {"com": 9, "en": 1}), url_rules.RuleIndex(rules, {})
    all_.always = [e for entries in all_.filed.values() for e in entries]
    for site in ("www.example.com/en/a", "x.example.com/en", "my.bets.net/fr/", "ads-track.org/", "pills:80/", "a-b.net/es/"):
        assert index.judge(site) == all_.judge(site)


def test_thousands_of_rules_from_a_table(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    rows = [(draw.choice(["allow", "block"]), f"{draw.choice(words)}.{draw.choice(['com', 'net'])}/{draw.choice(['', 'a/', 'a/b'])}", None)
            for _ in range(2_500)] + [("block", None, " ".join(draw.sample(words, draw.randint(1, 2)))) for _ in range(2_500)]
    rows += [("block", None, None), ("block", None, " ")]
    rules = url_rules.read_rules(spark.createDataFrame(rows, "verdict string, site string, words string").coalesce(1))
    assert len(rules) == 5_000
    index, all_ = url_rules.RuleIndex(rules, {"com": 9_999, "net": 9_999, "a": 9_999, "b": 9_999}), url_rules.RuleIndex(rules, {})
    all_.always, all_.filed = [e for entries in all_.filed.values() for e in entries], {}
    for _ in range(60):
        site = f"{draw.choice(words)}{draw.choice('.-')}{draw.choice(words)}.{draw.choice(['com', 'net', 'org'])}/{draw.choice(['', 'a/', 'a/bc', 'x'])}"
        assert index.judge(site) == all_.judge(site) and len(index.candidates(site)) < 100
