"""Tests for HTML rendering and URL filtering on synthetic, often malformed, pages and URLs."""

import random

import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.html_text import extract_text, render
from skyledger.llm.queries import URL_RULES
from skyledger.llm.url_filter import apply_rules, classify_urls
from tests.comparing import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, bad boolean, host string, verdict string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>Title</h1><p>one\n  <b>t</b>wo <p>three<br>four<br><br>five",
            "Title\n\none two\n\nthree\nfour\n\nfive",
        ),
        ("<div>a<div>b</div></div><span>c</span> <i> d</i>", "a\nb\nc d"),
        ("<p><b>a<br><p>b</p>c</p>d", "a\n\nb\n\nc\n\nd"),
        (
            "<head><title>t</title><style>p{}</style><script>'</p><p>x'</SCRIPT ><p>seen",
            "seen",
        ),
        (
            "<!DOCTYPE html><!-- <p>no --><!-->a<?php x ?> 1 < 2 <a href='x>y' b=c>b</a><p",
            "a 1 < 2 b",
        ),
        (
            "&lt;p&gt; &amp;amp; &copy &#233;&#x41; &nope; a&nbsp; b",
            "<p> &amp; © éA &nope; a\xa0 b",
        ),
        (
            "<p hidden>a<p>b<div style='top:0; DISPLAY: none'>c<p>d</div><template>e</template>",
            "b",
        ),
        (
            "<div style=visibility:hidden>a<b style='visibility: visible'>b</b>c</div>",
            "b",
        ),
        ("<b hidden>a<p>b</b>c</p>d", "bc\n\nd"),
        (
            "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
            "a\nc",
        ),
        (
            "<svg><title/><path/><text>a</text></svg><div style=display:inline>b</div>",
            "ab",
        ),
        ("<pre>\n  x = 1\n\n  y</pre>z", "  x = 1\n\n  y\n\nz"),
        ("<ul><li>a<li><p>b<br>c</p><li></ul>d", "- a\n- b\n  c\n\nd"),
        (
            "<ol start=9><li>a<ul><li>b<li>c</ul><li hidden>x<li>d</ol>",
            "9. a\n   - b\n   - c\n10. d",
        ),
        (
            "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q</blockquote>",
            "term\n  meaning\nnext\n\n  q",
        ),
        (
            "<table><caption>c</caption><th>name<th>n<tr><td>x<td>10</table>",
            "c\nname | n\nx    | 10",
        ),
        (
            "<table><tr><td rowspan=2>a<td>b<tr><td>cc<tr><td colspan=2>d<td>e",
            "a | b\n  | cc\nd |    | e",
        ),
        (
            "<table>stray<tr hidden><td>x<tr><td>a<br>bb<td><table><td>c<td>d</table>",
            "stray\na  | c | d\nbb",
        ),
        ("<td>no</td> table</body></html> after", "no table after"),
    ],
)
def test_rendering(html, text):
    assert render(html) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x ",
        "<ul><li>x ",
        "<b><p>x </i>",
        "<table><td>x ",
        "x <td colspan=999>",
        "<b><div>x </b>",
    ],
)
def test_render_preserves_words_in_deeply_nested_html(unit):
    assert render("<table>" + unit * 5000).split().count("x") == 5000


def test_render_preserves_words_in_malformed_html():
    rng = random.Random(0)
    tags = "a b br caption dd div h1 h2 li ol option p pre span svg table tbody td th tr ul".split()
    for _ in range(3000):
        random_tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>" for _ in range(25)
        ]
        words = [f" w{n} " if rng.random() < 0.5 else "" for n in range(25)]
        rendered = render(
            "".join(tag + word for tag, word in zip(random_tags, words, strict=True))
        ).split()
        assert sorted(word for word in rendered if word[0] == "w") == sorted(
            "".join(words).split()
        )


def test_extracts_text_for_every_row(spark):
    long_text, oversized_entity = "word " * 500_000, "&#" + "9" * 9000 + ";"
    rows = [
        (1, "<p>a"),
        (1, "<p>a"),
        (None, oversized_entity),
        (2, None),
        (3, ""),
        (4, f"<p>{long_text}"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    expected = [
        (1, "a"),
        (1, "a"),
        (None, "\ufffd"),
        (2, ""),
        (3, ""),
        (4, long_text.strip()),
    ]
    assert_same_rows(extract_text(pages_df), expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/en/12?q=/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21#x": ("example.org", "/en/21", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://com/de/x://y": ("com", "/de/x://y", "com/de/", "block"),
        "http://É.com:80/fr/\n": ("É.com:80", "/fr/\n", None, None),
        "http://telecom/de/": ("telecom", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", apply_rules("url", URL_RULES)).collect()) == cases


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    def make_labelled_urls(pattern, is_bad, count=12):
        return [(f"http://{pattern.format(n)}", is_bad) for n in range(count)]

    expected = {
        # Similar path branches merge, so a rare sibling inherits their labels.
        "ads.test/new/7.html": ("block", "/*/*.html"),
        # Branches with different labels keep separate templates.
        "mixed.test/tag/500": ("block", "/tag/*"),
        "mixed.test/post/500": ("allow", "/post/*"),
        # One label is not enough to block, and labels are not shared across hosts.
        "thin.test/tag/2": ("allow", "/tag/*"),
        # A rule overrides the template.
        "ads.org/x/99": ("allow", "/x/*"),
    }
    rows = [
        *(
            row
            for segment in "abc"
            for row in make_labelled_urls(f"ads.test/{segment}/{{}}.html", True)
        ),
        *make_labelled_urls("mixed.test/tag/{}", True),
        *make_labelled_urls("mixed.test/post/{}", False),
        *make_labelled_urls("thin.test/tag/{}", True, count=1),
        *make_labelled_urls("ads.org/x/{}", True),
        *((f"http://{url}", None) for url in expected),
        *[(None, None), ("", True), ("http://deep.test" + "/a" * 100_000, None)] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(None, *row, "extra", "extra") for row in rows], PAGES_SCHEMA
    )
    classified_rows = classify_urls(pages_df, URL_RULES, col("bad")).collect()
    assert len(classified_rows) == len(rows)
    verdicts = {
        row.host + row.path: (row.verdict, row.template) for row in classified_rows
    }
    assert {url: verdicts[url] for url in expected} == expected


def test_classify_urls_handles_empty_input(spark):
    assert classify_urls(
        spark.createDataFrame([], PAGES_SCHEMA), [], col("bad")
    ).isEmpty()
