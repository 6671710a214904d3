"""Tests for how embedded CSS affects the visibility and layout of rendered text."""

import pytest

from skyledger.llm.html_text import render

BODY = '<div class="tab">one</div><div class="tab open">two</div><div id="last">three</div>'


@pytest.mark.parametrize(
    ("css", "visible"),
    [
        (".tab { display: none }", "three"),
        (".TAB { display: none }", "one two three"),
        ("DIV { DISPLAY: NONE } #last { display: block }", "three"),
        (".tab.open { display: block } .tab { display: none }", "two three"),
        (".open { display: block } .tab { display: none }", "three"),
        (".tab { display: none !important } div.tab.open { display: block }", "three"),
        ("p, #last, span.tab { color: red; visibility: hidden }", "one two"),
        ("@import 'more.css'; .open { display: none", "one three"),
        ("/* .tab { display: none } */ }} #last { display: none }", "one two"),
        ("@media print { .tab { display: none } } #last { display: none }", "one two"),
        (
            "nav .tab, .tab:hover, .tab::after, [lang] { display: none }",
            "one two three",
        ),
        (".tab { display: none } main > .open { display: block }", "two three"),
        (
            ".tab { display: none } @media screen { .open { display: block } }",
            "two three",
        ),
    ],
)
def test_css_rules_control_visibility(css, visible):
    assert render(f"<style>{css}</style>{BODY}").split() == visible.split()
    assert render(f"{BODY}<style>{css}</style>").split() == visible.split()


def test_only_important_rules_override_inline_styles():
    body = (
        '<b id="a" style="display: inline">a</b><b id="b" style="display: inline">b</b>'
    )
    css = "#a { display: none } #b { display: none !important }"
    assert render(f"<style>{css}</style>{body}") == "a"


@pytest.mark.parametrize(
    "sheet",
    ['<style media="print">{}</style>', "<template><style>{}</style></template>"],
)
def test_inactive_style_sheets_are_ignored(sheet):
    assert render(sheet.format("div { display: none }") + BODY) == "one\ntwo\nthree"


def test_css_rules_control_layout():
    css = "span { display: block } .code { white-space: pre }"
    page = f"<style>{css}</style><span>a  b</span><span class=code>c  d</span>"
    assert render(page) == "a b\nc  d"
