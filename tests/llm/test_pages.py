"""Page text and URL verdicts on small invented pages."""

import random
import re
import time
from collections import defaultdict

import pytest

from effort_ledger.llm.pages import extract_pages, main_text

ARTICLE = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>Menu</li></ul>"
           "</nav><div class='cookie-notice'>Accept?</div><div class=\"post-{0} entry\"><h1>Head &amp; "
           "tail</h1><p>First <b>bold</b>\n  text of page {0}.<p>Second&nbsp;one<br>here.</div>"
           "<div class='comments'><p>{1}</p></div><script>x = '<p>no</p>'</script>"
           "<footer>&copy; me</footer></body></html>")


def test_main_text_of_a_host(spark):
    rows = [(at, "http://a.example/x", ARTICLE.replace("{0}", str(at)).replace(
        "{1}", "I disagree. " * at), "old") for at in range(6)]
    rows += [(10, None, None, "old"), (11, "no host", "", "old"), (12, "http://b.example", "bare", "old"),
             (13, "http://a.example/y", "<p>cut <div class='entry", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {row["page_id"]: row["text"] for row in extract_pages(pages).collect()}
    for at in range(6):
        assert found[at] == f"Head & tail\n\nFirst bold text of page {at}.\n\nSecond one here."
    assert (found[10], found[11], found[12]) == ("", "", "bare")
    assert found[13].startswith("cut")


LONG = "A sentence of the article. " * 9


@pytest.mark.parametrize("page", [
    f"<div class='layout no-sidebar'><p>{LONG}</p><div class='sidebar'>Aside</div></div>",
    f"<div id='sidebar-layout'><div class='text'><p>{LONG}</p></div><div class='ads'>Buy</div></div>",
    f"<div class='banner-page'><article><p>{LONG}</p></article></div><div class='related'>{LONG}</div>",
    f"<div class='elementor-widget-container'><p>{LONG}</p></div><div class='menu'>Home</div>",
    f"<div class='entry'><p>{LONG}</p></div><div class='comments'><p>{'I disagree. ' * 40}</p></div>",
    f"<article><p>{LONG}</p></article><div class='ad'><p>{'Buy this. ' * 60}</p></div>",
])
def test_names_do_not_make_furniture_of_what_holds_the_article(page):
    assert main_text(f"<html><body>{page}</body></html>", None) == LONG.strip()


def test_parts_with_names_of_a_page_builder_all_stay():
    parts = "".join(f"<div class='elementor-widget elementor-widget-text'><p>Part {at}.</p></div>"
                    for at in range(4))
    assert main_text(f"<body><div class='page'>{parts}</div></body>", None) == (
        "Part 0.\n\nPart 1.\n\nPart 2.\n\nPart 3.")


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><p>Lead</p><div class='content'>{}</div></article><div>Other</div>",
    "<main><h1>Head</h1><article><p>Lead</p><div class='content'>{}</div></article></main>",
    "<div class='post'><h1>Head</h1><div class='intro'>Lead</div><div class='content'>{}</div></div>",
    "<h1>Head</h1><p>Lead</p><div class='content'>{}</div><div class='end'>Imprint</div>",
    "<div><div><a href='/'>Home</a> <a href='/b'>Blog</a></div><div class='post'><h1>Head</h1>"
    "<p>Lead</p><div class='content'>{}</div></div></div>",
])
def test_heading_and_lead_beside_the_text_stay(spark, page):
    html = f"<html><body>{page.format(f'<p>{LONG}</p>')}</body></html>"
    pages = spark.createDataFrame([("http://a.example/1", html)] * 2, "url string, html string")
    assert {row["text"] for row in extract_pages(pages).collect()} == {f"Head\n\nLead\n\n{LONG.strip()}"}


@pytest.mark.parametrize("mark", [
    "<svg class='icon' data-to='a>b'/>", "<SVG/>", "<svg viewBox='0 0 1 1'><path d='M0'/>no</svg>",
    "<select-box>", "<title-bar></title-bar>", "<select><option>no</select>",
])
def test_text_after_icons_and_custom_elements_stays(mark):
    assert main_text(f"<body><p>One {mark} two.</p><p>Three.</p></body>", None) == "One two.\n\nThree."


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><meta charset=x><body><nav>Menu</nav>{}", "<head><title>t</title>{}",
    "<html><head><link rel=x>{}</html>",
    "<body><form id='page'><div class='menu'>Home</div><div class='text'>{}</div></form></body>",
    "<body><div>{}</div><form><p>Your name</p></form></body>",
])
def test_optional_tags_and_forms(page):
    assert main_text(page.format(f"<p>{LONG}<p>{LONG}"), None) == f"{LONG.strip()}\n\n{LONG.strip()}"


def test_lists_and_tables_without_end_tags():
    rows = "".join(f"<tr><td>Row {at}<td>cell" for at in range(3))
    page = f"<body><div><ul><li>One<li>Two<ul><li>Three</ul><li>Four</ul><table>{rows}</table></div>"
    assert main_text(page, None).split("\n\n") == [
        "One", "Two", "Three", "Four", "Row 0", "cell", "Row 1", "cell", "Row 2", "cell"]


@pytest.mark.parametrize("part", ["<tr><td>row", "<a href=x ", "<div class='menu'>x", "</p><div>", "<a \"",
                                  "<!--", "<li>x", "<p class='a b'>x</p>", "<svg ", "&amp", "<b"])
def test_time_grows_with_the_length(part):
    """Broken or deep markup, made up for the test; work in proportion takes well under a second."""
    start = time.process_time()
    main_text(f"<body><p>{LONG}</p>{part * 30_000}", None)
    assert time.process_time() - start < 10


def test_hosts_dealt_over_several_keys(spark, monkeypatch):
    pages = spark.createDataFrame([(f"http://h{at % 3}.example/", f"<p>Text {at}</p>") for at in range(9)],
                                  "url string, html string")
    monkeypatch.setattr("effort_ledger.llm.pages.BROADCAST_CHARACTERS", 0)
    assert {row["text"] for row in extract_pages(pages).collect()} == {f"Text {at}" for at in range(9)}


RULES = (("block", "bad.example/"), ("allow", "bad.example/en/"), ("block", "mixed.example/ads/"))


def plain_purity(examples):
    """Per host and shape: blocked share after merging branches upwards, one template at a time."""
    nodes = defaultdict(lambda: [0, 0])
    for host, shape, blocked in examples:
        parts = shape.split("/")
        for depth in range(1, len(parts) + 1):
            nodes[host, tuple(parts[:depth])][0] += 1
            nodes[host, tuple(parts[:depth])][1] += blocked
    found = {}
    for host, shape, _ in examples:
        place = tuple(shape.split("/"))
        while len(place) > 1:
            (known, blocked), (every, bad) = nodes[host, place], nodes[host, place[:-1]]
            rate = bad / every
            if abs(blocked / known - rate) > 2 * (rate * (1 - rate) / known) ** 0.5:
                break
            place = place[:-1]
        known, blocked = nodes[host, place]
        found[host, shape] = (blocked + 0.5) / (known + 2)
    return found
