"""All HTML pages in these tests are synthetic, including the malformed ones."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally.llm import queries
from flowtally.llm.html_text import (
    find_max_subarray,
    extract_text,
    fit_weights,
    label_by_markup,
    token_weight,
)
from tests.helpers import assert_same_rows, make_df, read_input
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, html string"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
CHATTER = generate_text(3, 150)
MENU_HTML = "<ul>" + '<li><a href="/">Home page</a></li>' * 6 + "</ul>"
CASES = {
    None: "",
    "": "",
    "<nav>only a menu</nav><!-- never closed <p>hidden": "",
    "no  markup, 1 < 2 &amp;lt; 3 &#x41;&#66;": "no markup, 1 < 2 &lt; 3 AB",
    f"<p>&#{'0' * 5000}65;</p><script>var p = '</p>';": "A",
    f"""<head><title>Tab</title><style>p {{}}</style></head><header>{CHATTER}</header>{MENU_HTML}
        <div class="cookie-notice">{CHATTER}</div>
        <ARTICLE><header><h1>Head<i>line</i></h1>By someone</header><p title="a>b">{FIRST}<br>
        <div id=ad-2><p>{CHATTER}</div><form><button>Send</button></form>
        <p>A <a href=/x/>link</a>,\n\t and more<ul><li>One<li>Two</ul></ARTICLE><div><p>{CHATTER}</p></div>
        <section class="comments"><article>{CHATTER}</article></section><article>A teaser</article>
        <aside>{CHATTER}</aside><footer>{CHATTER}""": f"Headline\n{FIRST}\nA link, and more\nOne\nTwo",
    f'<div class="has-sidebar">{MENU_HTML}<p>{FIRST}</p><p>{SECOND}</p>{MENU_HTML}<div>Imprint</div></div>': f"{FIRST}\n{SECOND}",
    f"<form>{MENU_HTML}<main><p>{FIRST}</main></form>": FIRST,
    f"<article>{f'<p><b>{SECOND}</i>' * 20_000}": "\n".join([SECOND] * 20_000),
    "<p>kept</p>" + '<a b="' * 100_000: "kept",
}


@pytest.fixture(scope="module")
def evidence(spark):
    template = "<nav>{0}</nav><div>{1}</div><article><h1>{1}</h1><p>{2}</p><p>{2}</p></article>{0}<footer>{1}</footer>"
    pages = [
        (
            page_id,
            template.format(
                MENU_HTML, generate_text(page_id, 5), generate_text(page_id, 50)
            ),
        )
        for page_id in range(60)
    ]
    labelled = label_by_markup(
        make_df(
            spark, [*pages, *pages, (0, None), (0, "<p>unmarked</p>")], PAGES_SCHEMA
        ),
        max_pages=50,
    )
    assert 48 <= labelled.count() <= 50
    return fit_weights(labelled)


@settings(max_examples=300, database=None, derandomize=True)
@given(scores=st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -5, 2]) == slice(1, 2)


def test_fitted_weights_reward_words_and_penalise_tags(evidence):
    assert all(
        (token_weight(evidence, feature) > 0) == (feature[0] == "word")
        for feature in evidence
    )
    body_weight, link_weight = (
        token_weight(evidence, ("word", "unmarked", link, "body"))
        for link in ("no link", "link")
    )
    assert body_weight > 100 * link_weight


def test_extracts_text_from_varied_and_malformed_html(spark, evidence):
    pages = make_df(spark, [(None, page) for page in [*CASES, ""]], PAGES_SCHEMA)
    result = extract_text(
        pages.withColumns({"text": F.lit(1), "row": F.lit(2)}), evidence
    )
    assert result.columns == ["page_id", "html", "text", "row"]
    assert [row.text for row in result.collect()] == [*CASES.values(), ""]


def test_extracts_content_spanning_multiple_articles(spark, evidence):
    bodies = [
        f"<article><p>{FIRST}</p></article><article><p>{SECOND}</p></article>",
        f"<div><article><p>{FIRST}</p></article></div><div><article><p>{SECOND}</p></article></div>",
        f"<main><p>{FIRST}</p><article><p>{SECOND}</p></article></main>",
    ]
    pages = make_df(
        spark,
        [(None, f"{MENU_HTML}{body}{MENU_HTML}<p>{CHATTER}</p>") for body in bodies],
        PAGES_SCHEMA,
    )
    for weights in (evidence, fit_weights(label_by_markup(pages))):
        assert [row.text for row in extract_text(pages, weights).collect()] == [
            f"{FIRST}\n{SECOND}"
        ] * len(bodies)


def test_falls_back_to_text_density_without_labels(spark):
    empty_df = make_df(spark, [], PAGES_SCHEMA)
    untrained_weights = fit_weights(label_by_markup(empty_df))
    assert extract_text(empty_df, untrained_weights).collect() == []
    page = make_df(
        spark,
        [(1, f"{MENU_HTML}<p>{FIRST}</p><p>{SECOND}</p>{MENU_HTML}")],
        PAGES_SCHEMA,
    )
    assert extract_text(page, untrained_weights).first().text == f"{FIRST}\n{SECOND}"


def test_query_extracts_article_from_each_sample_page(spark, large_sample_dir):
    expected = []
    for page in read_input(large_sample_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, large_sample_dir), expected)
