"""Tests for main text extraction, using synthetic HTML pages."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.extraction import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.made_up import frame

WEIGHTS = np.array(INITIAL_WEIGHTS)
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
COMMENT = generate_text(3, 150)
MENU_HTML = "<ul>" + "<li><a href='/x'>Some section</a></li>" * 6 + "</ul>"
BODY_TEMPLATE = f"<h1>Headline</h1><p>{FIRST}</p>{{}}<h2>More</h2><p>{SECOND}<p>End."
EXPECTED_ARTICLE_TEXT = f"Headline\n{FIRST}\nMore\n{SECOND}\nEnd."
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>"
        f"{BODY_TEMPLATE.format('<aside>Buy now</aside>')}</article><section><p>{COMMENT}</p></section>"
        "</main><footer>All rights reserved</footer>"
    ),
    "named": (
        f"<div class='page with-sidebar'><div id=cookieNotice><p>{generate_text(4, 30)}</p></div>"
        f"<div class=post>{BODY_TEMPLATE.format('<div class=ad-slot>Buy now</div>')}</div>"
        f"<div class=sidebar>{generate_text(5, 30)}</div></div>"
        f"<div id=comments><article><p>{COMMENT[:200]}</p></article></div>"
    ),
    "unnamed": (
        f"<div><div>We use cookies</div><div>{MENU_HTML}</div></div><div><div>{BODY_TEMPLATE.format(MENU_HTML)}</div>"
        "</div><div><p>Contact us by post. All rights reserved.</p></div>"
    ),
    "unnamed notice and comments": (
        f"<div><p>{generate_text(4, 30)}</p></div><div>{MENU_HTML}</div><div>{BODY_TEMPLATE.format('')}</div><div>"
        + f"<div><span>A reader, yesterday</span><p>{COMMENT}</p></div>" * 3
    ),
    "names that only mention furniture": (
        f"<nav>{MENU_HTML}</nav><div class=content-with-sidebar>"
        f"<article class='post category-social tag-cookies has-comments'>{BODY_TEMPLATE.format('')}"
        f"</article></div><div id=comments><p>{COMMENT}</p></div>"
    ),
    "headline in a header of main": (
        f"<header>Site</header><main><header><h1>Headline</h1></header><p>{FIRST}</p>"
        f"<h2>More</h2><p>{SECOND}<p>End.</main>"
    ),
    "roles": (
        f"<div role=alertdialog><p>{generate_text(4, 60)}</p></div><div role=main>"
        f"{BODY_TEMPLATE.format('<div aria-hidden=true>Buy now</div>')}</div><div><p>{COMMENT}</p></div>"
    ),
    "furniture named by its heading": (
        f"<article>{BODY_TEMPLATE.format('<div><h5>Advertisement</h5><p>Buy now</p></div>')}"
        f"<section><h3>Related stories</h3><p>{generate_text(5, 30)}</p></section>"
        f"<section><h2>1 Comment</h2><p>{COMMENT}</p></section></article>"
    ),
    "table in a form": (
        f"<form><table><tr><td>{MENU_HTML}</td><td>{BODY_TEMPLATE.format('')}</td>"
        "<td><p>Weather: sunny</p></td></tr></table></form>"
    ),
}


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9)))
def test_find_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(np.array(scores, float))
    sums = (sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1))
    assert sum(scores[start:end]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = (
        "<head><title>A title</title><style>p{}</style><script>a='</p>'</script></head>"
    )
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}", WEIGHTS
        )
        == EXPECTED_ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a \n\t&amp;lt;&nbsp;&#233;&#x41; 1 < 2 </p>", "a &lt; éA 1 < 2"),
        (
            "<P>un<B>bro</B>ken <a title='>'>link</a><!-- <p>no --><br>next",
            "unbroken link\nnext",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            "<article><header><h1>Mine</h1></header><p hidden>no<p>yes</article>",
            "Mine\nyes",
        ),
        (
            "<main><div><h2>Related work</h2><p>stays</div></main>",
            "Related work\nstays",
        ),
        ("<p>cut short <a href='", "cut short"),
        ("plain text", "plain text"),
        (f"<nav>{MENU_HTML}</nav><footer>Only furniture</footer>", ""),
    ],
)
def test_handles_blocks_entities_and_malformed_html(page, text):
    assert extract_page_text(page, WEIGHTS) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>-'=&#9ap ", "</", "<!", "article", "nav", "td", "script"])
    )
)
def test_arbitrary_markup_produces_no_errors_or_blank_lines(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments), WEIGHTS)


@pytest.mark.parametrize(
    "part",
    ["<a ", "<div>x", "<article>x", "<nav>", "<!--", "&#1", "<b x='", "<div><h2>"],
)
def test_pathological_pages_take_linear_time(part):
    start = time.process_time()
    extract_page_text(part * 30_000 + "1" * 5000, WEIGHTS)
    assert time.process_time() - start < 3


def make_labelled_page(seed):
    rng = random.Random(seed)
    blocks = [
        generate_text(100 * seed + n, rng.choice([2, 3, 40, 60])) for n in range(5)
    ]
    blocks[2] = generate_text(seed, 80)
    body = "".join(f"<p><span><i>{block}</i></span></p>" for block in blocks)
    page = f"<div>{generate_text(-seed, 30)}</div><div>{body}</div><div>{generate_text(7, 25)}</div>"
    return page, "\n".join(blocks)


def test_fitted_weights_generalize_to_held_out_pages(spark):
    train_df, test_df = (
        frame(
            spark,
            [make_labelled_page(seed) for seed in seeds],
            "html string, truth string",
        )
        for seeds in (range(1, 40), range(40, 80))
    )
    baseline_weights = np.sign(INITIAL_WEIGHTS)
    fitted_weights = fit_weights(train_df, "truth", initial=baseline_weights)
    assert np.array_equal(np.sign(fitted_weights), baseline_weights)
    assert (
        extract_main_text(test_df, baseline_weights).filter("text = truth").count() == 0
    )
    assert (
        extract_main_text(test_df, fitted_weights).filter("text = truth").count() >= 38
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, f"<main>{long_text}"),
    ]
    pages = add_conflicting_columns(frame(spark, rows, "page_id bigint, html string"))
    result = extract_main_text(
        pages.selectExpr("*", "'old' AS text"), fit_weights(pages)
    )
    assert "Exchange" not in get_physical_plan(result)
    expected = [(None, ""), (1, ""), (2, "twice"), (2, "twice"), (3, long_text)]
    assert collect_sorted_rows(result, "page_id", "text") == expected
