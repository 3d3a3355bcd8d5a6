from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.llm.main_text import (
    UNMARKED,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from tests.helpers import make_df, values
from tests.llm.corpus import generate_text

FIRST, SECOND = (" ".join(generate_text(seed, 60).split()) for seed in (1, 2))
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x?a>b'>Other page</a>" * 6 + "</ul>"
BODY_HTML = (
    f"<h1>Tea &amp; caf&eacute;</h1><p>{FIRST}<div class='ad-slot'>Buy two now</div>"
    f"<p><b>{SECOND}<br>\n 1 &lt; 2 <a href=x>li</a>nk<script>a='</p>'</script><!-- <p>no -->"
    "<span hidden>unseen</span><p>End."
)
EXPECTED_TEXT = f"Tea & café\n\n{FIRST}\n\n{SECOND} 1 < 2 link\n\nEnd."
SEMANTIC_PAGE_HTML = (
    f"<html><head><title>Site</title><style>p{{}}</style></head><body class='has-sidebar'>"
    f"<header>Site name</header><nav>{NAV_LINKS_HTML}</nav><div>We use cookies on this site</div>"
    f"<article>{BODY_HTML}<section id=comments><p>{FIRST}</p></section></article>"
    f"<aside><article>{SECOND}</article></aside><form>Sign up</form><footer>&copy; us</footer>"
)
DIV_PAGE_HTML = (
    f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div class='comment'>{SECOND}</div>"
    f"<div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>"
)


def pages(spark, html_pages):
    return make_df(spark, "html string", [(html,) for html in html_pages]).coalesce(1)


def test_extracts_articles_with_and_without_semantic_tags(spark):
    cases = {
        SEMANTIC_PAGE_HTML: EXPECTED_TEXT,
        DIV_PAGE_HTML: EXPECTED_TEXT,
        f"<div id=storyBody>{BODY_HTML}</div><div><p>{SECOND}</div>": EXPECTED_TEXT,
        f"<h1 class=post-title>A title</h1><p>{FIRST}": f"A title\n\n{FIRST}",
        None: "",
        "": "",
        "no  markup": "no markup",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "<p>cut <a href='": "cut",
        "<main><ul><li>one<li>two</ul><table><tr><td>3<td>4</table></main>": "one\n\ntwo\n\n3\n\n4",
        "<article>"
        + "<div><p>so it goes</i>" * 20_000: "\n\n".join(["so it goes"] * 20_000),
    }
    pages_df = pages(spark, [*cases, SEMANTIC_PAGE_HTML]).withColumn("text", F.lit(0))
    for training_pages in ([], [SEMANTIC_PAGE_HTML] * 50):
        extracted_df = extract_main_text(
            pages_df, fit_token_weights(pages(spark, training_pages))
        )
        assert values(extracted_df, "text") == [*cases.values(), EXPECTED_TEXT]


def test_preserves_article_inside_boilerplate_like_wrapper(spark):
    boilerplate_html = f"<div class=sidebar><p>{SECOND}</div><footer>&copy; us</footer>"
    comments_html = f"<div id=comments><h1>Replies</h1>{f'<p>{SECOND}' * 5}</div>"
    cases = {
        f"<form action=/page><nav>{NAV_LINKS_HTML}</nav><div>{BODY_HTML}</div>{boilerplate_html}</form>": EXPECTED_TEXT,
        f"<div class=sidebar-right><div class=nav-open><article>{BODY_HTML}</article>{boilerplate_html}": EXPECTED_TEXT,
        f"<header><h1>Site</h1></header><article class=comments-open>{BODY_HTML}</article>": EXPECTED_TEXT,
        f"<div id=post><div class=post-header><h1>Tea</h1></div><p>{FIRST}": f"Tea\n\n{FIRST}",
        f"<article><p>{FIRST}</article>{comments_html}": FIRST,
        f"<div class=masthead><h1>Site</h1><p>All the news</div>{boilerplate_html}": "",
    }
    extracted_df = extract_main_text(
        pages(spark, cases), fit_token_weights(pages(spark, [SEMANTIC_PAGE_HTML] * 50))
    )
    assert values(extracted_df, "text") == list(cases.values())


def test_labels_update_token_weights(spark):
    html = f"<div>Just a teaser here for you</div><div>{FIRST}</div>"
    labelled_df = make_df(
        spark, "html string, wanted string", [(html, FIRST)] * 400 + [(None, None)]
    )
    priors = fit_token_weights(pages(spark, []))
    fitted_weights = fit_token_weights(labelled_df.coalesce(2), "wanted")
    assert fitted_weights[UNMARKED, "division"] < priors[UNMARKED, "division"] < 0
    assert fitted_weights[UNMARKED, "word"] > priors[UNMARKED, "word"] > 0


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[start:end]) for start in bounds for end in bounds
    )
