"""Tests for main-text extraction. All pages are synthetic and differ from the training pages."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.llm.corpus import prose
from tollbook.llm import recurrent
from tollbook.llm.html_blocks import split_blocks
from tollbook.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    sample_self_labelled_pages,
)
from tollbook.llm.html_layouts import generate_synthetic_pages

PAGES_SCHEMA = "page_id bigint, url string, html string"
MAIN_TEXT_BLOCKS = [
    "River levels fall after a dry spring",
    "Gauges along the valley show the lowest readings in a decade, the water board said on Monday, "
    "and farmers have been asked to irrigate only at night until further notice.",
    "Rain is not expected before June.",
    "What comes next",
    "The board meets again in two weeks. It may then ration water for gardens, pools & car washes, "
    "as it did during the long drought that older residents still remember well.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p>".format(
    *MAIN_TEXT_BLOCKS
).replace("&", "&amp;")
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "Local news", "Sport")
)
COMMENT_HTML = "<p>I have farmed here for forty years and never seen the river this low in April.</p>"
LAYOUTS = [
    f"""<header><h1>Valley Post</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header>
    <div id="cookie-banner">This site stores cookies on your device. <button>OK</button></div>
    <main><article>{ARTICLE_HTML}<div class="ad-slot">Cheap pumps, delivered to your door.</div></article>
    <section id="comments"><h3>Readers say</h3><article>{COMMENT_HTML}</article></section></main>
    <aside><h2>About us</h2>{COMMENT_HTML}</aside><footer>&copy; Valley Post</footer>""",
    f"""<body class="comments-open"><div class="page has-sidebar"><ul class="top-menu">{NAV_LINKS_HTML}</ul>
    <div class="entry-content">{ARTICLE_HTML}</div><form><label>Get our daily mail</label></form>
    <ol class="comment-list"><li><div class="comment-content">{COMMENT_HTML}</div></ol>
    <div id="sidebar">{COMMENT_HTML}</div><div class="site-footer">Printed with care.</div></div>""",
    f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div>
    <div>© 2021 Valley Post. All rights reserved.</div>""",
    f"""<form id="page"><div id="mainNav">{NAV_LINKS_HTML}</div><div class="layout sidebar-right">
    <article class="post tag-social">{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside></div>
    <div id="pagefooter">{COMMENT_HTML}</div></form>""",
    f"""<div class="a">{NAV_LINKS_HTML}</div><article>{ARTICLE_HTML}</article><div class="b">{COMMENT_HTML * 3}</div>""",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller():
    return fit_block_labeller()


def run_extraction(spark, labeller, pages: list[str]) -> list[str]:
    pages_df = frame(
        spark, [(n, None, html) for n, html in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in extract_main_text(pages_df, labeller).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> a\n <B>b</B>c&nbsp;&lt;i&gt; &#233;&amp;amp;<P>d",
            ["a bc <i> é&amp;", "d"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- <p>x --> b",
            ["a b"],
        ),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ('<a title="x > y">1 < 2</a></span></div>b<img src="cut', ["1 < 2", "b"]),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i><ul><li hidden>d<li>e",
            ["b", "e"],
        ),
        ("a<script>never closed", ["a"]),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'1' * 5_000};b",
            ["A\ufffdb"],
            id="endless references",
        ),
    ],
)
def test_split_blocks_handles_malformed_html(html, blocks):
    assert [block.text for block in split_blocks(html)] == blocks


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    initial_weights = recurrent.initialize_weights(5, rng)
    weights = recurrent.Weights(*(4 * param.astype(float) for param in initial_weights))
    features = rng.standard_normal((8, 5))
    labels = rng.integers(0, 2, 8)

    def compute_loss(**overrides) -> float:
        probs = recurrent.probabilities(
            weights._replace(**overrides), features, offsets
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    gradients = recurrent.compute_gradients(weights, features, offsets, labels)
    for name, param, gradient in zip(weights._fields, weights, gradients):
        perturbation = 1e-6 * rng.standard_normal(param.shape)
        loss_delta = compute_loss(**{name: param + perturbation}) - compute_loss(
            **{name: param - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_from_same_page_only():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 5, 8])
    weights = recurrent.initialize_weights(3, rng)
    features = rng.standard_normal((8, 3))
    baseline = recurrent.probabilities(weights, features, offsets)
    features[2] += 1
    changed = recurrent.probabilities(weights, features, offsets) != baseline
    assert changed.tolist() == [True] * 5 + [False] * 3


def test_extracts_article_from_semantic_class_based_and_plain_layouts(spark, labeller):
    assert run_extraction(spark, labeller, LAYOUTS) == [
        "\n".join(MAIN_TEXT_BLOCKS)
    ] * len(LAYOUTS)


def test_block_error_rate_is_low_on_held_out_pages(spark, labeller):
    pages, expected_texts = zip(*generate_synthetic_pages(300, seed=1))
    actual_texts = run_extraction(spark, labeller, pages)
    num_errors = sum(
        len({*actual.splitlines()} ^ {*expected.splitlines()})
        for actual, expected in zip(actual_texts, expected_texts)
    )
    assert num_errors < 0.015 * sum(len(split_blocks(page)) for page in pages)


def test_preserves_edge_case_rows_and_does_not_truncate_long_pages(spark, labeller):
    lines = [" ".join(prose(seed, 30).split()) for seed in range(5_000)]
    long_html = "<article>" + "".join(f"<p>{line}" for line in lines)
    nested_html = "<article>" + "<div><b>" * 20_000 + f"<p>{MAIN_TEXT_BLOCKS[1]} 😀"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", long_html),
        (3, "u", nested_html),
    ]
    pages_df = frame(spark, rows, PAGES_SCHEMA).withColumns(
        {"text": lit(1), "n_chars": lit(2)}
    )
    texts = ["", "", "", "\n".join(lines), f"{MAIN_TEXT_BLOCKS[1]} 😀"]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert extract_main_text(pages_df, labeller).collect() == expected
    assert extract_main_text(pages_df.limit(3), labeller).count() == 3
    assert extract_main_text(
        pages_df.limit(0), labeller
    ).isEmpty() and not sample_self_labelled_pages(pages_df)
