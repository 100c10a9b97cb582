"""Main-text extraction tests. The pages are synthetic, and some are deliberately malformed."""

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from corpusmill.llm.pages import lstm
from corpusmill.llm.pages.blocks import Page
from corpusmill.llm.pages.extraction import extract_main_text, fit_block_labeller
from corpusmill.llm.pages.features import extract_block_features, vectors
from corpusmill.llm.pages.layouts import generate_labelled_page
from corpusmill.operators.joins import create_local_dataframe
from corpusmill.sources.tables import read_table
from tests.llm.corpus import generate_text

TITLE = "Harbour bridge reopens"
PARAGRAPHS = [
    "The old harbour bridge reopened on Monday after two years of repairs, and the first trams "
    "crossed it shortly after dawn while a small crowd watched from the quay.",
    "It was overdue.",
    "Engineers replaced most of the deck & all of the cables, which had rusted far more than the "
    "first review suggested, so that the work cost a third more than planned.",
    "The council now wants to turn to the tunnel, whose pumps date from the same decade and have "
    "failed twice this winter. A decision is expected in spring.",
]
PAGE_FRAGMENTS = {
    "title": TITLE,
    "text": "".join(f"<p>{html.escape(text)}</p>" for text in PARAGRAPHS),
    "links": "<ul><li><a href=/>Start</a><li><a href=/w>World</a><li><a href=/s>Sport</a></ul>",
    "pitch": "Warm boots for cold days, now at half the price in all our shops.",
    "remark": "<b>Kim</b><p>I crossed it this morning and it still shakes, whatever they say.</p>",
    "legal": "Published by the Daily Example, 1 Example Street. No part may be reprinted.",
}
PAGE_TEMPLATES = [
    """<header><h1>Daily Example</h1><nav>{links}</nav></header>
    <main><article><header><h1>{title}</h1></header>{text}<aside><p>{pitch}</p></aside></article>
    <section id=comments><article>{remark}</article></section></main>
    <form><p>{pitch}</p><input></form><footer>{legal}</footer>""",
    """<div id=cookieBanner><p>{pitch}</p></div>
    <div class="page has-sidebar"><div class=top-menu>{links}</div><div class=post><h1>{title}</h1>
    <div class=entry-content>{text}<div class=ad-slot>{pitch}</div></div>
    <div class=comment-list><div>{remark}</div><div>{remark}</div></div></div>
    <div class=sidebar><p>{legal}</p>{links}</div></div><div class=site-footer>{legal}</div>""",
    """<div class=a1>{links}</div><div class=b2>{pitch}</div>
    <div class=c3><div class=d4><h1>{title}</h1>{text}</div>
    <div class=e5><h3>Readers say</h3><div>{remark}</div><div>{remark}</div></div></div>
    <div class=f6><h3>More</h3>{links}</div><div class=g7><p>{legal}</p></div>""",
    """<table><tr><td colspan=2>{pitch}
    <tr><td>{links}<td><h1>{title}</h1>{text}<tr><td>{legal}</table>""",
]


@pytest.fixture(scope="module")
def weights(spark, small_data):
    return fit_block_labeller(read_table(spark, small_data, "pages"))


def collect_extracted_texts(spark, weights, html_pages):
    pages_df = create_local_dataframe(
        spark, enumerate(html_pages), "page_id long, html string"
    ).coalesce(2)
    rows = sorted(
        extract_main_text(pages_df.withColumn("text", lit(1)), weights).collect()
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    "source, expected",
    [
        ("<title>t</title><p>a<b>b</b>\n c<br>d<p> <P>e", ["ab c d", "e"]),
        ('<script>x="</p><p>y"</script><style>p{}</style>a<!-- <p>b -->c', ["ac"]),
        ("&lt;p&gt; &amp;lt; &#233;&#x41; &am 1 < 2", ["<p> &lt; éA &am 1 < 2"]),
        ("<p title='a>b'>c</p></div></b>d<![if x]>e", ["c", "de"]),
        ("<b><p>one</b> two</p>", ["one two"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<button>d</button><svg><path/>e</svg>f",
            ["cf"],
        ),
        ("<p>cut <b cla", ["cut"]),
        ("<p>b<!-- cut <p>x", ["b"]),
        (f"a&#{'9' * 5000};", ["a�"]),
    ],
    ids=range(9),
)
def test_parses_blocks_from_edge_case_html(source, expected):
    assert [block.text for block in Page(source).blocks] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    features = rng.normal(size=(9, 6))
    labels = rng.integers(2, size=9)
    weights = {
        name: w.astype(float) for name, w in lstm.initial_weights(6, rng, 4, 3).items()
    }

    def compute_loss(perturbed_weights):
        probs = lstm.probabilities(
            perturbed_weights, lstm.embed(perturbed_weights, features), lengths
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in lstm.gradients(weights, features, labels, lengths).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + delta})
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=1e-13
        )


def test_extracts_main_text_with_and_without_semantic_markup(spark, weights):
    texts = collect_extracted_texts(
        spark,
        weights,
        [template.format(**PAGE_FRAGMENTS) for template in PAGE_TEMPLATES],
    )
    assert texts == ["\n".join([TITLE, *PARAGRAPHS])] * len(PAGE_TEMPLATES)


def test_accuracy_on_held_out_layouts_and_words(weights):
    texts = [generate_text(n, 40) for n in range(100)]
    is_correct = []
    for seed in range(10**6, 10**6 + 300):
        page, labels = generate_labelled_page(texts, seed)
        if labels:
            embeddings = lstm.embed(weights, vectors(extract_block_features(page)))
            is_correct.extend(
                (lstm.probabilities(weights, embeddings, np.array([len(labels)])) > 0.5)
                == labels
            )
    assert np.mean(is_correct) > 0.98


def test_extracts_article_text_from_unseen_sample_pages(spark, data, weights):
    for row in extract_main_text(read_table(spark, data, "pages"), weights).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_null_empty_duplicate_large_and_deeply_nested_pages(spark, weights):
    lines = [f"{generate_text(n, 20)}." for n in range(5000)]
    large_page = (
        f"<nav>{PAGE_FRAGMENTS['links']}</nav><article><p>{'<p>'.join(lines)}</article>"
    )
    large_page += "<footer>end</footer>"
    nested_page = "<div>" * 20_000 + f"<article>{PAGE_FRAGMENTS['text']}"
    texts = collect_extracted_texts(
        spark, weights, [None, None, "", "<p> </p>", large_page, nested_page]
    )
    assert texts == ["", "", "", "", "\n".join(lines), "\n".join(PARAGRAPHS)]


def test_empty_input_returns_no_rows(spark):
    empty_input_weights = fit_block_labeller(
        create_local_dataframe(spark, [], "html string"), n_layouts=5, n_steps=2
    )
    assert collect_extracted_texts(spark, empty_input_weights, []) == []
