"""Tests for extracting the main text of web pages."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from steadydose.llm import queries
from steadydose.llm.block_lstm import BlockLabeller, LstmSettings
from steadydose.llm.extraction import (
    extract_main_text,
    extract_main_text_batch,
    train_block_labeller,
)
from steadydose.llm.html_blocks import page_blocks
from steadydose.llm.page_layouts import SyntheticPageGenerator
from tests.llm.corpus import generate_text, count_tuples
from tests.llm.sample_pages import PAGES

SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <li> <td> </div> <a href=x> <![x <!-- --> <script> <svg> &# &amp ; é < > \0"


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a block labeller trained without any crawled pages."""
    return train_block_labeller(spark.createDataFrame([], SCHEMA))


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e&nbsp;<p>&lt;f&#33;&copy;</p></p>",
            ["a bc d e", "<f!©"],
        ),
        (
            "<title>t</title><script>'</p>'</script><!-- c --><style>s</style>a<hr>b",
            ["a", "b"],
        ),
        ("<div>a<svg><text>x</text></svg><ul><li>b<li>c</div>d", ["a", "b", "c", "d"]),
        ("<p>a<![odd]>b <a href='cut off", ["ab"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "unshown", "unclosed", "broken", "deep", "endless"],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [block.text for block in page_blocks(page)] == texts


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=30).map("".join))
def test_parser_handles_malformed_html(page):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in page_blocks(page)
    )


@pytest.mark.parametrize("style", PAGES)
def test_extracts_main_text_from_hand_written_pages(labeller, style):
    page, expected_text = PAGES[style]
    assert extract_main_text_batch([page], labeller) == [expected_text]


def test_accuracy_on_held_out_layouts(labeller):
    generator = SyntheticPageGenerator(
        [generate_text(n, 150) for n in range(500)], seed=99
    )
    pages, expected_texts = zip(*(generator.compose() for _ in range(300)))
    assert (
        np.mean(np.equal(extract_main_text_batch(pages, labeller), expected_texts))
        >= 0.85
    )


def test_handles_edge_case_rows_and_long_pages(spark, labeller):
    paragraphs = [" ".join(generate_text(n, 60).split()) for n in range(3000)]
    long_page = (
        f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    )
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (3, "u", long_page, "\n\n".join(paragraphs)),
    ]
    cases += [(None, "u", *PAGES["semantic"])] * 2
    pages_df = spark.createDataFrame([case[:3] for case in cases], SCHEMA).withColumn(
        "text", lit(1)
    )
    actual = count_tuples(
        extract_main_text(pages_df, labeller), "page_id", "url", "text"
    )
    assert actual == Counter((page_id, url, text) for page_id, url, _, text in cases)
    assert extract_main_text(pages_df.limit(0), labeller).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article_text(p["html"]), len(text))
        for p in pages
    ]
    assert sorted(queries.html_extraction(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    pages = [page_blocks(page) for page, _ in PAGES.values()]
    model = BlockLabeller(
        ["nav", "p", "leaf li"], LstmSettings(hidden=5, word_buckets=30)
    )
    model.weights = {
        name: rng.normal(0, 0.3, weight.shape) for name, weight in model.weights.items()
    }
    labels = rng.random(sum(map(len, pages))) < 0.5

    def compute_loss() -> float:
        probabilities = np.concatenate(model.probabilities(pages))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(model.encode(pages), labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
