"""Main text extraction from web pages.

A recurrent block labeller is trained once on a bounded sample of pages and broadcast to the
executors. Each page is then parsed and labelled in its input partition, so the crawl is never
shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.block_lstm import BlockLabeller, LstmSettings, Page
from steadydose.llm.documents import sample_by_hash, whole_text
from steadydose.llm.html_blocks import page_blocks
from steadydose.llm.page_layouts import SyntheticPageGenerator

BLOCK_SEPARATOR = "\n\n"

# Limits on the number and size of the pages sampled for training text.
SAMPLE_PAGES = 200
MAX_SAMPLE_PAGE_BYTES = 200_000
SYNTHETIC_PAGES = 1_500


def train_block_labeller(
    pages: DataFrame,
    labelled_pages: Sequence[tuple[str, str]] = (),
    n_sample_pages: int = SAMPLE_PAGES,
    n_synthetic_pages: int = SYNTHETIC_PAGES,
    settings: LstmSettings = LstmSettings(),
) -> BlockLabeller:
    """Train the labeller on synthetic pages with text from ``n_sample_pages`` hash-sampled pages.

    ``labelled_pages`` supplies additional ``(html, main_text)`` examples, from which the model can
    learn site-specific patterns.
    """
    sample = sample_by_hash(pages, xxhash64("page_id", "url"), n_sample_pages)
    small_pages = sample.filter(octet_length("html") <= MAX_SAMPLE_PAGE_BYTES)
    html_rows = small_pages.select(whole_text("html")).collect()
    blocks = (block for (html,) in html_rows for block in page_blocks(html))
    corpus = sorted({block.text for block in blocks if not block.shape.link_share})

    generator = SyntheticPageGenerator(corpus, settings.seed)
    examples, labels = [], []
    for html, text in [
        *(generator.compose() for _ in range(n_synthetic_pages)),
        *labelled_pages,
    ]:
        page, main_texts = page_blocks(html), set(text.split(BLOCK_SEPARATOR))
        is_main = [block.text in main_texts for block in page]
        # Skip pages with ambiguous labels, where a text appears both inside and outside the article.
        if page and _join_main_blocks(page, is_main) == text:
            examples.append(page)
            labels.append(is_main)
    return BlockLabeller.fit(examples, labels, settings)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Blocks labelled as main content are concatenated in page order, separated by a blank line. Null
    or empty HTML, or a page without an article, yields an empty string. Every input row produces
    one output row, including duplicates and rows with a null id. If no ``labeller`` is given, one
    is trained on ``pages`` first.
    """
    broadcast_labeller = pages.sparkSession.sparkContext.broadcast(
        labeller or train_block_labeller(pages)
    )

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            texts = extract_main_text_batch(
                batch["text"].to_pylist(), broadcast_labeller.value
            )
            yield batch["page_id"], batch["url"], texts

    df = pages.select("page_id", "url", whole_text("html").alias("text"))
    return map_batches(df, extract_partition, df.schema)


def extract_main_text_batch(
    html_pages: Sequence[str], labeller: BlockLabeller
) -> list[str]:
    """Extract the main text of a small batch of pages using batched inference."""
    pages = list(map(page_blocks, html_pages))
    return [
        _join_main_blocks(page, probs >= 0.5)
        for page, probs in zip(pages, labeller.probabilities(pages))
    ]


def _join_main_blocks(page: Page, is_main: Sequence[bool]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in compress(page, is_main))
