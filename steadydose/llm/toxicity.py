"""Score documents for toxicity and filter them using per-language thresholds.

The model is trained on a bounded sample of the labelled documents. All other steps use every row:
texts are scored in full without being shuffled, and thresholds are calibrated on all labelled rows.
A score depends only on the text; the language only determines the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    zeroifnull,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import (
    document_id,
    sample_by_hash,
    drop_rows_by_key,
    select_key_and_text,
    row_key,
    whole_text,
)
from steadydose.llm.text_cnn import CnnSettings, TextCnn
from steadydose.operators.joins import lookup_join
from steadydose.sources.scratch import materialize

# Size limits for the training sample, per label and per text.
MAX_EXAMPLES_PER_LABEL = 4_000
MAX_BYTES_PER_LABEL = 12 << 20
MAX_BYTES_PER_EXAMPLE = 64 << 10

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Regularisation: each step away from the default threshold must avoid this many misclassifications.
PENALTY_PER_STEP = 0.1


def is_held_out() -> Column:
    """Return a predicate selecting the deterministic 20% of ids held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    bytes_per_label: int = MAX_BYTES_PER_LABEL,
    bytes_per_example: int = MAX_BYTES_PER_EXAMPLE,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the model on distinct, untruncated texts that ``labels`` marks with ``toxic`` 0 or 1.

    Texts of up to ``bytes_per_example`` are sampled by hash until a per-label limit is reached.
    Null labels and ids are excluded, and an id with conflicting labels is treated as toxic. With
    fewer than two examples of either label, the score is constant: below 0.5 unless most are toxic.
    """
    eligible = docs.filter(zeroifnull(octet_length("text")) <= bytes_per_example)
    model = TextCnn(settings)
    model.fit(
        *_encode_examples(
            model,
            _sample_examples(eligible, labels, examples_per_label, bytes_per_label),
        )
    )
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``score``. Null texts are scored as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield batch["key"], batch["lang"], pa.array(
                broadcast_model.value.scores(batch["text"])
            )

    texts = docs.select(
        row_key(), col("lang").cast("string"), whole_text().alias("text")
    )
    schema = texts.withColumn("score", lit(0.0)).drop("text").schema.toNullable()
    return map_batches(texts, score_batches, schema).select("key.doc_id", "*")


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimises the penalised misclassification count."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    histogram = labelled.groupBy("lang", "toxic", score_bin).count()

    cutoff = explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    is_misclassified = (col("step") >= col("cut")) != (col("toxic") == 1)
    steps_from_default = F.abs(col("cut") - DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    cost = (
        F.sum(col("count") * is_misclassified.cast("int"))
        + steps_from_default * PENALTY_PER_STEP
    )
    costs = (
        histogram.withColumn("cut", cutoff)
        .groupBy("lang", "cut")
        .agg(cost.alias("cost"))
    )
    best_threshold = min_by("cut", struct("cost", "cut")) / THRESHOLD_STEPS
    return costs.dropna().groupBy("lang").agg(best_threshold.alias("threshold"))


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return each row's ``score``, its language's ``threshold``, and a ``rejected`` flag.

    If no ``model`` is given, one is trained on ``labels`` first. Null languages and languages with
    no labels use a threshold of 0.5. Duplicate rows and rows with a null id are classified as usual.
    """
    scores = materialize(
        score_toxicity(docs, model or train_toxicity_model(docs, labels))
    )
    scores_with_thresholds = lookup_join(
        scores, calibrate_thresholds(scores, labels), "lang"
    )
    scores_with_thresholds = scores_with_thresholds.fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return scores_with_thresholds.withColumn(
        "rejected", col("score") >= col("threshold")
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the rows that :func:`classify_toxicity` rejects."""
    return drop_rows_by_key(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_label: int, bytes_per_label: int
) -> DataFrame:
    doc_sizes = docs.select(
        document_id(), row_key(), octet_length("text").alias("bytes")
    )
    grouped_by_text = doc_sizes.join(_deduplicate_labels(labels), "doc_id").groupBy(
        "key.text_hash", "bytes"
    )
    texts = grouped_by_text.agg(
        F.min("key").alias("key"), F.max("toxic").alias("toxic")
    )
    texts = materialize(texts.fillna({"bytes": 0}))

    def sample_class(label: int) -> DataFrame:
        candidates = sample_by_hash(
            texts.filter(col("toxic") == label), col("text_hash"), examples_per_label
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy("text_hash")
        )
        return candidates.withColumn("so_far", cumulative_bytes).filter(
            col("so_far") <= bytes_per_label
        )

    sampled_keys = sample_class(0).union(sample_class(1)).select("key", "toxic")
    return select_key_and_text(docs).join(broadcast(sampled_keys), "key").distinct()


def _encode_examples(
    model: TextCnn, examples: DataFrame
) -> tuple[list[np.ndarray], np.ndarray]:
    sample = examples.select("key.text_hash", "text", "toxic").toArrow()
    batches = slice_text_batches(sample.to_batches())
    texts = [text for batch in batches for text in model.encode(batch["text"])]
    sort_order = np.argsort(sample["text_hash"])
    return [texts[i] for i in sort_order], np.asarray(sample["toxic"])[sort_order]


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        document_id(), col("toxic").cast("boolean").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
