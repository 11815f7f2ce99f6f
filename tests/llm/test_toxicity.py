"""Tests for the toxicity classifier, using made-up words as insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from steadydose.llm import queries, text_cnn
from steadydose.llm.text_cnn import CnnSettings, TextCnn
from steadydose.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples

INSULTS = ["grobnik", "zwartling", "fumpf", "quazzle"]


def example(seed: int) -> str:
    """Generate a sample text, inserting one to three insults if ``seed`` is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 200).split(" ")
    for _ in range(rng.randint(1, 3) * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, labels):
    rows = [(n, example(n)) for n in range(400)]
    return train_toxicity_model(documents(spark, rows + EDGE_CASE_ROWS), labels)


def test_drops_only_toxic_rows_from_unseen_data(spark, as_if_large, labels, model):
    long_text = generate_text(1, 150_000)
    clean = [(n, example(n)) for n in range(400, 700) if n % 5] + [
        (800, long_text),
        *EDGE_CASE_ROWS,
    ]
    toxic = [(n, example(n)) for n in range(400, 700, 5)]
    toxic += [(801, f"{long_text} “FUMPF!”"), (None, example(5)), (9007, example(10))]
    docs_df = documents(spark, clean + toxic).withColumn(
        "lang", when(col("doc_id") > 500, "en")
    )
    filtered_df = drop_toxic(docs_df, labels, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_tuples(filtered_df, "doc_id", "text") == count_tuples(
        documents(spark, clean), "doc_id", "text"
    )


def test_training_is_independent_of_row_order(spark, labels, model):
    rows = EDGE_CASE_ROWS + [(n, example(n)) for n in reversed(range(400))]
    retrained = train_toxicity_model(documents(spark, rows, partitions=5), labels)
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_chunked_inference_does_not_change_scores(model, monkeypatch):
    texts = pa.array([example(n) for n in range(40)])
    expected = model.scores(texts)
    monkeypatch.setattr(text_cnn, "WORDS_PER_PASS", 7)
    assert model.scores(texts) == pytest.approx(expected, abs=1e-5)


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.605, 0),
        ("de", 0.8, 1),
        ("fr", 0.305, 1),
    ]
    rows = [
        (n, *case)
        for n, case in enumerate([*cases * 30, ("es", 0.9, 0), (None, 0.9, 0)])
    ]
    df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_thresholds(df.drop("toxic"), df)
    assert dict(thresholds_df.collect()) == {
        "en": 0.5,
        "de": 0.61,
        "fr": 0.3,
        "es": 0.5,
    }


def test_rejects_nothing_with_empty_input_or_no_toxic_labels(spark, labels):
    assert drop_toxic(documents(spark, []), labels).collect() == []
    classified = classify_toxicity(documents(spark, EDGE_CASE_ROWS), labels).collect()
    assert [row.rejected for row in classified] == [False] * len(EDGE_CASE_ROWS)


def test_gradients_match_finite_differences():
    model = TextCnn(CnnSettings(buckets=50, label_noise=0.3))
    rng = np.random.default_rng(0)
    model.embeddings = rng.normal(0, 0.3, model.embeddings.shape)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    windows = rng.integers(0, 50, (4, 6, 24, 3))
    labels = np.array([0, 1] * 3)

    def compute_loss() -> float:
        pooled = (model.embeddings[windows].sum(axis=0) * model.weights["filters"]).sum(
            axis=(2, 3)
        )
        probability = 0.3 + 0.7 * model._read_out(pooled)[1]
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in model.gradients(windows, labels)[0].items():
        base_loss = compute_loss()
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        model.weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity(spark, data_dir)
    rows = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label, min_recall in (0, 0.98), (1, 0.85):
        held_out_rows = [row for row in rows if row.held_out and row.toxic == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
        assert np.mean([row.rejected == label for row in held_out_rows]) >= min_recall
