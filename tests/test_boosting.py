"""Tests that histogram-based gradient boosting matches MLlib on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Row

from steadydose.ml import boosting
from steadydose.ml.encoding import (
    BINS_COL,
    MAX_BINS,
    FEATURES_COL,
    TargetEncoder,
    fit_encoder,
)
from steadydose.ml.model import PREDICTION_COL, ROWS_PER_TASK_KEY, build_training_set
from steadydose.ml.store import ModelStore
from steadydose.ml.training import BoostingSettings
from steadydose.session import session_settings
from tests.support import column, collect_job_metrics

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def prepared(spark):
    """Build a 12-partition training set with a noisy label and a two-feature interaction."""
    rng = np.random.default_rng(0)
    age, city, state = rng.integers([[90], [40], [3]], size=(3, NUM_ROWS))
    label = age / 90 * (city % 3) + state / 5 + rng.normal(0, 0.2, NUM_ROWS)
    pdf = pd.DataFrame({"age": age, "city": city, "state": state, "y": label})
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(NUM_ROWS // 12)}):
        training_set = build_training_set(
            spark.createDataFrame(pdf), ["age", "city", "state"], "y"
        )
        assert training_set.vectors.rdd.getNumPartitions() == 12
    return training_set


def assert_fits_like_mllib(training_set, estimator, model) -> None:
    expected = (
        estimator.copy()
        .setParams(featuresCol=BINS_COL, labelCol="y")
        .fit(training_set.vectors)
    )
    df = expected.transform(model.transform(training_set.vectors))
    assert column(df, PREDICTION_COL) == pytest.approx(
        column(df, "prediction"), abs=1e-11
    )
    assert model.totalNumNodes == expected.totalNumNodes
    importances = expected.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(importances, abs=1e-11)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"maxDepth": 0},
        {
            "minWeightFractionPerNode": 0.0,
            "minInstancesPerNode": 30,
            "minInfoGain": 0.004,
        },
    ],
)
def test_histogram_boosting_matches_mllib(prepared, monkeypatch, settings):
    estimator = BoostingSettings(trees=12).regressor().setParams(**settings)
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressor, "fit", lambda *_: pytest.fail("Fitted row by row"))
        model = prepared.fit(estimator).learner
    assert_fits_like_mllib(prepared, estimator, model)


def test_boosting_with_subsampling_matches_mllib(prepared):
    estimator = BoostingSettings(trees=2, depth=2).regressor().setSubsamplingRate(0.5)
    assert_fits_like_mllib(prepared, estimator, prepared.fit(estimator).learner)


def test_tasks_per_tree_level_are_capped_at_default_parallelism(
    spark, prepared, monkeypatch
):
    def count_tasks(depth: int) -> int:
        estimator = BoostingSettings(trees=1, depth=depth).regressor()
        return collect_job_metrics(spark, lambda: prepared.fit(estimator)).tasks

    monkeypatch.setattr(boosting, "BLOCKS_PER_TASK", 1)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    assert count_tasks(depth=2) - count_tasks(depth=1) == 2


def test_boosting_fits_and_predicts_without_vectors(
    spark, prepared, monkeypatch, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            TargetEncoder, "vectors", lambda *_: pytest.fail("Built a vector per row")
        )
        model = replace(prepared).fit(BoostingSettings(trees=3).regressor())
        store.save("y", model)
        predictions_df = store.load("y").predict(prepared.rows)
    df = model.learner.transform(model.encoder.encode(predictions_df))
    assert column(df, "prediction") == pytest.approx(
        column(df, PREDICTION_COL), abs=1e-13
    )
    assert_fits_like_mllib(
        prepared, BoostingSettings(trees=3).regressor(), model.learner
    )


@pytest.mark.parametrize("depth", [0, 6, 8])
def test_predictions_match_tree_traversal_at_any_depth(prepared, depth):
    model = prepared.fit(
        BoostingSettings(trees=2, depth=depth, leaf_share=0.0).regressor()
    )
    df = model.learner.transform(model.encoder.encode(model.predict(prepared.rows)))
    actual, expected = zip(
        *df.select("prediction", PREDICTION_COL).collect(), strict=True
    )
    assert actual == pytest.approx(expected, abs=1e-13)


def test_packed_features_have_separate_histograms(monkeypatch):
    monkeypatch.setattr(boosting, "PIECE_ROWS", 700)
    rng = np.random.default_rng(1)
    n_bins = [32, 6, 30, 1, 3, 4, 7, 17, 2, 25, 32]
    bins = rng.integers(n_bins, size=(NUM_ROWS, len(n_bins)))
    labels = rng.normal(size=NUM_ROWS)
    layout = boosting._layout(n_bins)
    batch = pa.record_batch({"bins": list(bins), "y": labels})
    packed = (chunk.to_pylist()[0] for chunk in boosting._pack_block(layout, [batch]))
    chunks = [boosting._unpack_block(Row(**chunk)) for chunk in packed]
    assert [codes.shape for codes, _ in chunks] == [(4, 600)] * 5

    ((histograms,),) = boosting._compute_histograms(layout, {1: (1, 2)}, [3], chunks)
    node_mask = bins[:, 1] > 2
    for bin_ids, histogram in zip(bins[node_mask].T, histograms, strict=True):
        assert list(histogram[:, 0]) == list(np.bincount(bin_ids, minlength=MAX_BINS))
        assert histogram[:, 1] == pytest.approx(
            np.bincount(bin_ids, labels[node_mask], MAX_BINS)
        )


def test_target_encoder_sums_extreme_labels_without_precision_loss(spark):
    rows = [("a", label) for label in (4e18, -1.25, 1e-9, -4e18, -0.5)] * 4
    df = spark.createDataFrame(rows, "city string, y double")
    encoded_df = fit_encoder(df, ["city"], "y").encode(df)
    assert encoded_df.first()[FEATURES_COL][0] == pytest.approx(
        (1e-9 - 1.75) / 5, abs=1e-14
    )
