"""Histogram-based random forests match MLlib's on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor

from steadydose.ml import bagging
from steadydose.ml.encoding import BINS_COL
from steadydose.ml.model import (
    PREDICTION_COL,
    ROWS_PER_TASK_KEY,
    build_training_set,
    build_training_sets,
)
from steadydose.ml.search import build_default_candidates
from steadydose.ml.store import ModelStore
from steadydose.session import session_settings
from tests.support import collect_job_metrics

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def one_block(spark):
    """A training set with a location hierarchy (tied splits) and a constant label below age 25."""
    rng = np.random.default_rng(0)
    age, city, occupation = rng.integers([[90], [40], [5]], size=(3, NUM_ROWS))
    labels = (
        age / 90 * (city % 3)
        + city / 20
        + occupation / 5
        + rng.normal(0, 0.2, NUM_ROWS)
    )
    locations = {"city": city, "county": city // 2, "state": city // 10}
    features = {"gender": "F", "age": age, "occupation": occupation, **locations}
    pdf = pd.DataFrame({**features, "y": np.where(age < 25, 0.3, labels.round(2))})
    return build_training_set(spark.createDataFrame(pdf), list(features), "y")


@pytest.fixture(scope="module")
def six_blocks(spark, one_block):
    training_set = build_training_set(
        one_block.rows, ["age", "city", "occupation"], "y"
    )
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(NUM_ROWS // 6)}):
        assert training_set.vectors.rdd.getNumPartitions() == 6
    return training_set


def fit_from_histograms(training_set, learner):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestRegressor, "fit", lambda *_: pytest.fail("Fitted row by row")
        )
        return training_set.fit(learner)


def assert_fits_like_mllib(training_set, learner, model) -> None:
    column_params = {"featuresCol": BINS_COL, "labelCol": training_set.target}
    mllib_model = learner.copy().setParams(**column_params).fit(training_set.vectors)
    scored = mllib_model.transform(model.learner.transform(training_set.vectors))
    actual, expected = zip(
        *scored.select(PREDICTION_COL, "prediction").collect(), strict=True
    )
    assert actual == pytest.approx(expected, abs=1e-12)
    importances = mllib_model.featureImportances.toArray()
    assert list(model.importances().values()) == pytest.approx(importances, abs=1e-12)


@pytest.mark.parametrize("model_id", ["forest_30x8", "forest_30x5"])
def test_default_candidate_forests_match_mllib(spark, one_block, tmp_path, model_id):
    learner = build_default_candidates(42)[model_id]
    store = ModelStore(spark, str(tmp_path))
    store.save("y", fit_from_histograms(one_block, learner))
    assert_fits_like_mllib(one_block, learner, store.load("y"))


@pytest.mark.parametrize(
    "settings",
    [
        {"numTrees": 1, "seed": -7},
        {
            "numTrees": 4,
            "featureSubsetStrategy": "2",
            "subsamplingRate": 0.5,
            "seed": 2**40,
        },
        {
            "numTrees": 40,
            "featureSubsetStrategy": "sqrt",
            "minInfoGain": 0.1,
            "seed": 1,
        },
    ],
)
def test_multi_block_forests_respect_hyperparameters(six_blocks, settings):
    learner = RandomForestRegressor(
        maxDepth=4, minInstancesPerNode=20, minInfoGain=1e-9
    )
    learner.setParams(**settings)
    assert_fits_like_mllib(
        six_blocks, learner, fit_from_histograms(six_blocks, learner)
    )


def test_tie_breaking_is_independent_of_core_count(spark, one_block, monkeypatch):
    def fit_and_describe(cores: int) -> str:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        return fit_from_histograms(training_set, learner).learner.toDebugString

    training_set = replace(one_block)
    learner = RandomForestRegressor(numTrees=8, maxDepth=5, seed=1)
    with session_settings(spark, {ROWS_PER_TASK_KEY: str(NUM_ROWS // 6)}):
        assert fit_and_describe(cores=2) == fit_and_describe(cores=3)


def test_each_block_is_sampled_once_across_targets(spark, one_block, monkeypatch):
    def draw_spy(spark, blocks, *args):
        sampled_blocks.extend(blocks)
        return original_draw(spark, blocks, *args)

    sampled_blocks, original_draw = [], bagging._draw
    monkeypatch.setattr(bagging, "_draw", draw_spy)
    df = one_block.rows.selectExpr("*", "IF(age >= 30, y, NULL) AS of_most")
    training_sets = build_training_sets(
        df, ["age", "city", "occupation"], ["of_most", "y"]
    )
    learner = RandomForestRegressor(numTrees=5, maxDepth=2, minInfoGain=1e-9, seed=5)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "1100"}):
        for training_set in map(training_sets.get, ["of_most", "y", "of_most"]):
            assert_fits_like_mllib(
                training_set, learner, fit_from_histograms(training_set, learner)
            )
    assert sampled_blocks == [0, 1, 2]


def test_handles_empty_blocks_and_samples(spark):
    df = spark.createDataFrame([(30, 0.25), (30, 0.25), (70, 1.0)], "age int, y double")
    training_set = build_training_set(df, ["age"], "y")
    learner = RandomForestRegressor(numTrees=60, seed=3)
    with session_settings(spark, {ROWS_PER_TASK_KEY: "1"}):
        assert_fits_like_mllib(
            training_set, learner, fit_from_histograms(training_set, learner)
        )


def test_forest_without_bootstrap_matches_mllib(one_block):
    learner = RandomForestRegressor(numTrees=2, maxDepth=2, bootstrap=False, seed=1)
    assert_fits_like_mllib(one_block, learner, one_block.fit(learner))


def test_per_level_aggregation_tasks_are_capped_by_core_count(
    spark, six_blocks, monkeypatch
):
    def count_tasks(depth: int) -> int:
        learner = RandomForestRegressor(numTrees=3, maxDepth=depth, seed=1)
        return collect_job_metrics(spark, lambda: six_blocks.fit(learner)).tasks

    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    assert count_tasks(depth=2) - count_tasks(depth=1) == 4
