"""Resolve the model store that jobs use to save and load behaviour models."""

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from steadydose.ml.store import ModelStore
from steadydose.ml.training import fit_behaviour_models
from steadydose.plans.common import read_score_table
from steadydose.schemas import BEHAVIOUR_SCORES
from steadydose.sources.folder import Folder
from steadydose.sources.scratch import get_run_folder


def get_run_model_store(matrix_df: DataFrame) -> ModelStore:
    """Return the model store scoped to this Spark application and score table version."""
    spark = matrix_df.sparkSession
    files = sorted(matrix_df.inputFiles())
    version = (
        files,
        [Folder(spark, unquote(file)).modified_at() for file in files[:1]],
    )
    name = "models-" + hashlib.sha256(repr(version).encode()).hexdigest()
    return ModelStore(spark, (get_run_folder(spark) / name).path)


def resolve_model_store(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
) -> ModelStore:
    """Return the model store for a prediction job.

    An explicit ``model_dir`` is treated as read-only. Otherwise, reuse the models this application
    has trained on the score table for ``data_dir``, and train any that are missing.
    """
    if model_dir:
        return ModelStore(spark, model_dir)
    matrix_df = read_score_table(spark, data_dir)
    store = get_run_model_store(matrix_df)
    if missing_targets := [target for target in targets if not store.has(target)]:
        fit_behaviour_models(matrix_df, missing_targets, store=store)
    return store
