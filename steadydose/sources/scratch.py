"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from steadydose.session import is_local
from steadydose.sources.folder import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which also serves Spark's own checkpoints.

    Only a local session, whose executors share one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="steadydose-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def get_run_folder(spark: SparkSession) -> Folder:
    """Return this Spark application's scratch folder, which is safe to delete after the run."""
    return (
        get_checkpoint_folder(spark) / f"steadydose-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the run folder."""
    return (get_run_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    Downstream queries see the same rows even after executor loss, benefit from column pruning, and
    are planned with accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
