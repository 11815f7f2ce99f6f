"""Defaults and helpers shared across jobs."""

import hashlib
import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from steadydose.schemas import MATRIX, PRIOR_MATRIX
from steadydose.sources.folder import Folder
from steadydose.sources.scratch import new_scratch_path
from steadydose.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default as-of time for scoring when a job is called from Python. It is fixed so that results are
# reproducible. The CLI passes the current time.
AS_OF = "2025-06-01"

# Subfolder of the destination that holds saved models.
MODELS = "models"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return Warehouse(spark, data_dir).read(name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [table(spark, data_dir, name) for name in names]


def read_score_table(
    spark: SparkSession, data_dir: str, name: str = PRIOR_MATRIX
) -> DataFrame:
    """Read a score table for training, checking ``data_dir`` and then :func:`get_output_folder`.

    If the previous run's scores are requested but missing, fall back to the current run's scores.
    """
    warehouses = [
        Warehouse(spark, data_dir),
        Warehouse(spark, get_output_folder(spark, data_dir).path),
    ]
    for candidate_name in (name, MATRIX) if name == PRIOR_MATRIX else (name,):
        for warehouse in warehouses:
            if warehouse.exists(candidate_name):
                log.info("Reading %s from %s", candidate_name, warehouse.folder.path)
                return warehouse.read(candidate_name)
    return table(spark, data_dir, name)


def get_output_folder(spark: SparkSession, data_dir: str) -> Folder:
    """The lasting place for what is made from ``data_dir``, under ``spark.sql.warehouse.dir``."""
    source_path = Folder(spark, str(data_dir)).qualified()
    name = f"{PurePosixPath(source_path).name}-{hashlib.sha256(source_path.encode()).hexdigest()[:8]}"
    return (
        Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / "steadydose" / name
    )


def output(spark: SparkSession, destination: str | None) -> Warehouse:
    """Return the output warehouse at ``destination``, defaulting to a new scratch folder."""
    warehouse = Warehouse(spark, destination or new_scratch_path(spark, "warehouse"))
    log.info("Storing tables in %s", warehouse.folder.path)
    return warehouse
