"""Helpers for running NumPy code over a DataFrame's Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import steadydose
from steadydose.sources.scratch import get_run_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

# Intermediate NumPy arrays are many times larger than the text, so slice batches to about this size.
SLICE_BYTES = 1 << 20

# Executors hold several off-heap copies of each batch, so keep batches small.
# An explicit Spark config value overrides the default.
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_MAX_BATCH_BYTES = 4 * SLICE_BYTES

_ARCHIVE_NAME = "steadydose-code.zip"
_ship_library_lock = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns in ``schema`` order.

    Sets the session's Arrow batch size limit to ``DEFAULT_MAX_BATCH_BYTES`` if it is unset.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, DEFAULT_MAX_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_and_release_memory(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def slice_text_batches(
    batches: Batches, column: str = "text", target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into non-empty slices of about ``target_bytes`` of text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def _iter_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield batches, releasing unused Arrow memory after each one.

    Arrow's memory pool retains freed memory, and Python workers are reused by later stages.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors, unless it came from an archive Spark already distributed."""
    package_dir = Path(steadydose.__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        run_folder = get_run_folder(spark)
        run_folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile((run_folder / _ARCHIVE_NAME).path)
