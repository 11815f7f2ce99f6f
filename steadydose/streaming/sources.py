"""Streaming sources and event deduplication."""

import math

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from steadydose.sources.commits import CommitLog
from steadydose.sources.folder import Folder
from steadydose.sources.warehouse import Warehouse

FILES_PER_BATCH = 1_000
STAGED_FILES_PER_BATCH = 4


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    Partition discovery is disabled, which also lets this stream resume from a replay's checkpoint.
    """
    return _stream_reader(spark, schema, files_per_batch).parquet(
        path, recursiveFileLookup=True
    )


def replay_table(
    source: Warehouse,
    table: str,
    schema: StructType,
    staging: Folder,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` micro-batches for backfilling.

    An external table with enough files is streamed in place. Any other table is first split into
    files under ``staging``, which later calls reuse. A very large table takes more batches.
    """
    df = source.read(table)
    staging_log = CommitLog(staging)
    folder, num_files = source.plain(table), len(df.inputFiles())
    if (source.commits(table) or num_files < num_batches) and not staging_log.current():
        rows_per_file = math.ceil(df.count() / (num_batches * STAGED_FILES_PER_BATCH))
        with staging_log.publish() as target:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(target.path)
    if staged_commits := staging_log.current():
        folder = staged_commits[-1].folder
        num_files = sum(name.endswith(".parquet") for name in folder.names())
    files_per_batch = min(math.ceil(num_files / num_batches), FILES_PER_BATCH)
    return _stream_reader(source.spark, schema, files_per_batch).parquet(folder.path)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by event ID, however far apart the duplicates arrive.

    Spark shuffles all rows with the same ID to one stateful task. Deduplicating each Arrow batch
    before the shuffle prevents skew when a producer keeps resending the same event.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch["id"].unique(), batch["id"]))

    return events.mapInArrow(deduplicate_arrow_batches, events.schema).dropDuplicates(
        ["id"]
    )


def _stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
