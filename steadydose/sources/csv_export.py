"""Export tables as CSV files for consumers outside the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all

from steadydose.sources.commits import CommitLog
from steadydose.sources.folder import Folder

# Keep each file small enough to open in a spreadsheet and to fit in a single task's memory.
RECORDS_PER_FILE = 50_000

# Use minimal quoting, escape quotes by doubling them, and preserve whitespace and backslashes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A record ends at the first unquoted line feed.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def export_csv(
    df: DataFrame, destination: str, records_per_file: int = RECORDS_PER_FILE
) -> str:
    """Write ``df`` as CSV files with headers and return the output folder path.

    Once committed, that folder becomes the current export of ``destination``.
    """
    with CommitLog(Folder(df.sparkSession, destination)).publish() as folder:
        df.write.options(**CSV_OPTIONS, maxRecordsPerFile=records_per_file).csv(
            folder.path
        )
    return folder.path


def get_latest_export_path(spark: SparkSession, destination: str) -> str:
    """Return the path of the latest committed export to ``destination``."""
    commits = CommitLog(Folder(spark, destination)).current()
    if not commits:
        raise FileNotFoundError(f"Nothing was exported to {destination}")
    return commits[-1].folder.path


def read_exported_records(spark: SparkSession, destination: str) -> DataFrame:
    """Read the raw records of the latest export as ``line_text``, excluding headers."""
    files_df = spark.read.text(
        get_latest_export_path(spark, destination), wholetext=True
    )
    records = regexp_extract_all("value", lit(_RECORD_PATTERN))
    records_df = files_df.select(posexplode(records).alias("position", "line_text"))
    return records_df.filter(col("position") > 0).select("line_text")
