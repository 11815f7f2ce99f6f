"""Jobs that ingest CSV files into tables and export tables to CSV.

Source paths are relative to ``data_dir``. A source may be a CSV file, a folder or glob of CSV
files, or a Parquet table of numbered CSV lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from steadydose.functions.temporal import TimestampLike
from steadydose.operators.frames import union_all
from steadydose.plans import scoring
from steadydose.plans.common import AS_OF, output, table
from steadydose.schemas import (
    EVENT_SCHEMA,
    EVENTS,
    INCOME_BAND_SCHEMA,
    INCOME_BANDS,
    PATIENT_SCHEMA,
    PATIENTS,
    PRIOR_MATRIX,
)
from steadydose.session import run_concurrently
from steadydose.sources.csv_export import export_csv, read_exported_records
from steadydose.sources.csv_files import CsvFiles, read_lines
from steadydose.sources.csv_scan import scan
from steadydose.sources.loader import CsvLoader
from steadydose.sources.scratch import new_scratch_path

PATIENT_FILES = "patient_csv.parquet"
ACTIVITY_FILES = "activity_csv.parquet"
INCOME_FILES = "income_csv.parquet"
PHARMACY_FILES = "pharmacy_csv.parquet"

_SCHEMAS = {
    PATIENTS: PATIENT_SCHEMA,
    EVENTS: EVENT_SCHEMA,
    INCOME_BANDS: INCOME_BAND_SCHEMA,
}


def ingest_patients(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files: str = PATIENT_FILES,
) -> DataFrame:
    """Overwrite the patient table from the patient files and quarantine malformed lines."""
    return _create_loader(spark, data_dir, PATIENTS, files).run(
        output(spark, destination)
    )


def ingest_activity(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files: str = ACTIVITY_FILES,
) -> DataFrame:
    """Overwrite the event table from the activity files and quarantine malformed lines."""
    return _create_loader(spark, data_dir, EVENTS, files).run(
        output(spark, destination)
    )


def ingest_income_bands(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files: str = INCOME_FILES,
) -> DataFrame:
    """Overwrite the income band table from the income file and quarantine malformed lines."""
    return _create_loader(spark, data_dir, INCOME_BANDS, files).run(
        output(spark, destination)
    )


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    patient_files: str = PATIENT_FILES,
    activity_files: str = ACTIVITY_FILES,
    income_files: str = INCOME_FILES,
) -> DataFrame:
    """Load patients, events and income bands, and return reconciliation counts for each table.

    Each table is replaced atomically, so an interrupted run is safe to retry.
    """
    warehouse = output(spark, destination)

    def load_source(source: tuple[str, str]) -> DataFrame:
        loader = _create_loader(spark, data_dir, *source)
        loader.run(warehouse)
        return loader.account(warehouse)

    return union_all(
        run_concurrently(
            spark, load_source, _sources(patient_files, activity_files, income_files)
        )
    )


def csv_to_patient_matrix(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: TimestampLike = AS_OF,
    patient_files: str = PATIENT_FILES,
    activity_files: str = ACTIVITY_FILES,
    income_files: str = INCOME_FILES,
    strict_times: bool = False,
) -> DataFrame:
    """Run the batch pipeline: load the three sources, then score patients from those tables."""
    warehouse_path = output(spark, destination).folder.path
    load_all_sources(
        spark, data_dir, warehouse_path, patient_files, activity_files, income_files
    )
    return scoring.patient_matrix(
        spark, warehouse_path, warehouse_path, as_of, strict_times
    )


def csv_problem_report(
    spark: SparkSession,
    data_dir: str,
    patient_files: str = PATIENT_FILES,
    activity_files: str = ACTIVITY_FILES,
    income_files: str = INCOME_FILES,
) -> DataFrame:
    """List the lines and values a load would reject, pad or set to null, for fixing upstream."""

    def find_problems(source: tuple[str, str]) -> DataFrame:
        loader = _create_loader(spark, data_dir, *source)
        return _with_source_column(source[1], loader.files.problems(loader.schema))

    sources = _sources(patient_files, activity_files, income_files)
    return union_all(run_concurrently(spark, find_problems, sources))


def infer_csv_schema(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = (PATIENT_FILES, ACTIVITY_FILES, INCOME_FILES),
) -> DataFrame:
    """Report the inferred type of each column in arbitrary CSV files."""

    def infer_column_types(files: str) -> DataFrame:
        return _with_source_column(
            files, _open(spark, data_dir, files).inferred_columns()
        )

    return union_all(run_concurrently(spark, infer_column_types, sources))


def csv_scan(
    spark: SparkSession, data_dir: str, files: str = PHARMACY_FILES
) -> DataFrame:
    """Read arbitrary CSV files with lossless type inference.

    Every record is returned with its file name and line number. Records with too many fields are
    preserved in full in ``_corrupt_record``.
    """
    return scan(_open(spark, data_dir, files))


def export_matrix_csv(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    matrix: str = PRIOR_MATRIX,
) -> DataFrame:
    """Export a stored score table to CSV and return the exported records."""
    destination = destination or new_scratch_path(spark, "export")
    export_csv(table(spark, data_dir, matrix), destination)
    return read_exported_records(spark, destination)


def _sources(
    patient_files: str, activity_files: str, income_files: str
) -> list[tuple[str, str]]:
    return [
        (PATIENTS, patient_files),
        (EVENTS, activity_files),
        (INCOME_BANDS, income_files),
    ]


def _open(spark: SparkSession, data_dir: str, files: str) -> CsvFiles:
    return CsvFiles(read_lines(spark, f"{data_dir}/{files}"))


def _create_loader(
    spark: SparkSession, data_dir: str, name: str, files: str
) -> CsvLoader:
    return CsvLoader(_open(spark, data_dir, files), name, _SCHEMAS[name])


def _with_source_column(files: str, df: DataFrame) -> DataFrame:
    return df.select(lit(files.removesuffix(".parquet")).alias("source"), "*")
