"""Test helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from steadydose.operators.joins import HOT_KEY_SETTING
from steadydose.sources.folder import Folder

# Spark config that forces the large-data code paths, even on tiny tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "10",
}


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_table(
    data_dir: Path, name: str, rows: list[dict], schema: StructType
) -> None:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), data_dir / f"{name}.parquet")


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[0].to_pylist()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        mismatches = {
            n: (left[n], right[n]) for n in left if not _values_match(left[n], right[n])
        }
        assert not mismatches, f"{mismatches} in {left}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    names = [
        f.name for f in sorted(table.schema, key=lambda f: pa.types.is_floating(f.type))
    ]

    def sort_key(value):
        return value is not None, (
            round(value + 3e-9, 7) if isinstance(value, float) else value
        )

    return sorted(
        table.to_pylist(), key=lambda row: [sort_key(row[name]) for name in names]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def collect_job_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> SimpleNamespace:
    """Run a job and return its completed ``tasks`` count and ``shuffled_bytes`` written."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = [
        store.lastStageAttempt(n) for n in {n for info in jobs for n in info.stageIds}
    ]
    return SimpleNamespace(
        tasks=sum(stage.numCompleteTasks() for stage in stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
    )


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt data files so that a job fails if it reads any of them."""
    originals = {
        path: path.read_bytes()
        for path in (Path(urlparse(file).path) for file in files)
    }
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, marker: str, committed: bool = False) -> Iterator[None]:
    """Interrupt a job at the first commit whose path contains ``marker``.

    The commit's data files are already written at that point. If ``committed`` is true,
    its ``.done`` marker is written too.
    """
    original_write_note = Folder.write_note

    def patched_write_note(folder: Folder, name: str, text: str = "") -> None:
        should_stop = name.endswith(".done") and all(
            p in (folder / name).path for p in marker.split("*")
        )
        if committed or not should_stop:
            original_write_note(folder, name, text)
        if should_stop:
            raise SimulatedStop(name)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "write_note", patched_write_note)
        yield
