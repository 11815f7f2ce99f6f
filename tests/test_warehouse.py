"""Test warehouse write modes, merges and the atomicity of interrupted writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from steadydose.sources import scratch
from steadydose.sources.warehouse import TableExistsError, TableNotFoundError
from tests.support import SimulatedStop, column, stopping_at, unreadable


def ids(df) -> list[int]:
    return sorted(column(df, "id"))


def merge(warehouse, *changes) -> None:
    df = warehouse.spark.createDataFrame(
        changes, "id bigint, value string, n int, gone boolean"
    )
    warehouse.merge("t", df, ["id"], col("n"), col("gone"), columns=["id", "value"])


def contents(warehouse) -> list[tuple]:
    return sorted(map(tuple, warehouse.read("t").collect()), key=str)


def test_write_modes(spark, warehouse):
    warehouse.write("t", spark.range(2), "fail")
    warehouse.write("t", spark.range(1), "append")
    with pytest.raises(TableExistsError):
        warehouse.write("t", spark.range(9), "fail")
    assert ids(warehouse.read("t")) == [0, 0, 1]
    warehouse.write("t", spark.range(5, 6))
    assert ids(warehouse.read("t")) == [5]
    assert warehouse.tables() == ["t"]


def test_rejects_invalid_operations(spark, warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.read("t")
    with pytest.raises(ValueError, match="write mode"):
        warehouse.write("t", spark.range(1), "overwrite")
    with pytest.raises(ValueError, match="label"):
        warehouse.write("t", spark.range(1), label="../elsewhere")
    warehouse.write("t", spark.range(1))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.write("t", spark.range(1).toDF("other"), "append")
    with pytest.raises(ValueError, match="cannot mix"):
        warehouse.replace_partitions(
            "t", spark.range(1).withColumn("day", lit(1)), "day"
        )


def test_append_conforms_to_target_column_types_and_order(spark, warehouse):
    warehouse.write("t", spark.sql("SELECT 1L AS id, 'a' AS value"))
    warehouse.write("t", spark.sql("SELECT 'b' AS value, 2 AS id"), "append")
    assert contents(warehouse) == [(1, "a"), (2, "b")]


def test_labelled_write_is_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.write("t", spark.range(2), "append", label="monday")
    assert ids(warehouse.read("t")) == [0, 1]
    assert column(warehouse.read_loads("t"), "label") == ["monday", "monday"]


@pytest.mark.parametrize("mode", ["replace", "append"])
def test_interrupted_write_leaves_table_unchanged(spark, warehouse, monkeypatch, mode):
    warehouse.write("t", spark.range(2))
    with stopping_at(monkeypatch, mode), pytest.raises(SimulatedStop):
        warehouse.write("t", spark.range(7, 9), mode)
    assert ids(warehouse.read("t")) == [0, 1]
    warehouse.write("t", spark.range(7, 9), mode)
    assert ids(warehouse.read("t")) == ([7, 8] if mode == "replace" else [0, 1, 7, 8])


def test_self_overwrite_preserves_reader_snapshot(spark, warehouse):
    warehouse.write("t", spark.range(2))
    snapshot = warehouse.read("t")
    warehouse.write("t", snapshot.withColumn("id", col("id") + 10))
    assert (ids(snapshot), ids(warehouse.read("t"))) == ([0, 1], [10, 11])


def test_append_to_plain_parquet_table_preserves_existing_rows(spark, warehouse):
    spark.range(2).write.parquet(warehouse.plain("t").path)
    warehouse.write("t", spark.sql("SELECT 5 AS id"), "append")
    assert ids(warehouse.read("t")) == [0, 1, 5]


def test_out_of_order_merges_keep_highest_version(spark, warehouse):
    rows = [(1, "old"), (1, "twin"), (2, "old"), (3, "old"), (None, "old")]
    warehouse.write("t", spark.createDataFrame(rows, "id bigint, value string"))
    merge(warehouse, (1, "new", 5, False), (2, None, 5, True), (4, "born", 1, False))
    merge(warehouse, (1, "stale", 4, False), (2, "stale", 4, False))
    assert contents(warehouse) == [(1, "new"), (3, "old"), (4, "born"), (None, "old")]


def test_repeated_merges_leave_one_active_file_and_retain_tombstones(warehouse):
    for version in range(3):
        merge(
            warehouse,
            (1, str(version), version, False),
            (2, "x", version, version == 2),
        )
    assert len(warehouse.read("t").inputFiles()) == 1
    merge(warehouse, (2, "stale", 1, False))
    assert contents(warehouse) == [(1, "2")]
    assert len(warehouse.commits("t")) == 3


def test_merge_supersedes_only_earlier_appends(spark, warehouse):
    df = spark.createDataFrame([(1, "again"), (2, "again")], "id bigint, value string")
    warehouse.write("t", df)
    warehouse.write("t", df, "append")
    changes = (1, "new", 5, False), (2, None, 5, True), (None, "new", 5, False)
    merge(warehouse, *changes)
    assert contents(warehouse) == [(1, "new"), (None, "new")]
    warehouse.write("t", df, "append")
    assert contents(warehouse) == [
        (1, "again"),
        (1, "new"),
        (2, "again"),
        (None, "new"),
    ]
    merge(warehouse, *changes)
    assert contents(warehouse) == [(1, "new"), (None, "new")]


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse):
    warehouse.write("t", spark.sql("SELECT 1L AS id, 'a' AS value"))
    unaffected_files = warehouse.read("t").inputFiles()
    warehouse.write("t", spark.sql("SELECT 2L AS id, 'b' AS value"), "append")
    merge(warehouse, (2, "c", 1, False))
    assert set(unaffected_files) < set(warehouse.read("t").inputFiles())
    assert contents(warehouse) == [(1, "a"), (2, "c")]


def test_partitioned_merge_reads_only_affected_partitions(spark, warehouse):
    partition = floor(col("id") / 10)
    warehouse.merge("t", spark.range(30), ["id"], lit(1), part=partition)
    with unreadable(warehouse.read("t", [0, 2]).inputFiles()):
        warehouse.merge(
            "t", spark.range(11, 20), ["id"], lit(2), lit(True), part=partition
        )
        assert ids(warehouse.read("t", [1, 7])) == [10]
    assert ids(warehouse.read("t")) == [*range(11), *range(20, 30)]
    assert ids(warehouse.read("t", [])) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3))
    checkpoint_dir = scratch.get_checkpoint_folder(spark).path.removeprefix("file:")
    assert ids(df) == [0, 1, 2]
    assert all(checkpoint_dir in file for file in df.inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
