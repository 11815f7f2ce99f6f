"""Named Parquet tables in one directory, written so that jobs can be safely stopped and rerun."""

import json
from collections.abc import Collection, Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when
from pyspark.sql.types import StructType

from steadydose.operators.frames import union_all
from steadydose.operators.joins import can_broadcast, split_by_bloom_filter
from steadydose.sources import merging
from steadydose.sources.commits import (
    COMMIT_COLUMN,
    REPLACE,
    Commit,
    CommitLog,
    commit_label,
    commit_number,
)
from steadydose.sources.folder import Folder
from steadydose.sources.merging import FILE, REMOVED, VERSION
from steadydose.sources.scratch import materialize

APPEND = "append"
FAIL = "fail"
WRITE_MODES = (REPLACE, APPEND, FAIL)

_PARTITIONS = "partitions"
_MERGE = "merge"
_PART = "_part"
_LAYOUT_FILE = "_layout.json"
_PARQUET_SUFFIX = ".parquet"


class TableExistsError(Exception):
    """Raised when a write in ``fail`` mode targets an existing table."""


class TableNotFoundError(Exception):
    """Raised when the requested table does not exist."""


class Warehouse:
    """Read and write the tables under ``location``.

    A table is either an external Parquet file or directory ``<name>.parquet`` produced by another
    system, or a directory ``<name>`` of commits written through this class.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, str(location))

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        names = {name.removesuffix(_PARQUET_SUFFIX) for name in self.folder.names()}
        return sorted(name for name in names if self.exists(name))

    def exists(self, name: str) -> bool:
        """Return whether the table has commits or exists as an external table."""
        return bool(self.commits(name)) or self.plain(name).exists()

    def plain(self, name: str) -> Folder:
        """Return the location of the external Parquet table with this name."""
        return self.folder / (name + _PARQUET_SUFFIX)

    def commits(self, name: str) -> list[Commit]:
        """Return the commits since the table was last overwritten, oldest first."""
        return CommitLog(self.folder / name).current()

    def holds(self, name: str, label: str | None) -> bool:
        """Return whether the table already has a commit with this label."""
        return label is not None and any(
            commit.label == label for commit in self.commits(name)
        )

    def write(
        self, name: str, df: DataFrame, mode: str = REPLACE, label: str | None = None
    ) -> None:
        """Write ``df`` to the table, creating it if needed.

        Depending on ``mode``, overwrite an existing table, append to it, or (in ``fail`` mode)
        raise :class:`TableExistsError`. The write is skipped if ``label`` is already committed.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {mode!r}"
            )
        if mode == FAIL and self.exists(name):
            raise TableExistsError(f"Table {name} already exists in {self.folder.path}")
        if self.holds(name, label):
            return
        if mode == APPEND and self.exists(name):
            commits = self.commits(name)
            schemas = [
                _read_schema(commit)
                for commit in commits[:1] + _commits_since_merge(commits)[:1]
            ]
            df = _conform_to_schema(df, schemas or [self.read(name).schema])
        self._commit(name, df, APPEND if mode == APPEND else REPLACE, label)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Write ``df`` by ``partition_column``, overwriting only the partitions it contains."""
        self._commit(name, df, _PARTITIONS, partition_by=[partition_column])

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key_columns: Sequence[str],
        version: Column,
        removed: Column | None = None,
        columns: Sequence[str] = ("*",),
        label: str | None = None,
        part: Column | None = None,
    ) -> None:
        """Upsert or delete rows by key, rewriting only the files that contain an affected key.

        For each key, the change with the highest ``version`` across all merges replaces the key's
        existing rows, or deletes them if ``removed`` is true. Changes may therefore be duplicated
        or arrive out of order, and no-op changes are not written. Only ``columns`` are selected
        from the changes into the table.

        ``part`` is an integer partition ID derived from the table's columns, such as a week number.
        It must be constant for each key. Merges and reads use it for partition pruning.
        """
        if self.holds(name, label):
            return
        self._prepare(name, _MERGE)
        removed = lit(False) if removed is None else removed
        changes = changes.select(
            *columns, version.alias(VERSION), removed.alias(REMOVED)
        )
        output_df = changes = materialize(
            merging.get_latest_changes(changes, key_columns)
        )

        commits = self.commits(name)
        existing_fields = [
            field
            for commit in _commits_since_merge(commits)[:1]
            for field in _read_schema(commit)
        ]
        schema = StructType(
            list({f.name: f for f in [*existing_fields, *changes.schema]}.values())
        )
        files = _list_data_files(commits)
        passthrough_df = None
        candidate_files = (
            files
            if part is None
            else _prune_files_by_partition(files, get_partition_ids(changes, part))
        )
        if candidate_files:
            existing_df = self._scan(name, candidate_files, schema)
            stale_files, noop_count = merging.compute_merge_impact(
                existing_df, changes, key_columns
            )
            must_commit = stale_files or label or len(schema) > len(existing_fields)
            if not must_commit and noop_count == changes.count():
                return
            if noop_count:
                output_df = merging.get_newer_changes(existing_df, changes, key_columns)
            if stale_files:
                stale_df = self._scan(name, stale_files, schema).drop(FILE)
                # Sort small files and partitions together with the changes to keep the file count
                # low. Most rows of a large table are copied without a shuffle.
                if part is None and not can_broadcast(stale_df):
                    stale_df, passthrough_df = split_by_bloom_filter(
                        stale_df, changes, key_columns
                    )
                output_df = merging.get_unchanged_rows(
                    stale_df, changes, key_columns
                ).unionByName(output_df, True)
                files = sorted({*files} - {*stale_files})

        output_df = output_df.to(schema.toNullable())
        partition_columns = []
        if part is not None:
            output_df = output_df.withColumn(_PART, part)
            partition_columns = [_PART]
        # Range-partition by key so that later changes to nearby keys rewrite few files.
        output_df = output_df.repartitionByRange(
            *partition_columns, *key_columns
        ).sortWithinPartitions(*partition_columns, *key_columns)
        if passthrough_df is not None:
            output_df = output_df.unionByName(passthrough_df)
        with CommitLog(self.folder / name).publish(_MERGE, label) as folder:
            output_df.write.parquet(folder.path, partitionBy=partition_columns)
            _write_layout(folder, schema, kept_files=files)

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return the table's current snapshot as a plain scan, unaffected by later writes.

        For a table merged with ``part``, ``partition_ids`` prunes the scan to those partitions.
        """
        commits = self.commits(name)
        if not commits:
            if not self.plain(name).exists():
                raise TableNotFoundError(f"No table {name} in {self.folder.path}")
            return self.spark.read.parquet(self.plain(name).path)
        if commits[-1].kind == _PARTITIONS:
            return self._newest_partitions(name, commits)
        return self._rows(name, commits, partition_ids).drop(FILE)

    def read_loads(self, name: str) -> DataFrame:
        """Union the table's snapshots after each run of loads uninterrupted by a merge.

        ``run_no`` identifies the run. Each row has the increasing ``load_no`` of the commit that
        wrote it, and that commit's ``label`` if it is one of the run's loads.
        """
        commits = self.commits(name)
        merge_indices = [i for i, commit in enumerate(commits) if commit.kind == _MERGE]
        snapshots = []
        for start, end in pairwise([0, *merge_indices, len(commits)]):
            if loads := [c for c in commits[start:end] if c.kind in (REPLACE, APPEND)]:
                load_no = commit_number(col(FILE))
                first_load_no = loads[0].number
                label = when(load_no >= first_load_no, commit_label(col(FILE)))
                metadata_columns = {
                    "run_no": lit(len(snapshots)),
                    "load_no": load_no,
                    "label": label,
                }
                snapshots.append(
                    self._rows(name, commits[:end])
                    .withColumns(metadata_columns)
                    .drop(FILE)
                )
        if not snapshots:
            raise TableNotFoundError(
                f"Nothing was loaded into {name} in {self.folder.path}"
            )
        return union_all(
            snapshot.select(*snapshots[0].columns) for snapshot in snapshots
        )

    def _prepare(self, name: str, kind: str) -> None:
        """Check that the table supports this commit kind, importing an external table if needed."""
        if kind != REPLACE and self.exists(name):
            kinds = {commit.kind for commit in self.commits(name)}
            if (_PARTITIONS in kinds) != (kind == _PARTITIONS):
                raise ValueError(
                    f"Table {name} cannot mix writes by partition with other writes"
                )
            if not kinds:
                # External tables are read-only, so copy the rows into an initial commit.
                self._commit(name, self.read(name), REPLACE)

    def _commit(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        partition_by: list[str] | None = None,
    ) -> None:
        self._prepare(name, kind)
        with CommitLog(self.folder / name).publish(kind, label) as folder:
            df.write.parquet(folder.path, partitionBy=partition_by)
            _write_layout(folder, df.schema)

    def _rows(
        self,
        name: str,
        commits: list[Commit],
        partition_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the non-deleted rows as of the last of ``commits``, each with its source file."""
        base_commit = _commits_since_merge(commits)[0]
        if base_commit.kind != _MERGE:
            return self._scan(
                name, [commit.name for commit in commits], _read_schema(base_commit)
            )
        files = (
            _list_data_files(commits)
            if partition_ids is None
            else _prune_files_by_partition(_list_data_files(commits), partition_ids)
        )
        df = self._scan(name, files, _read_schema(base_commit))
        return df.filter(~col(REMOVED).eqNullSafe(True)).drop(VERSION, REMOVED)

    def _scan(self, name: str, paths: list[str], schema: StructType) -> DataFrame:
        table_folder = self.folder / name
        df = self.spark.read.schema(schema).parquet(
            *((table_folder / path).path for path in paths)
        )
        relative_path = regexp_extract(
            "_metadata.file_path", f".*/({COMMIT_COLUMN}=.*)", 1
        )
        return df.withColumn(FILE, relative_path)

    def _newest_partitions(self, name: str, commits: list[Commit]) -> DataFrame:
        folders = [commit.folder for commit in commits]
        schema = _read_schema(commits[-1])
        latest_partitions = {
            partition: f / partition
            for f in folders
            for partition in f.names()
            if "=" in partition
        }
        return (
            self.spark.read.schema(
                StructType(list(schema)).add(COMMIT_COLUMN, "string")
            )
            .option("basePath", (self.folder / name).path)
            .parquet(
                *(folder.path for folder in list(latest_partitions.values()) or folders)
            )
            .select(*schema.names)
        )


def get_partition_ids(df: DataFrame, part: Column) -> set[int]:
    """Collect the distinct partition IDs in ``df``. A table has no more partitions than files."""
    return {partition_id for (partition_id,) in df.select(part).distinct().collect()}


def _write_layout(folder: Folder, schema: StructType, **metadata) -> None:
    folder.write_note(
        _LAYOUT_FILE, json.dumps({"schema": schema.jsonValue(), **metadata})
    )


def _layout(commit: Commit) -> dict:
    return json.loads(commit.folder.read_note(_LAYOUT_FILE))


def _read_schema(commit: Commit) -> StructType:
    return StructType.fromJson(_layout(commit)["schema"]).toNullable()


def _conform_to_schema(df: DataFrame, schemas: list[StructType]) -> DataFrame:
    """Match ``df`` to the table's column order and types, with or without merge-added columns."""
    for schema in schemas:
        data_schema = StructType(
            [field for field in schema if field.name not in (VERSION, REMOVED)]
        )
        if sorted(df.columns) == sorted(data_schema.names):
            return df.to(data_schema)
    raise ValueError(
        f"Cannot append columns {df.columns} to a table of {data_schema.names}"
    )


def _commits_since_merge(commits: list[Commit]) -> list[Commit]:
    """Drop the commits before the latest merge, which lists the older files still in use."""
    merge_indices = [i for i, commit in enumerate(commits) if commit.kind == _MERGE]
    return commits[max(merge_indices, default=0) :]


def _list_data_files(commits: list[Commit]) -> list[str]:
    """Return the paths of the table's active data files, relative to its directory."""
    active_commits = _commits_since_merge(commits)
    files = (
        _layout(active_commits[0])["kept_files"]
        if active_commits and active_commits[0].kind == _MERGE
        else []
    )
    for commit, pattern in product(
        active_commits, ["*.parquet", f"{_PART}=*/*.parquet"]
    ):
        files += [f"{commit.name}/{file}" for file in commit.folder.glob(pattern)]
    return files


def _prune_files_by_partition(
    files: list[str], partition_ids: Collection[int]
) -> list[str]:
    """Return the files in these partitions, plus unpartitioned files, which may contain any row."""
    partition_dirs = {f"{_PART}={partition_id}" for partition_id in partition_ids}
    return [
        file
        for file in files
        if file.count("/") == 1 or file.split("/")[1] in partition_dirs
    ]
