"""Determine which rows and files of a keyed table are affected by a merge.

Each merged row stores the version of the change that wrote it, and a deleted key keeps its version
in a tombstone row. Rows from plain writes or appends are unversioned, so any change supersedes them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnull, max_by, struct

from steadydose.operators.joins import skew_join

VERSION = "_version"
REMOVED = "_removed"
FILE = "_file"

_KEY = "_key"
_INCOMING_VERSION = "_offered"


class MergeImpact(NamedTuple):
    """The files that contain stale rows, and the number of changes already applied or superseded."""

    stale_files: list[str]
    known_changes: int


def get_latest_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the change with the highest version for each key."""
    payload = struct(*(name for name in changes_df.columns if name not in key_cols))
    latest_df = changes_df.groupBy(*key_cols).agg(
        max_by(payload, VERSION).alias("_change")
    )
    return latest_df.select(*key_cols, "_change.*").select(*changes_df.columns)


def compute_merge_impact(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> MergeImpact:
    """Compute the merge impact by comparing each key's latest change with the target row versions."""
    matched_df = _join_incoming_versions(
        target_df.select(*key_cols, VERSION, FILE), changes_df, key_cols, "inner"
    )
    file_stats = (
        matched_df.groupBy(FILE)
        .agg(bool_or(_is_stale()), count_if(~_is_stale()))
        .collect()
    )
    return MergeImpact(
        [file for file, is_stale, _ in file_stats if is_stale],
        sum(n for *_, n in file_stats),
    )


def get_unchanged_rows(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the target rows that are not superseded by the latest change for their key."""
    joined_df = _join_incoming_versions(target_df, changes_df, key_cols, "left")
    return joined_df.filter(isnull(_INCOMING_VERSION) | ~_is_stale()).select(
        *target_df.columns
    )


def get_newer_changes(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter the latest changes to those with a new key or a newer version than the target row."""
    matched_df = _join_incoming_versions(
        target_df.select(*key_cols, VERSION), changes_df, key_cols, "inner"
    )
    return changes_df.join(
        matched_df.filter(~_is_stale()).select(_KEY),
        struct(*key_cols) == col(_KEY),
        "anti",
    )


def _join_incoming_versions(
    target_df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    # Wrap the join key in a struct for null-safe equality.
    incoming_df = changes_df.select(
        struct(*key_cols).alias(_KEY), col(VERSION).alias(_INCOMING_VERSION)
    )
    return skew_join(
        target_df.withColumn(_KEY, struct(*key_cols)), incoming_df, _KEY, how
    )


def _is_stale() -> Column:
    return isnull(VERSION) | (col(VERSION) < col(_INCOMING_VERSION))
