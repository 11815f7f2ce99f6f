"""Atomic commits for tables, exports and models.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode cannot
distinguish a retry from a new load. Each write therefore goes to a new numbered folder and becomes
visible only once a success marker exists next to it. An interrupted run leaves an uncommitted folder
that readers ignore. Nothing is deleted, so readers get snapshot isolation. Assumes a single writer.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, regexp_extract, split, substring_index

from steadydose.sources.folder import Folder

REPLACE = "replace"

# Folders use partition-style names so that a single Spark scan can read multiple commits.
COMMIT_COLUMN = "_commit"
_COMMIT_NAME_PATTERN = re.compile(
    rf"{COMMIT_COLUMN}=(?P<number>\d+)-(?P<kind>[a-z]+)(?:-(?P<label>[\w-]+))?"
)
_SUCCESS_MARKER = ".done"


def commit_number(file_path: Column) -> Column:
    """Extract the commit number from a file path relative to the commit log folder."""
    return regexp_extract(file_path, r"=(\d+)", 1).cast("bigint")


def commit_label(file_path: Column) -> Column:
    """Extract the commit label from a relative file path, or null if there is no label."""
    return get(split(substring_index(file_path, "/", 1), "-", 3), 2)


@dataclass(frozen=True)
class Commit:
    """A completed write. The optional label identifies the load."""

    name: str
    kind: str
    label: str | None
    folder: Folder

    @property
    def number(self) -> int:
        """The monotonically increasing commit number."""
        return int(_COMMIT_NAME_PATTERN.match(self.name)["number"])


@dataclass(frozen=True)
class CommitLog:
    """The commit history of a folder."""

    folder: Folder

    def current(self) -> list[Commit]:
        """Return the completed commits from the latest replace commit onwards, oldest first."""
        commits: list[Commit] = []
        for entry in self.folder.names():
            name = entry.removesuffix(_SUCCESS_MARKER)
            if name != entry and (match := _COMMIT_NAME_PATTERN.fullmatch(name)):
                if match["kind"] == REPLACE:
                    commits.clear()
                commits.append(
                    Commit(name, match["kind"], match["label"], self.folder / name)
                )
        return commits

    @contextmanager
    def publish(
        self, kind: str = REPLACE, label: str | None = None
    ) -> Iterator[Folder]:
        """Yield a new output folder and commit it if the block succeeds."""
        used_numbers = [
            int(m["number"])
            for m in map(_COMMIT_NAME_PATTERN.match, self.folder.names())
            if m
        ]
        name = f"{COMMIT_COLUMN}={max(used_numbers, default=0) + 1:010d}-{kind}"
        if label:
            name += f"-{label}"
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label holds only letters, digits, _ and -, unlike {label!r}"
            )
        yield self.folder / name
        self.folder.write_note(name + _SUCCESS_MARKER)
