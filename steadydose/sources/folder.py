"""Folder access on any file system that Spark supports: local, HDFS or an object store."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop FileSystem wrapper for listings and small metadata files. Not used for table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, hadoop_path = self._locate()
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, hadoop_path = self._locate()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        return self._listed(file_system.listStatus(hadoop_path), 1)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``*/*.parquet``."""
        escaped_folder = Folder(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        )
        file_system, hadoop_path = (escaped_folder / pattern)._locate()
        return self._listed(file_system.globStatus(hadoop_path), pattern.count("/") + 1)

    def _listed(self, statuses, depth: int) -> list[str]:
        # Concatenate in the JVM: one Py4J call per entry is slow for a long-running stream's table.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.splitlines()
        )

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, hadoop_path = self._locate()
        return file_system.getFileStatus(hadoop_path).getModificationTime()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder."""
        file_system, hadoop_path = (self / name)._locate()
        stream = file_system.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        """Create a small text file in the folder. The file must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file in the folder. The file must not already exist."""
        file_system, hadoop_path = (self / name)._locate()
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
