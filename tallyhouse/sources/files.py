"""Access to directories and small control files on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on HDFS, an object store or a local disk. Does not read or write table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        """This location as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        """The Hadoop ``FileSystem`` for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self.file_system.isFile(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def any_entry(self) -> "Location | None":
        """Return one directory entry without a full listing, or ``None`` if empty or missing."""
        if not self.exists():
            return None
        entries = self.file_system.listStatusIterator(self.hadoop_path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def read_text(self) -> str:
        """Read a small UTF-8 file, stripping any byte-order mark."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_note(self) -> dict[str, Any]:
        """Read a JSON control file. Return an empty dict if it is missing or partially written."""
        if not self.exists():
            return {}
        try:
            return json.loads(self.read_text())
        except json.JSONDecodeError:
            return {}

    def write_note(self, **content: Any) -> None:
        """Write a JSON control file."""
        self.write_text(json.dumps(content))
