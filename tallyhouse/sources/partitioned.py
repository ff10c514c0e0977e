"""Parquet tables partitioned by a single column and updated at the partition level."""

import random
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.session import fallback_settings
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import store, temporary_folder

SAFE_PARTITION_VALUE_PATTERN = re.compile(r"[\w.-]+")
WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

# Opening a file has a fixed cost regardless of row count, so parallelize even small writes.
MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def get_partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null values of a partition column as sorted strings."""
    values = df.select(col(column).cast("string")).dropna().distinct()
    return sorted(value for (value,) in values.collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with one ``<column>=<value>`` directory per day, month or bucket.

    The schema is stored in a metadata file, so an empty table is still readable and the partition
    column keeps its type. The table exists once its first write completes. Concurrent writers
    are not supported.

    With ``gather``, rows are rebalanced by the partition column before a write to avoid many small
    files; a large partition is still split across tasks.
    """

    folder: Location
    column: str
    gather: bool = True

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return self._schema() is not None

    def partitions(self) -> list[str]:
        """List the sorted partition values from the directory names, without reading any rows."""
        prefix = f"{self.column}="
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return [name.removeprefix(prefix) for name in names]

    def count_writes(self, value: str) -> int:
        """Count the writes with files in a partition, using the write IDs in the file names."""
        return len(
            set(WRITE_ID_PATTERN.findall(" ".join(self._partition(value).names())))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        spark, schema = self.folder.spark, self._schema()
        if schema is None:
            raise FileNotFoundError(f"no table in {self.folder.path}")
        if partitions is None:
            paths = [self.folder.path]
        else:
            existing_partitions = sorted(
                set(partitions).intersection(self.partitions())
            )
            paths = [self._partition(value).path for value in existing_partitions]
        # By default, Spark launches one listing task per directory.
        listing_parallelism = str(spark.sparkContext.defaultParallelism)
        with fallback_settings(
            spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
            },
        ):
            df = (
                spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        return df.to(schema)

    def create(self, like: DataFrame) -> None:
        """Create an empty table with the schema of ``like`` if it does not exist."""
        if not self.exists():
            self._record_schema(like)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, keeping the old data until ``df`` is fully written."""
        self.replace_partitions(df, self.partitions())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without modifying existing ones."""
        # A unique attempt ID prevents committing files left behind by an interrupted write.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        self._write(
            df, "append", {"mapreduce.job.application.attempt.id": str(attempt_id)}
        )
        self._record_schema(df)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        New files are staged and then swapped in. If the table holds the only copy of rows that
        must be preserved, use :meth:`rewrite_partitions`.
        """
        old_files = {value: self._partition(value).any_entry() for value in partitions}
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})
        for value, old_file in old_files.items():
            # If an old file survived the dynamic overwrite, its partition received no rows.
            if old_file and old_file.exists():
                empty_df = df.drop(self.column).limit(0)
                empty_df.write.mode("overwrite").parquet(self._partition(value).path)
        self._record_schema(df)

    def rewrite_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with a DataFrame derived from this table.

        The rows cannot be recomputed once the overwrite starts, so they are first staged in the
        shared checkpoint directory. :meth:`recover` uses that copy to finish an interrupted write.
        """
        if not partitions:
            return
        if set(partitions).isdisjoint(self.partitions()):
            self.replace_partitions(df)
            return
        with temporary_folder(self.folder.spark, "rewrite") as staging_dir:
            df = store(df, staging_dir)
            self._pending.write_note(
                rows=staging_dir.path, partitions=sorted(partitions)
            )
            self.replace_partitions(df, partitions)
            self._pending.write_note()

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite_partitions`. Writers call this before reading."""
        pending = self._pending.read_note()
        if pending:
            staged_df = self.folder.spark.read.parquet(pending["rows"])
            self.replace_partitions(staged_df, pending["partitions"])
            self._pending.write_note()

    @property
    def _pending(self) -> Location:
        return self.folder / "_pending.json"

    def _partition(self, value: str) -> Location:
        if not SAFE_PARTITION_VALUE_PATTERN.fullmatch(value):
            raise ValueError(
                f"{value!r} is not a day, month or bucket of {self.column}"
            )
        return self.folder / f"{self.column}={value}"

    def _write(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> None:
        if self.gather:
            df = df.hint("rebalance", self.column)
        writer = df.write.partitionBy(self.column).mode(mode).options(**options)
        with fallback_settings(
            df.sparkSession, MAX_PARALLELISM_CONF if self.gather else {}
        ):
            writer.parquet(self.folder.path)

    def _schema(self) -> StructType | None:
        metadata = (self.folder / "_table.json").read_note()
        return StructType.fromJson(metadata["schema"]) if metadata else None

    def _record_schema(self, df: DataFrame) -> None:
        schema = df.schema.toNullable()
        if schema != self._schema():
            (self.folder / "_table.json").write_note(schema=schema.jsonValue())
