"""Read access to the source warehouse used by all jobs."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"
DAY_PARTITION_PATTERN = re.compile(r"\bdt=([\d-]+)")


@dataclass(frozen=True)
class Warehouse:
    """Reader for the tables declared in :data:`~tallyhouse.sources.schemas.SCHEMAS`.

    ``source`` is either ``catalog:<database>``, or a directory with one ``<table>.parquet`` file
    or directory per table. Partition large tables by ``dt``: jobs filter on it with literals,
    which enables partition pruning.
    """

    spark: SparkSession
    source: str

    def has(self, name: str) -> bool:
        """Return whether the table exists in the warehouse."""
        if self._database:
            return self.spark.catalog.tableExists(f"{self._database}.{name}")
        return self._location(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = _get_declared_schema(name)
        if self._database:
            return self.spark.table(f"{self._database}.{name}").to(schema)
        return (
            self.spark.read.schema(schema).parquet(self._location(name).path).to(schema)
        )

    def newest_days(
        self, name: str, sources: Iterable[str | None] = (None,)
    ) -> DataFrame:
        """Read the partitions containing the latest ``dt`` of each ``src``; ``None`` matches any.

        A table partitioned by ``dt`` is scanned newest first, stopping at the first match, so older
        partitions are never read. Any other table is returned unfiltered.
        """
        df = self.read(name)
        days = sorted(self._partition_days(name), reverse=True)
        if not days:
            return df
        latest_days = []
        for src in sources:
            src_df = df.filter(col("src") == src) if src else df
            latest_days += islice(
                (day for day in days if not src_df.filter(src_df.dt == day).isEmpty()),
                1,
            )
        return df.filter(df.dt.isin(latest_days))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream
        schema = _get_declared_schema(name)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._database:
            return reader.table(f"{self._database}.{name}").to(schema)
        location = self._location(name)
        if location.is_file():
            # The file stream source accepts a directory or a glob, but not a single file path.
            location = self._location(f"{{{name}}}")
        return reader.schema(schema).parquet(location.path).to(schema)

    @property
    def _database(self) -> str | None:
        if self.source.startswith(CATALOG_PREFIX):
            return self.source.removeprefix(CATALOG_PREFIX)
        return None

    def _partition_days(self, name: str) -> set[str]:
        table = f"{self._database}.{name}"
        if not self._database:
            partitions = self._location(name).names()
        elif any(
            column.isPartition for column in self.spark.catalog.listColumns(table)
        ):
            partitions = [
                row[0] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            ]
        else:
            partitions = []
        return {
            day
            for partition in partitions
            for day in DAY_PARTITION_PATTERN.findall(partition)
        }

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.source) / f"{name}.parquet"


@cache
def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])
