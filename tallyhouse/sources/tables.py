"""Reporting tables and their write modes: fail, replace and append."""

import uuid
from abc import ABC, abstractmethod
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.sources.files import Location
from tallyhouse.sources.partitioned import (
    SAFE_PARTITION_VALUE_PATTERN,
    PartitionedTable,
)

# The partition column that identifies each load, and its value for a full load.
LOAD_COLUMN = "tallyhouse_load"
FULL_LOAD = "full"


class WriteMode(StrEnum):
    """Write behavior when the table already exists."""

    FAIL = "fail"
    REPLACE = "replace"
    APPEND = "append"


class WriteRejectedError(RuntimeError):
    """Raised when a write is rejected before any data is modified."""


class Table(ABC):
    """Base class for the target table of a load."""

    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows of the table."""

    def greatest(self, column: str) -> DataFrame:
        """Return one row with the maximum of a day or month column, computed at the source."""
        return self.read().agg(F.max(column).alias(column))

    def write(
        self,
        df: DataFrame,
        mode: WriteMode | str = WriteMode.REPLACE,
        load_id: str | None = None,
    ) -> None:
        """Write ``df``, creating the table if it does not exist.

        Appends with the same ``load_id`` are idempotent.

        Raises:
            ValueError: ``mode`` is unknown, or ``load_id`` is not a valid partition value.
            WriteRejectedError: the table exists and ``mode`` is ``fail``, or appended rows do not
                match the table's schema.
        """
        mode = WriteMode(mode)
        if load_id and not SAFE_PARTITION_VALUE_PATTERN.fullmatch(load_id):
            raise ValueError(f"{load_id!r} cannot name a partition")
        if mode is WriteMode.FAIL and self.exists():
            raise WriteRejectedError(f"{self.name} exists already")
        if mode is not WriteMode.APPEND:
            self._replace(df)
            return
        if self.exists():
            target_df = self._without_rows()
            schema_diff = self._column_signature(df) ^ self._column_signature(target_df)
            if schema_diff:
                raise WriteRejectedError(
                    f"{self.name} and the new rows differ in {sorted(schema_diff)}"
                )
            df = df.select(*(f"`{column}`" for column in target_df.columns))
        self._append(df, f"add-{load_id or uuid.uuid4().hex}")

    def _without_rows(self) -> DataFrame:
        return self.read().limit(0)

    def _column_signature(self, df: DataFrame) -> set[str]:
        return {f"{column} {dtype}" for column, dtype in df.dtypes}

    @abstractmethod
    def _replace(self, df: DataFrame) -> None:
        """Overwrite the table, preserving the existing data if computing ``df`` fails."""

    @abstractmethod
    def _append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df``, using ``load_id`` as the idempotency key."""


class ParquetTable(Table):
    """A Parquet table partitioned by load, so a retried load overwrites its own partition."""

    def __init__(self, folder: Location) -> None:
        self.name = folder.path
        self._loads = PartitionedTable(folder, LOAD_COLUMN, gather=False)

    def exists(self) -> bool:
        return self._loads.exists()

    def read(self) -> DataFrame:
        return self._loads.read().drop(LOAD_COLUMN)

    def _replace(self, df: DataFrame) -> None:
        self._loads.overwrite(df.withColumn(LOAD_COLUMN, lit(FULL_LOAD)))

    def _append(self, df: DataFrame, load_id: str) -> None:
        self._loads.replace_partitions(df.withColumn(LOAD_COLUMN, lit(load_id)))
