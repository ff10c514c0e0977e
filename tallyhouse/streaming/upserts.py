"""Sinks that upsert micro-batches into keyed tables, at a cost that scales with the batch.

All state is stored in tables. Merges are order-independent and idempotent, so the result does not
depend on batch boundaries, arrival order or replays. Each batch reads only the affected
partitions and writes only its own rows.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from tallyhouse.operators.changes import row_hash
from tallyhouse.operators.rollups import union_all
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values
from tallyhouse.sources.scratch import store, temporary_folder

# IDs are partitioned into fixed-size ranges, modulo MAX_RANGES so that sparse IDs cannot create
# unbounded partitions. Changing either value requires rebuilding tables partitioned by ID range.
IDS_PER_RANGE = 2**22
MAX_RANGES = 4096
# Compact a partition once it has files from this many writes.
MAX_DELTAS = 16


def id_range(column: str) -> Column:
    """Return the range partition of an ID. With increasing IDs, new rows span few partitions."""
    return expr(f"pmod(`{column}` DIV {IDS_PER_RANGE}, {MAX_RANGES})").alias("id_range")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends upserts as deltas and merges them with ``fold`` at read time."""

    table: PartitionedTable
    fold: Callable[[DataFrame], DataFrame]

    def open(self, like: DataFrame) -> None:
        """Create the table if it does not exist, and complete any interrupted compaction."""
        self.table.create(like)
        self.table.recover()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the merged rows, optionally limited to ``partitions``."""
        return self.fold(self.table.read(partitions))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition values present in ``rows``."""
        return get_partition_values(rows, self.table.column)

    def add(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Append ``rows``, then compact any of their ``partitions`` that reach ``MAX_DELTAS``."""
        existing_partitions = sorted(
            set(partitions).intersection(self.table.partitions())
        )
        self.table.append(rows)
        to_compact = [
            p for p in existing_partitions if self.table.count_writes(p) >= MAX_DELTAS
        ]
        if to_compact:
            self.table.rewrite_partitions(self.read(to_compact), to_compact)


class VersionedSummary:
    """An incrementally maintained aggregate over the latest version (by ``dt``) of each record.

    Most records are unchanged between snapshots. A narrow ``index``, partitioned by ID range, holds
    each record's latest ``dt``, partition value and row hash, so only actual changes are written to
    ``versions`` and only the affected ``summary`` partitions are recomputed. Those two tables share
    a partition column, such as the month, and ``summarise`` must not depend on other partitions.
    """

    def __init__(
        self,
        index: PartitionedTable,
        versions: PartitionedTable,
        summary: PartitionedTable,
        key: str,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.summary = summary
        self._key = key
        self._summarise = summarise
        self._index = MergeOnReadTable(
            index, lambda rows: _get_latest_versions(rows, key)
        )
        self._versions = MergeOnReadTable(
            versions, lambda rows: _get_latest_versions(rows, key, summary.column)
        )

    def open(self, like: DataFrame) -> None:
        """Initialize the tables for records with the schema of ``like``."""
        self._index.open(self._entries(like))
        self._versions.open(like.withColumn("has_moved", lit(False)))
        if not self.summary.exists():
            self.summary.create(self._summarise(self._versions.read(partitions=[])))

    def absorb(self, batch_df: DataFrame) -> None:
        """Upsert a batch of record versions and recompute the affected summary partitions.

        The index is written last, so replaying an interrupted batch detects the same changes.
        """
        partition_col = self.summary.column
        id_ranges = self._index.partitions_of(batch_df.select(id_range(self._key)))
        index_df = self._index.read(id_ranges).select(
            self._key, struct("*").alias("known")
        )
        upserts = _get_latest_versions(batch_df, self._key).join(
            index_df, self._key, "left"
        )
        with temporary_folder(batch_df.sparkSession, "versions") as staging_dir:
            upserts = store(
                upserts.filter("known IS NULL OR dt > known.dt"), staging_dir
            )
            changed = upserts.filter(
                ~row_hash(batch_df.drop("dt").columns).eqNullSafe(upserts.known.hash)
            )
            # When a record changes partition, a tombstone removes it from the old one.
            tombstones = changed.filter(
                col(partition_col) != col("known")[partition_col]
            ).select(
                self._key, "dt", f"known.{partition_col}", lit(True).alias("has_moved")
            )
            deltas = union_all(
                changed.drop("known").withColumn("has_moved", lit(False)), tombstones
            )
            if affected_partitions := self._versions.partitions_of(deltas):
                self._versions.add(deltas, affected_partitions)
                current = self._versions.read(affected_partitions).filter(
                    "NOT has_moved"
                )
                self.summary.replace_partitions(
                    self._summarise(current), affected_partitions
                )
            self._index.add(self._entries(upserts.select(batch_df.columns)), id_ranges)

    def _entries(self, records: DataFrame) -> DataFrame:
        hash_col = row_hash(records.drop("dt").columns).alias("hash")
        return records.select(
            self._key, "dt", self.summary.column, hash_col, id_range(self._key)
        )


def _get_latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    latest_row = max_by(struct(*versions.columns), "dt").alias("newest")
    return versions.groupBy(*keys).agg(latest_row).select("newest.*")
