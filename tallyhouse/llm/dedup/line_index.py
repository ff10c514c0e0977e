"""Incremental index of line hashes, stored as levelled sorted runs like an LSM tree.

For each line, the index stores the top ``min_docs`` ids of the documents containing it. That is
enough to check the document threshold and find the largest id, however frequent the line is.

A run is an immutable Parquet table, bucketed and sorted by hash. Each batch is shuffled into the
same buckets and anti-joined against every run to drop redundant entries, without shuffling or
sorting the runs. The remaining entries form a new level-0 run. Compaction keeps one run per higher
level, each ``fanout`` times the size of the level below, which limits the joins per batch.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc_nulls_last

from tallyhouse.llm.workspace import STORE_SETTINGS
from tallyhouse.session import fallback_settings, get_shuffle_partitions
from tallyhouse.sources.files import Location

RUN_SCHEMA = "key binary, doc_id long, place int"
# Let sort-merge joins reuse the sort order within a run's files.
MERGE_SETTINGS = STORE_SETTINGS | {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true"
}


@dataclass(frozen=True)
class SortedRun:
    """Metadata for a sorted run: directory name, level and batch count."""

    name: str
    level: int
    batches: int


class LineIndex:
    """Line hash index in ``folder``, created if missing. Concurrent writers are not supported.

    Each change is committed by writing a manifest, so a partially failed batch has no effect.
    Adding a batch is idempotent. After compaction, runs written by this instance are deleted;
    older runs are only removed from the manifest.

    Args:
        min_docs: minimum number of documents a line must appear in to count as repeated.
        buckets: number of bucket files per run; defaults to the session's shuffle partitions.
        fanout: number of level-0 runs that triggers compaction.

    An existing index keeps its original ``buckets`` and rejects a different ``min_docs``.
    """

    def __init__(
        self,
        folder: Location,
        *,
        min_docs: int = 3,
        buckets: int | None = None,
        fanout: int = 4,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._folder = folder
        self._spark = folder.spark
        self._fanout = fanout
        self._manifests = folder / "manifests"
        manifests = (
            (self._manifests / name).read_note()
            for name in reversed(self._manifests.names())
        )
        manifest = next(filter(None, manifests), {})
        if manifest.get("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"the index was built with min_docs={manifest['min_docs']}"
            )
        self.min_docs = min_docs
        self.buckets = manifest.get(
            "buckets", buckets or get_shuffle_partitions(self._spark)
        )
        self.runs = [SortedRun(**run) for run in manifest.get("runs", [])]
        self._written: dict[SortedRun, Location] = {}
        self._opened: dict[SortedRun, DataFrame] = {}

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``key, doc_id`` rows and compact the runs if level 0 is full."""
        self._commit([*self.runs, self._write(self.unseen(lines), level=0, batches=1)])
        runs_to_compact, level = [run for run in self.runs if run.level == 0], 0
        while sum(run.batches for run in runs_to_compact) >= self._fanout ** (
            level + 1
        ):
            level += 1
            runs_to_compact += [run for run in self.runs if run.level == level]
        if level:
            self._compact(runs_to_compact, level)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the batch's top ids per key that still need indexing.

        An entry is skipped if a run already contains it or has ``min_docs`` larger ids for its key.
        """
        new_id = col("new.doc_id")
        old_id = col("old.doc_id")
        is_outranked = (col("old.place") == self.min_docs) & (old_id > new_id)
        is_redundant = (col("new.key") == col("old.key")) & (
            new_id.eqNullSafe(old_id) | is_outranked
        )
        new_df = self._witnesses(lines).repartition(self.buckets, "key").alias("new")
        for run in self.runs:
            new_df = new_df.join(
                self._read(run).hint("merge").alias("old"), is_redundant, "left_anti"
            )
        return new_df

    def repeated_lines(self) -> DataFrame:
        """Return each ``key`` in at least ``min_docs`` documents, with its max id as ``keeper``."""
        return (
            self._merged(self.runs)
            .groupBy("key")
            .agg(F.max("doc_id").alias("keeper"), F.max("place").alias("n_docs"))
            .filter(col("n_docs") == self.min_docs)
            .drop("n_docs")
        )

    def _witnesses(self, lines: DataFrame) -> DataFrame:
        """Return the top ``min_docs`` distinct document ids per key.

        Spark also applies the rank limit before the shuffle, so hot keys shuffle few rows.
        """
        window = Window.partitionBy("key").orderBy(desc_nulls_last("doc_id"))
        ranked_df = lines.select(
            "key", "doc_id", dense_rank().over(window).alias("place")
        )
        return ranked_df.filter(col("place") <= self.min_docs).distinct()

    def _merged(self, runs: Sequence[SortedRun]) -> DataFrame:
        """Merge runs as plain Parquet, since Spark can lose planned bucketing under a union."""
        paths = ((self._folder / run.name).path for run in runs)
        return self._witnesses(self._spark.read.schema(RUN_SCHEMA).parquet(*paths))

    def _compact(self, runs: Sequence[SortedRun], level: int) -> None:
        merged_run = self._write(
            self._merged(runs), level, sum(run.batches for run in runs)
        )
        self._commit([merged_run, *(run for run in self.runs if run not in runs)])
        for run in runs:
            if folder := self._written.pop(run, None):
                folder.file_system.delete(folder.hadoop_path, True)

    def _commit(self, runs: list[SortedRun]) -> None:
        version = max(
            (int(name.partition(".")[0]) for name in self._manifests.names()), default=0
        )
        (self._manifests / f"{version + 1:012}.json").write_note(
            min_docs=self.min_docs, buckets=self.buckets, runs=list(map(asdict, runs))
        )
        self.runs = runs

    def _write(self, entries_df: DataFrame, level: int, batches: int) -> SortedRun:
        run = SortedRun(f"level-{level}-{uuid.uuid4().hex}", level, batches)
        folder = self._folder / run.name
        writer = (
            entries_df.write.format("parquet")
            .bucketBy(self.buckets, "key")
            .sortBy("key")
        )
        with self._catalog_entry() as table, fallback_settings(
            self._spark, MERGE_SETTINGS
        ):
            writer.saveAsTable(table, path=_to_absolute_path(folder))
        self._written[run] = folder
        return run

    def _read(self, run: SortedRun) -> DataFrame:
        if run not in self._opened:
            with self._catalog_entry() as table:
                self._spark.sql(
                    f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet "
                    f"CLUSTERED BY (key) SORTED BY (key) INTO {self.buckets} BUCKETS "
                    "LOCATION {path}",
                    path=_to_absolute_path(self._folder / run.name),
                )
                self._opened[run] = self._spark.table(table)
        return self._opened[run]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. The table is external, so its files are kept.
        """
        table = f"line_index_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _to_absolute_path(folder: Location) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    return folder.file_system.makeQualified(folder.hadoop_path).toString()
