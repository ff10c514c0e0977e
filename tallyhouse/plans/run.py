"""Run context for jobs: the run date, source warehouse and output locations."""

import re
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.periods import ONE_DAY, month_start
from tallyhouse.operators.lines import is_sale
from tallyhouse.operators.snapshots import find_latest_day, snapshot
from tallyhouse.plans.policy import Policy
from tallyhouse.sources.csv_files import CsvExport
from tallyhouse.sources.files import Location
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.metastore import CatalogDatabase
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.scratch import new_scratch_location
from tallyhouse.sources.tables import ParquetTable, Table
from tallyhouse.sources.warehouse import Warehouse

# Jobs never read the system clock. The CLI passes today's date; library calls use this default.
DEFAULT_RUN_DAY = date(2021, 4, 15)

TABLE_NAME = re.compile(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", re.ASCII)


def validate_table_name(name: str) -> str:
    """Return a ``[database.]table`` name if safe for paths and SQL, or raise ``ValueError``."""
    if not TABLE_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a table name of letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Run:
    """Context for a run of one or more jobs. Every job accepts these fields as arguments.

    Attributes:
        source: the source warehouse; see :class:`~tallyhouse.sources.warehouse.Warehouse`.
        run_day: the run date. Jobs report on the previous day's snapshots.
        output: the folder for tables, exports and progress markers. Load conditions and restarts
            need the same folder across runs. Defaults to a new folder in ``spark.checkpoint.dir``.
        database: the database that load jobs write to instead of the output folder.
        refresh: bypass the existence check and reload existing targets.
        advance: bypass the existence check only for targets built from older snapshots.
        resume: skip load job tasks that an earlier run completed for the same day.
        back_dated: ignore snapshots dated after yesterday when looking up the latest snapshot.
        byte_order_mark: start each exported file with a BOM so that spreadsheets read it as UTF-8.
        policy: the business rules, such as brand exclusions.
        snapshots_read: tracks the snapshots requested from this run; see :meth:`build`.
    """

    spark: SparkSession
    source: str
    _: KW_ONLY
    run_day: date = DEFAULT_RUN_DAY
    output: str | None = None
    database: Database | CatalogDatabase | None = None
    refresh: bool = False
    advance: bool = False
    resume: bool = False
    back_dated: bool = False
    byte_order_mark: bool = False
    policy: Policy = field(default_factory=Policy)
    snapshots_read: set[tuple[str, date]] = field(
        default_factory=set, repr=False, compare=False
    )

    @property
    def yesterday(self) -> date:
        """The snapshot date that the run reports on."""
        return self.run_day - ONE_DAY

    @property
    def last_month_end(self) -> date:
        """The last day of the previous month."""
        return month_start(self.run_day) - ONE_DAY

    @property
    def warehouse(self) -> Warehouse:
        """The source warehouse."""
        return Warehouse(self.spark, str(self.source))

    @cached_property
    def folder(self) -> Location:
        """The output folder."""
        if self.output is None:
            return new_scratch_location(self.spark, "run")
        return Location(self.spark, str(self.output))

    def read(self, table: str) -> DataFrame:
        """Read all rows of a warehouse table."""
        return self.warehouse.read(table)

    def snapshot(self, table: str, day: date | None = None) -> DataFrame:
        """Read a warehouse table's snapshot for ``day``, which defaults to yesterday."""
        self.snapshots_read.add((table, day or self.yesterday))
        return snapshot(self.read(table), day or self.yesterday)

    def latest_snapshot(self, table: str) -> DataFrame:
        """Read a warehouse table's latest snapshot, or no rows if the lookback window has none."""
        cutoff_date = self.yesterday if self.back_dated else None
        return self.snapshot(
            table, find_latest_day(self.read(table), self.run_day, until=cutoff_date)
        )

    def build(self, query: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
        """Build a query and return it with any missing snapshots it requested from this run."""
        self.snapshots_read.clear()
        df = query()
        missing = (
            key for key in sorted(self.snapshots_read) if self.snapshot(*key).isEmpty()
        )
        return df, [f"{table} of {day}" for table, day in missing]

    def sales(self, day: date | None = None) -> DataFrame:
        """Read the order lines that count as sales from one snapshot, by default yesterday's."""
        return self.snapshot("order_goods", day).filter(is_sale())

    def target(self, name: str) -> Table:
        """Return a reporting table in the configured database, or else in the output folder."""
        if self.database:
            return self.database.table(validate_table_name(name))
        return self.parquet_table(name)

    def parquet_table(self, name: str) -> ParquetTable:
        """Return a Parquet table in the output folder."""
        return ParquetTable(self.folder / "tables" / validate_table_name(name))

    def partitioned_table(self, name: str, column: str) -> PartitionedTable:
        """Return a table in the output folder, partitioned by ``column``."""
        return PartitionedTable(
            self.folder / "tables" / validate_table_name(name), column
        )

    def export(self, name: str) -> CsvExport:
        """Return a table's CSV export for this run's snapshot date."""
        folder = (
            self.folder
            / "exports"
            / self.yesterday.isoformat()
            / validate_table_name(name)
        )
        return CsvExport(folder, self.byte_order_mark)
