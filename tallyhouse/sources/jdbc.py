"""JDBC support for reading query results and writing reporting tables."""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType

from tallyhouse.sources.tables import Table

CONF_PREFIX = "spark.tallyhouse.jdbc."
DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}
# Each connection reruns the query, so smaller partitions are not worth an extra connection.
MIN_ROWS_PER_CONNECTION = 100_000

# The load log records the appends committed to each target. UNFILLED is a sentinel load ID that
# marks a target as created but not yet populated.
LOAD_LOG_TABLE = "tallyhouse_loads"
UNFILLED = "(unfilled)"


class StagingMismatchError(RuntimeError):
    """Raised when the staging and source row counts differ. The load is safe to retry."""


@dataclass(frozen=True)
class Transaction:
    """Runs control statements on a single JDBC connection. Not used to transfer table data."""

    connection: Any

    def execute(self, statement: str, *params: str) -> bool:
        """Execute a prepared statement with ``params`` and return whether it produced any rows."""
        with closing(self.connection.prepareStatement(statement)) as prepared:
            for position, value in enumerate(params, start=1):
                prepared.setString(position, value)
            return prepared.execute() and prepared.getResultSet().next()

    def swap_in(self, new: str, name: str) -> None:
        """Replace table ``name`` with ``new``, dropping the old table only after the swap."""
        backup_table = f"{new}_old"
        renames = ((name, backup_table), (new, name))
        db_product = self.connection.getMetaData().getDatabaseProductName()
        if db_product in ("MySQL", "MariaDB"):
            # These databases commit implicitly after DDL, so do both renames in one statement.
            self.execute(
                "RENAME TABLE " + ", ".join(f"{src} TO {dst}" for src, dst in renames)
            )
        else:
            template = (
                "RENAME TABLE {} TO {}"
                if "Derby" in db_product
                else "ALTER TABLE {} RENAME TO {}"
            )
            for src, dst in renames:
                self.execute(template.format(src, dst.rpartition(".")[2]))
        self.execute(f"DROP TABLE {backup_table}")

    def has_table(self, name: str) -> bool:
        """Return whether table ``[schema.]name`` exists, accounting for identifier case folding."""
        metadata = self.connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        schema, _, table = name.rpartition(".")
        if metadata.supportsSchemasInTableDefinitions():
            namespace = (None, schema or self.connection.getSchema())
        else:
            namespace = (schema or self.connection.getCatalog(), None)
        with closing(metadata.getTables(*namespace, table, None)) as result_set:
            # getTables treats underscores as wildcards, so check each result for an exact match.
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options such as ``url``, ``user`` and ``password``.

    The ``numPartitions`` option limits the concurrent connections per read or write.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Create an instance from the ``spark.tallyhouse.jdbc.<name>.<option>`` settings."""
        prefix = f"{CONF_PREFIX}{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(f"the setting {prefix}url is missing")
        return cls(spark, options)

    def table(self, name: str) -> "JdbcTable":
        """Return the reporting table with the given name."""
        return JdbcTable(self, name)

    def read_query(self, query: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database and read the result over parallel connections.

        ``split_by`` is an integer or date partition column, ideally a dense ID. Each connection
        fetches one range of values, and nulls go to the first partition. It defaults to the column
        with the widest range, in which case a result that is small or has no eligible column is
        read over a single connection.
        """
        subquery = f"(\n{query}\n) source_rows"
        unpartitioned_df = self.read_table(subquery)
        eligible_columns = (
            f.name
            for f in unpartitioned_df.schema
            if isinstance(f.dataType, IntegralType | DateType)
        )
        columns = [split_by] if split_by else list(eligible_columns)
        if not columns:
            return unpartitioned_df
        bounds_sql = ", ".join(
            f"MIN({column}) AS low_{index}, MAX({column}) AS high_{index}"
            for index, column in enumerate(map(self.quote, columns))
        )
        row_count, *bounds = self.read_table(
            f"(SELECT COUNT(*) AS n, {bounds_sql} FROM {subquery}) e"
        ).first()
        ranges = [
            col_range
            for col_range in zip(columns, bounds[::2], bounds[1::2])
            if col_range[1] is not None
        ]
        if not ranges:
            return unpartitioned_df
        column, low, high = max(ranges, key=lambda col_range: _span(*col_range[1:]))
        partition_options = {
            "partitionColumn": column,
            "lowerBound": str(low),
            "upperBound": str(high),
        }
        if not split_by:
            max_partitions = int(self._options(subquery)["numPartitions"])
            partition_options["numPartitions"] = str(
                min(max_partitions, math.ceil(row_count / MIN_ROWS_PER_CONNECTION))
            )
        return self.read_table(subquery, **partition_options)

    def read_table(self, name: str, **options: str) -> DataFrame:
        """Read a table. Spark pushes filters and column pruning down to the database."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(name) | options)
            .load()
        )

    def count(self, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(
            self.read_table(f"(SELECT COUNT(*) AS n FROM {name}) row_total").first()[0]
        )

    def write_table(self, name: str, rows: DataFrame) -> None:
        """Create or overwrite a table, inserting ``rows`` from the executors."""
        rows.write.format("jdbc").options(**self._options(name)).mode(
            "overwrite"
        ).save()

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(column)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(dict(self.options))
        connect = getattr(jvm, "java.sql.DriverManager").getConnection
        with closing(connect(self.options["url"], properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _options(self, table: str) -> dict[str, str]:
        return {**DEFAULT_OPTIONS, **self.options, "dbtable": table}


@dataclass(frozen=True)
class JdbcTable(Table):
    """A reporting table in a JDBC database.

    Each JDBC write task commits independently, so a task retried after executor loss can insert
    duplicates. Rows are therefore written to a staging table first, and moved to the target in a
    single transaction only if the staged row count matches the source.
    """

    database: Database
    name: str

    def exists(self) -> bool:
        with self.database.transaction() as txn:
            return txn.has_table(self.name) and not self._is_logged(txn, UNFILLED)

    def read(self) -> DataFrame:
        return self.database.read_query(f"SELECT * FROM {self.name}")

    def greatest(self, column: str) -> DataFrame:
        # Cast to CHAR because some databases store text in a type that cannot be compared.
        quoted_column = self.database.quote(column)
        query = f"SELECT MAX(CAST({quoted_column} AS CHAR(10))) AS {quoted_column} FROM {self.name}"
        return self.database.read_table(f"({query}) greatest_value")

    def _without_rows(self) -> DataFrame:
        return self.database.read_table(self.name).limit(0)

    def _column_signature(self, rows: DataFrame) -> set[str]:
        # Compare names only: types do not round-trip through JDBC, and the database enforces them.
        return set(rows.columns)

    def _replace(self, rows: DataFrame) -> None:
        with self._staged(rows) as staging_table:
            if not self.exists():
                self._create(rows)
            schemas_match = (
                self._without_rows().dtypes
                == self.database.read_table(staging_table).dtypes
            )
            with self.database.transaction() as txn:
                txn.execute(f"DELETE FROM {LOAD_LOG_TABLE} WHERE target = ?", self.name)
                if schemas_match:
                    # Reload the table in place to preserve its indexes and grants.
                    txn.execute(f"DELETE FROM {self.name}")
                    self._fill(txn, staging_table, rows.columns)
                else:
                    txn.swap_in(staging_table, self.name)

    def _append(self, rows: DataFrame, load_id: str) -> None:
        with self.database.transaction() as txn:
            if txn.has_table(self.name) and self._is_logged(txn, load_id):
                return
        with self._staged(rows) as staging_table:
            if not self.exists():
                self._create(rows)
            with self.database.transaction() as txn:
                txn.execute(
                    f"INSERT INTO {LOAD_LOG_TABLE} VALUES (?, ?)", self.name, load_id
                )
                self._fill(txn, staging_table, rows.columns)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        with self.database.transaction() as txn:
            if not txn.has_table(LOAD_LOG_TABLE):
                txn.execute(
                    f"CREATE TABLE {LOAD_LOG_TABLE} (target VARCHAR(255) NOT NULL,"
                    " load_id VARCHAR(255) NOT NULL, PRIMARY KEY (target, load_id))"
                )
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        try:
            self.database.write_table(staging_table, rows)
            staged_count = self.database.count(staging_table)
            source_count = rows.count()
            if staged_count != source_count:
                raise StagingMismatchError(
                    f"{source_count} rows were sent to {staging_table}, which holds {staged_count}"
                )
            yield staging_table
        finally:
            with self.database.transaction() as txn:
                if txn.has_table(staging_table):
                    txn.execute(f"DROP TABLE {staging_table}")

    def _create(self, rows: DataFrame) -> None:
        with self.database.transaction() as txn:
            txn.execute(f"DELETE FROM {LOAD_LOG_TABLE} WHERE target = ?", self.name)
            txn.execute(
                f"INSERT INTO {LOAD_LOG_TABLE} VALUES (?, ?)", self.name, UNFILLED
            )
        self.database.write_table(self.name, rows.limit(0))

    def _fill(self, txn: Transaction, staging_table: str, columns: list[str]) -> None:
        column_list = ", ".join(map(self.database.quote, columns))
        txn.execute(
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        )
        txn.execute(
            f"DELETE FROM {LOAD_LOG_TABLE} WHERE target = ? AND load_id = ?",
            self.name,
            UNFILLED,
        )

    def _is_logged(self, txn: Transaction, load_id: str) -> bool:
        return txn.has_table(LOAD_LOG_TABLE) and txn.execute(
            f"SELECT 1 FROM {LOAD_LOG_TABLE} WHERE target = ? AND load_id = ?",
            self.name,
            load_id,
        )


def _span(low: int | date, high: int | date) -> int:
    return (high - low).days if isinstance(low, date) else high - low
