"""Loads that quarantine rows with oversized values instead of failing or truncating them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, char_length, col, lit, octet_length

from tallyhouse.operators.rollups import explode_variants
from tallyhouse.plans.run import Run
from tallyhouse.sources.tables import Table

# Maximum size of a TEXT column in the reporting database, in UTF-8 bytes.
MAX_TEXT_BYTES = 65_535


def load_with_quarantine(
    df: DataFrame, target: Table, quarantine: Table, max_bytes: int = MAX_TEXT_BYTES
) -> None:
    """Overwrite ``quarantine`` with rows with oversized strings, and ``target`` with the rest."""
    is_oversized = _max_string_bytes(df) > max_bytes
    quarantine.write(df.filter(is_oversized))
    target.write(df.filter(~is_oversized))


def find_oversized_values(
    df: DataFrame, key: str, max_bytes: int = MAX_TEXT_BYTES
) -> DataFrame:
    """Return the byte and character lengths of oversized strings, by ``key`` and column."""
    length_exprs = (
        {
            "column_name": column,
            "byte_length": octet_length(column).cast("bigint"),
            "char_length": char_length(column).cast("bigint"),
        }
        for column in _get_string_columns(df)
    )
    lengths_df = df.select(key, explode_variants(*length_exprs))
    return lengths_df.filter(col("byte_length") > max_bytes).distinct()


def overlong_value_quarantine(spark: SparkSession, source: str, **options) -> DataFrame:
    """Load yesterday's tickets, quarantine those with oversized strings, and report the lengths."""
    run = Run(spark, source, **options)
    quarantine = run.parquet_table("tickets_quarantine")
    tickets = run.snapshot("aftersale_tickets")
    target = run.target("tickets")
    if target.exists() and tickets.isEmpty():
        raise LookupError(f"aftersale_tickets has no snapshot of {run.yesterday}")
    load_with_quarantine(tickets, target, quarantine)
    return find_oversized_values(quarantine.read(), "ticket_id")


def _get_string_columns(df: DataFrame) -> list[str]:
    return [column for column, dtype in df.dtypes if dtype == "string"]


def _max_string_bytes(df: DataFrame) -> Column:
    return array_max(array(lit(0), *map(octet_length, _get_string_columns(df))))
