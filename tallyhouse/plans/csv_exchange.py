"""Export tables to CSV and import external CSV files with schema validation."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.codes import parse_integer
from tallyhouse.plans.run import Run
from tallyhouse.sources.csv_files import create_csv_reader
from tallyhouse.sources.scratch import store, temporary_folder
from tallyhouse.sources.tables import Table

# Metadata columns that a quarantine table has in addition to the data columns.
REASON_COLUMN = "quarantine_reason"
RAW_RECORD_COLUMN = "quarantine_record"

DAY_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6}0*)?)?"


class HeaderMismatch(ValueError):
    """Raised when the header of a CSV file does not match the declared schema."""


def import_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    target: Table,
    quarantine: Table,
    line_end: str = "\n",
) -> None:
    """Overwrite ``target`` with the CSV rows under ``path`` that conform to ``schema``.

    Invalid rows overwrite ``quarantine``, with their values as strings and a reason; a row with the
    wrong number of fields also keeps its raw record. All files are read before either table is
    written, so any bad header raises :class:`HeaderMismatch` and leaves both tables intact.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [*schema.names, RAW_RECORD_COLUMN]
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    reader = create_csv_reader(spark, string_schema).options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD_COLUMN, lineSep=line_end
    )
    with temporary_folder(spark, "import") as folder:
        try:
            staged = store(
                reader.load(path).withColumn(REASON_COLUMN, _schema_violations(schema)),
                folder,
            )
        except Py4JJavaError as error:
            if "CSV header" in str(error):
                raise HeaderMismatch(
                    f"a file in {path} lacks the header {schema.names}"
                ) from error
            raise
        quarantine.write(staged.filter(col(REASON_COLUMN) != ""))
        target.write(
            staged.filter(col(REASON_COLUMN) == "").select(
                [_strict_cast(field) for field in schema]
            )
        )


def csv_stage_round_trip(
    spark: SparkSession, source: str, table: str = "aftersale_tickets", **options
) -> DataFrame:
    """Export a warehouse table as CSV, one folder per day, and read it back.

    Tickets are the default because their free text is the hardest to round-trip through CSV.
    """
    run = Run(spark, source, **options)
    export = run.export(f"{table}_by_day")
    export.write_days(run.read(table))
    return export.read()


def _strict_cast(field: StructField) -> Column:
    """Cast a string column to its declared type, returning null for invalid or lossy casts."""
    value = col(f"`{field.name}`")
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        value = parse_integer(value)
    elif pattern := _get_validation_pattern(data_type):
        value = when(value.rlike(rf"\A *{pattern} *\z"), value)
    return value.try_cast(data_type).alias(field.name)


def _get_validation_pattern(data_type: DataType) -> str | None:
    """Return a validation regex for types whose cast drops digits, time zones or trailing text."""
    match data_type:
        case DecimalType(scale=scale):
            return rf"[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)?"
        case DateType():
            return DAY_PATTERN
        case TimestampNTZType():
            return f"{DAY_PATTERN}([ T]{TIME_PATTERN})?"
    return None


def _schema_violations(schema: StructType) -> Column:
    """Return the reasons a raw row violates ``schema``, or an empty string if it is valid."""
    reasons = (
        when(
            (col(f"`{field.name}`") != "") & _strict_cast(field).isNull(),
            f"{field.name} is not {field.dataType.simpleString()}",
        )
        for field in schema
    )
    is_malformed = col(RAW_RECORD_COLUMN).isNotNull()
    return when(is_malformed, "wrong number of fields").otherwise(
        concat_ws("; ", *reasons)
    )
