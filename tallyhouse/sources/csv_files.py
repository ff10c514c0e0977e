"""CSV readers and writers that round-trip data losslessly.

The dialect is UTF-8 with a header row and quotes escaped by doubling. An empty field is null and
``""`` is an empty string, so the two stay distinct. Reads always use an explicit schema, because
schema inference would strip leading zeros from barcodes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's reader needs a sentinel to tell nulls from empty strings. It must not occur in the data.
NULL_SENTINEL = "<null-7c1f0b6e52d94a38>"

# Values may contain line breaks, so files are not splittable. Keep them small for parallel reads.
ROWS_PER_FILE = 500_000


class IncompleteExportError(RuntimeError):
    """Raised when an export is missing or only partially written."""


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` configured with this module's CSV dialect."""
    return df.write.format("csv").options(
        **CSV_OPTIONS,
        # With one column a null would be a blank line, and blank lines are skipped.
        nullValue=NULL_SENTINEL if len(df.columns) == 1 else "",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def create_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader that accepts a BOM and fails on a header mismatch or malformed row."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(
            **CSV_OPTIONS,
            nullValue=NULL_SENTINEL,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
    )


@dataclass(frozen=True)
class CsvExport:
    """A directory of CSV files with a schema manifest, written last as a success marker."""

    folder: Location
    byte_order_mark: bool = False

    def is_finished(self) -> bool:
        """Return whether the last write completed."""
        return bool(self._note.read_note())

    def write(self, df: DataFrame) -> None:
        """Export ``df``, overwriting the directory's contents."""
        self._begin()
        self._writer(df).mode("overwrite").save(self.folder.path)
        self._finish(df)

    def write_days(self, df: DataFrame) -> None:
        """Export ``df`` with one partition per ``dt``, overwriting only the dates it contains."""
        self._begin()
        (
            self._writer(df.withColumn("export_day", df["dt"]))
            .partitionBy("export_day")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .save(self.folder.path)
        )
        self._finish(df)

    def read(self) -> DataFrame:
        """Read the export using the schema recorded in its manifest."""
        manifest = self._note.read_note()
        if not manifest:
            raise IncompleteExportError(f"no finished export in {self.folder.path}")
        schema = StructType.fromJson(manifest["schema"])
        return create_csv_reader(self.folder.spark, schema).load(self.folder.path)

    @property
    def _note(self) -> Location:
        return self.folder / "_export.json"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.byte_order_mark:
            # Each file starts with the header, so prefix the first column name with the BOM.
            df = df.toDF(f"\N{BYTE ORDER MARK}{df.columns[0]}", *df.columns[1:])
        return create_csv_writer(df)

    def _begin(self) -> None:
        if self._note.exists():
            self._note.write_note()

    def _finish(self, df: DataFrame) -> None:
        self._note.write_note(schema=df.schema.jsonValue())
