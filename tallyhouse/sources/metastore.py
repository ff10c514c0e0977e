"""Reporting tables in the Spark catalog, for tools that query tables by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.scratch import store, temporary_folder
from tallyhouse.sources.tables import FULL_LOAD, LOAD_COLUMN, Table


@dataclass(frozen=True)
class CatalogTable(Table):
    """A managed table partitioned by load ID, so rerunning a load overwrites its own partition."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(LOAD_COLUMN)

    def _replace(self, df: DataFrame) -> None:
        if not self.exists():
            self._create(df, FULL_LOAD)
            return
        # Spark drops the old table before computing the new rows, so materialize them first.
        with temporary_folder(self.spark, "replacement") as temp_dir:
            self._create(store(df, temp_dir), FULL_LOAD)

    def _append(self, df: DataFrame, load_id: str) -> None:
        if not self.exists():
            self._create(df, load_id)
            return
        target_partition = f"{self.name} PARTITION ({LOAD_COLUMN} = '{load_id}')"
        self.spark.sql(
            f"INSERT OVERWRITE {target_partition} SELECT * FROM {{rows}}", rows=df
        )

    def _create(self, df: DataFrame, load_id: str) -> None:
        df_with_load_id = df.withColumn(LOAD_COLUMN, lit(load_id))
        df_with_load_id.write.partitionBy(LOAD_COLUMN).mode("overwrite").saveAsTable(
            self.name
        )


@dataclass(frozen=True)
class CatalogDatabase:
    """An existing database in the Spark catalog."""

    spark: SparkSession
    name: str

    def table(self, name: str) -> CatalogTable:
        """Return the named reporting table. A qualified name may refer to another database."""
        return CatalogTable(self.spark, name if "." in name else f"{self.name}.{name}")
