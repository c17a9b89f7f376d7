"""Catalog tables whose contents are swapped atomically, for SQL-only consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OWNER_PROPERTY = "linguapath.served"


class ServingTable:
    """An external Parquet table that is refreshed by pointing it at a fully written folder.

    The catalog updates the location atomically and folders are immutable, so a query sees either
    all the old rows or all the new ones. An existing table without ``OWNER_PROPERTY`` is rejected.
    """

    def __init__(self, spark: SparkSession, database: str, name: str):
        self._spark = spark
        self._database = database
        self.name = f"{database}.{name}"
        if spark.catalog.tableExists(self.name):
            properties = spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(?)", [self.name]
            ).collect()
            if OWNER_PROPERTY not in dict(properties):
                raise FileExistsError(f"{self.name} exists and is not a served table")

    def point_at(self, folder: str, like: DataFrame) -> None:
        """Point the table at the Parquet files in ``folder``, which have the schema of ``like``."""
        if self._spark.catalog.tableExists(self.name):
            if self._spark.table(self.name).dtypes != like.dtypes:
                raise ValueError(
                    f"the columns of {self.name} have changed; drop it to serve anew"
                )
            statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION {folder}"
        else:
            self._spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self._database]
            )
            statement = (
                f"CREATE TABLE IDENTIFIER(:name) ({like.schema.toNullable().toDDL()}) USING parquet"
                f" LOCATION {{folder}} TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')"
            )
        self._spark.sql(statement, {"name": self.name}, folder=folder)
