"""Relational targets: where loads put whole tables.

Two targets share one small interface (``replace``, ``append``,
``create_empty``, ``read``):

* ``CatalogTarget``: Spark catalog tables in a database.  Each replace writes
  a new version folder and then points the table at it (drop and re-create of
  an external table touches only the catalog), so a load that fails midway
  leaves the previous table readable and unchanged.
* ``JdbcTarget``: a database reached over JDBC.  Writes use ``batchsize`` and
  ``numPartitions`` (which caps concurrent connections); reads can be split
  into parallel slices on a numeric column.  A JDBC replace drops the table
  first, so a failed load there leaves a partial table; a retried append task
  can insert its rows twice, since JDBC appends commit per task.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.slices import slice_conditions, tile_query


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


class CatalogTarget:
    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}/{database}.db'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _new_location(self, table: str) -> str:
        return f"{self.location}/{table}/v{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"

    def _point(self, table: str, location: str) -> None:
        name = self.name(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
        self.spark.catalog.createTable(name, path=location, source="parquet")

    def replace(self, df: DataFrame, table: str) -> str:
        """Replace ``table`` with ``df`` in one write; the old version serves until the write is complete."""
        loc = self._new_location(table)
        df.write.mode("errorifexists").parquet(loc)
        self._point(table, loc)
        return loc

    def create_empty(self, schema, table: str) -> str:
        """Drop ``table`` if present and recreate it with ``schema`` and no rows."""
        empty = self.spark.createDataFrame([], schema)
        return self.replace(empty.coalesce(1), table)

    def append(self, df: DataFrame, table: str) -> None:
        """Add ``df``'s rows to ``table``, columns bound by name, repeats kept."""
        current = self.spark.table(self.name(table))
        aligned = df.select(*[
            (F.col(c) if c in df.columns else F.lit(None)).cast(current.schema[c].dataType).alias(c) for c in current.columns
        ])
        loc = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(self.name(table))}").where("col_name = 'Location'").first()["data_type"]
        aligned.write.mode("append").parquet(loc)
        self.spark.catalog.refreshTable(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def slice_conditions(self, table: str, columns: list[str], slices: int) -> list[str]:
        def profile(column: str, where: str, n: int) -> tuple[list, float]:
            steps = [(i + 1) / n for i in range(n)]
            marks, filled = self.read(table).where(where).agg(F.percentile_approx(column, steps), F.avg(F.col(column).isNotNull().cast("int"))).first()
            return marks or [], 1 - filled if filled is not None else 0

        return slice_conditions(profile, columns, slices)

    def read_slices(self, table: str, columns: list[str], slices: int) -> DataFrame:
        """Read the table once and deal it into one partition per slice of about equal size, by the numeric ``columns`` in turn."""
        conditions = self.slice_conditions(table, columns, slices)
        place = F.coalesce(*(F.when(F.expr(c), i) for i, c in enumerate(conditions)))
        return self.read(table).repartitionById(len(conditions), place)

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))


class JdbcTarget:
    def __init__(self, spark: SparkSession, url: str, properties: dict, batchsize: int = 10_000, connections: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.batchsize = batchsize
        self.connections = connections

    def _writer(self, df: DataFrame):
        return df.write.option("batchsize", self.batchsize).option("numPartitions", self.connections)

    def replace(self, df: DataFrame, table: str) -> None:
        self._writer(df).jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def create_empty(self, schema, table: str) -> None:
        self.replace(self.spark.createDataFrame([], schema), table)

    def append(self, df: DataFrame, table: str) -> None:
        self._writer(df).jdbc(self.url, table, mode="append", properties=self.properties)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def query(self, sql: str) -> DataFrame:
        """Run SQL in the database and return its result as a DataFrame."""
        return self.spark.read.format("jdbc").option("url", self.url).option("query", sql).options(**self.properties).load()

    def read_slices(self, table: str, columns: list[str], slices: int) -> DataFrame:
        """Read ``table`` by about ``slices`` parallel queries of equal size, cut along the numeric ``columns`` in turn."""
        def profile(column: str, where: str, n: int) -> tuple[list, float]:
            tiles = self.query(tile_query(table, column, where, n)).collect()
            return [t["mark"] for t in tiles], 1 - tiles[0]["filled"] / tiles[0]["rows_in_all"] if tiles else 1

        return self.spark.read.jdbc(self.url, table, predicates=slice_conditions(profile, columns, slices), properties=self.properties)
