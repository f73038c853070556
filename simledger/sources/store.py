"""Stored months that are replaced as a whole, and never seen half-written.

Tables in a store are written in versions: `<table>/version=<id>/...`.  A version counts only once a
commit names it, and one commit can switch any number of tables, suppliers and months.  Readers follow
the last commit for each month, so a run that stops at any point leaves every month as it was.
Replaced versions stay on disk until someone removes them, as another reader may still be using them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS = "table string, supplier string, month date, version string, rows bigint, at timestamp_ntz, number bigint"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching a glob pattern that a finished write left."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath().getParent().getName() for status in found or []]


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at `path`, or an empty frame of `schema` when nothing is stored yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Month:
    """One stored month of a table, of one supplier where the table has several."""

    table: str
    supplier: str | None
    month: date
    version: str = ""
    rows: int = 0
    at: datetime | None = None


class MonthStore:
    """Tables by month under one folder.  There are as many entries as months and suppliers, so they are kept in lists."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @property
    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/commits", self.spark.createDataFrame([], COMMITS).schema)

    def held(self, table: str) -> list[Month]:
        """The months of a table as last committed, empty ones included."""
        last = self.commits.filter(F.col("table") == table).groupBy("supplier", "month").agg(
            F.max(F.struct("number", "version", "rows", "at")).alias("last"))
        return [Month(table, r["supplier"], r["month"], r["last"]["version"], r["last"]["rows"], r["last"]["at"]) for r in last.collect()]

    def write(self, df: DataFrame, table: str, by: tuple[str, ...] = ("month",), sort_cols: list[str] | None = None) -> list[Month]:
        """Write `df` as a new version of the months it holds, for `commit`; return them with their rows.

        Rows are rebalanced on the partition columns, so that each month gets a few files of useful
        size.  With `sort_cols` (small, aggregated tables) each is one file sorted by those columns.
        """
        version = uuid.uuid4().hex
        if sort_cols:
            out = df.repartition(*by).sortWithinPartitions(*by, *sort_cols)
        else:
            out = df.hint("rebalance", *by)
        out.write.partitionBy(*by).parquet(f"{self.root}/{table}/version={version}")
        # No column is read for this: the files' footers hold their numbers of rows.
        counts = self.version(df.schema, table, version).groupBy(*by).count().collect()
        return [Month(table, r["supplier"] if "supplier" in by else None, r["month"], version, r["count"]) for r in counts]

    def version(self, schema: StructType, table: str, version: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/version={version}").select(*schema.names)

    def commit(self, months: Iterable[Month]) -> None:
        """Let readers see new versions, all at once.  A month without a version is empty from now on."""
        number = (self.commits.agg(F.max("number").alias("n")).first()["n"] or 0) + 1
        rows = [(*astuple(m)[:5], m.at, number) for m in months]
        if rows:
            frame = self.spark.createDataFrame(rows, COMMITS).withColumn("at", F.coalesce("at", F.localtimestamp()))
            # A single file, which is moved into place whole.
            frame.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """A table's current months."""
        held = [m for m in self.held(table) if m.rows]
        if not held:
            return self.spark.createDataFrame([], schema)
        versions = sorted({m.version for m in held})
        full = StructType([*schema.fields, StructField("version", StringType())])
        data = self.spark.read.schema(full).option("basePath", f"{self.root}/{table}").parquet(
            *[f"{self.root}/{table}/version={v}" for v in versions])
        by = ["version", "month"] if held[0].supplier is None else ["version", "month", "supplier"]
        current = [" ".join([m.version, m.month.isoformat(), *([m.supplier] if m.supplier else [])]) for m in held]
        # Only partition columns are tested, so other months' files are never opened.
        return data.filter(F.concat_ws(" ", *by).isin(current)).select(*schema.names)
