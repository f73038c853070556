"""Text files read as numbered lines, whichever way Spark splits them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger import schemas, session


def read_numbered_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every line of every file below `root`: file_path (relative to `root`), line_no (from 1) and line.

    A line ends at a line feed, a carriage return or both together, and is returned as written without
    its end.  Files are UTF-8; a byte order mark at a file's start is no part of its first line.  Files and
    folders whose names begin with _ or . are left out, and an empty file has no lines.

    Large files are read in several splits.  Lines are stored with their split and their place in it,
    below `store` or the shared folder.  The splits' numbers of lines, added up in each file, then say
    where each split starts, so lines are never sorted or moved.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    full = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath().rstrip("/")
    # Paths come as URIs: without scheme and host, and with a plus sign for itself.
    uri = F.regexp_replace(F.col("_metadata.file_path"), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select(
        path.substr(F.lit(len(full) + 2), F.length(path)).alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    stored = f"{store.rstrip('/')}/lines" if store else session.run_dir(spark, "lines")
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(starts, ["file_path", "split"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line").to(
        schemas.INVOICE_LINES)
