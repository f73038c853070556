"""CSV files under exact names, for people and programs that look a file up by its path.

Spark names the files that it writes itself.  Here each named file is written whole by one task into
a side folder and then renamed into place, so a reader never sees half a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READ = {**RECORD, "header": "true", "multiLine": "true"}


def csv_record(*columns: str) -> Column:
    """The columns as one CSV record; nulls and empty texts are empty fields."""
    return F.to_csv(F.struct(*columns), RECORD)


def files_below(spark: SparkSession, root: str) -> set[str]:
    """Paths of all files below `root`, relative to it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return set()
    start, found, files = len(fs.makeQualified(folder).toUri().getPath().rstrip("/")) + 1, set(), fs.listFiles(folder, True)
    while files.hasNext():
        found.add(files.next().getPath().toUri().getPath()[start:])
    return found


def write_named_files(lines: DataFrame, root: str, order: list[str]) -> list[str]:
    """Write the column `line` as one file per `path` below `root`, sorted by `order`; return the paths.

    A file that exists is never replaced: the job then fails with that file left as it was.  The
    driver renames the files, so their number should be one of reports or invoices, not of rows.
    """
    spark = lines.sparkSession
    staging = f"{root}/_writing-{uuid.uuid4().hex[:12]}"
    files = lines.withColumn("file", F.hex("path"))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = []
    try:
        (files.repartition("file").sortWithinPartitions("file", *order).select("file", "line")
         .write.partitionBy("file").text(staging))
        for entry in fs.listStatus(folder):
            key, _, name = entry.getPath().getName().partition("=")
            if key != "file":
                continue
            path = bytes.fromhex(name).decode()
            target = hadoop.Path(f"{root}/{path}")
            (part,) = [f.getPath() for f in fs.listStatus(entry.getPath()) if f.getPath().getName().startswith("part-")]
            if fs.exists(target):
                raise FileExistsError(f"{root}/{path}")
            fs.mkdirs(target.getParent())
            if not fs.rename(part, target):
                raise OSError(f"could not move a finished file to {root}/{path}")
            written.append(path)
    finally:
        fs.delete(folder, True)
    return sorted(written)
