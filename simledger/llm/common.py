"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import session

# ASCII white space separates words; every other character, of any script, belongs to one.
WORD = r"[^\x20\x09-\x0D]+"
TEXTS_PER_BATCH = 1000
BYTES_PER_BATCH = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new table in the shared folder and read from there.

    Later steps neither recompute it nor depend on the executors that made it, read only the columns
    they need, and plan their joins by its real size.
    """
    path = session.run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """A pandas UDF over whole texts, which get to Python workers in batches of bounded size."""
    bound_batches(SparkSession.active())
    return F.pandas_udf(function, returns)


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most TEXTS_PER_BATCH rows and about BYTES_PER_BATCH to a Python worker at once.

    Spark's default of 10,000 rows suits short ones; as many long texts would fill a worker's memory.
    Lower settings of the session stay.  A single text above the limit is still sent whole.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")) > TEXTS_PER_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def utf8(text: str | None) -> bytes:
    """The UTF-8 bytes of a text; a null is an empty text."""
    return (text or "").encode("utf-8", "surrogatepass")


def text_key(text: Column) -> Column:
    """A 64-bit key of a text's content, which with the document id names a document's row."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
