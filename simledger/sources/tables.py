"""Input tables read through declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from simledger import schemas
from simledger.sources.store import is_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table, or a folder that Parquet files land in, read as a stream.

    A stream watches a folder.  Where the table is a single file, that is the folder around it,
    with every other file left out.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_folder(spark, path):
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


class Tables:
    """The input tables of one data folder, each read on first use.

    `frames` supplies tables that are already DataFrames (for example derived by another job);
    they take the place of the files of the same name.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            if self.dir is None:
                raise KeyError(f"table {name} was not supplied")
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]
