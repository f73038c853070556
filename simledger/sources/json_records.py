"""JSON record extracts: written as JSON Lines or as JSON arrays, read back in either form."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

# Timestamps are exported as ISO text to the second.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss"


def write_json_records(df: DataFrame, path: str, form: str = "lines") -> None:
    """Write rows as JSON records, nulls omitted as JSON writers do; timestamps to the second.

    form='lines' writes one record per line; form='array' writes each output file as one JSON
    array of records.
    """
    if form == "lines":
        (df.write.mode("overwrite").option("timestampNTZFormat", TIMESTAMP_TEXT)
         .option("timestampFormat", TIMESTAMP_TEXT).json(path))
        return
    if form != "array":
        raise ValueError(f"unknown JSON record form {form!r}")
    records = df.select(
        F.to_json(F.struct(*df.columns), {"timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT})
        .alias("value")
    )

    def as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for b in batches:
            if b.empty:
                continue
            sep = pd.Series([",\n"] * len(b))
            if first:
                sep.iloc[0] = "[\n"
                first = False
            yield pd.DataFrame({"value": sep.values + b["value"].values})
        yield pd.DataFrame({"value": ["[]" if first else "\n]"]})

    records.mapInPandas(as_array, "value string").write.mode("overwrite").text(path)


def _text_schema(schema: StructType) -> StructType:
    """The schema with timestamps read as text (the extract keeps them as written)."""
    return StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else f.dataType,
                    True)
        for f in schema.fields
    ])


def read_json_records(spark: SparkSession, path: str, schema: StructType, form: str | None = None,
                      timestamps_as_text: bool = True) -> DataFrame:
    """Read JSON records in line or array form through a declared schema.

    With form=None the form is detected from the first character of the data.
    """
    s = _text_schema(schema) if timestamps_as_text else schema
    if form is None:
        head = spark.read.text(path).filter(F.trim("value") != "").select(F.ltrim("value").substr(1, 1)).first()
        form = "array" if head is not None and head[0] == "[" else "lines"
    reader = spark.read.schema(s)
    if form == "array":
        reader = reader.option("multiLine", "true")
    return reader.json(path)
