"""Parse invoice lines as a stream of landed files, delivering each line exactly once.

Files may land in any order, and a file's header may arrive in a later micro-batch than some of
its data lines.  Each micro-batch therefore:

1. adds the header lines it holds to the header table,
2. parses the data lines whose file header is known (its own and those parked earlier),
3. parks the rest for the next batch.

Every output of batch N is written under batch=N with overwrite, and batch N reads only what
batch N-1 left, so replaying a batch after a failure rewrites the same files: the sink is
idempotent and, with the stream checkpoint, each (file_path, line_no) is delivered once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from simledger import config, schemas
from simledger.sources import invoices as invoice_files
from simledger.sources.store import exists
from simledger.sources.tables import stream_table

COMMON = ["supplier", "month", "file_path", "line_no", "sim_ref", "amount"]

OUTCOMES = StructType([
    StructField("supplier", StringType()), StructField("month", DateType()), StructField("file_path", StringType()),
    StructField("line_no", LongType()), StructField("sim_ref", StringType()), StructField("amount", DecimalType(18, 6)),
    StructField("line", StringType()), StructField("reason", StringType()),
])

# Billed SIM reference and amount of each layout.
SIM_REF = {"wl": ("ctn", "nettotal"), "aeris": ("imsi", "total_device_charges"), "eseye": ("iccid", "amount"),
           "vodafone": ("imsi", "net_charge")}


def common_outcomes(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Every parsed or quarantined line in common columns; `reason` is null where it parsed, `line` where it did not fail."""
    parts = []
    for name, parse in invoice_files.PARSERS.items():
        ref, amount = SIM_REF[name]
        parts.append(parse(lines, info).outcomes.select(
            "supplier", "month", "file_path", "line_no", F.col(ref).alias("sim_ref"), F.col(amount).cast(config.MONEY).alias("amount"),
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason"))
    return reduce(DataFrame.unionByName, parts)


class InvoiceStream:
    """Folders of one streamed parse: lines with their outcome, headers and parked lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _read(self, part: str, schema: StructType) -> DataFrame:
        full = StructType([*schema.fields, StructField("batch", LongType())])
        return self.spark.read.schema(full).parquet(self.path(part))

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(part)}/batch={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_path", "line_no", "line")
        if batch_id > 0:
            parked = self._read("parked", schemas.INVOICE_LINES).filter(F.col("batch") == batch_id - 1)
            lines = lines.unionByName(parked.select("file_path", "line_no", "line"))
        self._write(lines.filter(F.col("line_no") <= invoice_files.MAX_HEADER_LINE), "headers", batch_id)
        seen = self._read("headers", schemas.INVOICE_LINES).filter(F.col("batch") <= batch_id).drop("batch")
        info = invoice_files.file_info(lines, header_candidates=seen)
        ready = info.filter("header_seen")
        waiting = (
            lines.join(info.filter(F.col("header_seen").isNull()).select("file_path", "header_line"), "file_path")
            .filter(F.col("line_no") > F.col("header_line"))
            .select("file_path", "line_no", "line")
        )
        self._write(common_outcomes(lines, ready), "outcomes", batch_id)
        self._write(waiting, "parked", batch_id)

    def _outcomes(self) -> DataFrame:
        if not exists(self.spark, self.path("outcomes")):
            return self.spark.createDataFrame([], OUTCOMES)
        return self._read("outcomes", OUTCOMES)

    def result(self) -> DataFrame:
        """Every line delivered so far, in the common columns."""
        return self._outcomes().filter("reason is null").select(*COMMON)

    def quarantine(self) -> DataFrame:
        """Every line that did not parse so far, with the reason."""
        return self._outcomes().filter("reason is not null").select("supplier", "month", "file_path", "line_no", "line", "reason")


def start(spark: SparkSession, source: str, root: str, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streamed parse of the invoice-line parquet files landing in folder `source`.

    Progress is kept in `<root>/checkpoint`; a restarted query continues from it.
    """
    landed = stream_table(spark, source, schemas.INVOICE_LINES, max_files_per_trigger)
    out = InvoiceStream(spark, root)
    writer = (
        landed.writeStream.foreachBatch(out.process)
        .option("checkpointLocation", f"{out.root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
