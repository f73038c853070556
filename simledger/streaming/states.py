"""Keep each device's current state from the state-change log read as a stream.

The current state is the change with the highest state_id, whatever its creation time, so it is a
streaming max per device held in the state store of the checkpoint.  Each micro-batch writes the
devices it changed with overwrite, so a replayed batch rewrites the same files.  Every so many batches,
the updates are merged into a new table of all devices:

- devices/through=N          every device's state after batch N
- updates/after=N/batch=M    devices changed by a later batch M

Reading the current state takes the latest complete table and the updates after it, and so costs the
number of devices, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from simledger import schemas
from simledger.sources.store import complete_folders, read_or_empty
from simledger.sources.tables import stream_table

# Batches after which updates are merged into a new table of all devices.
BATCHES_PER_TABLE = 20


def latest_per_device(states: DataFrame) -> DataFrame:
    """One row per device: the change with the highest state_id."""
    return states.groupBy("product_imei").agg(F.max(F.struct("state_id", "current_state_type", "created_at")).alias("s")).select(
        "product_imei", "s.*")


def last_table(spark: SparkSession, root: str) -> int:
    """The batch through which the latest complete table of all devices goes, or -1."""
    return max((int(name.partition("=")[2]) for name in complete_folders(spark, f"{root}/devices/through=*")), default=-1)


def latest_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per device: its highest state_id so far."""
    last = last_table(spark, root)
    states = read_or_empty(spark, f"{root}/updates/after={last}", schemas.DEVICE_STATES).select(*schemas.DEVICE_STATES.names)
    if last >= 0:
        states = states.unionByName(spark.read.schema(schemas.DEVICE_STATES).parquet(f"{root}/devices/through={last}"))
    return latest_per_device(states)


def start(spark: SparkSession, source: str, root: str, available_now: bool = True,
          max_files_per_trigger: int | None = None, batches_per_table: int = BATCHES_PER_TABLE) -> StreamingQuery:
    """Start the streamed state maintenance over state-change parquet files landing in `source`."""
    states = stream_table(spark, source, schemas.DEVICE_STATES, max_files_per_trigger)
    latest = latest_per_device(states.filter(F.col("product_imei").isNotNull() & F.col("state_id").isNotNull()))

    def write(batch: DataFrame, batch_id: int) -> None:
        last = last_table(spark, root)
        if batch_id <= last:  # replayed after the table that includes it was complete
            return
        batch.write.mode("overwrite").parquet(f"{root}/updates/after={last}/batch={batch_id}")
        if batch_id - last >= batches_per_table:
            latest_states(spark, root).write.mode("overwrite").parquet(f"{root}/devices/through={batch_id}")

    writer = (
        latest.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, root: str, state_types: DataFrame) -> DataFrame:
    """One row per device: its highest state_id so far, with the state name."""
    names = state_types.select(F.col("state_type_id").alias("current_state_type"), F.col("name").alias("state"))
    return latest_states(spark, root).join(names, "current_state_type", "left").select(
        "product_imei", "state_id", "current_state_type", "created_at", "state")
