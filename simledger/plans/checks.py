"""Data-quality reviews of the fleet and SIM tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def devices_with_several_sims(parts: DataFrame) -> DataFrame:
    """Devices fitted with two or more SIM parts and the distinct suppliers of those parts."""
    g = parts.groupBy("product_imei").agg(
        F.count(F.lit(1)).alias("sim_parts"), F.array_sort(F.collect_set("sim")).alias("suppliers")
    )
    return g.filter(F.col("sim_parts") >= 2)


def shared_sim_identifiers(devices: DataFrame) -> DataFrame:
    """IMSI and ICCID values carried by two or more registered devices.

    Values are counted first (combined map-side), and IMEI lists are built only for the values
    that turn out shared, so the bulk of the register is shuffled as counts, not as lists.
    """
    out = None
    for kind in ["imsi", "iccid"]:
        held = devices.filter(F.col(kind).isNotNull()).select(F.col(kind).alias("value"), "product_imei")
        shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("devices")).filter(F.col("devices") >= 2)
        lists = (
            held.join(shared.select("value"), "value", "left_semi")
            .groupBy("value").agg(F.array_sort(F.collect_list("product_imei")).alias("imeis"))
        )
        g = shared.join(lists, "value").select(F.lit(kind).alias("kind"), "value", "devices", "imeis")
        out = g if out is None else out.unionByName(g)
    return out


def sims_not_fitted(inventory: DataFrame, devices: DataFrame) -> DataFrame:
    """Inventory SIMs whose ICCID is on no registered device."""
    fitted = devices.filter(F.col("iccid").isNotNull()).select("iccid")
    return inventory.join(fitted, "iccid", "left_anti").select("list", "iccid", "tariff", "status").distinct()


def deleted_devices(devices: DataFrame, states: DataFrame, links: DataFrame, parts: DataFrame) -> DataFrame:
    """IMEIs used by links, states or parts that the device register does not hold."""
    def tally(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("product_imei").agg(F.count(F.lit(1)).alias(name))

    counts = (
        tally(links, "links")
        .join(tally(states, "states"), "product_imei", "full")
        .join(tally(parts, "parts"), "product_imei", "full")
        .filter(F.col("product_imei").isNotNull())
    )
    return counts.join(devices.select("product_imei"), "product_imei", "left_anti").select(
        "product_imei", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["links", "states", "parts"]]
    )


def late_state_entries(states: DataFrame) -> DataFrame:
    """Devices whose highest state id was not their most recently created state."""
    g = states.filter(F.col("created_at").isNotNull() & F.col("state_id").isNotNull()).groupBy("product_imei").agg(
        F.max("state_id").alias("max_id"),
        F.max_by("created_at", "state_id").alias("max_id_created_at"),
        F.max("created_at").alias("newest_at"),
    )
    return g.filter(F.col("max_id_created_at") < F.col("newest_at"))


def ownership_link_issues(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Links that cannot, or may wrongly, take part in month-end ownership, one row per issue."""
    known = entities.select("entity_id").distinct().withColumn("_known", F.lit(True))
    dup_key = ["product_imei", "entity_id", "date_added", "date_removed"]
    dups = (
        links.groupBy(*dup_key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
        .withColumn("_dup", F.lit(True)).drop("_n")
    )
    flagged = (
        links.join(known, "entity_id", "left")
        .alias("l")
        .join(dups.alias("d"), [F.col(f"l.{c}").eqNullSafe(F.col(f"d.{c}")) for c in dup_key], "left")
        .select("l.*", F.coalesce(F.col("d._dup"), F.lit(False)).alias("_dup"))
    )
    issues = F.array(
        F.when(F.col("date_added").isNull(), F.lit("null_added")),
        F.when(F.col("date_removed").isNotNull() & F.col("date_added").isNotNull()
               & (F.col("date_removed") <= F.col("date_added")), F.lit("reversed")),
        F.when(F.col("entity_id").isNull(), F.lit("null_entity")),
        F.when(F.col("entity_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_entity")),
        F.when(F.col("_dup"), F.lit("duplicate")),
    )
    return (
        flagged.select("link_id", "product_imei", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def entity_fleet_by_month(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("month", "entity", "sim").agg(F.count(F.lit(1)).alias("devices"))


def state_mix_by_month(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("month", "state", "product").agg(F.count(F.lit(1)).alias("devices"))


def owner_transfers(snapshot: DataFrame) -> DataFrame:
    """Devices whose owning entity changed from one month end to the next (null counts as a value)."""
    months = Window.partitionBy("product_imei").orderBy("month")
    owned = snapshot.filter(F.col("product_imei").isNotNull()).select(
        "month", "product_imei", F.lag("entity").over(months).alias("previous_entity"), "entity",
        F.lag("month").over(months).alias("_previous"))
    changed = (F.add_months("_previous", 1) == F.col("month")) & ~F.col("entity").eqNullSafe(F.col("previous_entity"))
    return owned.filter(changed).drop("_previous")
