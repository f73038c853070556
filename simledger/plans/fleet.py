"""Fleet at every month end: candidate owners, the chosen owner, state, model and SIM supplier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import null_keeping_not_in, sim_supplier
from simledger.operators import asof, intervals, owners


def sim_parts(fitted_parts: DataFrame, part_types: DataFrame) -> DataFrame:
    """(sim, product_imei) for every fitted part of the SIM category; repeated parts repeat."""
    sim_types = part_types.filter(F.col("part_type_category_id") == config.SIM_PART_CATEGORY).select(
        "part_type_id", sim_supplier("name").alias("sim")
    )
    return fitted_parts.join(sim_types, "part_type_id", "inner").select("sim", "product_imei")


def ownership_links(links: DataFrame, entities: DataFrame, parts: DataFrame) -> DataFrame:
    """Links that may own a device, named and paired with each SIM part; `_end` is set for open links too."""
    names = entities.select("entity_id", F.col("name").alias("entity"))
    named = (
        links.join(names, "entity_id", "left")
        .filter(null_keeping_not_in("entity", config.EXCLUDED_ENTITIES))
        .withColumn("_end", F.coalesce(F.col("date_removed"), F.lit(config.OPEN_END).cast("timestamp_ntz")))
    )
    return named.join(parts, "product_imei", "left")


def owner_candidates(links: DataFrame, entities: DataFrame, parts: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Ownership links open at each month end, named and paired with each SIM part of the device.

    Links are named, filtered and paired with SIM parts before they are expanded over months, so
    the joins run on the links, not on the much larger link-month rows.  They are also dealt out by
    device before: the owner, state and model of a device-month are then found where its rows are, and
    only links are shuffled.  The number of partitions is given, as Spark would otherwise merge those
    that look small before they are expanded.
    """
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_device = ownership_links(links.repartition(partitions, "product_imei"), entities, parts)
    exploded = intervals.explode_months(by_device, "date_added", "_end", first, last)
    return exploded.select(
        "month", "product_imei", "link_id", "entity_id", "entity", "sim", "date_added", "date_removed"
    )


def multi_owner_devices(candidates: DataFrame) -> DataFrame:
    """Device-months with two or more candidate rows, with the number of distinct entities."""
    g = candidates.groupBy("month", "product_imei").agg(
        F.count(F.lit(1)).alias("candidates"), F.countDistinct("entity").alias("entities")
    )
    return g.filter(F.col("candidates") >= 2)


def resolve_owner(candidates: DataFrame) -> DataFrame:
    return owners.chosen_owner(owners.owner_groups(candidates))


def owner_history(links: DataFrame, entities: DataFrame, parts: DataFrame) -> DataFrame:
    """(product_imei, owned_from, owned_to, entity): every period in which one entity owned a device.

    The owner can change only when a link begins or ends.  These instants cut a device's time into
    spans; the owner rule picks each span's owner among the links that cover it, and neighbouring
    spans of one entity are joined.  `owned_to` is null for a period that has no end yet.  A device's
    links meet only its own spans, so the work grows with the links of single devices, not with the fleet.
    """
    open_links = ownership_links(links, entities, parts).filter("date_added < _end")
    device = Window.partitionBy("product_imei").orderBy("span")
    spans = (
        open_links.select("product_imei", F.explode(F.array("date_added", "_end")).alias("span")).distinct()
        .withColumn("span_end", F.lead("span").over(device)).filter("span_end is not null")
    )
    covering = (F.col("l.date_added") <= F.col("s.span")) & (F.col("l._end") >= F.col("s.span_end"))
    candidates = spans.alias("s").join(open_links.alias("l"), (F.col("l.product_imei") == F.col("s.product_imei")) & covering).select(
        F.struct("s.span", "s.span_end").alias("month"), "s.product_imei", "l.link_id", "l.entity_id", "l.entity", "l.sim", "l.date_added")
    owned = resolve_owner(candidates).select("product_imei", "month.span", "month.span_end", "entity")
    continues = F.lag("span_end").over(device).eqNullSafe(F.col("span")) & F.lag("entity").over(device).eqNullSafe(F.col("entity"))
    periods = owned.withColumn("begins", F.when(continues, 0).otherwise(1)).withColumn("period", F.sum("begins").over(device))
    until = F.max("span_end")
    return periods.groupBy("product_imei", "period").agg(
        F.min("span").alias("owned_from"),
        F.when(until < F.lit(config.OPEN_END).cast("timestamp_ntz"), until).alias("owned_to"),
        F.first("entity").alias("entity"),
    ).drop("period")


def latest_state_as_of(states: DataFrame, state_types: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each device's state at every month end: highest state_id created before the month end."""
    best = asof.latest_by_month(
        states, key="product_imei", order="state_id", created="created_at",
        payload=["current_state_type"], first=first, last=last,
    )
    names = state_types.select(F.col("state_type_id").alias("current_state_type"), F.col("name").alias("state"))
    return best.join(names, "current_state_type", "left").select(
        "month", "product_imei", "state_id", "current_state_type", "created_at", "state"
    )


def device_month_snapshot(owned: DataFrame, devices: DataFrame, product_types: DataFrame,
                          states: DataFrame) -> DataFrame:
    """Owner entity, SIM supplier, identifiers, model and state of each owned registered device.

    `owned` is resolve_owner's output and `states` latest_state_as_of's.  Devices missing from the
    register are dropped (their charges fall to fallback labels later).
    """
    models = product_types.select("product_type_id", F.col("name").alias("product"))
    dev = devices.join(models, "product_type_id", "left").select("product_imei", "imsi", "iccid", "product")
    st = states.select("month", "product_imei", "state")
    return (
        owned.select("month", "product_imei", "entity", "sim")
        .join(st, ["month", "product_imei"], "left")
        .join(dev, "product_imei", "inner")
        .select("month", "product_imei", "entity", "sim", "imsi", "iccid", "product", "state")
    )
