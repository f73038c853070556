"""Charges for SIMs that nobody uses: idle SIMs, and SIMs of devices that are not in service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import currency_of, money_sum
from simledger.operators import asof

ACTIVE = "Active"
# Charges that are due whether or not a SIM is used.
ESEYE_STANDING_ITEMS = ["Service", "Activation"]
VODAFONE_STANDING_CHARGES = ["Recurring Charge", "Non Recurring Charge"]


def _unused(*usage: str) -> Column:
    """True where every usage column is null or 0."""
    out = F.lit(True)
    for c in usage:
        out = out & (F.coalesce(F.col(c), F.lit(0)) == 0)
    return out


def billed_sim_rows(wl_lines: DataFrame, aeris_by_imsi: DataFrame, eseye_by_item: DataFrame, vodafone_by_usage: DataFrame) -> DataFrame:
    """(supplier, month, ref, idle, cost) of every billed row; `idle` where the row shows no use."""

    def rows(frame: DataFrame, supplier: Column, ref: str, idle: Column, cost: str) -> DataFrame:
        return frame.select(supplier.alias("supplier"), "month", F.col(ref).alias("ref"), idle.alias("idle"), F.col(cost).alias("cost"))

    return (
        rows(wl_lines, F.col("supplier"), "ctn", _unused("gprs_usage", "sms_usage"), "nettotal")
        .unionByName(rows(aeris_by_imsi, F.lit("Aeris"), "imsi", _unused("pkt_kb", "sms_mo_msgs", "sms_mt_msgs"), "total"))
        .unionByName(rows(eseye_by_item, F.lit("Eseye"), "iccid", F.col("item_ref").isin(ESEYE_STANDING_ITEMS), "amount"))
        .unionByName(rows(vodafone_by_usage, F.lit("Vodafone"), "imsi", F.col("usage_type_desc").isin(VODAFONE_STANDING_CHARGES), "net_charge"))
        .filter(F.col("ref").isNotNull())
    )


def idle_sim_costs(billed: DataFrame, landed_months: DataFrame, min_months: int) -> DataFrame:
    """SIMs in their supplier's latest invoice whose last `min_months` or more billed months show no use.

    Rows are reduced to one per SIM and month first, so the window over a SIM holds at most its months.
    """
    months = billed.groupBy("supplier", "ref", "month").agg(F.bool_and("idle").alias("idle"), money_sum("cost").alias("cost"))
    last_used = F.max(F.when(~F.col("idle"), F.col("month"))).over(Window.partitionBy("supplier", "ref"))
    runs = (
        months.withColumn("last_used", last_used)
        .filter(F.col("last_used").isNull() | (F.col("month") > F.col("last_used")))
        .groupBy("supplier", "ref")
        .agg(F.min("month").alias("idle_since"), F.max("month").alias("latest"), F.count("*").alias("months"), money_sum("cost").alias("cost"))
        .filter((F.col("months") >= min_months) & (F.col("cost") != 0))
    )
    latest = landed_months.groupBy("supplier").agg(F.max("month").alias("latest"))
    return runs.join(latest, ["supplier", "latest"], "left_semi").select(
        "supplier", "ref", "idle_since", "months", "cost", currency_of("supplier").alias("currency"))


def active_periods(states: DataFrame, state_types: DataFrame) -> DataFrame:
    """(product_imei, active_from, active_until) of the times a device's state was 'Active'.

    A state applies after its creation, until a state with a higher id is created, that instant
    included; `active_until` is null while it still applies.  A state that arrives after one with a
    higher id never applies.
    """
    device = Window.partitionBy("product_imei").orderBy("created_at")
    changes = (
        states.filter(F.col("created_at").isNotNull())
        .groupBy("product_imei", "created_at").agg(F.max(F.struct("state_id", "current_state_type")).alias("state"))
        .withColumn("highest", F.max("state.state_id").over(device.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("highest").isNull() | (F.col("state.state_id") > F.col("highest")))
        .withColumn("active_until", F.lead("created_at").over(device))
    )
    active = state_types.filter(F.col("name") == ACTIVE).select(F.col("state_type_id").alias("type"))
    return changes.withColumn("type", F.col("state.current_state_type")).join(active, "type", "left_semi").select(
        "product_imei", F.col("created_at").alias("active_from"), "active_until")


def inactive_device_costs(items: DataFrame, periods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Charges per supplier, month and device where the device was active at no instant of the month.

    A device's active periods never overlap, so the last one that began before the month's end tells
    both whether the device was active in the month and until when it was active before.
    """
    costs = items.filter(F.col("product_imei").isNotNull()).groupBy("supplier", "month", "product_imei").agg(
        F.min("entity").alias("entity"), F.min("state").alias("state"), money_sum("total").alias("total")).filter("total > 0")
    periods = periods.withColumn("created", F.col("active_from"))
    began = asof.latest_by_month(periods, "product_imei", "active_from", "created", ["active_until"], first, last)
    known = began.select("month", "product_imei", F.lit(True).alias("was_active"), "active_until")
    start = F.col("month").cast("timestamp_ntz")
    return (
        costs.join(known, ["month", "product_imei"], "left")
        .filter(F.col("was_active").isNull() | (F.col("active_until") < start))
        .select("supplier", "month", "product_imei", "entity", "state", "active_until", F.col("total").cast(config.MONEY).alias("total"),
                currency_of("supplier").alias("currency"))
    )
