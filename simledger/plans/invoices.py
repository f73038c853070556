"""From parsed invoice lines to itemised reports: clean, consolidate, pivot and attribute.

Lines are consolidated per SIM and month before they meet the snapshot, so the join carries one
row per billed SIM.  Order-dependent values ("first listed") use the invoice position, never the
physical order of a scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import (
    add_nullable,
    first_digit_run,
    money_sum,
    null_keeping_not_in,
    row_total,
    strip_apostrophes,
    unwrap_formula_text,
)
from simledger.operators.ordering import first_non_null
from simledger.sources.invoices import invoice_pos

MONEY = config.MONEY


def _whole_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- Aeris


def aeris_billable_lines(parsed: DataFrame) -> DataFrame:
    """Drop provisioning-only and trial-plan lines (tested on the raw text), then unwrap values."""
    keep = null_keeping_not_in("bill_status", config.AERIS_EXCLUDED_STATUSES) & null_keeping_not_in(
        "rate_plan_name", config.AERIS_TRIAL_PLANS
    )
    return parsed.filter(keep).select(
        "month", "file_path", "line_no",
        unwrap_formula_text("imsi").alias("imsi"),
        first_digit_run("iccid").alias("iccid"),
        unwrap_formula_text("rate_plan_name").alias("tariff"),
        "home_zone", "zone_name",
        unwrap_formula_text("pool_name").alias("pool_name"),
        "bill_status", "total_device_charges", "total_monthly_charges", "bill_total_traffic_charges",
        "bill_sms_mt_msgs", "bill_sms_mo_msgs", "bill_sms_mt_traffic_charges", "bill_sms_mo_traffic_charges",
        "bill_pkt_kb", "file_rank",
    )


def aeris_by_imsi(billable: DataFrame) -> DataFrame:
    """One row per month and IMSI: charges summed, descriptive values first listed."""
    pos = invoice_pos()
    g = billable.filter(F.col("imsi").isNotNull()).groupBy("month", "imsi").agg(
        *[first_non_null(c, pos).alias(c) for c in ["iccid", "tariff", "home_zone", "zone_name", "pool_name", "bill_status"]],
        money_sum("total_device_charges").alias("total"),
        money_sum("total_monthly_charges").alias("rental"),
        money_sum("bill_total_traffic_charges").alias("data"),
        money_sum("bill_sms_mo_traffic_charges").alias("sms_mo"),
        money_sum("bill_sms_mt_traffic_charges").alias("sms_mt"),
        _whole_sum("bill_sms_mo_msgs").alias("sms_mo_msgs"),
        _whole_sum("bill_sms_mt_msgs").alias("sms_mt_msgs"),
        money_sum("bill_pkt_kb").alias("pkt_kb"),
    )
    return g


# ---------------------------------------------------------------- Eseye


def eseye_by_item(parsed: DataFrame) -> DataFrame:
    """One row per month, item type and ICCID: amounts summed, tariff and currency first listed."""
    pos = invoice_pos()
    clean = parsed.withColumn("iccid", strip_apostrophes("iccid")).withColumn(
        "package_id", strip_apostrophes("package_id")
    )
    return (
        clean.filter(F.col("item_ref").isNotNull() & F.col("iccid").isNotNull())
        .groupBy("month", "item_ref", "iccid")
        .agg(
            money_sum("quantity").alias("quantity"),
            money_sum("rate").alias("rate"),
            money_sum("amount").alias("amount"),
            first_non_null("package_id", pos).alias("tariff"),
            first_non_null("currency", pos).alias("currency"),
        )
    )


def _category_sum(value: str, item_col: str, items: list[str]) -> F.Column:
    """Sum of `value` over the rows of the given item types; null when none is present."""
    return F.sum(F.when(F.col(item_col).isin(items), F.col(value))).cast(MONEY)


def _items_of(categories: dict[str, str], category: str) -> list[str]:
    return [k for k, v in categories.items() if v == category]


def eseye_charge_pivot(by_item: DataFrame) -> DataFrame:
    """Rental, data and SMS amounts per ICCID and month from the recognised item types."""
    cats = config.ESEYE_CATEGORIES
    g = (
        by_item.filter(F.col("item_ref").isin(list(cats)))
        .groupBy("month", "iccid")
        .agg(
            *[_category_sum("amount", "item_ref", _items_of(cats, c)).alias(c) for c in ["rental", "data", "sms"]],
            F.max(F.when(F.col("item_ref") == "Service", F.col("tariff"))).alias("tariff"),
            F.max(F.when(F.col("item_ref") == "Service", F.lit("Service"))).alias("item_ref"),
        )
    )
    return g.select("month", "iccid", "item_ref", "tariff", "rental", "data", "sms",
                    row_total("rental", "data", "sms").alias("total"))


def eseye_usage_pivot(by_item: DataFrame) -> DataFrame:
    """Quantities and rates per category, which the itemised report leaves out."""
    cats = config.ESEYE_CATEGORIES
    aggs = []
    for label, cat in [("service", "rental"), ("data", "data"), ("sms", "sms")]:
        for v in ["quantity", "rate"]:
            aggs.append(_category_sum(v, "item_ref", _items_of(cats, cat)).alias(f"{label}_{v}"))
    return by_item.filter(F.col("item_ref").isin(list(cats))).groupBy("month", "iccid").agg(*aggs)


# ---------------------------------------------------------------- Vodafone


def vodafone_by_usage(parsed: DataFrame) -> DataFrame:
    """One row per month, IMSI and usage type: net charge summed, tariff and product first listed."""
    pos = invoice_pos()
    return (
        parsed.filter(F.col("imsi").isNotNull() & F.col("usage_type_desc").isNotNull())
        .groupBy("month", "imsi", "usage_type_desc")
        .agg(
            money_sum("net_charge").alias("net_charge"),
            first_non_null("tariff_name", pos).alias("tariff"),
            first_non_null("product", pos).alias("product"),
        )
    )


def vodafone_charge_pivot(by_usage: DataFrame) -> DataFrame:
    """Rental, data and SMS per IMSI and month; the tariff of the usage type that sorts first."""
    cats = config.VODAFONE_CATEGORIES
    g = by_usage.groupBy("month", "imsi").agg(
        F.min_by("tariff", "usage_type_desc").alias("tariff"),
        *[_category_sum("net_charge", "usage_type_desc", _items_of(cats, c)).alias(c) for c in ["rental", "data", "sms"]],
    )
    return g.select("month", "imsi", "tariff", "rental", "data", "sms", row_total("rental", "data", "sms").alias("total"))


# ---------------------------------------------------------------- attribution


def snapshot_for(snapshot: DataFrame, supplier: str | None) -> DataFrame:
    """Snapshot rows of devices whose SIM part is the supplier's (all rows when None)."""
    return snapshot if supplier is None else snapshot.filter(F.col("sim") == supplier)


def attribute(items: DataFrame, snapshot: DataFrame, key: str, supplier: str | None,
              device_cols: list[str]) -> DataFrame:
    """Left join charges to month-end devices on (month, key); null keys never match.

    A charge whose key several devices carry repeats once per device, as the billing contract
    gives no way to tell them apart.  Stored snapshots compress so well that a whole fleet's files look
    small enough to broadcast; the merge join keeps them off the driver.
    """
    dev = snapshot_for(snapshot, supplier).filter(F.col(key).isNotNull()).select("month", key, *device_cols)
    return items.join(dev.hint("merge"), ["month", key], "left")


def fill_fallback(df: DataFrame, fallback: config.Fallback) -> DataFrame:
    labels = {"entity": fallback.entity, "state": fallback.state, "product": fallback.product}
    if fallback.tariff is not None:
        labels["tariff"] = fallback.tariff
    return df.fillna(labels)


WL_COLUMNS = ["month", "file_path", "line_no", "ctn", "rental", "data", "data_usage", "sms", "sms_usage", "total",
              "iccid", "imsi", "status", "tariff", "mno_account", "product_imei", "entity", "sim", "product", "state"]
INTELLIGENT_COLUMNS = [c for c in WL_COLUMNS if c != "imsi"]
AERIS_COLUMNS = ["month", "imsi", "iccid", "tariff", "rental", "data", "sms", "total", "sms_mo", "sms_mt", "home_zone",
                 "zone_name", "pool_name", "bill_status", "sms_mt_msgs", "sms_mo_msgs", "pkt_kb", "product_imei",
                 "entity", "sim", "product", "state"]
ESEYE_COLUMNS = ["month", "item_ref", "iccid", "tariff", "rental", "data", "sms", "total", "entity", "product_imei",
                 "state", "product"]
VODAFONE_COLUMNS = ["month", "imsi", "tariff", "rental", "data", "sms", "total", "product_imei", "entity", "sim",
                    "iccid", "product", "state"]


def itemise_wl_layout(lines: DataFrame, inventory: DataFrame, snapshot: DataFrame, supplier: str) -> DataFrame:
    """WL or Intelligent: each invoice line with SIM inventory details and its month-end device.

    The SIM list grows with the fleet, and as a broadcast it takes several times its shuffled size on the
    driver, so lines meet it in a merge join.
    """
    spec = config.SUPPLIER_SPECS[supplier]
    inv = inventory.filter((F.col("list") == supplier) & F.col("ctn").isNotNull()).select(
        "ctn", "iccid", "imsi", "status", "tariff", "mno_account"
    )
    charged = (
        lines.filter(F.col("supplier") == supplier)
        .join(inv.hint("merge"), "ctn", "left")
        .select(
            "month", "file_path", "line_no", "ctn", "rental",
            add_nullable("gprs", "gprsroam").alias("data"),
            F.col("gprs_usage").alias("data_usage"),
            add_nullable("sms", "smsroam").alias("sms"),
            "sms_usage",
            F.col("nettotal").alias("total"),
            "iccid", "imsi", "status", "tariff", "mno_account",
        )
    )
    key = spec.device_key
    device_cols = ["product_imei", "entity", "sim", "product", "state"]
    out = attribute(charged, snapshot, key, supplier, device_cols)
    cols = WL_COLUMNS if supplier == "WL" else INTELLIGENT_COLUMNS
    return fill_fallback(out, spec.fallback).select(*cols)


def itemise_aeris(by_imsi: DataFrame, snapshot: DataFrame) -> DataFrame:
    spec = config.SUPPLIER_SPECS["Aeris"]
    items = by_imsi.withColumn("sms", row_total("sms_mo", "sms_mt"))
    out = attribute(items, snapshot, "imsi", "Aeris", ["product_imei", "entity", "sim", "product", "state"])
    return fill_fallback(out, spec.fallback).select(*AERIS_COLUMNS)


def itemise_eseye(pivot: DataFrame, snapshot: DataFrame) -> DataFrame:
    spec = config.SUPPLIER_SPECS["Eseye"]
    out = attribute(pivot, snapshot, "iccid", "Eseye", ["product_imei", "entity", "product", "state"])
    return fill_fallback(out, spec.fallback).select(*ESEYE_COLUMNS)


def itemise_vodafone(pivot: DataFrame, snapshot: DataFrame) -> DataFrame:
    spec = config.SUPPLIER_SPECS["Vodafone"]
    out = attribute(pivot, snapshot, "imsi", None, ["product_imei", "entity", "sim", "iccid", "product", "state"])
    return fill_fallback(out, spec.fallback).select(*VODAFONE_COLUMNS)
