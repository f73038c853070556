"""Summaries and reviews over the itemised reports of all suppliers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.calendar import month_label
from simledger.functions.columns import currency_of, money_sum, row_total

GROUP_KEYS = ["entity", "product", "state", "tariff"]
AMOUNTS = ["rental", "sms", "data", "total"]
SUMMARY_COLUMNS = ["entity", "supplier", "product", "state", "tariff", "count", "rental", "sms", "data", "total",
                   "month", "month_label", "currency"]
SUMMARY_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'count' else 'date' if c == 'month' else config.MONEY if c in AMOUNTS else 'string'}"
                           for c in SUMMARY_COLUMNS)
COMMON = ["supplier", "month", "product_imei", "entity", "product", "state", "tariff", "rental", "data", "sms", "total"]


def stacked(itemised: Mapping[str, DataFrame]) -> DataFrame:
    """The common columns of every supplier's itemised rows, stacked with a supplier column."""
    out = None
    for supplier, df in itemised.items():
        part = df.withColumn("supplier", F.lit(supplier)).select(*COMMON)
        out = part if out is None else out.unionByName(part)
    return out


def cost_summary(items: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Per supplier, month, entity, product, state and tariff: summed amounts and non-null totals.

    Rows with a null group key are left out unless `keep_null_keys` is set.
    """
    rows = items if keep_null_keys else items.dropna(subset=GROUP_KEYS)
    g = rows.groupBy("supplier", "month", *GROUP_KEYS).agg(
        F.count("total").alias("count"),
        money_sum("rental").alias("rental"),
        money_sum("sms").alias("sms"),
        money_sum("data").alias("data"),
        money_sum("total").alias("total"),
    )
    return g.withColumn("month_label", month_label(F.col("month"))).withColumn(
        "currency", currency_of("supplier")
    ).select(*SUMMARY_COLUMNS)


def tariff_month_costs(summary: DataFrame) -> DataFrame:
    return summary.groupBy("supplier", "month", "tariff", "currency").agg(
        F.sum("count").cast("bigint").alias("count"),
        *[F.sum(c).cast(config.MONEY).alias(c) for c in ["rental", "data", "sms", "total"]],
    ).select("supplier", "month", "tariff", "currency", "count", "rental", "data", "sms", "total")


def entity_month_costs(summary: DataFrame) -> DataFrame:
    return summary.groupBy("entity", "month", "currency").agg(
        F.countDistinct("supplier").alias("suppliers"),
        F.sum("count").cast("bigint").alias("devices"),
        *[F.sum(c).cast(config.MONEY).alias(c) for c in ["rental", "data", "sms", "total"]],
    )


def top_cost_entities(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k most expensive entities per supplier and month (ties by entity, binary order)."""
    per = summary.groupBy("supplier", "month", "entity").agg(F.sum("total").cast(config.MONEY).alias("total"))
    w = Window.partitionBy("supplier", "month").orderBy(F.col("total").desc(), F.col("entity").asc_nulls_last())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("supplier", "month", "rank", "entity", "total")
    )


def device_lifetime_cost(items: DataFrame) -> DataFrame:
    g = items.filter(F.col("product_imei").isNotNull()).groupBy("product_imei", "supplier").agg(
        F.countDistinct("month").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        money_sum("total").alias("total"),
    )
    return g.withColumn("currency", currency_of("supplier")).select(
        "product_imei", "supplier", "currency", "months", "first_month", "last_month", "total"
    )


def unattributed_charges(items: DataFrame) -> DataFrame:
    return items.filter(F.col("product_imei").isNull()).groupBy("supplier", "month", "entity").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("total").alias("total")
    )


def summary_reconciliation(items: DataFrame) -> DataFrame:
    """Itemised totals against what the summary keeps of them: rows with all its group keys."""
    dropped = F.array_contains(F.array(*[F.col(c).isNull() for c in GROUP_KEYS]), True)
    return items.groupBy("supplier", "month").agg(
        money_sum("total").alias("itemised_total"),
        money_sum(F.when(~dropped, F.col("total"))).alias("summary_total"),
        money_sum(F.when(dropped, F.col("total"))).alias("dropped_total"),
        F.count_if(dropped).alias("dropped_rows"),
    )


def attribution_reconciliation(billed: DataFrame, items: DataFrame) -> DataFrame:
    """`billed` holds (supplier, month, total) at the grain the supplier bills."""
    b = billed.groupBy("supplier", "month").agg(money_sum("total").alias("billed_total"))
    it = items.groupBy("supplier", "month").agg(money_sum("total").alias("itemised_total"))
    j = it.join(b, ["supplier", "month"], "left").withColumn(
        "billed_total", F.coalesce(F.col("billed_total"), F.lit(0).cast(config.MONEY))
    )
    return j.select(
        "supplier", "month", currency_of("supplier").alias("currency"), "billed_total", "itemised_total",
        (F.col("itemised_total") - F.col("billed_total")).cast(config.MONEY).alias("extra_total"),
    )


def approx_cost_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the itemised totals per supplier and month (exact n)."""
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = items.filter(F.col("total").isNotNull()).groupBy("supplier", "month").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select("supplier", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def unbilled_owned_devices(snapshot: DataFrame, landed: DataFrame, items: DataFrame) -> DataFrame:
    """Active owned devices whose supplier invoiced the month without charging them."""
    active = snapshot.filter((F.col("state") == "Active") & F.col("sim").isNotNull())
    invoiced = landed.select(F.col("supplier").alias("sim"), "month").distinct()
    charged = items.filter(F.col("product_imei").isNotNull()).select(
        F.col("supplier").alias("sim"), "month", "product_imei"
    )
    return (
        active.join(invoiced, ["sim", "month"], "left_semi")
        .join(charged, ["sim", "month", "product_imei"], "left_anti")
        .select("month", "product_imei", "entity", "sim", "imsi", "iccid")
    )


def wl_unknown_ctns(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """WL and Intelligent lines whose billed number is on no SIM of that supplier's list."""
    known = inventory.filter(F.col("ctn").isNotNull()).select(F.col("list").alias("supplier"), "ctn").distinct()
    unknown = lines.join(known, ["supplier", "ctn"], "left_anti")
    return unknown.groupBy("month", "supplier", "ctn").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("nettotal").alias("nettotal")
    )


def invoice_total_mismatch(wl_lines: DataFrame, aeris: DataFrame) -> DataFrame:
    """Billed totals that differ from the sum of their parts (nulls in parts count as 0)."""
    wl = wl_lines.select(
        "supplier", "month", F.col("ctn").alias("ref"), "file_path", "line_no",
        F.col("nettotal").alias("billed"),
        row_total("rental", "gprs", "gprsroam", "sms", "smsroam").alias("parts"),
    )
    ae = aeris.select(
        F.lit("Aeris").alias("supplier"), "month", F.col("imsi").alias("ref"),
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("total").alias("billed"), row_total("rental", "data", "sms_mo", "sms_mt").alias("parts"),
    )
    both = wl.unionByName(ae)
    return both.filter(F.col("billed").isNull() | (F.col("billed") != F.col("parts"))).withColumn(
        "difference", (F.col("billed") - F.col("parts")).cast(config.MONEY)
    )
