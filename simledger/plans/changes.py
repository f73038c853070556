"""What changed: between two invoices, between two months, and between stored and rebuilt snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import currency_of, money_sum

SNAPSHOT_VALUES = ["entity", "sim", "imsi", "iccid", "product", "state"]


def reissued_invoice_changes(superseded: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per number, how the invoice chosen for a month differs from one it displaces.

    Both invoices of a pair need a fetched body.  Each invoice is first reduced to one row per
    number; its rows then count on one side of every pair that it belongs to, so numbers that only
    one invoice has, and the null number, need no outer join.
    """
    pairs = superseded.select("supplier", "month", "invref", "chosen_invref").distinct()
    fetched = bodies.select("supplier", "invref").distinct()
    pairs = pairs.join(fetched, ["supplier", "invref"], "left_semi").join(
        fetched.withColumnRenamed("invref", "chosen_invref"), ["supplier", "chosen_invref"], "left_semi")
    lines = bodies.select("supplier", "invref", F.explode("lines").alias("line")).filter(F.col("line").isNotNull())
    charges = lines.groupBy("supplier", "invref", F.col("line.ctn").alias("ctn")).agg(
        F.count("*").alias("n"), F.sum(F.col("line.nettotal").try_cast(config.MONEY)).alias("sum"))
    none = F.lit(0).cast(config.MONEY)
    key = ["supplier", "month", "invref", "chosen_invref", "ctn"]
    displaced = pairs.join(charges, ["supplier", "invref"]).select(
        *key, F.col("n").alias("lines"), F.lit(0).alias("chosen_lines"), F.col("sum").alias("billed"), none.alias("chosen_billed"))
    chosen = pairs.join(charges.withColumnRenamed("invref", "chosen_invref"), ["supplier", "chosen_invref"]).select(
        *key, F.lit(0).alias("lines"), F.col("n").alias("chosen_lines"), none.alias("billed"), F.col("sum").alias("chosen_billed"))
    both = displaced.unionByName(chosen).groupBy(*key).agg(
        F.sum("lines").alias("lines"), F.sum("chosen_lines").alias("chosen_lines"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(config.MONEY).alias(c) for c in ["billed", "chosen_billed"]])
    return both.filter("lines != chosen_lines or billed != chosen_billed").withColumn(
        "difference", (F.col("chosen_billed") - F.col("billed")).cast(config.MONEY))


def cost_change_drivers(items: DataFrame) -> DataFrame:
    """Each entity's cost change from one month to the next, split into devices gained, lost and changed.

    Every device cost counts once as its month's and once as the next month's earlier cost, so the
    two are compared by one grouping.  Months count where the supplier has rows in both.  Charges
    without a device together count as one device.
    """
    costs = items.groupBy("supplier", "month", "entity", "product_imei").agg(
        money_sum("total").alias("cost"))
    sides = F.array(F.struct("month", F.lit(True).alias("now")), F.struct(F.add_months("month", 1).alias("month"), F.lit(False).alias("now")))
    rows = costs.withColumn("side", F.explode(sides)).select("supplier", "side.month", "entity", "product_imei", "side.now", "cost")
    device = rows.groupBy("supplier", "month", "entity", "product_imei").agg(
        F.bool_or("now").alias("has"), F.bool_or(~F.col("now")).alias("had"),
        F.sum(F.when(F.col("now"), F.col("cost")).otherwise(0)).alias("cost"),
        F.sum(F.when(F.col("now"), 0).otherwise(F.col("cost"))).alias("earlier"))
    gained, lost, change = ~F.col("had"), ~F.col("has"), F.col("cost") - F.col("earlier")

    def money(amount: F.Column) -> F.Column:
        return F.sum(amount).cast(config.MONEY)

    entity = device.groupBy("supplier", "month", "entity").agg(
        money(F.col("earlier")).alias("previous_total"), money(F.col("cost")).alias("total"),
        money(F.when(gained, change).otherwise(0)).alias("gained"), money(F.when(lost, change).otherwise(0)).alias("lost"),
        money(F.when(gained | lost, 0).otherwise(change)).alias("changed"),
        F.count_if(gained).alias("devices_gained"), F.count_if(lost).alias("devices_lost"),
        F.bool_or("has").alias("_has"), F.bool_or("had").alias("_had"))
    entities = Window.partitionBy("supplier", "month")
    both = entity.withColumn("_both", F.bool_or("_has").over(entities) & F.bool_or("_had").over(entities)).filter("_both")
    return both.select("supplier", "month", "entity", currency_of("supplier").alias("currency"), "previous_total", "total",
                       "gained", "lost", "changed", "devices_gained", "devices_lost")


def snapshot_drift(stored: DataFrame, rebuilt: DataFrame, spine: DataFrame) -> DataFrame:
    """Device-months whose stored snapshot differs from a rebuild, for closed months with stored rows."""
    kept = stored.join(spine.select("month"), "month", "left_semi")
    fresh = rebuilt.join(kept.select("month").distinct(), "month", "left_semi")

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("month", "product_imei", F.struct(*SNAPSHOT_VALUES).alias(name))

    old, new = side(kept, "old"), side(fresh, "new")
    both = old.join(new, ["month", "product_imei"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    values = [c for v in SNAPSHOT_VALUES for c in (F.col(f"old.{v}").alias(f"stored_{v}"), F.col(f"new.{v}").alias(v))]
    return both.select("month", "product_imei", change.alias("change"), *values)
