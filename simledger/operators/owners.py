"""Choice of one owner per device and month end among its candidate ownership rows.

Rule: internal holders are demoted by tier (config.DEMOTED_ENTITIES); candidates are ordered by
tier ascending, date_added descending, then entity_id and sim ascending with nulls last.  The first
candidate owns the device if its tier is 0 or no other candidate shares its tier; otherwise the
device has no owner that month.  The choice is one group-by with partial aggregation, so a device
with very many candidate rows is combined map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import owner_tier

GROUP = ["month", "product_imei"]


def epoch_micros(ts: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")


def order_key(payload: list[str]) -> Column:
    """Struct whose minimum is the first candidate in the owner order; payload rides along."""
    return F.struct(
        F.col("tier").alias("tier"),
        (-epoch_micros("date_added")).alias("neg_added"),
        F.col("entity_id").isNull().alias("entity_null"),
        F.col("entity_id").alias("entity_key"),
        F.col("sim").isNull().alias("sim_null"),
        F.col("sim").alias("sim_key"),
        F.col("link_id").alias("link_key"),
        *[F.col(c).alias(c) for c in payload],
    )


def with_tier(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("tier", owner_tier("entity"))


def owner_groups(candidates: DataFrame) -> DataFrame:
    """Per (month, product_imei): first candidate, candidate count, lowest tier and its row count."""
    n = len(config.DEMOTED_ENTITIES)
    tiered = with_tier(candidates)
    per_tier = [F.count_if(F.col("tier") == t).alias(f"_t{t}") for t in range(n + 1)]
    g = tiered.groupBy(*GROUP).agg(
        F.min(order_key(["entity", "date_added"])).alias("first"),
        F.count(F.lit(1)).alias("candidates"),
        F.min("tier").alias("top_tier"),
        *per_tier,
    )
    top_rows = F.element_at(F.array(*[F.col(f"_t{t}") for t in range(n + 1)]), F.col("top_tier") + 1)
    return g.withColumn("top_tier_rows", top_rows).drop(*[f"_t{t}" for t in range(n + 1)])


def chosen_owner(groups: DataFrame) -> DataFrame:
    """Owner rows: the first candidate where its tier is 0 or it is alone in its tier."""
    keep = (F.col("top_tier") == 0) | (F.col("top_tier_rows") == 1)
    return groups.filter(keep).select(
        "month", "product_imei",
        F.col("first.link_key").alias("link_id"), F.col("first.entity_key").alias("entity_id"), "first.entity",
        F.col("first.sim_key").alias("sim"), "first.date_added",
    )


def emptied(groups: DataFrame) -> DataFrame:
    """Device-months whose candidates were all removed by the owner rule."""
    lost = (F.col("top_tier") > 0) & (F.col("top_tier_rows") > 1)
    return groups.filter(lost).select(
        "month", "product_imei", "candidates", F.col("top_tier").cast("int").alias("top_tier"),
        F.col("top_tier_rows").cast("bigint").alias("top_tier_rows"),
    )


def tie_cases(candidates: DataFrame) -> DataFrame:
    """Device-months where tier-0 candidates share the newest date_added, so only the tie-break decides."""
    tier0 = with_tier(candidates).filter(F.col("tier") == 0)
    pick = F.struct(
        F.col("entity_id").isNull().alias("en"), F.col("entity_id").alias("entity_id"),
        F.col("sim").isNull().alias("sn"), F.col("sim").alias("sim"),
    )
    per_date = tier0.groupBy(*GROUP, "date_added").agg(
        F.count(F.lit(1)).alias("tied"),
        F.countDistinct("entity_id").alias("distinct_entities"),
        F.min(pick).alias("pick"),
    )
    newest = per_date.groupBy(*GROUP).agg(F.max_by(F.struct("tied", "distinct_entities", "pick"), "date_added").alias("newest"))
    return newest.filter(F.col("newest.tied") >= 2).select(
        "month", "product_imei", "newest.tied", "newest.distinct_entities", "newest.pick.entity_id", "newest.pick.sim")
