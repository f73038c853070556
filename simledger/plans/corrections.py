"""Finished reports whose invoice landed later: find them and make them again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.columns import money_sum
from simledger.plans import backfill, reports
from simledger.sources.invoices import tag_paths
from simledger.sources.store import MonthStore

CORRECTED_SCHEMA = ("supplier string, month date, finished_at timestamp_ntz, last_landed_at timestamp_ntz, late_files bigint, "
                    f"itemised_rows bigint, summary_rows bigint, total {config.MONEY}")


def last_finish(finished_reports: DataFrame, store: MonthStore) -> DataFrame:
    """When each supplier's month was last reported, here or before: supplier, month and finished_at."""
    here = store.commits.filter(F.col("table") == "finished").select("supplier", "month", F.col("at").alias("finished_at"))
    return finished_reports.select("supplier", "month", "finished_at").unionByName(here).groupBy("supplier", "month").agg(
        F.max("finished_at").alias("finished_at"))


def outdated_reports(finished: DataFrame, landings: DataFrame, spine: DataFrame) -> DataFrame:
    """Finished suppliers' months of which a file landed after their report, with the last landing and the late files."""
    late = tag_paths(landings).filter(F.col("supplier").isNotNull()).join(finished, ["supplier", "month"])
    return late.filter(F.col("landed_at") > F.col("finished_at")).join(spine.select("month"), "month", "left_semi").groupBy(
        "supplier", "month", "finished_at").agg(F.max("landed_at").alias("last_landed_at"), F.count_distinct("file_path").alias("late_files"))


def correct_reports(spark: SparkSession, root: str, outdated: DataFrame,
                    makers: Callable[[], Mapping[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Make outdated reports again; return what was replaced, and the new rows and total.

    `makers()` returns each supplier's itemised report.  An itemised report, its summary and the new
    finish become current together.  After a stop the old report still stands and is outdated still, so the
    next run makes it again.  The new finish is never before the last landing, whatever the clock says.
    """
    rows = outdated.collect()  # a row for each supplier and month at most
    if not rows:
        return spark.createDataFrame([], CORRECTED_SCHEMA)
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    finish = {(r["supplier"], r["month"]): max(now, r["last_landed_at"]) for r in rows}
    itemise = makers()
    pairs = sorted(finish)
    summary = {(m.supplier, m.month): m.rows for m in backfill.write_reports(spark, root, itemise, pairs, finish)}
    store = MonthStore(spark, root)
    items = {(m.supplier, m.month): m.rows for m in store.held("finished")}
    stored = {s: store.read(f"itemised/{s}", itemise[s]().schema).filter(F.col("month").isin([m for of, m in pairs if of == s]))
              for s in {s for s, _ in pairs}}
    totals = {(r["supplier"], r["month"]): r["total"] for r in
              reports.stacked(stored).groupBy("supplier", "month").agg(money_sum("total").alias("total")).collect()}
    return spark.createDataFrame([
        (*pair, r["finished_at"], r["last_landed_at"], r["late_files"], items[pair], summary[pair], totals.get(pair, Decimal(0)))
        for r in rows for pair in [(r["supplier"], r["month"])]], CORRECTED_SCHEMA)
