"""As-of lookup of an event log at every month end.

For each key and month M, the answer is the event with the highest id among events created
before month_end(M).  Events are first reduced to the best one per key and creation month (a
partially aggregated group-by, so a key with a huge log is combined map-side), then a running
maximum over months carries the best event forward.  Each key's run holds at most one row per
month, so the window stays small whatever the log size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simledger.functions import calendar


def latest_by_month(events: DataFrame, key: str, order: str, created: str, payload: list[str],
                    first: dt.date, last: dt.date) -> DataFrame:
    """Rows (month, key, order, *payload, created) for months first..last where the key has an event.

    The event chosen for month M has the highest `order` among events with created < month_end(M);
    events with a null creation time never qualify.  Months before a key's first qualifying event
    have no row.
    """
    best_struct = F.struct(F.col(order), *[F.col(c) for c in payload], F.col(created))
    bucket = (
        events.filter(F.col(created).isNotNull() & F.col(key).isNotNull() & F.col(order).isNotNull())
        .withColumn("_m", F.greatest(calendar.month_of(F.col(created)), F.lit(first)))
        .filter(F.col("_m") <= F.lit(last))
        .groupBy(key, "_m")
        .agg(F.max(best_struct).alias("_best"))
    )
    w = Window.partitionBy(key).orderBy("_m")
    run = (
        bucket.withColumn("_run", F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead("_m").over(w))
        .withColumn("_until", F.coalesce(F.add_months(F.col("_next"), -1), F.lit(last)))
        .withColumn("month", F.explode(F.sequence(F.col("_m"), F.col("_until"), F.expr("interval 1 month"))))
    )
    return run.select("month", key, *[F.col(f"_run.{c}").alias(c) for c in [order, *payload, created]])
