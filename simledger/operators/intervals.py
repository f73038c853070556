"""Interval join of validity periods against month ends, as an explode instead of a range join.

A period [start, end) is open at a month end E when start < E < end.  Rather than joining every
period with every month (a nested-loop join), each period is expanded into exactly the months
whose end it covers, clamped to the requested range.  The work is linear in the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger.functions import calendar


def covered_months(start: Column, end: Column, first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """First and last month M (first day) with start < month_end(M) < end, clamped to [first, last].

    month_end(M) > start holds from the month of start on; month_end(M) < end holds up to the
    month before the month holding the instant just before end.
    """
    lo = F.greatest(calendar.month_of(start), F.lit(first))
    hi = F.least(F.add_months(calendar.month_of(end - F.expr("interval 1 microsecond")), -1), F.lit(last))
    return lo, hi


def explode_months(df: DataFrame, start: str, end: str, first: dt.date, last: dt.date,
                   month_col: str = "month") -> DataFrame:
    """One row per input row and month it is open at month end; rows open at no month vanish.

    A null start never qualifies; the caller replaces a null end by its open-ended value.
    """
    lo, hi = covered_months(F.col(start), F.col(end), first, last)
    return (
        df.withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col("_lo") <= F.col("_hi")))
        .withColumn(month_col, F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 month"))))
        .drop("_lo", "_hi")
    )
