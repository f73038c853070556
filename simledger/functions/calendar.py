"""Billing calendar: the month spine, billing months of invoices and month labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import config


def as_date(d: dt.date | str) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def last_closed_month(as_of: dt.date | str) -> dt.date:
    """First day of the month before as_of's month: the latest month that is closed."""
    d = as_date(as_of)
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    return dt.date(y, m, 1)


def month_spine(spark: SparkSession, as_of: dt.date | str, first: dt.date = config.FIRST_MONTH) -> DataFrame:
    """Closed months from `first` to the month before as_of's month, with each month's end.

    `month` is the first day of the month and `month_end` the first instant of the next month,
    the moment at which ownership and state are read.
    """
    last = last_closed_month(as_of)
    df = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )
    return df.withColumn("month_end", month_end(F.col("month")))


def month_end(month: Column) -> Column:
    """First instant of the following month, as a naive timestamp."""
    return F.to_timestamp_ntz(F.date_format(F.add_months(month, 1), "yyyy-MM-dd"))


def month_of(ts: Column) -> Column:
    """First day of the month holding a timestamp or date."""
    return F.trunc(ts.cast("date"), "month")


def billing_month(issue_date: Column) -> Column:
    """An invoice bills the month before the month of its issue date."""
    return F.add_months(F.trunc(issue_date.cast("date"), "month"), -1)


def month_label(month: Column) -> Column:
    """The MM-yyyy label used in summary reports."""
    return F.date_format(month, "MM-yyyy")


def month_labels(month: Column) -> dict[str, Column]:
    """All the month renderings used in file and report names."""
    return {
        "compact": F.date_format(month, "yyyyMM"),
        "long": F.date_format(month, "yyyy-MM (MMM)"),
        "report": F.date_format(month, "MM-yyyy"),
        "short": F.date_format(month, "yy-MMM"),
    }
