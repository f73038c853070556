"""Invoice lists and landed files: what to fetch, what is missing, what is pending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.calendar import billing_month


def _compact(month: F.Column) -> F.Column:
    return F.date_format(month, "yyyyMM")


def invoice_file_name(month: F.Column, supplier: F.Column) -> F.Column:
    return F.format_string("%s_invoice_%s.csv", _compact(month), supplier)


def invoice_file_path(month: F.Column, supplier: F.Column) -> F.Column:
    return F.format_string("invoices/%s/csv/%s", supplier, invoice_file_name(month, supplier))


def normalised_catalog(catalog: DataFrame) -> DataFrame:
    """Reference with '/' replaced by '-', compact date, billing month and target file name."""
    issue = F.to_date(F.col("date"), "yyyy-MM-dd")
    month = billing_month(issue)
    return catalog.select(
        "position", "supplier",
        F.translate("invref", "/", "-").alias("invref"),
        F.regexp_replace("date", "-", "").alias("date"),
        month.alias("month"),
        invoice_file_name(month, F.col("supplier")).alias("file_name"),
    )


def first_listed(normalised: DataFrame) -> DataFrame:
    """Per supplier and billing month, the entry with the smallest list position."""
    g = normalised.groupBy("supplier", "month").agg(F.min(F.struct("position", "invref", "date")).alias("_c"))
    return g.select("supplier", "month", F.col("_c.position").alias("position"),
                    F.col("_c.invref").alias("invref"), F.col("_c.date").alias("date"))


def ingest_plan(normalised: DataFrame, landed_months: DataFrame) -> DataFrame:
    """Listed invoices to fetch: first listed per supplier-month whose month has no landed file."""
    chosen = first_listed(normalised).join(landed_months, ["supplier", "month"], "left_anti")
    return chosen.select(
        "supplier", "month", "invref", "date", invoice_file_path(F.col("month"), F.col("supplier")).alias("file_path")
    )


def superseded(normalised: DataFrame) -> DataFrame:
    """Entries that lose to an earlier-listed invoice of the same supplier and billing month."""
    chosen = first_listed(normalised).select("supplier", "month", F.col("invref").alias("chosen_invref"))
    return (
        normalised.join(chosen, ["supplier", "month"], "inner")
        .filter(F.col("invref") != F.col("chosen_invref"))
        .select("position", "supplier", "month", "invref", "chosen_invref")
    )


def missing_months(landed_months: DataFrame, last: dt.date, normalised: DataFrame) -> DataFrame:
    """Closed months (up to `last`) after a supplier's first landed month that have no landed file."""
    starts = landed_months.groupBy("supplier").agg(F.min("month").alias("start"))
    expected = (
        starts.filter(F.col("start") <= F.lit(last))
        .select("supplier", F.explode(F.sequence("start", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    )
    missing = expected.join(landed_months, ["supplier", "month"], "left_anti")
    listed = normalised.select("supplier", "month").distinct().withColumn("listed", F.lit(True))
    return missing.join(listed, ["supplier", "month"], "left").select(
        "supplier", "month", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def pending_reports(landed_months: DataFrame, spine: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Supplier-months with a landed invoice and a closed month that the ledger does not hold."""
    pairs = landed_months.filter(F.col("supplier").isin(list(config.SUPPLIERS))).join(
        spine.select("month"), "month", "left_semi"
    )
    if ledger is not None:
        pairs = pairs.join(ledger.select("supplier", "month"), ["supplier", "month"], "left_anti")
    return pairs.select("supplier", "month")
