"""Files with fixed names: fetched invoices under their billing month, and reports for people."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from simledger import config
from simledger.functions.calendar import month_labels
from simledger.plans import reports
from simledger.schemas import INVOICE_ELEMENT
from simledger.sources import named_files, store

FIELDS = INVOICE_ELEMENT.names
FILED_SCHEMA = ("supplier string, month date, file_path string, position bigint, "
                + ", ".join(f"{c} string" for c in FIELDS))


def invoice_records(plan: DataFrame, bodies: DataFrame) -> DataFrame:
    """Header and numbered records of every planned invoice that has a fetched page.

    Records are numbered through an invoice from the sizes of its earlier pages, so only pages are
    put in order, never single lines.
    """
    pages = plan.join(bodies, ["supplier", "invref"]).select(
        "file_path", "page_id", "fetched_at",
        F.coalesce(F.filter("lines", lambda x: x.isNotNull()), F.array().cast(bodies.schema["lines"].dataType)).alias("records"))
    before = (Window.partitionBy("file_path").orderBy("page_id", "fetched_at", F.xxhash64("records"))
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = pages.withColumn("offset", F.coalesce(F.sum(F.size("records")).over(before), F.lit(0)))
    records = (
        numbered.select("file_path", "offset", F.posexplode("records").alias("index", "record"))
        .select(F.col("file_path").alias("path"), (F.col("offset") + F.col("index")).alias("position"), "record.*")
        .select("path", "position", named_files.csv_record("position", *FIELDS).alias("line"))
    )
    headers = pages.select(F.col("file_path").alias("path")).distinct().select(
        "path", F.lit(-1).cast("bigint").alias("position"), F.lit("," + ",".join(FIELDS)).alias("line"))
    return headers.unionByName(records)


def file_invoices(plan: DataFrame, bodies: DataFrame, root: str) -> DataFrame:
    """Write planned invoices below `root` at their file paths; return their records as read back.

    Invoices whose file `root` already holds are left alone.  The plan is as long as the suppliers'
    invoice lists: one row per supplier and month.
    """
    spark = plan.sparkSession
    todo = [r for r in plan.collect() if not store.exists(spark, f"{root}/{r['file_path']}")]
    if not todo:
        return spark.createDataFrame([], FILED_SCHEMA)
    todo = spark.createDataFrame(todo, plan.schema)
    paths = named_files.write_named_files(invoice_records(todo, bodies), root, ["position"])
    if not paths:
        return spark.createDataFrame([], FILED_SCHEMA)
    schema = "position bigint, " + ", ".join(f"{c} string" for c in FIELDS)
    back = spark.read.schema(schema).options(**named_files.READ).csv([f"{root}/{p}" for p in paths])
    named = todo.select("supplier", "month", "file_path", F.element_at(F.split("file_path", "/"), -1).alias("name"))
    return back.withColumn("name", F.col("_metadata.file_name")).join(named, "name").select(
        "supplier", "month", "file_path", "position", *FIELDS)


def report_path(kind: str, month: Column, supplier: str | None = None) -> Column:
    """Where people find a report, for example `summaries/WL/2018-04 (Apr) - WL - Summary Report.csv`."""
    label = month_labels(month)
    if kind == "itemised":
        return F.concat(F.lit(f"itemisations/{supplier}/"), label["long"], F.lit(f" {supplier} Itemised Report.csv"))
    if kind == "summary":
        return F.concat(F.lit(f"summaries/{supplier}/"), label["long"], F.lit(f" - {supplier} - Summary Report.csv"))
    return F.concat(F.lit("product_entity_state/"), label["short"], F.lit("_product_entity_state.csv"))


def missing_report_files(spark: SparkSession, landed_months: DataFrame, spine: DataFrame, root: str) -> list[Row]:
    """Reports that `root` has no file for: path, kind, supplier and month.

    Every closed month has a snapshot file, and every supplier with an invoice for it an itemised and a
    summary file.
    """
    landed = landed_months.join(spine.select("month"), "month", "left_semi").distinct()
    names = [spine.select(report_path("snapshot", F.col("month")).alias("path"), F.lit("snapshot").alias("kind"),
                          F.lit(None).cast("string").alias("supplier"), "month")]
    for supplier in config.SUPPLIERS:
        months = landed.filter(F.col("supplier") == supplier)
        names += [months.select(report_path(kind, F.col("month"), supplier).alias("path"), F.lit(kind).alias("kind"), "supplier", "month")
                  for kind in ("itemised", "summary")]
    there = named_files.files_below(spark, root)
    return [r for r in reduce(DataFrame.unionByName, names).collect() if r["path"] not in there]


def report_files(itemised: Mapping[str, DataFrame], summary: DataFrame, snapshot: DataFrame, missing: list[Row], root: str) -> DataFrame:
    """Write a CSV file for each missing report below `root`; return the files written with their record counts.

    An empty report gives a file with only its header.  Summaries are sorted by their group keys and
    snapshots by device.
    """
    spark = summary.sparkSession
    files = spark.createDataFrame([tuple(r) for r in missing], "path string, kind string, supplier string, month date")
    lines = []
    for kind, supplier in sorted({(r["kind"], r["supplier"] or "") for r in missing}):
        rows, keys = {"snapshot": (snapshot, ["product_imei"]), "itemised": (itemised.get(supplier), []),
                      "summary": (summary.filter(F.col("supplier") == supplier), reports.GROUP_KEYS)}[kind]
        months = [r["month"] for r in missing if (r["kind"], r["supplier"] or "") == (kind, supplier)]
        no_keys = F.array().cast("array<string>")
        names = files.filter((F.col("kind") == kind) & F.col("month").isin(months) & (F.coalesce("supplier", F.lit("")) == supplier))
        lines.append(names.select("path", F.lit(0).alias("part"), no_keys.alias("keys"), F.lit(",".join(rows.columns)).alias("line")))
        lines.append(rows.filter(F.col("month").isin(months)).select(
            report_path(kind, F.col("month"), supplier).alias("path"), F.lit(1).alias("part"), (F.array(*keys) if keys else no_keys).alias("keys"),
            named_files.csv_record(*rows.columns).alias("line")))
    if not lines:
        return files.withColumn("rows", F.lit(0).cast("bigint"))
    paths = named_files.write_named_files(reduce(DataFrame.unionByName, lines), root, ["part", "keys"])
    back = spark.read.schema("first string").options(**named_files.READ).csv([f"{root}/{p}" for p in paths])
    counts = back.groupBy(F.url_decode("_metadata.file_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return files.withColumn("name", F.element_at(F.split("path", "/"), -1)).join(counts, "name", "left").select(
        "path", "kind", "supplier", "month", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))
