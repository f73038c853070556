"""Landed supplier invoices: file discovery from paths and typed parsing of CSV lines.

Invoices arrive as CSV files laid out as invoices/<supplier>/csv/<yyyyMM>_invoice_<supplier>.csv,
optionally continued in <yyyyMM>_invoice_<supplier>-<nn>.csv.  They are held as a table of lines
(file_path, line_no, line).  Each file carries its own header, and columns are bound by header
name, so a reordered header cannot swap values.  Lines with the wrong field count or a number that
does not parse are kept apart in a quarantine frame with their file and line number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger import config
from simledger.functions import csvfields
from simledger.session import stored


def tag_paths(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add supplier, month, continuation and invoice order columns parsed from the file path.

    A path is an invoice file when it is invoices/<supplier>/csv/<yyyyMM>_invoice_<supplier>.csv
    or ..._invoice_<supplier>-<nn>.csv, with both supplier names equal and known.  Other paths get
    a null supplier.  `file_rank` is 0 for the main file and 1 + nn for continuations, so that
    `invoice_pos` (file_rank, then line number) orders the lines of one supplier-month's invoice.
    Only cheap string functions run per path, so the test is affordable on every line.
    """
    parts = F.split(F.col(path_col), "/")
    name = F.get(parts, F.lit(3))
    folder = F.get(parts, F.lit(1))
    yyyymm = name.substr(1, 6)
    prefix = F.concat(yyyymm, F.lit("_invoice_"), folder)
    tail = name.substr(F.length(prefix) + 1, F.length(name))
    is_main = tail == ".csv"
    is_cont = tail.rlike(r"^-[0-9]+\.csv$")
    valid = (
        (F.size(parts) == 4)
        & (F.get(parts, F.lit(0)) == "invoices")
        & (F.get(parts, F.lit(2)) == "csv")
        & folder.isin(list(config.SUPPLIERS))
        & yyyymm.rlike(r"^[0-9]{6}$")
        & name.startswith(prefix)
        & (is_main | is_cont)
    )
    month = F.when(yyyymm.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.to_date(yyyymm, "yyyyMM"))
    suffix = F.regexp_extract(tail, r"^-([0-9]+)\.csv$", 1)
    return (
        df.withColumn("supplier", F.when(valid & month.isNotNull(), folder))
        .withColumn("month", F.when(F.col("supplier").isNotNull(), month))
        .withColumn("continuation", F.when(F.col("supplier").isNotNull(), is_cont))
        .withColumn("file_rank", F.when(is_main, F.lit(0).cast("long")).otherwise(suffix.try_cast("long") + 1))
    )


def invoice_pos(line_no: Column | str = "line_no") -> Column:
    """Position of a line in its supplier-month's invoice: main file first, then continuations."""
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.struct(F.col("file_rank"), ln.alias("line_no"))


def landed_files(lines: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """One row per invoice file present: file_path, supplier, month, continuation, lines."""
    info = file_info(lines) if info is None else info
    return info.filter(F.col("supplier").isNotNull()).select("file_path", "supplier", "month", "continuation", "lines")


def landed_months(lines: DataFrame) -> DataFrame:
    """Distinct (supplier, month) pairs with at least one landed file."""
    return landed_files(lines).select("supplier", "month").distinct()


@dataclass
class Parsed:
    """Typed rows of one layout, the lines that did not parse, and both of them together.

    `outcomes` has the values, the line and the reason, which is null for a typed row, so that a job
    which needs both kinds parses each line once.
    """

    rows: DataFrame
    quarantine: DataFrame
    outcomes: DataFrame


MAX_HEADER_LINE = max(layout.header_line for layout in config.LAYOUTS.values())


def _header_line_of(supplier: Column) -> Column:
    expr = F.lit(None).cast("long")
    for layout in config.LAYOUTS.values():
        expr = F.when(supplier.isin(list(layout.suppliers)), F.lit(layout.header_line).cast("long")).otherwise(expr)
    return expr


def file_info(lines: DataFrame, header_candidates: DataFrame | None = None, materialize: bool = True) -> DataFrame:
    """One row per invoice file: supplier, month, order rank, line count, header line and fields.

    Paths are parsed once per distinct file, not once per line.  The per-file table is small (one
    row per file) and is stored in the session's shared folder: later plans read it instead of
    re-deriving it, and the optimizer cannot copy the path parsing back onto every line.  Stored as
    Parquet, it also has a known size, so that lines are not shuffled to meet a few files.
    `header_candidates` holds (file_path, line_no, line) rows that may be headers (by default the
    first lines of `lines`).  `header_seen` is null for files whose header has not come yet, and
    `header` also where it cannot be read.  Paths that are not invoice files get a null supplier.
    """
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    paths = tag_paths(counts).withColumn("header_line", _header_line_of(F.col("supplier")))
    if materialize:
        paths = stored(paths, "invoice-paths")
    cands = header_candidates if header_candidates is not None else lines
    heads = (
        cands.filter(F.col("line_no") <= MAX_HEADER_LINE)
        .join(paths.select("file_path", "header_line"), "file_path", "inner")
        .filter(F.col("line_no") == F.col("header_line"))
        .select("file_path", csvfields.fields(F.col("line")).alias("header"), F.lit(True).alias("header_seen"))
    )
    info = paths.join(heads, "file_path", "left")
    return stored(info, "invoice-files") if materialize else info


def header_rows(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, line) of the lines that are invoice file headers."""
    info = file_info(lines)
    return (
        lines.filter(F.col("line_no") <= MAX_HEADER_LINE)
        .join(info.select("file_path", "header_line"), "file_path", "inner")
        .filter(F.col("line_no") == F.col("header_line"))
        .select("file_path", "line_no", "line")
    )


def data_rows(lines: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Lines after the header line of their invoice file."""
    info = file_info(lines) if info is None else info
    return (
        lines.join(info.select("file_path", "header_line"), "file_path", "inner")
        .filter(F.col("line_no") > F.col("header_line"))
        .select("file_path", "line_no", "line")
    )


def parse_layout(lines: DataFrame, layout: config.Layout, drop_when_null: str | None = None,
                 info: DataFrame | None = None) -> Parsed:
    """Parse the data lines of every file of one layout.

    The header is line `layout.header_line` of each file and later lines are data.  Column
    positions are looked up in each file's header once per file; each line is then split once.
    With `drop_when_null`, data lines whose named text column is empty are dropped before any
    number is read.  `info` is `file_info` of the lines, when the caller already has it.
    """
    info = file_info(lines) if info is None else info
    names = {**layout.text, **layout.money, **layout.whole}
    hdr = F.col("header")
    header_ok = hdr.isNotNull()
    for h in names.values():
        header_ok = header_ok & (F.array_position(hdr, h) > 0)
    files = info.filter(F.col("supplier").isin(list(layout.suppliers))).select(
        "file_path", "supplier", "month", "file_rank", "header_line",
        F.size(hdr).alias("_width"), header_ok.alias("_header_ok"),
        *[F.array_position(hdr, h).cast("int").alias(f"_p_{c}") for c, h in names.items()],
    )
    # The folder test reaches the scan, so row groups of other suppliers' invoices are skipped there.
    own = F.lit(False)
    for supplier in layout.suppliers:
        own = own | F.col("file_path").startswith(f"invoices/{supplier}/")
    data = (
        lines.filter(own).join(files, "file_path", "inner")
        .filter(F.col("line_no") > F.col("header_line"))
        # A generated column is computed once; a plain one would be copied into every test of its values.
        .withColumn("_fields", F.explode(F.array(csvfields.fields(F.col("line")))))
    )
    flds, width = F.col("_fields"), F.col("_width")
    trailing_ok = (
        (F.size(flds) == width + 1) & (F.element_at(flds, -1) == "") if layout.trailing_delimiter else F.lit(False)
    )
    shape_ok = F.col("_header_ok") & flds.isNotNull() & ((F.size(flds) == width) | trailing_ok)
    bound = data.select(
        "supplier", "month", "file_path", "line_no", "file_rank", "line",
        F.coalesce(shape_ok, F.lit(False)).alias("_shape_ok"),
        *[csvfields.empty_to_null(F.try_element_at(flds, F.col(f"_p_{c}"))).alias(c) for c in names],
    )
    if drop_when_null is not None:
        bound = bound.filter(~F.col("_shape_ok") | F.col(drop_when_null).isNotNull())
    typed = bound.select(
        "supplier", "month", "file_path", "line_no", "file_rank", "line", "_shape_ok",
        *[F.col(c) for c in layout.text],
        *[F.col(c).alias(f"_s_{c}") for c in [*layout.money, *layout.whole]],
        *[F.col(c).try_cast(config.MONEY).alias(c) for c in layout.money],
        # Whole numbers may carry decimals of zero, as spreadsheets write them.
        *[F.regexp_replace(c, r"\.0+$", "").try_cast("bigint").alias(c) for c in layout.whole],
    )
    bad_number = F.lit(False)
    for c in [*layout.money, *layout.whole]:
        bad_number = bad_number | (F.col(f"_s_{c}").isNotNull() & F.col(c).isNull())
    checked = typed.withColumn(
        "_reason",
        F.when(~F.col("_shape_ok"), F.lit("field_count")).when(bad_number, F.lit("number")),
    )
    rows = checked.filter(F.col("_reason").isNull()).select(
        "supplier", "month", "file_path", "line_no", "file_rank",
        *[F.col(c) for c in layout.text], *[F.col(c) for c in [*layout.money, *layout.whole]],
    )
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "supplier", "month", "file_path", "line_no", "line", F.col("_reason").alias("reason")
    )
    outcomes = checked.select("supplier", "month", "file_path", "line_no", "line", F.col("_reason").alias("reason"), *names)
    return Parsed(rows, quarantine, outcomes)


def parse_wl(lines: DataFrame, info: DataFrame | None = None) -> Parsed:
    """WL and Intelligent lines: ctn as exact text, charges as decimals, sms_usage whole."""
    p = parse_layout(lines, config.LAYOUTS["wl"], info=info)
    cols = ["supplier", "month", "file_path", "line_no", "ctn", "rental", "gprs", "gprs_usage", "gprsroam",
            "sms", "sms_usage", "smsroam", "nettotal", "file_rank"]
    return Parsed(p.rows.select(*cols), p.quarantine, p.outcomes)


def parse_aeris(lines: DataFrame, info: DataFrame | None = None) -> Parsed:
    """Aeris lines with text exactly as written (spreadsheet wrapping kept)."""
    p = parse_layout(lines, config.LAYOUTS["aeris"], info=info)
    cols = ["month", "file_path", "line_no", "imsi", "iccid", "rate_plan_name", "home_zone", "zone_name",
            "pool_name", "bill_status", "total_device_charges", "total_monthly_charges",
            "bill_total_traffic_charges", "bill_sms_mt_msgs", "bill_sms_mo_msgs", "bill_sms_mt_traffic_charges",
            "bill_sms_mo_traffic_charges", "bill_pkt_kb", "file_rank"]
    return Parsed(p.rows.select(*cols), p.quarantine, p.outcomes)


def parse_eseye(lines: DataFrame, info: DataFrame | None = None) -> Parsed:
    """Eseye lines: a title line sits above each header; a trailing delimiter is tolerated."""
    p = parse_layout(lines, config.LAYOUTS["eseye"], info=info)
    cols = ["month", "file_path", "line_no", "item_ref", "iccid", "package_id", "description", "quantity",
            "rate", "amount", "currency", "file_rank"]
    return Parsed(p.rows.select(*cols), p.quarantine, p.outcomes)


def parse_vodafone(lines: DataFrame, info: DataFrame | None = None) -> Parsed:
    """Vodafone lines; lines without a PRODUCT are dropped before NET CHARGE is read as a number."""
    p = parse_layout(lines, config.LAYOUTS["vodafone"], drop_when_null="product", info=info)
    cols = ["month", "file_path", "line_no", "imsi", "tariff_name", "net_charge", "product", "usage_type_desc",
            "file_rank"]
    return Parsed(p.rows.select(*cols), p.quarantine, p.outcomes)


PARSERS = {"wl": parse_wl, "aeris": parse_aeris, "eseye": parse_eseye, "vodafone": parse_vodafone}
