"""Single invoice lines and files at the edges of the format.  All lines here are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from simledger import jobs, schemas
from simledger.sources import invoices
from simledger.streaming import invoices as invoice_stream

WL = "invoices/WL/csv/202001_invoice_WL.csv"
WL_HEADER = ",ctn,rental,gprs,gprs_usage,gprsroam,sms,sms_usage,smsroam,nettotal"
ESEYE = "invoices/Eseye/csv/202001_invoice_Eseye.csv"


def lines(spark, files):
    rows = [(path, n, line) for path, content in files.items() for n, line in enumerate(content, 1)]
    return spark.createDataFrame(rows, schemas.INVOICE_LINES)


def test_only_paths_of_the_invoice_form_are_files(spark):
    df = lines(spark, {p: [WL_HEADER] for p in [WL, "notes.csv", "", f"backup/{WL}", "invoices/WL/csv/202013_invoice_WL.csv",
                                                "invoices/WL/csv/202001_invoice_WL-02.csv", "invoices/WL/csv/202001_invoice_Aeris.csv"]})
    got = {r["file_path"]: r["continuation"] for r in invoices.landed_files(df).collect()}
    assert got == {WL: False, "invoices/WL/csv/202001_invoice_WL-02.csv": True}


def test_whole_numbers_may_have_zero_decimals(spark):
    df = lines(spark, {WL: [WL_HEADER, "0,0447,1.5,0,0,0,0,3.0,0,1.5", "1,0448,1.5,0,0,0,0,3.5,0,1.5", "2,0449,1,0,0,0,0,,0,1"]})
    parsed = invoices.parse_wl(df)
    assert {r["ctn"]: r["sms_usage"] for r in parsed.rows.collect()} == {"0447": 3, "0449": None}
    assert [(r["line_no"], r["reason"]) for r in parsed.quarantine.collect()] == [(3, "number")]


def test_very_long_quoted_fields_are_read(spark):
    long = 'say ""hi"", ' * 10_000
    header = "ItemRef,ICCID,PackageID,Description,Quantity,Rate,Amount,Currency"
    df = lines(spark, {ESEYE: ["Title", header, f'Data,8944,1,"{long}",1,2,2.5,GBP']})
    (row,) = invoices.parse_eseye(df).rows.collect()
    assert row["description"] == long.replace('""', '"') and row["amount"] == Decimal("2.5")


def test_the_scan_skips_other_suppliers(spark, tmp_path):
    path = str(tmp_path / "lines")
    lines(spark, {WL: [WL_HEADER], ESEYE: ["Title"]}).write.parquet(path)
    rows = invoices.parse_eseye(spark.read.parquet(path)).rows
    assert "StringStartsWith(file_path,invoices/Eseye/)" in rows._jdf.queryExecution().executedPlan().toString()


def test_stream_reads_a_table_of_many_files_and_quarantines_unreadable_headers(spark, tmp_path):
    df = lines(spark, {WL: [WL_HEADER, "0,0447,1,0,0,0,0,0,0,1"], ESEYE: ["Title", 'Item"Ref,"broken', "Data,1,1,x,1,1,1,GBP"]})
    df.repartition(3).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    root = str(tmp_path / "stream")
    got = jobs.streamed_invoice_parse(spark, str(tmp_path), root)
    assert [(r["sim_ref"], r["month"], r["amount"]) for r in got.collect()] == [("0447", dt.date(2020, 1, 1), Decimal(1))]
    held = invoice_stream.InvoiceStream(spark, root).quarantine().collect()
    assert [(r["file_path"], r["line_no"]) for r in held] == [(ESEYE, 3)]
    empty = invoice_stream.InvoiceStream(spark, str(tmp_path / "none")).result()
    assert empty.schema == got.schema


@pytest.fixture
def spine(spark):
    return spark.createDataFrame([(dt.date(2020, m, 1),) for m in (1, 2, 3)], "month date")
