"""One month worked out by hand, from raw tables to the cost summary.  All devices and charges are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from simledger import jobs, schemas
from simledger.plans import filing

APRIL = dt.date(2018, 4, 1)
MAY = dt.date(2018, 5, 1)
AS_OF = "2018-05-15"
A_MONTH_LATER = "2018-06-15"


def day(month, number=1):
    return dt.datetime(2018, month, number)


def invoice(supplier, part=""):
    return f"invoices/{supplier}/csv/201804_invoice_{supplier}{part}.csv"


ENTITIES = ["North", "South", "Unknown Entity", "Cellforge Recycling", "Sunline Energy All"]
NORTH, SOUTH, UNKNOWN, RECYCLING, GROUP = range(1, 6)
LINKS = [("001", NORTH, day(1), None), ("001", UNKNOWN, day(3), None), ("002", NORTH, day(1), None), ("002", SOUTH, day(2), None),
         ("003", RECYCLING, day(1), None), ("003", GROUP, day(3), None), ("004", NORTH, day(1), None), ("005", SOUTH, day(1), None),
         ("006", UNKNOWN, day(1), None), ("007", NORTH, day(1), day(5)), ("007", SOUTH, day(5), None)]
PARTS = [("001", 1), ("002", 2), ("003", 3), ("004", 4), ("005", 1), ("006", 1), ("006", 5), ("007", 1)]
PART_TYPES = ["Wireless Logic SIM", "Wireless Logic Intelligent Solution SIM", "Aeris SIM", "Eseye Embedded SIM", "Vodafone SIM"]
INVOICES = {
    "WL": [",ctn,rental,gprs,gprs_usage,gprsroam,sms,sms_usage,smsroam,nettotal",
           "0,101,1.00,0.50,0,0.25,0.10,0,0.05,1.90", "1,447,1.00,0.50,0,,0,0,0,1.50", "2,999,2.00,0,0,0,0,0,0,2.00"],
    "Intelligent": [",ctn,rental,gprs,gprs_usage,gprsroam,sms,sms_usage,smsroam,nettotal", "0,442,2.00,1.00,0,0,0,0,0,3.00"],
    "Aeris": ["IMSI,ICCID,RATE PLAN NAME,HOME ZONE,ZONE_NAME,POOL NAME,BILL STATUS,TOTAL DEVICE CHARGES,TOTAL MONTHLY CHARGES,"
              "BILL TOTAL TRAFFIC CHARGES,BILL SMS MT MSGS,BILL SMS MO MSGS,BILL SMS MT TRAFFIC CHARGES,BILL SMS MO TRAFFIC CHARGES,BILL PKT KB",
              '="103",="903",="A2",x,x,x,BILL,1.40,1.00,0.40,0,0,0.10,0.20,0', '="103",="903",="A1",x,x,x,BILL,0.60,0,0.60,0,0,0,,0',
              "108,908,A1,x,x,x,PROV,9.00,9.00,0,0,0,0,0,0", "109,909,90DAYSTRIAL_GLOBAL,x,x,x,BILL,9.00,9.00,0,0,0,0,0,0",
              '110,910,="90DAYSTRIAL_GLOBAL",x,x,x,BILL,0.50,0.50,0,0,0,0,0,0'],
    "Eseye": ["Invoice for April 2018", "ItemRef,ICCID,PackageID,Description,Quantity,Rate,Amount,Currency",
              *[f"{item},'{iccid}','E1',x,0,0,{amount},x" for item, iccid, amount in [
                  ("Service", 904, "1.00"), ("Data", 904, "0.30"), ("Data", 904, "0.20"), ("SMS", 904, "0.10"), ("APISMSMT", 904, "0.05"),
                  ("Activation", 904, "5.00"), ("Data", 911, "0.70"), ("Activation", 912, "5.00")]]],
    "Vodafone": ["IMSI,TARIFF NAME,NET CHARGE,PRODUCT,USAGE TYPE DESC", "105,V1,1.00,P,Recurring Charge", "105,V2,0.50,P,Non Recurring Charge",
                 "105,V1,0.25,P,Packet Data Usage", "105,V1,0.10,P,SMS MO", "105,V1,9.00,,Recurring Charge", "106,,4.00,P,Voice"],
}
SNAPSHOT = {("001", "North", "Returned"), ("002", "South", "Active"), ("003", "Cellforge Recycling", None), ("004", "North", "Active"),
            ("005", "South", "Active")}
GONE, SPARE = ("Product not in registry", "<deleted>", "<deleted>"), ("Unassigned spare part", "<spare part>", "<spare_part>")
SUMMARY = {
    ("WL", "North", "Home", "Returned", "T1", "1.00", "0.15", "0.75", "1.90", "GBP"),
    ("WL", *GONE, "INACTIVE", "1.00", "0", "0", "1.50", "GBP"),
    ("Intelligent", "South", "Home", "Active", "T2", "2.00", "0", "1.00", "3.00", "USD"),
    ("Aeris", "Cellforge Recycling", "Home", "<spare_part>", "A2", "1.00", "0.30", "1.00", "2.00", "GBP"),
    ("Aeris", *SPARE, "90DAYSTRIAL_GLOBAL", "0.50", "0", "0", "0.50", "GBP"),
    ("Eseye", "North", "Home", "Active", "E1", "1.00", "0.15", "0.50", "1.65", "USD"),
    ("Eseye", *SPARE, "SMS", "0", "0", "0.70", "0.70", "USD"),
    ("Vodafone", *GONE, "<deleted>", "0", "0", "0", "0", "GBP"),
    ("Vodafone", "South", "Home", "Active", "V2", "1.50", "0.10", "0.25", "1.85", "GBP"),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def sim(n, status="active"):
        return (f"90{n}", n, f"10{n}", f"44{n}", status, None)

    rows = {
        "entities": list(enumerate(ENTITIES, 1)),
        "entity_links": [(n, *link) for n, link in enumerate(LINKS)],
        "devices": [(f"00{n}", f"10{n}", f"90{n}", 1) for n in range(1, 8)],
        "product_types": [(1, "Home")],
        "state_types": [(1, "Active"), (2, "Returned")],
        "device_states": [(1, "001", 1, day(3)), (2, "001", 2, day(2)), (3, "001", 1, day(5)), (4, "002", 1, day(1)), (5, "004", 1, day(1)),
                          (6, "005", 1, day(1))],
        "fitted_parts": [(n, *part) for n, part in enumerate(PARTS)],
        "part_types": [(n, name, 32) for n, name in enumerate(PART_TYPES, 1)],
        "sim_pages": [(1, "WL", day(4), [sim(1), sim(2), sim(7)])],
        "sim_details": [("901", (("T1",),), (("Vodafone Global",),)), ("902", (("T2",),), (("intelligent",),)), ("907", None, (("Vodafone Global",),))],
        "invoice_lines": [(f"invoices/{s}/csv/201804_invoice_{s}.csv", n, line) for s, content in INVOICES.items() for n, line in enumerate(content, 1)],
        "invoice_catalog": [("I/1", "2018-05-03", "WL", 0), ("I/2", "2018-06-03", "WL", 1), ("I/3", "2018-06-02", "WL", 2), ("I/4", "2018-07-03", "WL", 3),
                            ("I/5", "2018-06-03", "Intelligent", 0)],
        "invoice_bodies": [
            (2, "WL", "I-2", day(6), [("447",) + (None,) * 8]),
            (1, "WL", "I-2", day(6), [(' 0,"7"\n', "1.0", "", None, "0", "0", "0", "0", "1.0"), None, ("447",) + ("2",) * 8]),
            (3, "WL", "I-1", day(6), [("1",) * 9]), (4, "WL", "I-3", day(6), [("1",) * 9]), (5, "Intelligent", "I-5", day(6), None)],
        "finished_reports": [(1, "WL", APRIL, day(5, 4)), (2, "WL", APRIL, day(5, 5)), (3, "Aeris", APRIL, day(5, 5)), (4, "Eseye", MAY, day(5, 5))],
        "invoice_landings": [
            (1, invoice("WL"), day(5, 2)), (2, invoice("WL"), day(5, 9)), (3, invoice("WL", "-02"), day(5, 7)), (4, invoice("Aeris"), day(5, 5)),
            (5, invoice("Vodafone"), day(5, 9)), (6, "invoices/Eseye/csv/201805_invoice_Eseye.csv", day(5, 9)), (7, "notes.txt", day(5, 9))],
        "stored_snapshots": [(APRIL, "gone", "West", "Vodafone", "105", "905", "Home", "Active")],
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, content in rows.items():
        spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_fetched_invoices_are_filed_once(spark, tables, tmp_path):
    store = str(tmp_path)
    got = sorted(tuple(r) for r in jobs.invoice_filing(spark, tables, store).select("file_path", "position", "ctn", "gprs", "nettotal").collect())
    path = "invoices/WL/csv/201805_invoice_WL.csv"
    assert got == [(path, 0, ' 0,"7"\n', None, "1.0"), (path, 1, "447", "2", "2"), (path, 2, "447", None, None)]
    header = ",ctn,rental,gprs,gprs_usage,gprsroam,sms,sms_usage,smsroam,nettotal\n"
    assert (tmp_path / "invoices/Intelligent/csv/201805_invoice_Intelligent.csv").read_text() == header
    files = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.csv")}
    assert len(files) == 2 and (tmp_path / path).read_text().startswith(header)
    assert jobs.invoice_filing(spark, tables, store).collect() == []
    assert {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.csv")} == files


def test_reports_are_exported_under_their_names(spark, tables, tmp_path):
    got = {r["path"]: (r["kind"], r["supplier"], r["rows"]) for r in jobs.report_files(spark, tables, AS_OF, str(tmp_path)).collect()}
    assert got["itemisations/WL/2018-04 (Apr) WL Itemised Report.csv"] == ("itemised", "WL", 3)
    assert got["summaries/Vodafone/2018-04 (Apr) - Vodafone - Summary Report.csv"] == ("summary", "Vodafone", 2)
    assert got["product_entity_state/18-Apr_product_entity_state.csv"] == ("snapshot", None, 5)
    assert got["product_entity_state/14-Jan_product_entity_state.csv"] == ("snapshot", None, 0)
    assert len(got) == 52 + 5 + 5 == len(list(tmp_path.rglob("*.csv")))
    text = (tmp_path / "product_entity_state/18-Apr_product_entity_state.csv").read_text().splitlines()
    assert text[0].startswith("month,product_imei") and [line.split(",")[1] for line in text[1:]] == ["001", "002", "003", "004", "005"]


def test_exports_add_only_missing_files(spark, tables, tmp_path):
    jobs.report_files(spark, tables, AS_OF, str(tmp_path))
    held = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.csv")}
    # As if the first run had stopped before its last file.
    lost = tmp_path / "summaries/WL/2018-04 (Apr) - WL - Summary Report.csv"
    text = lost.read_text()
    del held[lost]
    lost.unlink()
    got = [(r["kind"], r["month"], r["rows"]) for r in jobs.report_files(spark, tables, A_MONTH_LATER, str(tmp_path)).collect()]
    assert sorted(got) == [("snapshot", MAY, 6), ("summary", APRIL, 2)] and lost.read_text() == text
    assert all(f.stat().st_mtime_ns == at for f, at in held.items())
    assert jobs.report_files(spark, tables, A_MONTH_LATER, str(tmp_path)).collect() == []


def test_filed_invoices_reach_the_reports(spark, tables, tmp_path):
    jobs.invoice_filing(spark, tables, str(tmp_path / "files"))
    items = jobs.itemise_wl(spark, tables, A_MONTH_LATER, invoice_files=str(tmp_path / "files"))
    got = {(r["month"], r["line_no"], r["ctn"], r["total"]) for r in items.collect()}
    # The record before these has a line break in a field, and so is two lines that do not parse.
    assert {x for x in got if x[0] == MAY} == {(MAY, 4, "447", Decimal(2)), (MAY, 5, "447", None)} and len(got) == 5


@pytest.mark.parametrize("job", [
    jobs.summary_reconciliation,
    jobs.attribution_reconciliation,
    jobs.approx_cost_quantiles,
    jobs.device_lifetime_cost,
])
def test_charges_meet_devices_without_a_broadcast(spark, tables, job):
    """A whole fleet's stored months look small, as they compress well, but do not fit into the driver."""
    plan = job(spark, tables, AS_OF)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [month#" in line and ("imsi#" in line or "iccid#" in line)]
    assert len(joins) == 5 and not [j for j in joins if "Broadcast" in j]


def test_billed_numbers_meet_the_sim_list_without_a_broadcast(spark, tables):
    """Adaptive execution broadcasts what it measures small, so the plan is read after the run."""
    quantiles = jobs.approx_cost_quantiles(spark, tables, AS_OF)
    assert quantiles.collect()
    plan = quantiles._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    joins = [line for line in plan.splitlines() if "Join [ctn#" in line]
    assert len(joins) == 2 and not [j for j in joins if "Broadcast" in j]


def test_each_invoice_line_is_split_once(spark, tables):
    plan = jobs.parse_wl_invoices(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_invoice_lines_stay_in_place_to_meet_their_files(spark, tables):
    plan = jobs.parse_wl_invoices(spark, tables)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [file_path#" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0] and "BuildRight" in joins[0]


def test_only_rows_per_device_are_shuffled_for_a_snapshot(spark, tables):
    plan = jobs.Run(spark, tables, AS_OF).build_snapshot()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(product_imei#" in plan and "Exchange hashpartitioning(month#" not in plan


def test_exported_itemised_reports_are_made_once(spark, tables, tmp_path, monkeypatch):
    given = {}
    monkeypatch.setattr(filing, "report_files", lambda itemised, summary, *_: given.update(itemised, summary=summary))
    jobs.report_files(spark, tables, AS_OF, str(tmp_path))
    assert len(given) == 6
    assert not [name for name, report in given.items() if "Join" in report._jdf.queryExecution().optimizedPlan().toString()]
