"""Change reports against rows worked out by hand.  All invoices, devices and charges are made up."""

import datetime as dt
from decimal import Decimal

from simledger.plans import changes

JAN, FEB, MAR, MAY = (dt.date(2020, m, 1) for m in (1, 2, 3, 5))


def test_reissued_invoice_differs_per_number(spark):
    pair = ("WL", JAN, "I-1", "I-2")
    superseded = spark.createDataFrame([pair, pair, ("WL", FEB, "I-3", "I-4")], "supplier string, month date, invref string, chosen_invref string")
    line = "array<struct<ctn string, nettotal string>>"
    bodies = spark.createDataFrame(
        [("WL", "I-1", [("07", "1.50"), ("07", "1.50"), None, ("08", "2")]), ("WL", "I-1", [(None, "4"), ("09", "x")]), ("WL", "I-1", None),
         ("WL", "I-2", [("07", "3.00"), ("08", "2.00"), ("10", None)]), ("WL", "I-3", [("07", "9")]), ("Intelligent", "I-4", [("07", "9")])],
        f"supplier string, invref string, lines {line}")
    got = changes.reissued_invoice_changes(superseded, bodies).select("ctn", "lines", "chosen_lines", "billed", "chosen_billed", "difference")
    d = Decimal
    assert {tuple(r) for r in got.collect()} == {
        ("07", 2, 1, d(3), d(3), d(0)), (None, 1, 0, d(4), d(0), d(-4)), ("09", 1, 0, d(0), d(0), d(0)), ("10", 0, 1, d(0), d(0), d(0))}


def test_cost_change_is_explained_by_devices(spark):
    items = spark.createDataFrame(
        [("WL", JAN, "1", "A", 5), ("WL", JAN, "2", "A", 3), ("WL", JAN, None, "A", 1), ("WL", JAN, "9", "B", 7),
         ("WL", FEB, "1", "A", 4), ("WL", FEB, "1", "A", 4), ("WL", FEB, "3", "A", None), ("WL", FEB, None, "A", 2), ("WL", FEB, None, "A", 2),
         ("WL", MAY, "1", "A", 5)], "supplier string, month date, product_imei string, entity string, total int")
    got = changes.cost_change_drivers(items.withColumn("total", items["total"].cast("decimal(18,6)"))).drop("currency")
    assert {tuple(r) for r in got.collect()} == {
        ("WL", FEB, "A", *map(Decimal, (9, 12, 0, -3, 6)), 1, 1), ("WL", FEB, "B", *map(Decimal, (7, 0, 0, -7, 0)), 0, 1)}


def test_snapshot_drift_compares_exactly(spark):
    schema = "month date, product_imei string, entity string, sim string, imsi string, iccid string, product string, state string"
    same = ("E", "WL", None, "i", "p", "s")
    stored = spark.createDataFrame([(JAN, "1", *same), (JAN, "2", *same), (JAN, "3", *same), (MAR, "1", *same), (dt.date(2020, 1, 2), "1", *same)], schema)
    rebuilt = spark.createDataFrame([(JAN, "1", *same), (JAN, "2", "E ", *same[1:]), (JAN, "4", *[None] * 6), (FEB, "1", *same)], schema)
    spine = spark.createDataFrame([(JAN,), (FEB,)], "month date")
    got = changes.snapshot_drift(stored, rebuilt, spine).select("month", "product_imei", "change", "stored_entity", "entity")
    assert {tuple(r) for r in got.collect()} == {(JAN, "2", "changed", "E", "E "), (JAN, "3", "removed", "E", None), (JAN, "4", "added", None, None)}
