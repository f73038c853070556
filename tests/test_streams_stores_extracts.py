"""Queries whose result is not a single SQL statement: approximations, stores, streams, extracts.

Approximate answers are checked against the exact values computed by brute force; stored jobs
by running them twice; streams by stopping and restarting them part-way; extracts by exact round
trips over small rows built here, odd values included.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, data_dir, duck, rows_of_duck, rows_of_spark
from simledger import jobs, schemas
from simledger.plans import fleet_sql, invoices_sql
from simledger.sources.json_records import read_json_records, write_json_records
from simledger.streaming import invoices as invoice_stream
from simledger.streaming import states as state_stream

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def run(spark):
    return jobs.Run(spark, data_dir(SMALL))


def test_approx_cost_quantiles_within_rank_tolerance(spark, run):
    got = {(r["supplier"], r["month"]): r for r in jobs.approx_cost_quantiles(spark, data_dir(SMALL)).collect()}
    exact: dict[tuple, list[float]] = {}
    for r in run.itemised.filter(F.col("total").isNotNull()).select("supplier", "month", "total").collect():
        exact.setdefault((r["supplier"], r["month"]), []).append(float(r["total"]))
    assert set(got) == set(exact)
    for key, values in exact.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo, hi = math.floor(q * n - 0.01 * n) - 1, math.ceil(q * n + 0.01 * n)
            window = values[max(lo, 0): min(hi, n - 1) + 1]
            assert any(abs(row[col] - v) < 1e-9 for v in window), (key, col, row[col])


def test_approx_distinct_billed_sims_within_five_percent(spark, run):
    got = {(r["supplier"], r["month"]): r["approx_sims"]
           for r in jobs.approx_distinct_billed_sims(spark, data_dir(SMALL)).collect()}
    rows = invoice_stream.common_outcomes(run.lines, run.file_info).filter("reason is null")
    exact = {(r["supplier"], r["month"]): r["n"]
             for r in rows.groupBy("supplier", "month").agg(F.countDistinct("sim_ref").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_snapshot_backfill_writes_missing_months_once(spark, tmp_path):
    store = str(tmp_path / "snapshots")
    d = data_dir(SMALL)
    first = {r["month"]: r["rows"] for r in jobs.snapshot_backfill(spark, d, store=store).collect()}
    expected = Counter(r["month"] for r in jobs.Run(spark, d).snapshot.select("month").collect())
    assert {m: n for m, n in first.items() if n} == dict(expected)
    assert jobs.snapshot_backfill(spark, d, store=store).count() == 0
    month = max(expected)
    again = jobs.snapshot_backfill(spark, d, store=store, rebuild=[month]).collect()
    assert [(r["month"], r["rows"]) for r in again] == [(month, expected[month])]
    stored = jobs.device_month_snapshot(spark, d, store=store).filter(F.col("month") == month).count()
    assert stored == expected[month]


def test_report_backfill_second_run_writes_nothing(spark, tmp_path):
    store = str(tmp_path / "reports")
    d = data_dir(SMALL)
    first = jobs.report_backfill(spark, d, store=store)
    done = {(r["supplier"], r["month"]): (r["itemised_rows"], r["summary_rows"]) for r in first.collect()}
    pending = {(r["supplier"], r["month"]) for r in jobs.pending_reports(spark, d).collect()}
    assert set(done) == pending
    run = jobs.Run(spark, d)
    items = Counter((r["supplier"], r["month"]) for r in run.itemised.select("supplier", "month").collect())
    summary = Counter((r["supplier"], r["month"]) for r in run.summary.select("supplier", "month").collect())
    for key, (n_items, n_summary) in done.items():
        assert n_items == items.get(key, 0), key
        assert n_summary == summary.get(key, 0), key
    assert jobs.report_backfill(spark, d, store=store).count() == 0


def _split_parquet(spark, src, out, parts, key):
    """Write `src` as `parts` parquet files, rows spread over them by `key`, one folder per part."""
    df = spark.read.parquet(src)
    folders = []
    for i in range(parts):
        folder = os.path.join(out, f"part{i}")
        df.filter(F.pmod(F.xxhash64(*key), F.lit(parts)) == i).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _land(folder, landing, name):
    """Move the one parquet file of `folder` into the landing folder under a new name."""
    (f,) = [x for x in os.listdir(folder) if x.endswith(".parquet")]
    os.rename(os.path.join(folder, f), os.path.join(landing, name))


def test_invoice_stream_delivers_each_line_once_across_restarts(spark, tmp_path):
    d = data_dir(SMALL)
    staged, landing, root = tmp_path / "staged", tmp_path / "landing", str(tmp_path / "stream")
    landing.mkdir()
    # Lines of one file are spread over several landed files, so headers often arrive after data.
    parts = _split_parquet(spark, f"{d}/invoice_lines.parquet", str(staged), 4, ["file_path", "line_no"])
    for i, part in enumerate(parts):
        _land(part, str(landing), f"invoice_lines-{3 - i}.parquet")
        invoice_stream.start(spark, str(landing), root, max_files_per_trigger=1).awaitTermination()
    got = invoice_stream.InvoiceStream(spark, root).result()
    keys = Counter((r["file_path"], r["line_no"]) for r in got.select("file_path", "line_no").collect())
    assert all(n == 1 for n in keys.values())
    assert_same(rows_of_spark(got), rows_of_duck(duck(d), invoices_sql.STREAMED_INVOICE_PARSE_SQL, got.columns),
                "streamed parse after restarts")


def test_state_stream_survives_restarts(spark, tmp_path):
    d = data_dir("odd")
    staged, landing, root = tmp_path / "staged", tmp_path / "landing", str(tmp_path / "states")
    landing.mkdir()
    parts = _split_parquet(spark, f"{d}/device_states.parquet", str(staged), 3, ["state_id"])
    for i, part in enumerate(parts):
        _land(part, str(landing), f"device_states-{i}.parquet")
        state_stream.start(spark, str(landing), root).awaitTermination()
    # A restart with nothing new must change nothing.
    state_stream.start(spark, str(landing), root).awaitTermination()
    got = state_stream.current(spark, root, spark.read.parquet(f"{d}/state_types.parquet"))
    assert_same(rows_of_spark(got), rows_of_duck(duck(d), fleet_sql.STREAMED_LATEST_STATE_SQL, got.columns),
                "streamed latest state after restarts")


def test_state_stream_reads_a_merged_table_instead_of_its_history(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "states")
    types = spark.createDataFrame([(1, "Active")], schemas.STATE_TYPES)
    for batch in range(6):
        # Device a changes with each file; b only at first.  The states are made up for the test.
        rows = [(batch * 10, "a", batch, None)] + [(1, "b", 1, None)] * (batch == 0)
        spark.createDataFrame(rows, schemas.DEVICE_STATES).coalesce(1).write.mode("append").parquet(str(landing))
        state_stream.start(spark, str(landing), root, batches_per_table=2 if batch < 4 else 3).awaitTermination()
        # A merge that was stopped leaves a folder without its mark of completeness.
        os.makedirs(f"{root}/devices/through=99", exist_ok=True)
        got = {r["product_imei"]: (r["state_id"], r["state"]) for r in state_stream.current(spark, root, types).collect()}
        assert got == {"a": (batch * 10, "Active" if batch == 1 else None), "b": (1, "Active")}
    assert state_stream.last_table(spark, root) >= 3
    read = " ".join(state_stream.latest_states(spark, root).inputFiles())
    assert "batch=0/" not in read and "batch=1/" not in read and "/devices/" in read


def test_json_records_read_back_alike_in_both_forms(spark, tmp_path):
    # Made-up ownership links with fractions of a second and nulls.
    rows = [
        (1, "350000000000001", 7, dt.datetime(2020, 1, 2, 3, 4, 5, 678901), None),
        (2, "350000000000002", None, dt.datetime(2021, 12, 31, 23, 59, 59, 999999), dt.datetime(2022, 1, 1)),
        (2, "350000000000002", None, dt.datetime(2021, 12, 31, 23, 59, 59, 999999), dt.datetime(2022, 1, 1)),
        (3, "350000000000003", 9, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.ENTITY_LINKS)
    for form in ("lines", "array"):
        path = str(tmp_path / form)
        write_json_records(df, path, form=form)
        back = read_json_records(spark, path, schemas.ENTITY_LINKS)
        got = Counter(tuple(r) for r in back.select("link_id", "product_imei", "entity_id", "date_added",
                                                     "date_removed").collect())
        assert got == Counter([
            (1, "350000000000001", 7, "2020-01-02T03:04:05", None),
            (2, "350000000000002", None, "2021-12-31T23:59:59", "2022-01-01T00:00:00"),
            (2, "350000000000002", None, "2021-12-31T23:59:59", "2022-01-01T00:00:00"),
            (3, "350000000000003", 9, None, None),
        ]), form


def test_empty_json_array_reads_back_empty(spark, tmp_path):
    df = spark.createDataFrame([], schemas.ENTITY_LINKS)
    path = str(tmp_path / "empty")
    write_json_records(df, path, form="array")
    assert read_json_records(spark, path, schemas.ENTITY_LINKS).count() == 0


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_every_data_line_is_parsed_or_quarantined_once(spark, scale):
    run = jobs.Run(spark, data_dir(scale))
    quarantine = jobs.invoice_quarantine(spark, data_dir(scale)).select("file_path", "line_no")
    data_lines = (
        run.lines.join(run.file_info.filter(F.col("supplier").isNotNull()).select("file_path", "header_line"),
                       "file_path")
        .filter(F.col("line_no") > F.col("header_line")).select("file_path", "line_no")
    )
    parsed = {layout: Counter((r["file_path"], r["line_no"]) for r in run.parsed(layout).select(
        "file_path", "line_no").collect()) for layout in ("wl", "aeris", "eseye", "vodafone")}
    all_parsed = sum(parsed.values(), Counter())
    held = Counter((r["file_path"], r["line_no"]) for r in quarantine.collect())
    lines = Counter((r["file_path"], r["line_no"]) for r in data_lines.collect())
    assert all(n == 1 for n in (all_parsed + held).values())
    assert not set(all_parsed) & set(held)
    # Vodafone lines without a product are set aside, neither parsed nor quarantined.
    vodafone_files = {r["file_path"] for r in run.file_info.filter(F.col("supplier") == "Vodafone").collect()}
    missing = set(lines) - set(all_parsed) - set(held)
    assert all(f in vodafone_files for f, _ in missing)
    assert set(all_parsed) | set(held) <= set(lines)


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_invoice_line_accounting_adds_up(spark, scale):
    d = data_dir(scale)
    got = {(r["supplier"], r["month"]): r for r in jobs.invoice_line_accounting(spark, d).collect()}
    assert got
    for key, r in got.items():
        assert r["lines"] == r["parsed"] + r["quarantined"] + r["set_aside"], key
        assert r["set_aside"] >= 0, key
        if key[0] != "Vodafone":
            assert r["set_aside"] == 0, key
    # Parsed counts against the parse SQL run in DuckDB.
    con = duck(d)
    sql = f"SELECT supplier, month, count(*) FROM ({invoices_sql.STREAMED_INVOICE_PARSE_SQL}) GROUP BY ALL"
    expected = {(s, m): n for s, m, n in con.execute(sql).fetchall()}
    assert {k: r["parsed"] for k, r in got.items() if r["parsed"]} == expected
    held = jobs.invoice_quarantine(spark, d).count()
    assert sum(r["quarantined"] for r in got.values()) == held
