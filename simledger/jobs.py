"""Every pipeline as a function of (spark, tables_dir).

`tables_dir` holds the input tables as `<name>.parquet`.  Month-end jobs take `as_of`, the
reporting date: months before its month are closed.  Jobs that store results take `store`, a
folder for their tables; without one they use a new folder under the session's shared folder
(spark.checkpoint.dir).

A `Run` holds the intermediate frames of one job, built once, so a job that needs the snapshot or
the parsed invoices several times plans them once and Spark can reuse their exchanges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import config, session
from simledger.functions import calendar
from simledger.operators import owners
from simledger.plans import backfill, catalog, changes, checks, corrections, filing, fleet, invoices, reports, sims, unused
from simledger.sources import invoices as invoice_files
from simledger.sources.line_files import read_numbered_lines
from simledger.sources.store import MonthStore, exists
from simledger.sources.tables import Tables

AsOf = dt.date | str


class Run:
    """Intermediate frames of one run over one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str | None, as_of: AsOf = config.DEFAULT_AS_OF,
                 snapshot: DataFrame | None = None, frames: dict[str, DataFrame] | None = None,
                 first: dt.date = config.FIRST_MONTH, invoice_files: str | None = None):
        session.apply_conf(spark)
        self.spark = spark
        self.t = Tables(spark, tables_dir, frames)
        self.as_of = calendar.as_date(as_of)
        self.first = first
        self.last = calendar.last_closed_month(self.as_of)
        self._snapshot = snapshot
        self._invoice_files = invoice_files

    # calendar and fleet
    @cached_property
    def spine(self) -> DataFrame:
        return calendar.month_spine(self.spark, self.as_of, self.first)

    @cached_property
    def sim_parts(self) -> DataFrame:
        return fleet.sim_parts(self.t.fitted_parts, self.t.part_types)

    def candidates(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        return fleet.owner_candidates(self.t.entity_links, self.t.entities, self.sim_parts,
                                      first or self.first, last or self.last)

    @cached_property
    def owner_candidates(self) -> DataFrame:
        return self.candidates()

    @cached_property
    def owner_groups(self) -> DataFrame:
        return owners.owner_groups(self.owner_candidates)

    def build_snapshot(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        first, last = first or self.first, last or self.last
        owned = fleet.resolve_owner(self.candidates(first, last))
        states = fleet.latest_state_as_of(self.t.device_states, self.t.state_types, first, last)
        return fleet.device_month_snapshot(owned, self.t.devices, self.t.product_types, states)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self._snapshot if self._snapshot is not None else self.build_snapshot()

    @cached_property
    def materialized_snapshot(self) -> DataFrame:
        """The snapshot built once and stored in the shared folder, for plans that use it several
        times.  Each supplier's itemisation filters the snapshot to its own SIM supplier; the
        optimizer pushes those filters down, so unstored copies would differ and each rebuild
        ownership and state."""
        if self._snapshot is not None:
            return self._snapshot
        return session.stored(self.build_snapshot(), "snapshot")

    # SIM inventory
    @cached_property
    def inventory(self) -> DataFrame:
        return sims.sim_inventory(self.t.sim_pages, self.t.sim_details)

    # invoices
    @cached_property
    def landed(self) -> DataFrame:
        return invoice_files.landed_files(self.lines, self.file_info)

    @cached_property
    def landed_months(self) -> DataFrame:
        return self.landed.select("supplier", "month").distinct()

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of all landed invoices: those of the table, and of files that it does not have."""
        if self._invoice_files is None:
            return self.t.invoice_lines
        files = read_numbered_lines(self.spark, self._invoice_files)
        return self.t.invoice_lines.unionByName(files.join(self.t.invoice_lines.select("file_path").distinct(), "file_path", "left_anti"))

    @cached_property
    def file_info(self) -> DataFrame:
        return invoice_files.file_info(self.lines)

    def parsed(self, layout: str) -> DataFrame:
        return invoice_files.PARSERS[layout](self.lines, self.file_info).rows

    @cached_property
    def wl_lines(self) -> DataFrame:
        return self.parsed("wl")

    @cached_property
    def aeris_by_imsi(self) -> DataFrame:
        return invoices.aeris_by_imsi(invoices.aeris_billable_lines(self.parsed("aeris")))

    @cached_property
    def eseye_by_item(self) -> DataFrame:
        return invoices.eseye_by_item(self.parsed("eseye"))

    @cached_property
    def eseye_pivot(self) -> DataFrame:
        return invoices.eseye_charge_pivot(self.eseye_by_item)

    @cached_property
    def vodafone_lines(self) -> DataFrame:
        """Parsed Vodafone lines; a caller may supply them as the frame `vodafone_lines`."""
        if "vodafone_lines" in self.t._cache:
            return self.t._cache["vodafone_lines"]
        return self.parsed("vodafone")

    @cached_property
    def vodafone_pivot(self) -> DataFrame:
        return invoices.vodafone_charge_pivot(invoices.vodafone_by_usage(self.vodafone_lines))

    def itemise(self, supplier: str, snapshot: DataFrame | None = None) -> DataFrame:
        snap = self.snapshot if snapshot is None else snapshot
        if supplier in ("WL", "Intelligent"):
            return invoices.itemise_wl_layout(self.wl_lines, self.inventory, snap, supplier)
        if supplier == "Aeris":
            return invoices.itemise_aeris(self.aeris_by_imsi, snap)
        if supplier == "Eseye":
            return invoices.itemise_eseye(self.eseye_pivot, snap)
        if supplier == "Vodafone":
            return invoices.itemise_vodafone(self.vodafone_pivot, snap)
        raise ValueError(f"unknown supplier {supplier!r}")

    def makers(self, snapshot: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        """Each supplier's itemised report, to be planned when called.

        What the suppliers share is derived here once, as the makers may be called from several threads.
        """
        _ = self.file_info, self.inventory, self.wl_lines
        return {s: (lambda s=s: self.itemise(s, snapshot)) for s in config.SUPPLIERS}

    @cached_property
    def itemised(self) -> DataFrame:
        """Common columns of all five itemised reports, with a supplier column."""
        snap = self.materialized_snapshot
        return reports.stacked({s: self.itemise(s, snap) for s in config.SUPPLIERS})

    @cached_property
    def summary(self) -> DataFrame:
        return reports.cost_summary(self.itemised)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.normalised_catalog(self.t.invoice_catalog)


def _run(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF, invoice_files: str | None = None) -> Run:
    return Run(spark, tables_dir, as_of, invoice_files=invoice_files)


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store.rstrip("/") if store else session.run_dir(spark, name)


def _report_run(spark: SparkSession, tables_dir: str, as_of: AsOf, store: str | None, invoice_files: str | None = None) -> Run:
    """A run that takes month-end snapshots from `store`, where missing months are built first."""
    r = _run(spark, tables_dir, as_of, invoice_files)
    if store is None:
        return r
    root = store.rstrip("/")
    backfill.snapshot_backfill(spark, root, r.spine, r.build_snapshot)
    return Run(spark, tables_dir, as_of, snapshot=backfill.read_snapshot(spark, root), invoice_files=invoice_files)


def _itemise(spark: SparkSession, tables_dir: str, as_of: AsOf, store: str | None, supplier: str,
             invoice_files: str | None = None) -> DataFrame:
    items = _report_run(spark, tables_dir, as_of, store, invoice_files).itemise(supplier)
    return backfill.store_itemised(spark, _store(spark, store, "reports"), items, supplier)


# ---------------------------------------------------------------- fleet


def sim_part_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which SIM supplier each device's fitted SIM part belongs to."""
    return _run(spark, tables_dir).sim_parts


def owner_candidates(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Ownership links open at each month end, with entity names and SIM suppliers."""
    return _run(spark, tables_dir, as_of).owner_candidates


def resolve_owner(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """At most one owning link per device and month end."""
    return owners.chosen_owner(_run(spark, tables_dir, as_of).owner_groups)


def owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who owned each device from when to when."""
    r = _run(spark, tables_dir)
    return fleet.owner_history(r.t.entity_links, r.t.entities, r.sim_parts)


def multi_owner_devices(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Devices with more than one candidate owner row at a month end, for review."""
    return fleet.multi_owner_devices(_run(spark, tables_dir, as_of).owner_candidates)


def devices_emptied_by_owner_rule(spark: SparkSession, tables_dir: str,
                                  as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Device-months that had candidate owners but lost them all to the owner rule."""
    return owners.emptied(_run(spark, tables_dir, as_of).owner_groups)


def owner_tie_cases(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Device-months where only the tie-break decides the owner."""
    return owners.tie_cases(_run(spark, tables_dir, as_of).owner_candidates)


def latest_state_as_of(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Each device's state at every month end."""
    r = _run(spark, tables_dir, as_of)
    return fleet.latest_state_as_of(r.t.device_states, r.t.state_types, r.first, r.last)


def snapshot_backfill(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                      store: str | None = None, rebuild: list[dt.date] | None = None) -> DataFrame:
    """Build and store the month-end snapshots not yet stored; (month, rows) per month written."""
    r = _run(spark, tables_dir, as_of)
    root = _store(spark, store, "snapshots")
    return backfill.snapshot_backfill(spark, root, r.spine, r.build_snapshot, rebuild)


def device_month_snapshot(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """Owner, SIM supplier, identifiers, model and state of every device at each closed month end.

    Months missing from the store are built and stored first; stored months are reused as stored.
    """
    r = _run(spark, tables_dir, as_of)
    root = _store(spark, store, "snapshots")
    backfill.snapshot_backfill(spark, root, r.spine, r.build_snapshot)
    return backfill.read_snapshot(spark, root).join(r.spine.select("month"), "month", "left_semi")


def entity_fleet_by_month(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Fleet size per owner entity and SIM supplier at each month end."""
    return checks.entity_fleet_by_month(_run(spark, tables_dir, as_of).snapshot)


def state_mix_by_month(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Owned devices per state and model at each month end."""
    return checks.state_mix_by_month(_run(spark, tables_dir, as_of).snapshot)


def owner_transfers(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Devices whose owning entity changed between consecutive month ends."""
    return checks.owner_transfers(_run(spark, tables_dir, as_of).snapshot)


def snapshot_drift(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Device-months of the table stored_snapshots that a rebuild would change, add or remove."""
    r = _run(spark, tables_dir, as_of)
    return changes.snapshot_drift(r.t.stored_snapshots, r.build_snapshot(), r.spine)


def devices_with_several_sims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices fitted with more than one SIM part."""
    return checks.devices_with_several_sims(_run(spark, tables_dir).sim_parts)


def shared_sim_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMSI and ICCID values carried by more than one registered device."""
    return checks.shared_sim_identifiers(Tables(spark, tables_dir).devices)


def deleted_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMEIs used elsewhere that the device register does not hold."""
    t = Tables(spark, tables_dir)
    return checks.deleted_devices(t.devices, t.device_states, t.entity_links, t.fitted_parts)


def late_state_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose highest state id is not their most recently created state."""
    return checks.late_state_entries(Tables(spark, tables_dir).device_states)


def ownership_link_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ownership links that cannot or may wrongly take part in month-end ownership."""
    t = Tables(spark, tables_dir)
    return checks.ownership_link_issues(t.entity_links, t.entities)


# ---------------------------------------------------------------- SIM inventory


def sim_list_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SIM listed on the landed WL pages, with page and position."""
    return sims.sim_list_rows(Tables(spark, tables_dir).sim_pages, "WL")


def sim_inventory(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """WL and Intelligent SIM lists with tariff, MNO and billed number, stored at one path.

    A list that `store` already holds is never replaced; the job then fails.
    """
    path = f"{_store(spark, store, 'sim-lists')}/wl-and-intelligent"
    _run(spark, tables_dir).inventory.write.parquet(path)
    return spark.read.parquet(path)


def sim_inventory_from_json(spark: SparkSession, pages: str, details: str) -> DataFrame:
    """WL and Intelligent SIM lists from the supplier's raw JSON responses.

    `pages` and `details` are folders or files of responses, one JSON document per line.  A line that is
    not JSON stops the job, as its SIMs would otherwise be missing from the list.
    """
    session.apply_conf(spark)
    return sims.sim_inventory(sims.pages_from_responses(spark.read.text(pages), "WL"), sims.details_from_responses(spark.read.text(details)))


def eseye_sim_list(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The Eseye SIM list joined from its landed pages, stored at one path.

    A list that `store` already holds is never replaced; the job then fails.
    """
    path = f"{_store(spark, store, 'sim-lists')}/eseye"
    sims.eseye_sim_list(Tables(spark, tables_dir).sim_pages).write.parquet(path)
    return spark.read.parquet(path)


def sims_not_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory SIMs whose ICCID is on no registered device."""
    r = _run(spark, tables_dir)
    return checks.sims_not_fitted(r.inventory, r.t.devices)


# ---------------------------------------------------------------- invoices


def landed_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice files present, with supplier, billing month and line count."""
    return _run(spark, tables_dir).landed


def invoice_file_lines(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Numbered lines of all invoice files below `folder`, filed by `invoice_filing` or put there by hand.

    Report jobs given the same folder as `invoice_files` read these lines themselves.
    """
    session.apply_conf(spark)
    return read_numbered_lines(spark, folder, store)


def parse_wl_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed WL and Intelligent invoice lines."""
    return _run(spark, tables_dir).wl_lines.drop("file_rank")


def parse_aeris_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Aeris invoice lines, text as written."""
    return _run(spark, tables_dir).parsed("aeris").drop("file_rank")


def parse_eseye_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Eseye invoice lines."""
    return _run(spark, tables_dir).parsed("eseye").drop("file_rank")


def parse_vodafone_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Vodafone invoice lines with a product."""
    return _run(spark, tables_dir).parsed("vodafone").drop("file_rank")


def invoice_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of every layout that did not parse, with file, line number and reason."""
    r = _run(spark, tables_dir)
    out = None
    for parse in invoice_files.PARSERS.values():
        q = parse(r.lines, r.file_info).quarantine
        out = q if out is None else out.unionByName(q)
    return out


def invoice_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier and month: data lines landed, parsed, quarantined and set aside.

    Every data line of a landed invoice (a line after its file's header) is either parsed into a
    typed row, quarantined, or set aside on purpose (Vodafone lines without a product), so
    `lines = parsed + quarantined + set_aside` and a missing charge line shows up here.  Each line is
    parsed once, and nothing is joined line to line.
    """
    r = _run(spark, tables_dir)
    files = r.file_info.filter(F.col("supplier").isNotNull()).select("file_path", "supplier", "month", "header_line")
    landed = (
        r.lines.select("file_path", "line_no").join(files, "file_path")
        .filter(F.col("line_no") > F.col("header_line"))
        .groupBy("supplier", "month").agg(F.count(F.lit(1)).alias("lines"))
    )
    outcomes = reduce(DataFrame.unionByName, [
        parse(r.lines, r.file_info).outcomes.select("supplier", "month", "reason") for parse in invoice_files.PARSERS.values()])
    counted = outcomes.groupBy("supplier", "month").agg(
        F.count_if(F.col("reason").isNull()).alias("parsed"), F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    zero = F.lit(0).cast("bigint")
    return landed.join(counted, ["supplier", "month"], "left").select(
        "supplier", "month", "lines",
        F.coalesce("parsed", zero).alias("parsed"), F.coalesce("quarantined", zero).alias("quarantined"),
        (F.col("lines") - F.coalesce("parsed", zero) - F.coalesce("quarantined", zero)).alias("set_aside"),
    )


def aeris_billable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aeris lines without provisioning-only or trial-plan lines, unwrapped."""
    return invoices.aeris_billable_lines(_run(spark, tables_dir).parsed("aeris")).drop("file_rank")


def aeris_by_imsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable Aeris charges per IMSI and month."""
    return _run(spark, tables_dir).aeris_by_imsi


def eseye_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eseye charges per item type, ICCID and month."""
    return _run(spark, tables_dir).eseye_by_item


def eseye_charge_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eseye rental, data and SMS per ICCID and month."""
    return _run(spark, tables_dir).eseye_pivot


def eseye_usage_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eseye quantities and rates per category, ICCID and month."""
    return invoices.eseye_usage_pivot(_run(spark, tables_dir).eseye_by_item)


def vodafone_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vodafone net charges per IMSI, usage type and month."""
    return invoices.vodafone_by_usage(_run(spark, tables_dir).vodafone_lines)


def vodafone_charge_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vodafone rental, data and SMS per IMSI and month."""
    return _run(spark, tables_dir).vodafone_pivot


def duplicate_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeated character for character within one supplier-month's invoice."""
    return reports_duplicate_lines(Tables(spark, tables_dir).invoice_lines)


def reports_duplicate_lines(lines: DataFrame) -> DataFrame:
    tagged = invoice_files.tag_paths(lines).filter(F.col("supplier").isNotNull())
    header_line = F.when(F.col("supplier") == "Eseye", F.lit(config.LAYOUTS["eseye"].header_line)).otherwise(F.lit(1))
    data = tagged.filter(F.col("line_no") > header_line)
    wl_like = F.col("supplier").isin(list(config.LAYOUTS["wl"].suppliers))
    text = F.when(wl_like, F.regexp_replace(F.col("line"), r'^("(?:[^"]++|"")*+"|[^,]*+),', "")).otherwise(F.col("line"))
    g = data.withColumn("line", text).groupBy("supplier", "month", "line").agg(F.count(F.lit(1)).alias("copies"))
    return g.filter(F.col("copies") >= 2)


def wl_unknown_ctns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WL and Intelligent lines whose billed number is on no SIM of that supplier's list."""
    r = _run(spark, tables_dir)
    return reports.wl_unknown_ctns(r.wl_lines, r.inventory)


def invoice_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed totals that differ from the sum of their parts."""
    r = _run(spark, tables_dir)
    return reports.invoice_total_mismatch(r.wl_lines, r.aeris_by_imsi)


def itemise_wl(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
               store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Itemised WL report, stored with one partition per month."""
    return _itemise(spark, tables_dir, as_of, store, "WL", invoice_files)


def itemise_intelligent(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                        store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Itemised Intelligent report, stored with one partition per month."""
    return _itemise(spark, tables_dir, as_of, store, "Intelligent", invoice_files)


def itemise_aeris(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                  store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Itemised Aeris report, stored with one partition per month."""
    return _itemise(spark, tables_dir, as_of, store, "Aeris", invoice_files)


def itemise_eseye(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                  store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Itemised Eseye report, stored with one partition per month."""
    return _itemise(spark, tables_dir, as_of, store, "Eseye", invoice_files)


def itemise_vodafone(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                     store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Itemised Vodafone report, stored with one partition per month."""
    return _itemise(spark, tables_dir, as_of, store, "Vodafone", invoice_files)


# ---------------------------------------------------------------- reports


def monthly_cost_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                         store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Monthly cost summary per supplier by entity, product, state and tariff.

    The itemised reports are stored first, then the summary made from them.  Months that `store` holds
    as finished stay as they are.
    """
    r = _report_run(spark, tables_dir, as_of, store, invoice_files)
    root = _store(spark, store, "reports")
    backfill.write_reports(spark, root, r.makers(r.materialized_snapshot))
    return backfill.read_summary(spark, root)


def report_files(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """Every month's itemised reports, summaries and snapshot as named CSV files, for people and BI tools.

    Only files that `store` does not hold yet are written and returned, so a run a month later adds that
    month's files, and one after a stop those that are missing.
    """
    r = _run(spark, tables_dir, as_of)
    root = _store(spark, store, "report-files")
    missing = filing.missing_report_files(spark, r.landed_months, r.spine, root)
    snapshot = r.materialized_snapshot if missing else spark.createDataFrame([], backfill.SNAPSHOT_SCHEMA)
    itemised = {s: r.itemise(s, snapshot) for s in config.SUPPLIERS}
    # A supplier's itemised report is exported and also summed up, so it is made once.
    itemised |= {s: session.stored(itemised[s], f"itemised-{s}") for s in sorted({m["supplier"] for m in missing if m["supplier"]})}
    return filing.report_files(itemised, reports.cost_summary(reports.stacked(itemised)), snapshot, missing, root)


def tariff_month_costs(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Cost and SIM count per supplier, tariff and month."""
    return reports.tariff_month_costs(_run(spark, tables_dir, as_of).summary)


def entity_month_costs(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Each entity's monthly cost across suppliers, per currency."""
    return reports.entity_month_costs(_run(spark, tables_dir, as_of).summary)


def cost_change_drivers(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Each entity's monthly cost change per supplier, by devices gained, lost and changed."""
    return changes.cost_change_drivers(_run(spark, tables_dir, as_of).itemised)


def top_cost_entities(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """The ten most expensive entities per supplier and month."""
    return reports.top_cost_entities(_run(spark, tables_dir, as_of).summary)


def device_lifetime_cost(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Total attributed cost per device and supplier over all billed months."""
    return reports.device_lifetime_cost(_run(spark, tables_dir, as_of).itemised)


def unattributed_charges(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Charges per supplier and month that reached no device."""
    return reports.unattributed_charges(_run(spark, tables_dir, as_of).itemised)


def idle_sim_costs(spark: SparkSession, tables_dir: str, min_months: int = 2) -> DataFrame:
    """SIMs still billed although their last `min_months` or more billed months show no use, with the cost."""
    r = _run(spark, tables_dir)
    billed = unused.billed_sim_rows(r.wl_lines, r.aeris_by_imsi, r.eseye_by_item, invoices.vodafone_by_usage(r.vodafone_lines))
    return unused.idle_sim_costs(billed, r.landed_months, min_months)


def inactive_device_costs(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """SIM charges of devices that were not active at any time in the billed month."""
    r = _run(spark, tables_dir, as_of)
    return unused.inactive_device_costs(r.itemised, unused.active_periods(r.t.device_states, r.t.state_types), r.first, r.last)


def summary_reconciliation(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Itemised against summary totals per supplier and month."""
    return reports.summary_reconciliation(_run(spark, tables_dir, as_of).itemised)


def attribution_reconciliation(spark: SparkSession, tables_dir: str,
                               as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Billed against itemised totals per supplier and month."""
    r = _run(spark, tables_dir, as_of)
    billed = (
        r.wl_lines.select("supplier", "month", F.col("nettotal").alias("total"))
        .unionByName(r.aeris_by_imsi.select(F.lit("Aeris").alias("supplier"), "month", "total"))
        .unionByName(r.eseye_pivot.select(F.lit("Eseye").alias("supplier"), "month", "total"))
        .unionByName(r.vodafone_pivot.select(F.lit("Vodafone").alias("supplier"), "month", "total"))
    )
    return reports.attribution_reconciliation(billed, r.itemised)


def approx_cost_quantiles(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, p90 and p99 of itemised totals per supplier and month."""
    return reports.approx_cost_quantiles(_run(spark, tables_dir, as_of).itemised)


def unbilled_owned_devices(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Active owned devices whose supplier invoiced the month without charging them."""
    r = _run(spark, tables_dir, as_of)
    return reports.unbilled_owned_devices(r.materialized_snapshot, r.landed_months, r.itemised)


# ---------------------------------------------------------------- invoice lists and backfill


def invoice_catalog_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice list entries with normalised reference, compact date, billing month and file name."""
    return _run(spark, tables_dir).catalog


def invoice_ingest_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed WL and Intelligent invoices to fetch, one per supplier-month not yet landed."""
    r = _run(spark, tables_dir)
    return catalog.ingest_plan(r.catalog, r.landed_months)


def invoice_filing(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fetched invoices filed as CSV under their billing month; their records as read back.

    Months that have landed, or that `store` already holds a file for, are left untouched.
    """
    r = _run(spark, tables_dir)
    plan = catalog.ingest_plan(r.catalog, r.landed_months)
    return filing.file_invoices(plan, r.t.invoice_bodies, _store(spark, store, "invoice-files"))


def superseded_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed invoices that lose to an earlier-listed invoice of the same supplier-month."""
    return catalog.superseded(_run(spark, tables_dir).catalog)


def reissued_invoice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a re-issued invoice charges differently per number from the one it displaces."""
    r = _run(spark, tables_dir)
    return changes.reissued_invoice_changes(catalog.superseded(r.catalog), r.t.invoice_bodies)


def missing_invoice_months(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF) -> DataFrame:
    """Closed months without a landed invoice after a supplier's first landed month."""
    r = _run(spark, tables_dir, as_of)
    return catalog.missing_months(r.landed_months, r.last, r.catalog)


def pending_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Supplier-months with a landed invoice and a closed month but no finished summary."""
    r = _run(spark, tables_dir, as_of)
    return catalog.pending_reports(r.landed_months, r.spine, ledger)


def report_backfill(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                    store: str | None = None, invoice_files: str | None = None) -> DataFrame:
    """Produce every missing itemised and summary report; a second run writes nothing."""
    root = _store(spark, store, "reports")
    r = _report_run(spark, tables_dir, as_of, root, invoice_files)
    return backfill.report_backfill(spark, root, r.landed_months, r.spine, r.makers(r.snapshot))


def report_corrections(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Redo finished reports of which an invoice file landed afterwards; a second run redoes nothing.

    The table finished_reports and `store` say what is finished.  Other reports stay as they are.
    """
    root = _store(spark, store, "reports")
    r = _run(spark, tables_dir, as_of)
    finished = corrections.last_finish(r.t.finished_reports, MonthStore(spark, root))

    def makers() -> dict[str, Callable[[], DataFrame]]:
        backfill.snapshot_backfill(spark, root, r.spine, r.build_snapshot)
        return r.makers(backfill.read_snapshot(spark, root))

    return corrections.correct_reports(spark, root, corrections.outdated_reports(finished, r.t.invoice_landings, r.spine), makers)


def monthly_run(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """The whole monthly job: file fetched invoices, read them back, and finish every report still missing.

    Months of the table stored_snapshots are used as stored; other closed months are built and stored.
    Reports in the table finished_reports, or finished in `store`, stay as they are.  Returns the summary
    rows that this run wrote, and none on a second run.
    """
    root = _store(spark, store, "monthly-run")
    files = f"{root}/invoice-files"
    invoice_filing(spark, tables_dir, files)
    r = _run(spark, tables_dir, as_of, files if exists(spark, files) else None)
    given = r.t.stored_snapshots
    own = r.spine.join(given.select("month").distinct(), "month", "left_anti")
    backfill.snapshot_backfill(spark, root, own, r.build_snapshot)
    built = backfill.read_snapshot(spark, root).join(own.select("month"), "month", "left_semi")
    snapshot = given.select(*built.columns).unionByName(built)
    done = backfill.report_backfill(spark, root, r.landed_months, r.spine, r.makers(snapshot), r.t.finished_reports)
    return backfill.read_summary(spark, root).join(done, ["supplier", "month"], "left_semi").select(*reports.SUMMARY_COLUMNS)


# ---------------------------------------------------------------- streams


def streamed_invoice_parse(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Invoice lines parsed as a stream of landed files; each line delivered once across restarts."""
    from simledger.streaming import invoices as stream

    root = _store(spark, store, "invoice-stream")
    stream.start(spark, f"{tables_dir.rstrip('/')}/invoice_lines.parquet", root).awaitTermination()
    return stream.InvoiceStream(spark, root).result()


def approx_distinct_billed_sims(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Approximate number of distinct SIMs billed per supplier and month (within about 1%)."""
    rows = streamed_invoice_parse(spark, tables_dir, store)
    return rows.groupBy("supplier", "month").agg(
        F.approx_count_distinct("sim_ref", 0.01).cast("double").alias("approx_sims")
    )


def streamed_latest_state(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each device's current state, kept from the state-change log read as a stream."""
    from simledger.streaming import states as stream

    root = _store(spark, store, "state-stream")
    stream.start(spark, f"{tables_dir.rstrip('/')}/device_states.parquet", root).awaitTermination()
    return stream.current(spark, root, Tables(spark, tables_dir).state_types)


# ---------------------------------------------------------------- extracts and monitoring


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and order-free sum of row hashes: equal for equal multisets of rows.

    One scan with partial aggregation, instead of shuffling both sides for an exact difference.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


def fleet_extract(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Fleet tables written as JSON records; returns the link extract as read back.

    Every table is written as JSON Lines, and the link table also as a JSON array, with
    timestamps as ISO text to the second.  Both forms of the link extract must read back alike.
    """
    from simledger import schemas
    from simledger.sources.json_records import read_json_records, write_json_records

    t = Tables(spark, tables_dir)
    root = _store(spark, store, "fleet-extract")
    extracts = {
        "devices": t.devices.select("product_imei", "imsi", "iccid", "product_type_id"),
        "device_states": t.device_states.select("state_id", "product_imei", "current_state_type", "created_at"),
        "entity_links": t.entity_links,
        "entities": t.entities,
        "state_types": t.state_types,
        "product_types": t.product_types,
    }
    for name, df in extracts.items():
        write_json_records(df, f"{root}/lines/{name}", form="lines")
    write_json_records(extracts["entity_links"], f"{root}/array/entity_links", form="array")
    lines = read_json_records(spark, f"{root}/lines/entity_links", schemas.ENTITY_LINKS)
    arrays = read_json_records(spark, f"{root}/array/entity_links", schemas.ENTITY_LINKS)
    if _fingerprint(lines) != _fingerprint(arrays):
        raise RuntimeError("JSON array and JSON Lines extracts of entity_links read back differently")
    return lines.select("link_id", "product_imei", "entity_id", "date_added", "date_removed")


def sim_list_export(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The WL and Intelligent SIM lists exported as CSV with a header, read back as text."""
    from simledger.sources.csv_files import read_csv_text, write_csv

    path = f"{_store(spark, store, 'sim-lists')}/csv"
    inventory = _run(spark, tables_dir).inventory
    write_csv(inventory.select(*[F.col(c).cast("string") for c in sims.INVENTORY_COLUMNS]), path, ["list"])
    back = read_csv_text(spark, path, [c for c in sims.INVENTORY_COLUMNS if c != "list"] + ["list"])
    return back.select(*sims.INVENTORY_COLUMNS)


def stage_counts(spark: SparkSession, tables_dir: str, as_of: AsOf = config.DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """Row counts at the main stages: devices, snapshot and eligible states per month, SIM lists.

    Snapshot counts are those recorded when `store` was filled; only missing months are built.
    """
    from pyspark.sql import Window

    r = _run(spark, tables_dir, as_of)
    null_month = F.lit(None).cast("date").alias("month")
    devices = r.t.devices.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("devices").alias("stage"), null_month, "rows")
    root = _store(spark, store, "snapshots")
    backfill.snapshot_backfill(spark, root, r.spine, r.build_snapshot)
    recorded = backfill.snapshot_counts(spark, root).join(r.spine.select("month"), "month", "left_semi")
    snap = recorded.filter(F.col("rows") > 0).select(F.lit("snapshot").alias("stage"), "month", "rows")
    per_month = (
        r.t.device_states.filter(F.col("created_at").isNotNull())
        .withColumn("month", F.greatest(calendar.month_of(F.col("created_at")), F.lit(r.first)))
        .groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    )
    eligible = (
        r.spine.select("month").join(per_month, "month", "left")
        .withColumn("rows", F.sum(F.coalesce("n", F.lit(0))).over(
            Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
        .select(F.lit("eligible_states").alias("stage"), "month", "rows")
    )
    lists = r.inventory.groupBy("list").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit("sim_list_"), F.lower("list")).alias("stage"), null_month, "rows"
    )
    return devices.unionByName(snap).unionByName(eligible).unionByName(lists)
