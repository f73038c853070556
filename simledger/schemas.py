"""Declared schemas of every input table, so no read depends on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, TS = StringType(), LongType(), TimestampNTZType()

DEVICES = _struct(("product_imei", S), ("imsi", S), ("iccid", S), ("product_type_id", L))
DEVICE_STATES = _struct(("state_id", L), ("product_imei", S), ("current_state_type", L), ("created_at", TS))
ENTITY_LINKS = _struct(
    ("link_id", L), ("product_imei", S), ("entity_id", L), ("date_added", TS), ("date_removed", TS)
)
ENTITIES = _struct(("entity_id", L), ("name", S))
STATE_TYPES = _struct(("state_type_id", L), ("name", S))
PRODUCT_TYPES = _struct(("product_type_id", L), ("name", S))
FITTED_PARTS = _struct(("part_id", L), ("product_imei", S), ("part_type_id", L))
PART_TYPES = _struct(("part_type_id", L), ("name", S), ("part_type_category_id", L))

SIM_ELEMENT = _struct(
    ("iccid", S), ("id", L), ("imsi", S), ("msisdn", S), ("status", S), ("workflow_status", S)
)
SIM_PAGES = _struct(("page_id", L), ("supplier", S), ("fetched_at", TS), ("sims", ArrayType(SIM_ELEMENT, True)))
SIM_DETAILS = _struct(
    ("iccid", S),
    ("active_connection", _struct(("customer_tariff", _struct(("name", S))))),
    ("mno_account", _struct(("mno", _struct(("name", S))))),
)

INVOICE_CATALOG = _struct(("invref", S), ("date", S), ("supplier", S), ("position", L))
INVOICE_LINES = _struct(("file_path", S), ("line_no", L), ("line", S))
INVOICE_ELEMENT = _struct(*[(c, S) for c in (
    "ctn", "rental", "gprs", "gprs_usage", "gprsroam", "sms", "sms_usage", "smsroam", "nettotal")])
INVOICE_BODIES = _struct(
    ("page_id", L), ("supplier", S), ("invref", S), ("fetched_at", TS), ("lines", ArrayType(INVOICE_ELEMENT, True))
)

STORED_SNAPSHOTS = _struct(
    ("month", DateType()), ("product_imei", S), ("entity", S), ("sim", S), ("imsi", S), ("iccid", S), ("product", S), ("state", S)
)
INVOICE_LANDINGS = _struct(("landing_id", L), ("file_path", S), ("landed_at", TS))
FINISHED_REPORTS = _struct(("report_id", L), ("supplier", S), ("month", DateType()), ("finished_at", TS))

TABLES: dict[str, StructType] = {
    "devices": DEVICES,
    "device_states": DEVICE_STATES,
    "entity_links": ENTITY_LINKS,
    "entities": ENTITIES,
    "state_types": STATE_TYPES,
    "product_types": PRODUCT_TYPES,
    "fitted_parts": FITTED_PARTS,
    "part_types": PART_TYPES,
    "sim_pages": SIM_PAGES,
    "sim_details": SIM_DETAILS,
    "invoice_catalog": INVOICE_CATALOG,
    "invoice_lines": INVOICE_LINES,
    "invoice_bodies": INVOICE_BODIES,
    "stored_snapshots": STORED_SNAPSHOTS,
    "invoice_landings": INVOICE_LANDINGS,
    "finished_reports": FINISHED_REPORTS,
}
