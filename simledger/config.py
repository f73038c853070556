"""Business rules: suppliers, currencies, owner tiers, fallback labels.

Everything a new supplier or a renamed internal entity needs lives here, so the pipelines carry no
literal names of their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The five connectivity suppliers, in report order.
SUPPLIERS: tuple[str, ...] = ("WL", "Intelligent", "Aeris", "Eseye", "Vodafone")

# Each supplier bills in one fixed currency; nothing is converted.
CURRENCY: dict[str, str] = {
    "WL": "GBP",
    "Intelligent": "USD",
    "Aeris": "GBP",
    "Eseye": "USD",
    "Vodafone": "GBP",
}

# First billing month of the history.
FIRST_MONTH = dt.date(2014, 1, 1)

# Reporting date used when a caller gives none; months before this date's month are closed.
DEFAULT_AS_OF = dt.date(2026, 12, 15)

# An ownership link with no removal time is open until this instant.
OPEN_END = dt.datetime(2100, 12, 31)

# Entities whose ownership links are ignored altogether (a group entity, not a real owner).
EXCLUDED_ENTITIES: tuple[str, ...] = ("Sunline Energy All",)

# Internal holders, demoted when a device has several candidate owners.  Listed in removal order:
# the first gets the highest tier (4), the last tier 1; every other entity, null included, is 0.
DEMOTED_ENTITIES: tuple[str, ...] = (
    "Unknown Entity",
    "Cellforge Recycling",
    "Fleet Engineering",
    "Fleet Asia",
)

# Part category holding SIM cards, and the part-type names that identify each supplier's SIM.
SIM_PART_CATEGORY = 32
SIM_PART_SUPPLIER: dict[str, str] = {
    "Aeris SIM": "Aeris",
    "Eseye Embedded SIM": "Eseye",
    "Wireless Logic Intelligent Solution SIM": "Intelligent",
    "Vodafone SIM": "Vodafone",
}
# Any other SIM part type, a null name included, is a WL SIM.
DEFAULT_SIM_SUPPLIER = "WL"

# The MNO whose SIMs are billed by IMSI instead of MSISDN.
IMSI_BILLED_MNO = "Vodafone Global"
# The MNO account name that moves a WL SIM onto the Intelligent list as well.
INTELLIGENT_MNO = "intelligent"
# Tariff and MNO of a SIM whose detail record has no active connection or no MNO.
INACTIVE_TARIFF = ("INACTIVE", "N/A")

# Aeris lines that are never billed to an owner.
AERIS_EXCLUDED_STATUSES: tuple[str, ...] = ("PROV",)
AERIS_TRIAL_PLANS: tuple[str, ...] = ("90DAYSTRIAL_GLOBAL", "90DAYSTRIAL_GLOBAL_10MB")


@dataclass(frozen=True)
class Fallback:
    """Labels given to charges that reached no device (each column filled on its own)."""

    entity: str
    state: str
    product: str
    tariff: str | None = None


# Charges of devices that left the register.
DELETED = Fallback(entity="Product not in registry", state="<deleted>", product="<deleted>")
# Charges of SIMs on no owned device.
SPARE = Fallback(entity="Unassigned spare part", state="<spare_part>", product="<spare part>")


@dataclass(frozen=True)
class SupplierSpec:
    """How one supplier's invoice becomes an itemised report."""

    name: str
    layout: str
    device_key: str
    fallback: Fallback
    own_devices_only: bool = True


SUPPLIER_SPECS: dict[str, SupplierSpec] = {
    "WL": SupplierSpec("WL", "wl", "imsi", DELETED),
    "Intelligent": SupplierSpec("Intelligent", "wl", "iccid", SPARE),
    "Aeris": SupplierSpec("Aeris", "aeris", "imsi", SPARE),
    "Eseye": SupplierSpec("Eseye", "eseye", "iccid", Fallback(SPARE.entity, SPARE.state, SPARE.product, "SMS")),
    "Vodafone": SupplierSpec(
        "Vodafone", "vodafone", "imsi", Fallback(DELETED.entity, DELETED.state, DELETED.product, "<deleted>"),
        own_devices_only=False,
    ),
}

# Eseye item types and the report category they feed.
ESEYE_CATEGORIES: dict[str, str] = {"Service": "rental", "Data": "data", "SMS": "sms", "APISMSMT": "sms"}
# Vodafone usage types and the report category they feed.
VODAFONE_CATEGORIES: dict[str, str] = {
    "Recurring Charge": "rental",
    "Non Recurring Charge": "rental",
    "Packet Data Usage": "data",
    "SMS MO": "sms",
}

MONEY = "decimal(18,6)"


@dataclass(frozen=True)
class Layout:
    """A supplier CSV layout: header line number and the typed columns bound by header name."""

    name: str
    suppliers: tuple[str, ...]
    header_line: int
    text: dict[str, str] = field(default_factory=dict)
    money: dict[str, str] = field(default_factory=dict)
    whole: dict[str, str] = field(default_factory=dict)
    # Number of leading header fields to drop (WL's unnamed row-number column).
    drop_leading: int = 0
    # Accept one empty field after the last column.
    trailing_delimiter: bool = False


LAYOUTS: dict[str, Layout] = {
    "wl": Layout(
        "wl",
        ("WL", "Intelligent"),
        header_line=1,
        text={"ctn": "ctn"},
        money={
            "rental": "rental",
            "gprs": "gprs",
            "gprs_usage": "gprs_usage",
            "gprsroam": "gprsroam",
            "sms": "sms",
            "smsroam": "smsroam",
            "nettotal": "nettotal",
        },
        whole={"sms_usage": "sms_usage"},
        drop_leading=1,
    ),
    "aeris": Layout(
        "aeris",
        ("Aeris",),
        header_line=1,
        text={
            "imsi": "IMSI",
            "iccid": "ICCID",
            "rate_plan_name": "RATE PLAN NAME",
            "home_zone": "HOME ZONE",
            "zone_name": "ZONE_NAME",
            "pool_name": "POOL NAME",
            "bill_status": "BILL STATUS",
        },
        money={
            "total_device_charges": "TOTAL DEVICE CHARGES",
            "total_monthly_charges": "TOTAL MONTHLY CHARGES",
            "bill_total_traffic_charges": "BILL TOTAL TRAFFIC CHARGES",
            "bill_sms_mt_traffic_charges": "BILL SMS MT TRAFFIC CHARGES",
            "bill_sms_mo_traffic_charges": "BILL SMS MO TRAFFIC CHARGES",
            "bill_pkt_kb": "BILL PKT KB",
        },
        whole={"bill_sms_mt_msgs": "BILL SMS MT MSGS", "bill_sms_mo_msgs": "BILL SMS MO MSGS"},
    ),
    "eseye": Layout(
        "eseye",
        ("Eseye",),
        header_line=2,
        text={
            "item_ref": "ItemRef",
            "iccid": "ICCID",
            "package_id": "PackageID",
            "description": "Description",
            "currency": "Currency",
        },
        money={"quantity": "Quantity", "rate": "Rate", "amount": "Amount"},
        trailing_delimiter=True,
    ),
    "vodafone": Layout(
        "vodafone",
        ("Vodafone",),
        header_line=1,
        text={
            "imsi": "IMSI",
            "tariff_name": "TARIFF NAME",
            "product": "PRODUCT",
            "usage_type_desc": "USAGE TYPE DESC",
        },
        money={"net_charge": "NET CHARGE"},
    ),
}
