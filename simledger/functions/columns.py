"""Scalar column functions for identifiers, money, labels and supplier rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from simledger import config


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(c: str | Column) -> Column:
    """The first run of digits 0-9 (an Aeris ICCID loses a trailing F); null when there is none."""
    return F.nullif(F.regexp_extract(col_(c), r"([0-9]+)", 1), F.lit(""))


def strip_both_ends(c: str | Column, chars: str) -> Column:
    """Remove every character of `chars` from both ends."""
    return F.btrim(col_(c), F.lit(chars))


def unwrap_formula_text(c: str | Column) -> Column:
    """Undo spreadsheet wrapping such as ="123": strip '=' from both ends, then '"'."""
    return strip_both_ends(strip_both_ends(c, "="), '"')


def strip_apostrophes(c: str | Column) -> Column:
    """Undo a leading or trailing apostrophe that keeps spreadsheets from reading text as a number."""
    return strip_both_ends(c, "'")


def add_nullable(a: str | Column, b: str | Column) -> Column:
    """a + b, null if either is null (home plus roaming charge)."""
    return (col_(a) + col_(b)).cast(config.MONEY)


def row_total(*cols: str | Column) -> Column:
    """Sum of the columns with nulls counted as 0."""
    acc = None
    for c in cols:
        term = F.coalesce(col_(c), F.lit(0).cast(config.MONEY))
        acc = term if acc is None else acc + term
    return acc.cast(config.MONEY)


def money_sum(c: str | Column) -> Column:
    """Group sum that skips nulls and is 0 when all are null, kept as decimal(18,6)."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(config.MONEY)


def null_keeping_not_in(c: str | Column, values: Iterable[str]) -> Column:
    """True unless the value is one of `values`; a null value passes."""
    c = col_(c)
    return c.isNull() | ~c.isin(list(values))


def sim_supplier(part_type_name: str | Column) -> Column:
    """Supplier of a SIM part from its part-type name; unknown names, null included, are WL."""
    name = col_(part_type_name)
    expr = None
    for type_name, supplier in config.SIM_PART_SUPPLIER.items():
        expr = (F.when(name == type_name, supplier) if expr is None
                else expr.when(name == type_name, supplier))
    return expr.otherwise(config.DEFAULT_SIM_SUPPLIER)


def owner_tier(entity: str | Column) -> Column:
    """Demotion tier of an entity name: highest for the first demoted holder, 0 for every other."""
    e = col_(entity)
    n = len(config.DEMOTED_ENTITIES)
    expr = None
    for i, name in enumerate(config.DEMOTED_ENTITIES):
        expr = (F.when(e == name, F.lit(n - i)) if expr is None else expr.when(e == name, F.lit(n - i)))
    return expr.otherwise(F.lit(0)).cast("int")


def currency_of(supplier: str | Column) -> Column:
    """The fixed billing currency of a supplier."""
    return F.create_map(*[x for k, v in config.CURRENCY.items() for x in (F.lit(k), F.lit(v))])[col_(supplier)]


def derive_ctn(imsi: str | Column, msisdn: str | Column, mno: str | Column) -> Column:
    """The number a SIM is billed against: its IMSI for the IMSI-billed MNO, else its MSISDN."""
    return F.when(col_(mno) == config.IMSI_BILLED_MNO, col_(imsi)).otherwise(col_(msisdn))
