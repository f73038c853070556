"""Aggregates that depend on input order, made explicit with a position column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: str, position: str | Column) -> Column:
    """The value of the row with the lowest position among rows where the value is not null."""
    pos = F.col(position) if isinstance(position, str) else position
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), pos))
