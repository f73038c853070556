"""Split CSV text held in a column into fields, with built-in functions only.

Rules: comma separator; a field is quoted only when it starts with a double quote, and a quoted
field doubles any quote inside it.  A line is well formed when the fields found cover it exactly
and every field that starts with a quote is a complete quoted field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separator (the line gets a leading comma, so every field has one).
# Possessive, so that a field of any length is read in a loop and not by recursion.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
# A whole well-formed line: each field quoted and complete, unquoted without a leading quote, or empty.
_FIELD_OK = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_LINE_OK = rf"^{_FIELD_OK}(?:,{_FIELD_OK})*+$"


def raw_fields(line: Column) -> Column:
    """Array of the raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def well_formed(line: Column) -> Column:
    """True when the line splits into fields that cover it exactly, every quoted field closed."""
    return line.rlike(_LINE_OK)


def unquote(x: Column) -> Column:
    """Value of one raw field: a quoted field loses its quotes and undoubles inner quotes."""
    inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')
    return F.when(x.startswith('"'), inner).otherwise(x)


def fields(line: Column) -> Column:
    """Array of field values (quotes removed), or null when the line is not well formed.

    A line without any quote is always well formed and needs no more than a split at its commas.
    """
    plain = F.when(~line.contains('"'), F.split(line, ","))
    return plain.when(well_formed(line), F.transform(raw_fields(line), unquote))


def empty_to_null(x: Column) -> Column:
    return F.when(x != "", x)
