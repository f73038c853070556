"""Each query that has reference SQL returns the same multiset of rows as that SQL run in DuckDB.

The SQL lives beside the query code (the `*_SQL` constants of the `*_sql` plan modules); a constant
`FOO_SQL` states what `jobs.foo` returns.  Both run over the smallest tables and over the small
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from helpers import assert_same, data_dir, duck, rows_of_duck, rows_of_spark
from simledger import jobs
from simledger.plans import fleet_sql, invoices_sql, reports_sql


def _pairs():
    out = []
    for mod in (fleet_sql, invoices_sql, reports_sql):
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper():
                out.append((name[: -len("_SQL")].lower(), getattr(mod, name)))
    return out


PAIRS = _pairs()
SCALES = ["sf0.001", "odd"]


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 50
    for name, _ in PAIRS:
        assert callable(getattr(jobs, name, None)), name


_cons: dict[str, object] = {}


def _con(scale):
    if scale not in _cons:
        _cons[scale] = duck(data_dir(scale))
    return _cons[scale]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, scale, name, sql):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert_same(rows_of_spark(df), rows_of_duck(_con(scale), sql, df.columns), f"{name}@{scale}")
