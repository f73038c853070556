"""The SIM inventory from raw JSON responses.  All SIMs and responses are made up for the test."""

from __future__ import annotations

import pytest

from simledger import jobs

PAGES = [
    '{"sims": [{"iccid": "0900", "id": 1, "imsi": "10", "msisdn": "44", "status": "active", "workflow_status": null}, null]}',
    '{"page": 2, "sims": [{"id": 1, "iccid": "0900", "imsi": "10", "msisdn": "44", "status": "active"}, {"iccid": "0901", "imsi": "11"}]}',
    '{"sims": []}', '{"sims": null}', "{}",
]


def inventory(spark, folder, details, pages=PAGES):
    for name, lines in (("pages", pages), ("details", details)):
        (folder / name).write_text("".join(line + "\n" for line in lines))
    rows = jobs.sim_inventory_from_json(spark, str(folder / "pages"), str(folder / "details")).collect()
    return sorted((r["list"], r["iccid"], r["tariff"], r["mno_account"], r["ctn"]) for r in rows) if rows else []


def detail(tariff, mno, iccid="0900"):
    return f'{{"iccid": "{iccid}", "active_connection": {tariff}, "mno_account": {mno}}}'


NAMED = '{"customer_tariff": {"name": "T1"}}'
VODAFONE = '{"mno": {"name": "Vodafone Global"}}'


@pytest.mark.parametrize("tariff,mno,expected", [
    (NAMED, VODAFONE, ("T1", "Vodafone Global", "10")),
    ('{"customer_tariff": {"name": null}}', VODAFONE, (None, "Vodafone Global", "10")),
    ('{"customer_tariff": {}}', VODAFONE, ("INACTIVE", "N/A", "44")),
    ("null", VODAFONE, ("INACTIVE", "N/A", "44")),
    (NAMED, '{"mno": {}}', ("INACTIVE", "N/A", "44")),
    (NAMED, '{"mno": {"name": null}}', ("T1", None, "44")),
])
def test_a_missing_name_differs_from_a_null_one(spark, tmp_path, tariff, mno, expected):
    assert inventory(spark, tmp_path, [detail(tariff, mno)]) == [("WL", "0900", *expected)]


def test_key_order_and_spaces_do_not_make_another_response(spark, tmp_path):
    again = f'{{ "mno_account":{VODAFONE},  "active_connection":{NAMED}, "iccid":"0900"}}'
    other = '{"iccid": "0900", "active_connection": {"customer_tariff": {"name": "T2"}}, "mno_account": {"mno": {"name": "intelligent"}}}'
    assert inventory(spark, tmp_path, [detail(NAMED, VODAFONE), again, other]) == [
        ("Intelligent", "0900", "T2", "intelligent", "44"), ("WL", "0900", "T1", "Vodafone Global", "10"), ("WL", "0900", "T2", "intelligent", "44")]


def test_no_responses_and_broken_ones(spark, tmp_path):
    assert inventory(spark, tmp_path, []) == []
    with pytest.raises(Exception, match="MALFORMED"):
        inventory(spark, tmp_path, ['{"iccid": "0900", '])
