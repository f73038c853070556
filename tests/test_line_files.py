"""Lines of text files, numbered over any split.  All files are made up for the tests."""

from __future__ import annotations

import random

import pytest

from simledger.sources.line_files import read_numbered_lines


def numbered(spark, root):
    return sorted(tuple(r) for r in read_numbered_lines(spark, str(root)).collect())


@pytest.mark.parametrize("split", [150, 1 << 27])
def test_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    rng = random.Random(3)
    ends, expected = ["\n", "\r\n", "\r"], []
    for name in ("invoices/WL/csv/201804_invoice_WL.csv", "a b/1+1 (50%) é.csv", "empty.csv", "_hidden.csv"):
        lines = [rng.choice(["", " ", 'a,"b', "é€", "x" * 50, "tab\t "]) for _ in range(0 if name == "empty.csv" else 120)]
        end = rng.choice(ends)
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        text = end.join([*lines, "last without an end"] if lines else [])
        file.write_bytes(text.encode())
        if not name.startswith("_") and lines:
            expected += [(name, i, line) for i, line in enumerate([*lines, "last without an end"], 1)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, str(split))
        assert numbered(spark, tmp_path / "in") == sorted(expected)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_folder_without_lines(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert numbered(spark, tmp_path) == []
