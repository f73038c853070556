"""Hard negatives against all pairs on small made-up vectors."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from simledger.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>"


def plain(anchors, rows, n_positives=5, n_negatives=3, window=(50, 95)):
    """Scores every pair."""
    rows = [(i, l, tuple(v)) for i, l, v in rows if None not in (i, l, v)]
    rows = list(dict.fromkeys(rows))
    out = []
    for i, l, v in dict.fromkeys((i, l, tuple(v)) for i, l, v in anchors if None not in (i, l, v)):
        scored = [(-sum(a * b for a, b in zip(v, w, strict=False)), j, m) for j, m, w in rows if (j, m, w) != (i, l, v)]
        scored.sort()
        for p, j, _ in [x for x in scored if x[2] == l][:n_positives]:
            good = [x for x in scored if x[2] != l and window[0] * -p <= 100 * -x[0] <= window[1] * -p]
            out += [(i, j, r, x[1], -p, -x[0]) for r, x in enumerate(good[:n_negatives], 1)]
    return sorted(out)


def made_up_rows(seed, n, width=6, groups=5, spread=3, first=0):
    """Vectors near a few centres, with copies among them."""
    rng = random.Random(seed)
    centres = [[rng.randint(-40, 40) for _ in range(width)] for _ in range(groups)]
    rows = []
    for i in range(n):
        vector = [x + rng.randint(-spread, spread) for x in rng.choice(centres)]
        rows.append((first + i, rng.randint(0, 3), rows[-1][2] if rows and rng.random() < 0.2 else vector))
    return rows


def mined(spark, anchors, rows, **options):
    found = hn.hard_negatives(spark.createDataFrame(anchors, SCHEMA), spark.createDataFrame(rows, SCHEMA), **options)
    return sorted(tuple(r)[:6] for r in found.collect())


def test_equal_to_all_pairs_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "CANDIDATES_PER_BLOCK", 60)
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 10)
    rows = made_up_rows(1, 300) + made_up_rows(2, 100, groups=100, spread=0, first=300)
    assert mined(spark, rows[::15], rows) == plain(rows[::15], rows)


def test_scores_too_large_for_floats_are_exact(spark):
    big = 1 << 30
    rows = [(1, 0, [big, 1]), (2, 0, [big, 3]), (3, 0, [big, 2]), (4, 1, [big - (1 << 27), 1]), (5, 1, [big - (1 << 27), 3])]
    assert mined(spark, rows, rows) == plain(rows, rows) != []


def test_odd_rows(spark):
    rows = [(1, 0, [3, 4]), (1, 0, [3, 4]), (2, 0, [3, 4]), (3, 1, [2, 3]), (4, 1, []), (5, 1, [0, 0]), (6, 0, [-3, -4]),
            (7, None, [3, 4]), (8, 1, None), (None, 1, [3, 4]), (9, 2, [2, 3, 50]), (10, 1, [-1, -2]), (11, 1, [1])]
    anchors = [r for r in rows if r[0] is not None]
    assert mined(spark, anchors, rows) == plain(anchors, rows) != []
    assert mined(spark, anchors[:0], rows) == [] == mined(spark, anchors, rows[:0])


def test_different_vectors_under_one_id_are_apart(spark):
    rows = [(1, 0, [10, 0]), (1, 0, [0, 10]), (2, 0, [10, 1]), (3, 1, [7, 0]), (4, 1, [0, 7]), (5, 0, [1, 10])]
    assert mined(spark, rows[:2], rows) == plain(rows[:2], rows)


def test_other_columns_are_ignored(spark):
    rows = made_up_rows(3, 40)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"key": F.lit("x"), "block": F.lit(None), "score": F.lit(1)})
    assert sorted(tuple(r)[:6] for r in hn.hard_negatives(df, df).collect()) == plain(rows, rows)


def test_nodes_cover_the_rows_below_them_and_are_skipped():
    rows = np.array([v for _, _, v in made_up_rows(4, 400, width=16, groups=20)])
    order, below, reach = hn.cover_tree(rows)
    assert sorted(order) == list(range(len(rows)))
    x = rows.astype(float)
    lifted = np.column_stack([x, np.sqrt((x**2).sum(1).max() - (x**2).sum(1))])
    lifted /= np.linalg.norm(lifted[0])
    for place, centre in enumerate(order):
        under = lifted[order[place : place + below[place] + 1]]
        assert np.arccos(np.clip(under @ lifted[centre], -1, 1)).max() <= reach[place] + hn.ROUNDING

    import pandas as pd

    tree = hn.TreeSearch(pd.DataFrame({"place": range(len(order)), "below": below, "reach": reach, "vec_id": order, "key": 0,
                                       "label": 0, "vector": list(rows[order])}))
    tree.start((int(order[5]), 0, 0), rows[order[5]], True, -np.inf, np.inf)
    tree.best(3, -np.inf, np.inf)
    assert sum(len(tree.children[node]) for node in tree.scored) < len(rows) / 2
