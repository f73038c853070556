"""Operators across documents against brute force on small tables."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest
import xxhash
from corpus import ODD_TEXTS, by_id, documents, prose
from pyspark.sql import functions as F

from simledger.llm import exact_topk, shard_tree, simhash_dedup, source_mix


def components(prints, distance=3):
    """Smallest reachable index for each fingerprint, comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 400)
    near = [base.replace("river", "lake", i) for i in range(1, 8)]
    texts = [*[t for t in ODD_TEXTS if len(t or "") < 5000], base, base.upper(), *near, *[prose(i, 60) for i in range(50, 70)]]
    got = by_id(simhash_dedup.near_duplicate_groups(documents(spark, texts, fp=1, component_id=2)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == components(prints)


def test_links_connect_every_pair_within_three_bits(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(60):
        seed = rng.getrandbits(64)
        block = rng.choice([range(64), range(21), range(21, 43), range(43, 64)])
        prints += [seed, seed ^ 1]
        for _ in range(4):
            prints.append(prints[-1 if rng.random() < 0.5 else -2] ^ sum(1 << b for b in rng.sample(list(block), rng.choice([1, 2, 3, 3, 4]))))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    edges = simhash_dedup.variants(df).repartition(5, "key").select("fp", "code").mapInPandas(simhash_dedup.colliding_links, "a long, b long")
    pairs = {tuple(p & (1 << 64) - 1 for p in r) for r in edges.collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
    place = {p: i for i, p in enumerate(prints)}
    root = list(range(len(prints)))
    for _ in range(len(prints)):
        for a, b in pairs:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == components(prints)


def test_long_chains_reach_their_smallest_node(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    assert {r["root"] for r in simhash_dedup.connected(edges).collect()} == {0}
    assert simhash_dedup.connected(edges.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 90), prose(2, 90), prose(1, 90), None, ""]
    docs = documents(spark, texts, doc="x", key=7)
    kept = simhash_dedup.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]
    assert simhash_dedup.keep_one_per_group(docs.limit(0)).count() == 0


def test_groups_stay_apart_when_documents_share_an_id(spark):
    texts = [prose(1, 90), prose(2, 90), prose(1, 90), prose(2, 90)]
    base = prose(1, 400)
    near = [base, next(t for t in (base.replace("river", "lake", i) for i in range(1, 8)) if plain_fingerprint(t) != plain_fingerprint(base))]
    assert (plain_fingerprint(near[0]) ^ plain_fingerprint(near[1])).bit_count() <= 3
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") >= 2, F.col("doc_id")).otherwise(0))
    assert sorted(r["text"] for r in simhash_dedup.keep_one_per_group(docs).collect()) == sorted(texts[:2])
    unnamed = documents(spark, near).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash_dedup.keep_one_per_group(unnamed).count() == 1


def test_keys_move_only_into_the_new_shard(spark):
    tree = shard_tree.shard_tree(16)
    df = spark.range(20_000).select("id", shard_tree.shard_of(F.col("id"), tree).alias("a"), shard_tree.shard_of(F.col("id"), shard_tree.with_new_shard(tree, 16)).alias("b"))
    rows = df.collect()
    assert {r["b"] for r in rows if r["a"] != r["b"]} == {16}
    counts = np.bincount([r["b"] for r in rows], minlength=17)
    assert counts.min() > 1000 and counts.max() < 1400


def test_a_changed_weight_moves_keys_into_its_subtree_only(spark):
    from dataclasses import replace

    tree = shard_tree.shard_tree(16)
    region, *others = tree.children
    rack, *racks = region.children
    heavy = replace(rack, children=(replace(rack.children[0], own_weight=3.0), *rack.children[1:]))
    grown = replace(tree, children=(replace(region, children=(heavy, *racks)), *others))
    rows = spark.range(5000).select(shard_tree.shard_of(F.col("id"), tree).alias("a"), shard_tree.shard_of(F.col("id"), grown).alias("b")).collect()
    moved = [(r["a"], r["b"]) for r in rows if r["a"] != r["b"]]
    assert moved and all(b < 8 for _, b in moved)
    assert not [x for x in moved if x[1] >= 4 and x[0] < 8]  # within the region, only into the rack


def test_slots_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *map(str, range(300))]
    docs = documents(spark, texts)
    placed = docs.union(docs).repartition(7).select("doc_id", F.lit(1).alias("_row"), shard_tree.shard_of(F.col("doc_id"), shard_tree.shard_tree(5)).alias("shard")).drop("_row")
    slots = {}
    for r in shard_tree.number_slots(placed).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sum(map(len, slots.values())) == 2 * len(texts)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shard_tree.number_slots(placed.limit(0)).count() == 0


def test_document_shards_table(spark, tmp_path):
    documents(spark, ODD_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(shard_tree.document_shards(spark, str(tmp_path)))
    for i, t in enumerate(ODD_TEXTS):
        assert (got[i]["size"], got[i]["text_crc32"]) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        assert got[i]["grown_shard"] in (got[i]["shard"], 16)


def shared_out(sizes, weights, most):
    """Targets by repeated sharing: what exhausted sources cannot give goes to the others."""
    total, done, targets = sum(sizes), set(), [0.0] * len(sizes)
    while True:
        open_ = [i for i in range(len(sizes)) if i not in done]
        left = total - sum(most * sizes[i] for i in done)
        for i in open_:
            targets[i] = left * weights[i] / sum(weights[j] for j in open_)
        over = {i for i in open_ if targets[i] > most * sizes[i] + 1e-9}
        if not over:
            return targets
        done |= over
        for i in over:
            targets[i] = most * sizes[i]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [5, 1000, 3, 40, 0, 700], [0, 0], [10], [1, 1, 1, 9999]])
def test_source_targets_equal_repeated_sharing(spark, sizes):
    df = spark.createDataFrame([(f"s{i}" if i else None, n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(df).collect()}
    order = [*range(1, len(sizes)), 0]  # null comes last
    expected = shared_out([sizes[i] for i in order], [(5, 2, 1)[k % 3] for k in range(len(sizes))], 3)
    for i, want in zip(order, expected, strict=True):
        assert math.isclose(got[f"s{i}" if i else None], want, rel_tol=1e-9, abs_tol=1e-9)


def test_mix_takes_what_sources_should_give(spark):
    rng = random.Random(1)
    texts = [prose(i, rng.choice([5, 30, 80, 300, 900])) for i in range(700)] + [None, "", " "]
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", None]) for _ in texts]
    docs = documents(spark, texts, sources, size=1, block=2, target=3)
    rows = source_mix.mix(docs).select("doc.source", "doc.doc_id", "size", "source_size", "target", "taken", "shards").collect()
    assert len(rows) == len(texts)
    per_shard = {}
    for source in {"a", "b", "c", None}:
        mine = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in mine) == mine[0]["source_size"]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) < 10
    for r in rows:
        assert r["taken"] == r["size"] * len(r["shards"]) <= 3 * r["size"]
        for s in r["shards"]:
            per_shard[s] = per_shard.get(s, 0) + 1
    again = source_mix.mix(docs).select("doc.doc_id", "shards").collect()
    assert {r["doc_id"]: r["shards"] for r in rows} == {r["doc_id"]: r["shards"] for r in again}
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["shards"]) for r in rows)
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_very_long_documents_leave_no_gap(spark):
    # Each source has a document longer than what the blocks before its own leave to take.
    sizes = [20_000 if i < 2 else 40 + i % 50 for i in range(1600)]
    docs = documents(spark, ["w " * n for n in sizes], ["ab"[i % 2] for i in range(len(sizes))])
    for seed in range(4):
        rows = source_mix.mix(docs, seed=seed).groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
        assert len(rows) == 2 and all(0 <= r["target"] - r["taken"] < 40 for r in rows)


def test_quotas_are_split_without_loss(spark):
    quotas = {1: 40, 2: 7, 3: 1}
    draws = spark.createDataFrame([(s, b, 1) for s, n in quotas.items() for b in range(n)], "source_no int, block long, draw int")
    splits = [source_mix.split_among_shards(draws, 6, seed).collect() for seed in range(4)]
    for rows in splits:
        assert sorted((r["source_no"], r["block"]) for r in rows) == sorted((s, b) for s, n in quotas.items() for b in range(n))
        counts = [sum(r["shard"] == s for r in rows) for s in range(6)]
        assert sum(counts) == 48 and max(counts) - min(counts) <= 1
    assert len({tuple(sorted(map(tuple, rows))) for rows in splits}) == 4  # another seed deals the blocks anew


def test_running_total_follows_the_hash(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.getrandbits(64) - (1 << 63), rng.randrange(9)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, h long, n long")
    got = {r["h"]: (r["t"], r["t_of"]) for r in source_mix.running_total(df, ["k"], F.col("h"), F.col("n"), "t").collect()}
    assert got == {h: (sum(m for j, g, m in rows if j == k and g <= h), sum(m for j, _, m in rows if j == k)) for k, h, _ in rows}


def test_different_vectors_under_one_id_all_count(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [3.0, 1.0]), (1, [1.0, 4.0]), (2, [2.0, 2.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    lists = {}
    for r in exact_topk.embedding_neighbours(spark, str(tmp_path), k=4, every=5, scale=1).orderBy("rank").collect():
        lists.setdefault((r["query_id"], r["query_key"]), []).append((r["vec_id"], r["score"]))
    assert sorted(lists.values()) == [[(1, 3), (2, 2), (1, 1), (0, 0)], [(1, 4), (2, 2), (1, 1), (0, 0)]]


def test_top_k_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(exact_topk, "CANDIDATES_PER_BLOCK", 30)
    rng = np.random.default_rng(2)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(size=(120, 8)).round(1) * (rng.random((120, 8)) < 0.5)]
    vectors[10:14] = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    vectors[20:30] = [vectors[0]] * 10
    vectors[31] = []
    vectors[32] = [1.0, 2.0]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    q = df.select("vec_id", exact_topk.quantised(F.col("embedding"), 64).alias("vector")).filter("vector is not null")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in exact_topk.top_k(q.filter("vec_id % 5 = 0"), q, 6).collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for i in whole:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[i], v, strict=False)), j) for j, v in whole.items() if j != i)
            expected |= {(i, r + 1): (j, -s) for r, (s, j) in enumerate(scores[:6])}
    assert got == expected
    assert exact_topk.top_k(q.limit(0), q, 3).count() == 0 and exact_topk.top_k(q, q.limit(0), 3).count() == 0


def test_every_new_shard_takes_keys_only_into_itself(spark):
    trees = [shard_tree.shard_tree(n, built_with=16) for n in range(16, 41, 4)]
    trees += [shard_tree.shard_tree(n + 1, built_with=16) for n in range(16, 41, 4)]
    df = spark.range(3000).select(*[shard_tree.shard_of(F.col("id"), t).alias(f"t{i}") for i, t in enumerate(trees)])
    half = len(trees) // 2
    for row in df.distinct().collect():
        assert all(row[i] == row[i + half] or row[i + half] == 16 + 4 * i for i in range(half))


def test_each_shard_of_the_mix_can_be_read_alone(spark, tmp_path):
    docs = documents(spark, [prose(i, 30) for i in range(200)])
    expected = sorted((r["doc_id"], s) for r in source_mix.mix(docs, n_shards=4).select("doc.doc_id", "shards").collect() for s in r["shards"])
    source_mix.mixed_documents(docs, 4, shard="part").write.partitionBy("part").parquet(str(tmp_path / "mix"))
    got = [(r["doc_id"], s) for s in range(4) for r in spark.read.parquet(str(tmp_path / f"mix/part={s}")).collect()]
    assert sorted(got) == expected
