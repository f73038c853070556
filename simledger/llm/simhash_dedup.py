"""Near-duplicate groups by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most three bits are linked.  Instead of comparing pairs, every
distinct fingerprint emits its variants within half that distance, one flipped bit, and variants
that coincide reveal the link.  Half of three rounds down, so the last differing bit is left out of
the comparison: variants are emitted with one third of the bits erased, for each third in turn.
Copies share a fingerprint and are handled once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, stored, text_key, text_udf, utf8

MAX_BITS = 3
SEED = 42
# The thirds of a fingerprint, as first bit and end.
THIRDS = ((0, 21), (21, 43), (43, 64))
KEEP = np.array([~sum(1 << b for b in range(*third)) & (1 << 64) - 1 for third in THIRDS], dtype=np.uint64)
ONE = np.uint64(1)
# For each third, the masks of three bits inside it.
INSIDE = [np.array([1 << a | 1 << b | 1 << c for a, b, c in combinations(range(*third), 3)], dtype=np.uint64) for third in THIRDS]
# Variants that a partition gets on average; its arrays take some 50 bytes for each.
ROWS_PER_PARTITION = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority of each bit over the hashes of a text's word shingles; 0 without words."""
    words = utf8(text).lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[start : start + 4096].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_of(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long that holds the 64 bits."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return text_udf(fingerprints, "long")(text)


def variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint's variants within one bit, with one third erased: columns fp, code and key.

    A code names the erased third and the flipped bit.  A flip inside the erased third leaves no
    trace, so one such code per third stands for the fingerprint itself.
    """
    codes = [64 * t + b for t, (first, end) in enumerate(THIRDS) for b in range(64) if b == first or not first <= b < end]
    keep = F.lit(int(KEEP[2].astype(np.int64)))
    for t in (1, 0):
        keep = F.when(F.col("code") < 64 * (t + 1), F.lit(int(KEEP[t].astype(np.int64)))).otherwise(keep)
    flip = F.expr("shiftleft(1L, code % 64)")
    each = prints.select("fp", F.explode(F.array(*[F.lit(c) for c in codes])).alias("code"))
    return each.withColumn("key", F.col("fp").bitwiseXOR(flip).bitwiseAND(keep))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of values, and for each sorted place the place where its run of equals starts."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.ones(len(ranked), dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    return order, np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))


def meet(wanted: np.ndarray, have: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) with wanted[i] == have[j]; `have` is sorted and distinct."""
    at = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
    found = np.flatnonzero(have[at] == wanted)
    return found, at[found]


def links(fp: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints within MAX_BITS whose variants met in this partition.

    A restored variant has the erased third put back.  Fingerprints with the same restored variant
    are within two bits of each other, so linking each to the first of them connects all.  Restored
    variants one bit apart, in the erased third, link their first fingerprints, which are then
    within three.  That leaves pairs whose three differing bits all lie in the erased third: they
    agree outside it, and are looked up by those three bits.
    """
    third, bit = code >> 6, (code & 63).astype(np.uint64)
    keep = KEEP[third]
    key = (fp ^ (ONE << bit)) & keep
    order, start = runs(key)
    size = np.bincount(start, minlength=len(start))[start]
    chosen = order[size > 1]  # a variant that nobody shares links nothing
    fp, key, keep, third, bit = fp[chosen], key[chosen], keep[chosen], third[chosen], bit[chosen]
    left, right = [], []
    for t, (first, end) in enumerate(THIRDS):
        own = third == t
        prints, restored = fp[own], key[own] | (fp[own] & ~keep[own])
        if not len(prints):
            continue
        order, start = runs(restored)
        left.append(prints[order])
        right.append(prints[order][start])
        at = np.unique(start)
        have, leader = restored[order][at], prints[order][at]
        flips = ONE << np.arange(first, end, dtype=np.uint64)
        for flip in flips:
            i, j = meet(have ^ flip, have)
            left.append(leader[i])
            right.append(leader[j])
        plain = np.unique(prints[bit[own] == first])
        for at in range(0, len(plain), 1000):
            i, j = meet((plain[at : at + 1000, None] ^ INSIDE[t]).ravel(), plain)
            left.append(plain[at + i // len(INSIDE[t])])
            right.append(plain[j])
    if not left:
        return fp[:0], fp[:0]
    a, b = np.concatenate(left), np.concatenate(right)
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1)[a != b], axis=0)
    pairs = pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= MAX_BITS]
    return pairs[:, 0], pairs[:, 1]


def colliding_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one partition of variants.  A partition holds all variants of its keys."""
    parts = [(b["fp"].to_numpy(np.int64), b["code"].to_numpy(np.int32)) for b in batches]
    if parts:
        fp, code = (np.concatenate(x) for x in zip(*parts, strict=True))
        a, b = links(fp.view(np.uint64), code)
        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def connected(edges: DataFrame) -> DataFrame:
    """Nodes and the smallest node that each can reach: columns node and root.

    Each round takes the smallest label among a node's neighbours and then the label of that label,
    which doubles the distance labels travel.  Rounds end when no label changed.
    """
    once = stored(edges)
    both = stored(once.select("a", "b").union(once.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("root")))
    while True:
        of = labels.select(F.col("node").alias("b"), F.col("root").alias("label"))
        lowest = both.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("label"))
        hooked = labels.join(lowest, "node").select("node", F.col("root").alias("old"), F.least("root", "label").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(hooked.join(jump, "root").select("node", "old", F.least("root", "next").alias("root")))
        labels = moved.select("node", "root")
        if moved.filter("old != root").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Columns: doc_id, text_key, fingerprint (16 hex digits), root, which names the group, and
    component_id, the smallest doc_id that can be reached over links of at most MAX_BITS bits.  Texts
    without words share fingerprint zero and so form one group.  Rows without a doc_id are grouped
    too, and a group of only such rows has a null component_id.  Groups share a component_id where
    different texts share a doc_id.
    """
    prints = stored(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint_of(F.col("text"), shingle_words).alias("fp")))
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    emitted = variants(classes.select("fp"))
    n = max(classes.count() * 131 // ROWS_PER_PARTITION, classes.sparkSession.sparkContext.defaultParallelism)
    edges = emitted.repartition(n, "key").select("fp", "code").mapInPandas(colliding_links, "a long, b long")
    roots = connected(edges).withColumnRenamed("node", "fp")
    grouped = classes.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = stored(grouped.join(ids, "root").select("fp", "root", "component_id"))
    return prints.join(members, "fp").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "root", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over shingles of three words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    The document with the smallest id stays; of rows with that id, the one with the smallest text
    key, and of equal rows one.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("row"))
    kept = stored(kept.select(F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    match = rows["id"].eqNullSafe(kept["id"]) & (rows["key"] == kept["key"])
    return rows.join(kept, match, "left_semi").dropDuplicates(["id", "key"]).select("doc.*")
