"""Sharding by a weighted hash tree of regions, racks and shards.

A key descends the tree: at each level every child draws a number from the key's hash and the
child's weight, and the smallest draw wins.  A child's draw depends on nothing but the key, the
child's name and its weight, so a changed weight moves keys only into or out of the subtree that
changed.  All steps are built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger import session
from simledger.llm.common import read_table, stored


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A leaf has a shard number and a weight; others weigh what their children do."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return math.fsum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4, built_with: int | None = None) -> Node:
    """A tree of equal shards: full regions first, and each shard left over as a region of its own.

    `built_with` is the number of shards that a store had at first, and defaults to `n_shards`.  Shards
    added since are regions of their own.  As long as it stays the same, one more shard takes keys only
    into itself, whatever the count.
    """
    per_region = racks_per_region * shards_per_rack
    full = min(n_shards, built_with or n_shards) // per_region
    regions = []
    for r in range(full):
        racks = []
        for k in range(racks_per_region):
            first = r * per_region + k * shards_per_rack
            racks.append(Node(f"region{r}/rack{k}", tuple(
                Node(f"shard{s}", shard=s) for s in range(first, first + shards_per_rack))))
        regions.append(Node(f"region{r}", tuple(racks)))
    tree = Node("root", tuple(regions))
    for s in range(full * per_region, n_shards):
        tree = with_new_shard(tree, s)
    return tree


def with_new_shard(tree: Node, shard: int) -> Node:
    """The tree with one more region, which holds only the new shard.

    All other draws stay as they were, so keys move into the new shard and nowhere else.  A shard
    added to an existing rack would also draw keys to its neighbours there.
    """
    region = Node(f"region-of-shard{shard}", (Node(f"shard{shard}", shard=shard),))
    return Node(tree.name, (*tree.children, region))


def draw(key: Column, node: Node) -> Column:
    """The node's weighted draw for a key: exponentially distributed, with the weight as its rate."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(node.weight)


def shard_of(key: Column, node: Node) -> Column:
    """The shard number that a key reaches from `node`.  A null key descends like any other."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    draws = [draw(key, child) for child in node.children]
    smallest = F.least(*draws)
    chosen = shard_of(key, node.children[-1])
    for child, value in reversed(list(zip(node.children[:-1], draws, strict=False))):
        chosen = F.when(value == smallest, shard_of(key, child)).otherwise(chosen)
    return chosen


def number_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Give the rows of each shard numbers from 0 without gaps.

    Rows are numbered within their shard and stored partition, and each partition then starts
    where the ones before it end.  No task therefore handles more of a shard than one partition
    held, whatever the sizes of shards and however often a row repeats.
    """
    session.shared_dir(placed.sparkSession)
    # A checkpoint keeps its partitions for good, so rows keep their numbers when tasks are repeated.
    fixed = placed.checkpoint().withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33))
    counts = fixed.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select(
        F.col(shard).alias("_shard"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row"))
    numbered = fixed.withColumn("_at", within)
    joined = numbered.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
    return joined.select(*[c for c in placed.columns], (F.col("_start") + F.col("_at") - 1).alias(slot))


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 16) -> DataFrame:
    """Every document's shard and slot, and its shard in a tree with one shard more.

    The document id decides.  A null text has no bytes and size 1.
    """
    docs = read_table(spark, tables_dir, "documents")
    tree = shard_tree(n_shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree, n_shards)).alias("grown_shard"))
    out = number_slots(placed)
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
