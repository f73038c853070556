"""Mixing sources to target weights, in whole documents drawn block by block.

Each source has a share of all words by its weight, but at most a few times its own size.  Its
documents are dealt into blocks; whole rounds of all blocks, then blocks in permuted order, the last
of them in part, make up its target.  The blocks drawn are split among output shards by a tree: at
each node, half of the blocks go left by a draw without replacement, so each source's quota there is
multivariate hypergeometric.  All steps are built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger.llm.common import WORD, read_table, stored, text_key

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
N_SHARDS = 16
DOCS_PER_BLOCK = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, for rows of (source, source_size, ...).

    Sources in code-point order, null last, take the weights in turn.  No source gives more than
    `max_repeats` times its size; what it cannot give is shared by weight among the others.  With
    sources ordered by size per weight, the words per unit of weight are largest where exactly the
    sources before are exhausted, so one pass finds the level that repeated sharing would reach.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sizes.withColumn("_no", number).withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_no") - 1) % len(weights) + 1).cast("int")))
    order = Window.orderBy(cap / F.col("_weight"), "_no")
    exhausted = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighed.withColumn("_level", (F.sum("source_size").over(everything) - exhausted) / open_weight)
    level = F.max("_level").over(everything)
    return levels.withColumn("target", F.least(cap, F.col("_weight") * level)).drop("_no", "_weight", "_level")


def running_total(rows: DataFrame, keys: Sequence[str], order: Column, value: Column, name: str) -> DataFrame:
    """Add `name`, the sum of `value` over a row and all before it, and `name`_of, the sum over all.

    Both are taken within `keys`, in the order of a 64-bit hash, which has to differ between rows.
    Sums over 4096 ranges of the hash come first, and each range then starts where the ones before
    it end, so no task has to sort a whole key.
    """
    ranged = rows.withColumn("_order", order).withColumn("_value", value).withColumn("_range", F.shiftright("_order", 52))
    all_ranges = Window.partitionBy(*keys)
    before = all_ranges.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*keys, "_range").agg(F.sum("_value").alias("_sum")).select(
        *keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"), F.sum("_sum").over(all_ranges).alias(f"{name}_of"))
    within = Window.partitionBy(*keys, "_range").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_within", F.sum("_value").over(within)).join(starts, [*keys, "_range"])
    return summed.withColumn(name, F.col("_start") + F.col("_within")).drop("_order", "_value", "_range", "_within", "_start")


def split_among_shards(draws: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Add the shard of each drawn block, for rows of (source_no, block, draw).

    All draws stand in one random order.  Each node of the tree halves its range of shards and sends
    the first of its draws, in the left half's exact share, to the left.  That is a draw without
    replacement from what the node holds, so the sources' quotas in each half are multivariate
    hypergeometric, and no two shards get the same draw.
    """
    order = F.xxhash64("source_no", "block", "draw", F.lit(seed))
    nodes = running_total(draws, [], order, F.lit(1), "place").withColumn("low", F.lit(0)).withColumn("high", F.lit(n_shards))
    for _ in range((n_shards - 1).bit_length()):
        nodes = nodes.withColumn("middle", F.expr("cast((low + high) div 2 as int)"))
        nodes = nodes.withColumn("left", F.expr("place_of * (middle - low) div (high - low)"))
        left, splits = F.col("place") <= F.col("left"), F.col("high") - F.col("low") > 1
        nodes = nodes.withColumns({
            "low": F.when(splits & ~left, F.col("middle")).otherwise(F.col("low")),
            "high": F.when(splits & left, F.col("middle")).otherwise(F.col("high")),
            "place": F.when(splits & ~left, F.col("place") - F.col("left")).otherwise(F.col("place")),
            "place_of": F.when(~splits, F.col("place_of")).when(left, F.col("left")).otherwise(F.col("place_of") - F.col("left"))})
    return nodes.select(*draws.columns, F.col("low").alias("shard"))


# Walks over a block's documents, largest first, and takes each that still fits.
FILL = """aggregate(docs, named_struct('left', room, 'picks', cast(array() as array<bigint>)),
    (s, d) -> if(d.size <= s.left, named_struct('left', s.left - d.size, 'picks', s.picks || array(d.pick)), s))"""


def fill(placed: DataFrame, wanted: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Blocks that make up the `room` (words) of each source, and the documents chosen where one is taken in part.

    `placed` has source_no, block, size and pick, `wanted` has source_no and room.  The first result
    has source_no, block, most (larger documents of the block stay out) and part; the second has
    chosen_of (a source_no) and chosen (a pick).  Blocks are taken in permuted order until one does
    not fit, and that one is filled with what fits of it.  What it leaves over goes on to the blocks
    after it, of which only documents count that are no larger, until nothing is left that fits.
    """
    order = F.xxhash64("block", F.lit(seed))
    rest, taken, chosen = wanted.withColumn("after", F.lit(None).cast("long")), [], []
    while True:
        open_ = placed.join(rest.select("source_no", "room", "after"), "source_no").filter(
            (F.col("size") <= F.col("room")) & (F.col("after").isNull() | (order > F.col("after"))))
        blocks = stored(open_.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("room").alias("most")))
        blocks = running_total(blocks, ["source_no"], order, F.col("words"), "through")
        blocks = blocks.withColumn("room", F.col("most") - F.col("through") + F.col("words"))
        blocks = stored(blocks.filter((F.col("words") > 0) & (F.col("room") > 0)).select(
            "source_no", "block", "most", "room", (F.col("room") < F.col("words")).alias("part")))
        taken.append(blocks.select("source_no", "block", "most", "part"))

        last = blocks.filter("part").select("source_no", "block", "most", "room")
        docs = placed.join(last, ["source_no", "block"]).filter(F.col("size") <= F.col("most")).groupBy("source_no", "block", "pick").agg(
            F.first("room").alias("room"), F.sum("size").alias("size"))
        docs = docs.groupBy("source_no", "block").agg(
            F.first("room").alias("room"), F.sort_array(F.collect_list(F.struct("size", "pick")), asc=False).alias("docs"))
        filled = stored(docs.select("source_no", order.alias("after"), F.expr(FILL).alias("filled")).select(
            "source_no", "after", F.col("filled.left").alias("room"), "filled.picks"))
        chosen.append(filled.select(F.col("source_no").alias("chosen_of"), F.explode("picks").alias("chosen")))
        rest = filled.filter("room > 0")
        if rest.isEmpty():
            return reduce(DataFrame.union, taken), reduce(DataFrame.union, chosen)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, n_shards: int = N_SHARDS,
        seed: int = 0) -> DataFrame:
    """`docs` as structs with what the mix takes of each document.

    Columns: doc, size (words), source_size, target (words wanted of its source), taken (words, with
    repeats) and shards (one for each time the document is drawn).  Equal rows share one fate.  Null
    and empty texts have size 0; of a source without words nothing is taken.  A source's words fall
    short of its target by less than its smallest document left out.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", text_key(F.col("text")), F.lit(seed)).alias("pick"))
    slim = stored(rows.select("source", "size", "pick"))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(source_targets(sizes, weights, max_repeats).select(
        F.col("source").alias("of"), "source_size", "target", rounds.cast("int").alias("rounds"),
        F.ceil(F.col("n_docs") / DOCS_PER_BLOCK).alias("n_blocks"), F.row_number().over(Window.orderBy("source")).alias("source_no")))

    def in_blocks(frame: DataFrame) -> DataFrame:
        joined = frame.join(sources, frame["source"].eqNullSafe(sources["of"]))
        return joined.withColumn("block", F.pmod(F.xxhash64("pick", F.lit("block")), "n_blocks"))

    placed = in_blocks(slim)
    taken, chosen = fill(placed.select("source_no", "block", "size", "pick"), sources.select(
        "source_no", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("room")), seed)
    blocks = placed.groupBy("source_no", "block").agg(F.first("rounds").alias("rounds")).join(taken, ["source_no", "block"], "left")
    blocks = stored(blocks.select("source_no", "block", "most", "part", (F.col("rounds") + F.col("most").isNotNull().cast("int")).alias("draws")))

    draws = blocks.filter("draws > 0").select("source_no", "block", F.explode(F.sequence(F.lit(1), "draws")).alias("draw"))
    shards = split_among_shards(draws, n_shards, seed).groupBy("source_no", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("draw", "shard"))), lambda x: x["shard"]).alias("shards"))
    plan = stored(blocks.join(shards, ["source_no", "block"], "left").select("source_no", "block", "most", "part", "draws", "shards"))

    drawn = in_blocks(rows).join(plan, ["source_no", "block"]).join(
        chosen, F.col("part") & (F.col("source_no") == F.col("chosen_of")) & (F.col("pick") == F.col("chosen")), "left")
    left_out = (F.col("size") > F.col("most")) | (F.col("part") & F.col("chosen").isNull())
    times = F.col("draws") - F.coalesce(left_out, F.lit(False)).cast("int")
    return drawn.select("doc", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
                        F.when(times > 0, F.slice("shards", 1, times)).otherwise(F.array().cast("array<int>")).alias("shards"),
                        "block", "pick")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the standard mix takes of every document, and the shards it goes to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc.doc_id", "size", "source_size", "target", "taken", "shards")


def mixed_documents(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0, shard: str | None = None) -> DataFrame:
    """The mixed corpus: a row for each time a document is drawn, with its own columns.

    Rows come shard by shard, each in random order.  `shard` names a column for the shard's number, by
    which the corpus can be written in partitions, so that each shard can be read alone.
    """
    drawn = mix(docs, n_shards=n_shards, seed=seed).select("doc", "block", "pick", F.posexplode("shards").alias("draw", "shard"))
    order = F.xxhash64("pick", "draw", F.lit(seed))
    number = [F.col("shard").alias(shard)] if shard else []
    return drawn.repartition("shard", "block").sortWithinPartitions("shard", order).select("doc.*", *number)
