"""Exact top-k search by inner product, scoring term at a time.

Queries and candidates meet in blocks of bounded size.  In a block, candidates are held as postings
by term; each non-zero term of a query adds its weighted postings into one dense array of scores,
from which the best are selected.  The blocks' best are then merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger.llm.common import read_table, stored

# Vectors are copied to every block of the other side, so large blocks keep the shuffle small.
QUERIES_PER_BLOCK = 8192
CANDIDATES_PER_BLOCK = 16_384
RESULT = "query_id long, query_key long, vec_id long, score long"


def quantised(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; null for vectors that are null, or hold a null or
    a component that is not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def postings(vectors: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the candidates that have it, and their values.  Shorter vectors lack later terms."""
    table = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for i, vector in enumerate(vectors):
        table[i, : len(vector)] = vector
    terms = []
    for column in np.ascontiguousarray(table.T):
        held = np.flatnonzero(column)
        # Where most candidates have the term, adding a whole column costs less than scattering.
        terms.append((slice(None), column) if 2 * len(held) > len(column) else (held, column[held]))
    return terms


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best candidates in this block; equal scores go to smaller ids."""
    candidates = candidates.sort_values("vec_id")
    ids, keys = candidates["vec_id"].to_numpy(np.int64), candidates["key"].to_numpy(np.int64)
    terms = postings(list(candidates["vector"]))
    found = []
    for query, key, vector in zip(queries["vec_id"], queries["key"], queries["vector"], strict=True):
        scores = np.zeros(len(ids), dtype=np.int64)
        for t in np.flatnonzero(vector[: len(terms)]):
            places, values = terms[t]
            scores[places] += vector[t] * values
        n = min(k + 1, len(ids))  # one more, as the query may be among them
        if not n:
            continue
        least = np.partition(scores, len(ids) - n)[len(ids) - n]
        above = np.flatnonzero(scores > least)
        best = np.concatenate([above, np.flatnonzero(scores == least)[: n - len(above)]])
        best = best[(ids[best] != query) | (keys[best] != key)]
        found.append(pd.DataFrame({"query_id": query, "query_key": key, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query, without itself.

    Both sides have distinct rows of vec_id (long) and vector (array of long).  Returns query_id, rank
    from 1, vec_id, score and query_key; equal scores go to smaller ids.  Scores are 64-bit integers.
    Different vectors under one id are queries and candidates of their own, also for each other;
    query_key, a hash of the query's vector, tells their results apart.
    """
    queries, candidates = (side.select("vec_id", "vector", F.xxhash64("vector").alias("key")) for side in (queries, candidates))
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    blocks = -(-candidates.count() // CANDIDATES_PER_BLOCK) or 1
    left = queries.select("*", F.pmod(F.xxhash64("vec_id", "key"), F.lit(query_blocks)).alias("query_block"),
                          F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"))
    right = candidates.select("*", F.pmod(F.xxhash64("vec_id", "key"), F.lit(blocks)).alias("block"),
                              F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"))
    keys = ["query_block", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda a, b: best_of_block(a, b, k), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", "query_key")


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The k nearest rows of every `every`-th embedding by inner product of quantised vectors.

    Vectors that are null, or hold a null or non-finite component, take no part, nor do rows without
    an id.  Rows with the same id and the same quantised vector count once.
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", quantised(F.col("embedding"), scale).alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    vectors = stored(rows.distinct())
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
