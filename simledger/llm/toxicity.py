"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Spark counts in how many toxic and in how many other labelled texts each n-gram occurs.  The log of
the two rates' ratio scales the n-gram's presence, and a logistic regression on the scaled features
weighs what the counts alone cannot.  N-grams are hashed to a fixed number of buckets, so the model
has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import bound_batches, read_table, text_udf, utf8

NGRAM = 6
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Labelled rows that a model is fitted on, about, where there are more; a hash of the id chooses them.
FIT_ROWS = 20_000
# Features are n-grams this many times likelier in one class; the rest carry next to nothing.
MIN_RATIO = 3.0
SMOOTHING = 1.0
# An n-gram must occur in this many labelled texts, or in a thirtieth of the toxic ones if these are few, but in 3.
MIN_TEXTS = 10
TOXIC_FROM = 0.3

LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
MULTIPLIERS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(NGRAM)]


def buckets_of(text: str | None) -> np.ndarray:
    """The bucket of each n-gram of a text, in order.  Words are lower-cased and set off by single
    spaces, also at the ends, so an empty text has one n-gram of spaces."""
    words = utf8(text).translate(LETTERS).split(b" ")
    normal = np.frombuffer(b" " + b" ".join(w for w in words if w).ljust(NGRAM - 2) + b" ", dtype=np.uint8).astype(np.uint64)
    length = len(normal) - NGRAM + 1
    total = np.zeros(length, dtype=np.uint64)
    for k, m in enumerate(MULTIPLIERS):
        total += normal[k : k + length] * m
    total ^= total >> np.uint64(29)
    return (total * MULTIPLIERS[1] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features_of(text: str | None, stamp: np.ndarray) -> np.ndarray:
    """The distinct buckets of a text.  `stamp` is scratch space of BUCKETS places."""
    found = buckets_of(text)
    places = np.arange(len(found))
    stamp[found] = places
    return found[stamp[found] == places]


@dataclass(frozen=True)
class Model:
    """Weights by bucket, with the log-count ratios multiplied in, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, present: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[present].sum(dtype=np.float64), -50, 50))))


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per bucket and class, and texts per class, as arrays [toxic or not, bucket]."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, stamp = np.zeros((2, BUCKETS + 1), dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[int(toxic), features_of(text, stamp)] += 1
                counts[int(toxic), BUCKETS] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})

    summed = labelled.mapInPandas(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().to_pandas()  # BUCKETS + 1 rows at most
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, summed["bucket"]] = summed[["clean", "toxic"]].to_numpy().T
    return counts[:, :BUCKETS], counts[:, BUCKETS]


def fit(labelled: DataFrame) -> Model:
    """Train on a bounded number of rows of (text, toxic), toxic being 0 or 1.

    Without rows of both classes, the model scores every text with the share of toxic rows.
    """
    bound_batches(labelled.sparkSession)
    counts, sizes = class_counts(labelled)
    rate = (sizes[1] + 0.5) / (sizes.sum() + 1)
    ratios = np.log((counts[1] + SMOOTHING) / (sizes[1] + 2 * SMOOTHING)) - np.log((counts[0] + SMOOTHING) / (sizes[0] + 2 * SMOOTHING))
    ratios[(np.abs(ratios) < np.log(MIN_RATIO)) | (counts.sum(axis=0) < max(3, min(MIN_TEXTS, sizes[1] / 30)))] = 0
    prior = float(np.log(rate / (1 - rate)))
    if not sizes.all() or not ratios.any():
        return Model(np.zeros(BUCKETS, dtype=np.float32), prior)
    shared = labelled.sparkSession.sparkContext.broadcast(ratios != 0)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stamp = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            found = [features_of(t, stamp) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [x[shared.value[x]].astype(np.int32) for x in found]})

    rows = labelled.mapInPandas(present, "toxic int, found array<int>").toArrow().to_pandas()
    lengths = rows["found"].map(len).to_numpy()
    columns = np.concatenate([*rows["found"], np.zeros(0, dtype=np.int32)]).astype(np.int64)
    return regress(columns, np.repeat(np.arange(len(rows)), lengths), rows["toxic"].to_numpy(np.float64), ratios, prior)


def regress(columns: np.ndarray, rows: np.ndarray, toxic: np.ndarray, ratios: np.ndarray, prior: float,
            steps: int = 300, penalty: float = 3e-4) -> Model:
    """Logistic regression on presence times ratio, by Nesterov's accelerated gradient.

    `columns` and `rows` list the buckets present in each row.
    """
    used, columns = np.unique(columns, return_inverse=True)
    scale = ratios[used]
    values, n = scale[columns], len(toxic)
    norms = np.bincount(rows, values**2, n) + 1
    rate = 4 / norms.mean()
    weights, ahead, bias, bias_ahead = np.zeros(len(used)), np.zeros(len(used)), prior, prior
    last = np.inf
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * ahead[columns], n) + bias_ahead
        loss = np.logaddexp(0, np.where(toxic > 0, -margin, margin)).mean() + penalty / 2 * (ahead @ ahead)
        if loss > last:  # too long a step
            rate /= 2
        last = loss
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        new = ahead - rate * (np.bincount(columns, values * error[rows], len(used)) / n + penalty * ahead)
        new_bias = bias_ahead - rate * error.mean()
        momentum = step / (step + 3)
        ahead, bias_ahead = new + momentum * (new - weights), new_bias + momentum * (new_bias - bias)
        weights, bias = new, new_bias
    full = np.zeros(BUCKETS, dtype=np.float32)
    full[used] = weights * scale
    return Model(full, float(bias))


def sample_labels(labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """About `rows` of the labels, or all if there are no more; reruns choose the same."""
    share = rows / max(labels.count(), 1)
    return labels if share >= 1 else labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def toxicity_of(spark: SparkSession, text: Column, model: Model) -> Column:
    """Each whole text's score from 0 to 1; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)  # BUCKETS floats

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        stamp = np.zeros(BUCKETS, dtype=np.int64)
        for texts in batches:
            yield pd.Series([shared.value.score(features_of(t, stamp)) for t in texts], dtype="float64")

    return text_udf(scores, "double")(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a quarter of the labels.

    Rows whose id's CRC-32 leaves 2 when divided by 4 are held out, so that the scores there
    measure the model.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").filter(F.col("toxic").isin(0, 1) & ~held_out).select("doc_id", "toxic")
    # The labels sampled here number FIT_ROWS, about, so that they fit any executor and no text is shuffled.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id").select("text", "toxic")
    model = fit(labelled)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
