"""Small document tables for the corpus tests.  All texts, names and numbers are made up here."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone window garden letter music bottle orange winter planet pencil market silver bridge candle forest".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ing", ",", ".\n"]) for _ in range(n_words)]
    return " ".join(words)


def documents(spark, texts, sources=None, **extra):
    """A documents table with ids from 0; `extra` adds constant columns, for names that could clash."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name, value in extra.items():
        from pyspark.sql import functions as F

        df = df.withColumn(name, F.lit(value))
    return df


ODD_TEXTS = [None, "", " ", "\n\n", "one", "ÄÖ ü é \U0001f600", "a  b\tc\x0bd\r\n", "x" * 30_000, prose(1, 20_000), "same text", "same text"]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
