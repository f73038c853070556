"""Quality rules: every rule is evaluated once per document into a ledger of failure bits.

The ledger keeps the measurements and one bit per failed rule.  A policy is a versioned set of
rules; applying it is a bitwise test, so policies can be changed and compared without reading a
text again.  An ablation counts what each rule of a policy rejects alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, stored, text_udf, utf8

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\f"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_capitals long, n_letters long")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where `fails` holds on its measurements."""

    name: str
    fails: Callable[[Column], Column]


# The position of a rule is its bit in the ledger, so rules are only ever appended.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("symbol_noise", lambda m: 100 * m["n_symbols"] > 10 * m["word_chars"]),
    Rule("repeated_lines", lambda m: (m["n_lines"] >= 4) & (100 * m["n_dup_lines"] > 50 * m["n_lines"])),
    Rule("shouting", lambda m: (m["n_letters"] >= 200) & (100 * m["n_capitals"] > 70 * m["n_letters"])),
    Rule("endless_words", lambda m: m["word_chars"] > 100 * m["n_words"]),
)
BITS = {rule.name: 1 << i for i, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named version of the set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[name] for name in set(self.rules))


BASIC = Policy("basic-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy("standard-1", tuple(rule.name for rule in RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = np.zeros(len(words), dtype=bool)
    starts = np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows))
    for shift in range(3):
        inside[shift : shift + len(starts)] |= starts
    return int(inside.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """One text's measurements, in the order of MEASURES; lengths are in code points."""
    data = utf8(text)
    words = data.split()
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    capitals = len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    small = len(joined) - len(joined.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    return (len(words), len(joined.decode("utf-8", "surrogatepass")), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), capitals, capitals + small)


def measure_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for texts in batches:
        yield pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as structs, with a struct of measurements and the bits of all failed rules.

    Columns: doc (the whole input row, so no name can clash), measures, failures.  A null or
    empty text measures zero everywhere and fails `too_few_words` only.
    """
    # Without this mark the optimiser would push a policy's filter below the measuring and measure twice.
    measures_of = text_udf(measure_texts, MEASURES).asNondeterministic()
    measured = docs.select(F.struct("*").alias("doc"), measures_of(F.col(text)).alias("measures"))
    bits = [F.when(r.fails(F.col("measures")), F.lit(BITS[r.name])).otherwise(0) for r in RULES]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(failures: Column, policy: Policy) -> Column:
    """True where none of the policy's rules failed."""
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that it alone rejects.

    Entries are first counted per combination of failure bits, so the shuffle carries one row for
    each combination and task.  An empty ledger gives a row of zeros for every rule.
    """
    combos = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    sums = []
    for name in policy.rules:
        failed = F.col("bits").bitwiseAND(F.lit(BITS[name])) != 0
        alone = F.col("bits") == BITS[name]
        sums.append(F.struct(
            F.lit(policy.version).alias("policy"), F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("n_only_this_rule")))
    return combos.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def document_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, measures, failures) of every document, stored as a table in the shared folder.

    Texts are read only here.  Policies and ablations given this ledger read the stored bits.
    """
    entries = ledger(read_table(spark, tables_dir, "documents"))
    return stored(entries.select("doc.doc_id", "measures", "failures"))


def document_quality(spark: SparkSession, tables_dir: str, entries: DataFrame | None = None) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the standard policy.

    `entries` is a ledger of `document_ledger`; without it one is made.
    """
    entries = document_ledger(spark, tables_dir) if entries is None else entries
    return entries.select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", (~passes(F.col("failures"), BASIC)).alias("base_failed"),
        passes(F.col("failures"), STANDARD).alias("kept"), "failures", F.lit(STANDARD.version).alias("policy"))


def document_rule_ablation(spark: SparkSession, tables_dir: str, entries: DataFrame | None = None) -> DataFrame:
    """What each rule of the basic and the standard policy rejects, and what it alone rejects, over all documents.

    `entries` is a ledger of `document_ledger`; without it one is made.
    """
    entries = document_ledger(spark, tables_dir) if entries is None else entries
    return ablation(entries, BASIC).unionByName(ablation(entries, STANDARD))


def keep_good_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return ledger(docs).filter(passes(F.col("failures"), policy)).select("doc.*")
