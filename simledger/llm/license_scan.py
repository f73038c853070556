"""License scan: which licences a text names, where, and how strongly they bind its reuse.

An Aho-Corasick automaton over the text's normalised words finds notice phrases and
`SPDX-License-Identifier` tags in one pass.  The expression behind a tag is parsed with the
shunting-yard method: `with` binds tightest, then `and`, then `or`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, text_udf, utf8

# Notice phrases whose places are counted, with the label each gives.
COUNTED_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notice phrases that only add a label.
OTHER_NOTICES = {
    "the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu general public license as published by": "gpl",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3.0",
    "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0-1.0",
}
TAG_WORDS = "spdx license identifier"
# The tag may be a quoted key with a quoted value, as in JSON and TOML.
TAG = re.compile(r"""spdx-license-identifier["']?[ \t]*[:=][ \t]*["']?([^\r\n"']*)""", re.IGNORECASE)
# A slash between two licences, without spaces, is an older way to write `or`.
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)|/(?=[A-Za-z0-9(])")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# How strongly a licence binds the reuse of a text, by the start of its label; the first match
# counts, and an unknown licence binds fully until somebody has read it.
BINDING = [
    ("cc-by-nc", 1.0), ("cc-by-nd", 1.0), ("agpl", 0.8), ("gpl", 0.6), ("cc-by-sa", 0.4), ("lgpl", 0.4),
    ("mpl", 0.4), ("epl", 0.4), ("cc-by", 0.2), ("cc0", 0.2), ("mit", 0.2), ("apache", 0.2), ("bsd", 0.2),
    ("isc", 0.2), ("zlib", 0.2), ("unlicense", 0.2), ("0bsd", 0.2),
]

# Byte table for normalising: A-Z become lower case, other ASCII except letters and digits a space.
NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, expressions array<string>")


def binding(label: str) -> float:
    return next((v for start, v in BINDING if label.startswith(start)), 1.0)


def parse_expression(source: str) -> tuple[list[str], float] | None:
    """The licences that an expression names and how strongly it binds, or None if it names none.

    `a or b` binds as the weaker of the two, since the reader may choose; `a and b` as the
    stronger; `a with exception` at most as a weak copyleft licence.  Reading stops where the text
    no longer continues an expression, so a comment's end or prose behind it does no harm.
    """
    output: list[str] = []
    stack: list[str] = []
    want_operand, at = True, 0
    while match := TOKEN.match(source, at):
        token = (match[1] or "or").lower()
        if want_operand and token == "(":
            stack.append(token)
        elif want_operand and token != ")" and token not in PRECEDENCE:
            output.append(token)
            want_operand = False
        elif not want_operand and token == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                output.append(top)
        elif not want_operand and token in PRECEDENCE:
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
            want_operand = True
        else:
            break
        at = match.end()
    operators = [x for x in reversed(stack) if x != "("]
    if want_operand and operators:  # an operator without its right side does not count
        operators = operators[1:]
    values: list[tuple[list[str], float]] = []
    for token in output + operators:
        if token not in PRECEDENCE:
            values.append(([token], binding(token)))
            continue
        (right, strong), (left, weak) = values.pop(), values.pop()
        if token == "with":
            values.append((left, min(weak, 0.4)))
        else:
            values.append((left + right, (min if token == "or" else max)(weak, strong)))
    return values[0] if len(values) == 1 else None


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*COUNTED_NOTICES, *OTHER_NOTICES, TAG_WORDS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One text's findings, in the order of SCHEMA."""
    words = utf8(text).translate(NORMAL).split(b" ")
    words = [w for w in words if w]
    normal = (b" " + b" ".join(words) + b" ").decode("latin-1")
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(normal))
    places, base, labels, expressions, bound = [], set(), set(), [], 0.0
    word = seen = 0
    for start, phrase in hits:
        word += normal.count(" ", seen, start)
        seen = start
        if phrase in COUNTED_NOTICES:
            places.append(word)
            base.add(COUNTED_NOTICES[phrase])
    labels = {OTHER_NOTICES[p] for _, p in hits if p in OTHER_NOTICES} | base
    bound = max(map(binding, labels), default=0.0)
    if any(p == TAG_WORDS for _, p in hits):
        for tag in TAG.finditer(text):
            if parsed := parse_expression(tag[1]):
                expressions.append(tag[1].strip())
                labels.update(parsed[0])
                bound = max(bound, parsed[1])
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), bound, expressions)


def scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    automaton = build_automaton()
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    for texts in batches:
        out = pd.DataFrame([scan(t, automaton) for t in texts], columns=names)
        yield out.astype({"first_word": "Int64", "last_word": "Int64"})


def license_findings(text: Column) -> Column:
    """A struct of what the whole text says about licences.

    n_words; n_base, first_word and last_word: number, smallest and largest start of the places
    with a counted notice (words from 0; null without one); base_labels and labels: distinct,
    sorted, comma-joined; score: 0 without a licence, 0.2 for permissive ones up to 1 for those
    that forbid commercial use or are unknown; expressions: tagged expressions as written.
    A null or empty text has no words and no findings.
    """
    return text_udf(scan_texts, SCHEMA)(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings of every document, one row each."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_findings(F.col("text")).alias("found")).select("doc_id", "found.*")
