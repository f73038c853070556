"""Personal data: well-known formats by pattern, and further identifiers by the words before them.

Emails, IP addresses, card numbers and phone numbers are found by their format.  They are the seeds
of a bootstrap: the words before a seed suggest a pattern, patterns and the identifiers they extract
form a graph, and Spark scores both sides of it in rounds.  A pattern that mostly extracts known
personal data then marks the other identifiers found behind the same words.  These count as known
from then on and suggest further patterns, until no more are found.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, stored, text_key, text_udf

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive runs from their first digit: the same matches as without, in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
# Numbers of unknown format are groups between white space, quotes or brackets, with three digits in all.
DIGITS = re.compile(r"[0-9]++")
MIN_DIGITS = 3
EDGE = frozenset(" \t\n\r\x0b\f\"'`,;()[]{}<>=|")
# What may stand between two groups of one number.
JOINTS = frozenset([" ", "(", ")", " (", ") "])
# Addresses of unknown format have an @, or spell it out: name(at)host.example, name at host dot example.
ADDRESS = re.compile(
    r"@[^\s\"'`,;()\[\]{}<>=|]*+"
    r"|\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?[\w-]++(?:(?:\.|\x20?[(\[{<]\x20?dot\x20?[)\]}>]\x20?|\x20dot\x20)[\w-]++)++"
    r"|\x20at\x20[\w-]++(?:\x20dot\x20[\w-]++)++", re.IGNORECASE)
CONTEXT_CHARS = 80
CONTEXT_WORDS = 2

ROUNDS = 3
# A pattern needs this many different seeds, and this confidence, to mark other identifiers.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
# Shorter numbers, such as years, prices and ports, are written alike whatever they mean.
FORM_DIGITS = 7

FOUND = ("spans array<struct<start:int,kind:int,end:int>>, "
         "mentions array<struct<start:int,end:int,context:string,instance:string,kind:int>>")


def luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  Starting from each @ keeps long runs of letters cheap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the KINDS in a text, sorted."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def words_before(text: str, start: int) -> str:
    """The last words before a place, lower-cased, on the same line."""
    line = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
    return " ".join(line.lower().replace('"', " ").replace("'", " ").split()[-CONTEXT_WORDS:])


def unknown_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Words that look like an address, with its name and host."""
    done = 0
    for m in ADDRESS.finditer(text):
        start = m.start()
        while start > done and text[start - 1] not in EDGE:
            start -= 1
        done = m.end()
        if start < done - 1:
            yield start, done


def unknown_formats(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Whole numbers and addresses that touch none of the spans.  They may overlap each other."""
    starts, reach = [s for s, _, _ in spans], list(accumulate((e for _, _, e in spans), max))

    def apart(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    found = {x for x in unknown_addresses(text) if apart(*x)}
    done = first = last = digits = 0
    for m in DIGITS.finditer(text):
        start, end = m.span()
        if start < done:
            digits += (end - start) * (done == last)  # only if its group is part of the number
            continue
        while start > done and text[start - 1] not in EDGE:
            start -= 1
        while end < len(text) and text[end] not in EDGE:
            end += 1
        done = end
        if not apart(start, end):
            continue
        if digits and start - last <= 2 and text[last:start] in JOINTS and text[last - 1].isalnum():
            if text[last] == ")" and first and text[first - 1] == "(":
                first -= 1
        else:
            if digits >= MIN_DIGITS:
                found.add((first, last))
            first, digits = start, 0
        last, digits = end, digits + m.end() - m.start()
    if digits >= MIN_DIGITS:
        found.add((first, last))
    return sorted(found)


def find(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Known spans of a text, and mentions of known and unknown identifiers with their context."""
    if not text:
        return [], []
    spans = known_formats(text)
    places = [(s, e, kind) for s, kind, e in spans] + [(s, e, None) for s, e in unknown_formats(text, spans)]
    contexts = [(s, e, words_before(text, s), text[s:e].lower(), kind) for s, e, kind in places]
    return spans, [c for c in contexts if c[2]]


def find_in_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    spans, mentions = ("start", "kind", "end"), ("start", "end", "context", "instance", "kind")
    for texts in batches:
        found = [find(t) for t in texts]
        yield pd.DataFrame({"spans": [[dict(zip(spans, x, strict=True)) for x in a] for a, _ in found],
                            "mentions": [[dict(zip(mentions, x, strict=True)) for x in b] for _, b in found]})


def written_form(instance: Column) -> Column:
    """How an identifier is written, its digits as 0 and its letters as a; null if it has too few digits to tell it by its form."""
    form = F.regexp_replace(F.regexp_replace(instance, "[0-9]", "0"), r"\p{L}", "a")
    return F.when(F.regexp_count(form, F.lit("0")) >= FORM_DIGITS, form)


def scored_patterns(edges: DataFrame) -> DataFrame:
    """Contexts with enough seeds: columns context, kind and confidence.

    `edges` has context, instance, seed (its kind, null where unknown) and n, the instances of the
    context.  A pattern's confidence is the mean score of the instances it extracts, counting one more
    that scores zero.  A seed scores 1.  An unknown instance scores as the chance that its other patterns
    or its written form are right, so no pattern speaks for itself: other patterns count once they are
    more likely right than wrong, and a form by its share of the pattern's seeds.  Scores and confidences
    are worked out in rounds.
    """
    forms = edges.filter("seed is not null").groupBy("context", F.col("seed").alias("kind"), written_form(F.col("instance")).alias("form")).agg(
        F.count("*").alias("n_form"), F.first("n").alias("n"))
    forms = stored(forms)
    seeds = forms.groupBy("context", "kind").agg(F.sum("n_form").alias("n_seeds"), F.first("n").alias("n"))
    seeds = stored(seeds.filter(F.col("n_seeds") >= MIN_SEEDS))
    unknown = edges.filter("seed is null").join(seeds.select("context", "kind", "n_seeds"), "context").withColumn("form", written_form(F.col("instance")))
    unknown = stored(unknown.join(forms.select("context", "kind", "form", "n_form"), ["context", "kind", "form"], "left").select(
        "context", "kind", "instance", F.coalesce(1 - F.col("n_form") / F.col("n_seeds"), F.lit(1.0)).alias("other_form")))
    patterns = seeds.withColumn("confidence", F.col("n_seeds") / (F.col("n") + 1))
    if unknown.isEmpty():
        return patterns.select("context", "kind", "confidence")
    for _ in range(ROUNDS):
        miss = F.when(F.col("confidence") > 0.5, F.log(1 - F.least("confidence", F.lit(0.999)))).otherwise(0.0)
        votes = unknown.join(patterns.select("context", "kind", miss.alias("miss")), ["context", "kind"])
        heard = votes.groupBy("instance", "kind").agg(F.sum("miss").alias("misses"))
        extra = votes.join(heard, ["instance", "kind"]).groupBy("context", "kind").agg(
            F.sum(1 - F.col("other_form") * F.exp(F.least(F.col("misses") - F.col("miss"), F.lit(0.0)))).alias("extra"))
        patterns = stored(seeds.join(extra, ["context", "kind"], "left").withColumn(
            "confidence", (F.col("n_seeds") + F.coalesce("extra", F.lit(0.0))) / (F.col("n") + 1)))
    return patterns.select("context", "kind", "confidence")


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Contexts that reliably precede personal data: columns pattern and of_kind, one row each.

    `mentions` has context, instance and kind (null where unknown).  The instances of trusted
    patterns are seeds for the contexts not trusted so far, as long as that adds any.
    """
    edges = stored(mentions.groupBy("context", "instance").agg(F.min("kind").alias("seed")))
    sizes = edges.groupBy("context").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_SEEDS)
    edges, trusted = stored(edges.join(sizes, "context")), []
    while True:
        best = scored_patterns(edges).filter(F.col("confidence") >= MIN_CONFIDENCE).groupBy("context").agg(
            F.max("confidence").alias("confidence"), F.max_by("kind", F.struct("confidence", "kind")).alias("of_kind"))
        best = stored(best)
        trusted.append(best.select(F.col("context").alias("pattern"), "of_kind"))
        accepted = stored(edges.filter("seed is null").join(best, "context").groupBy("instance").agg(
            F.max_by("of_kind", F.struct("confidence", "of_kind")).alias("accepted")))
        if accepted.isEmpty():
            return reduce(DataFrame.union, trusted)
        edges = stored(edges.join(best, "context", "left_anti").join(accepted, "instance", "left").select(
            "context", "instance", F.coalesce("seed", "accepted").alias("seed"), "n"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Known and discovered spans of personal data in every document.

    Columns: doc_id, text_key, base (spans by format) and spans (with those discovered), each an
    array of (start, kind, end) in code points, sorted; kind is a position in KINDS.  A discovered
    span has the kind of the seeds of its pattern.  Null and empty texts have no spans.
    """
    found = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), text_udf(find_in_texts, FOUND)(F.col("text")).alias("found"))
    found = stored(found.select("doc_id", "text_key", "found.*"))
    mentions = found.select("doc_id", "text_key", F.inline("mentions"))
    best = trusted_patterns(mentions.select("context", "instance", "kind"))
    unknown = mentions.filter("kind is null").select("doc_id", "text_key", "start", "end", "context").distinct()
    more = unknown.join(best, unknown["context"] == best["pattern"]).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_list(F.struct("start", F.col("of_kind").alias("kind"), "end")).alias("more"))
    joined = found.join(more, found["doc_id"].eqNullSafe(more["id"]) & (found["text_key"] == more["key"]), "left")
    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", "more")))
    return joined.select("doc_id", "text_key", F.col("spans").alias("base"), every.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by format and all spans of personal data in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def blanked(text: str, spans: Iterable[Mapping[str, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], f"[{KINDS[span['kind']]}]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def blank_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else blanked(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)


def redact_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data replaced in `text`, and `n_chars`, if there, counted anew."""
    found = personal_data(docs).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "spans").distinct()
    found = stored(found)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", text_key(F.col("text")).alias("text_key"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["text_key"] == found["key"]), "left")
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(
        text_udf(blank_texts, "string")(F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans"))
    changed = {"text": text, "n_chars": F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(F.length(text).cast("long"))}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col("doc").getField(c).alias(c) for c in docs.columns])
