"""Operators on single texts against plain versions of what they compute."""

from __future__ import annotations

import math
import os
import re
import time
import zlib
from collections import Counter

import pytest
from corpus import ODD_TEXTS, by_id, documents, prose
from pyspark.sql import functions as F

from simledger.llm import license_scan, pii, piece_codec, quality_rules, token_counts, toxicity

# Made-up notices.
NOTICES = [
    "Released under the MIT License. Again: UNDER-THE-MIT-LICENSE!",
    "Licensed under the Apache License, Version 2.0. CC BY-NC 4.0 cc by nc cc by nc",
    "under the mit licenses, underthe mit license",
    "# SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */",
]


def plain_license(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    hits = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


def test_license_places_equal_a_plain_search(spark):
    texts = ODD_TEXTS + NOTICES
    got = by_id(documents(spark, texts, n_words=1, labels="x").select("doc_id", license_scan.license_findings(F.col("text")).alias("f")))
    for i, text in enumerate(texts):
        f = got[i]["f"]
        assert (f["n_words"], f["n_base"], f["first_word"], f["last_word"], f["base_labels"]) == plain_license(text)
        assert set(filter(None, f["base_labels"].split(","))) <= set(filter(None, f["labels"].split(",")))
        assert 0 <= f["score"] <= 1


@pytest.mark.parametrize("source,names,bound", [
    ("MIT", ["mit"], 0.2),
    ("MIT OR GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.2),
    ("MIT AND GPL-3.0-only", ["mit", "gpl-3.0-only"], 0.6),
    ("MIT OR GPL-3.0-only AND Apache-2.0", ["mit", "gpl-3.0-only", "apache-2.0"], 0.2),
    ("(MIT OR GPL-3.0-only) AND AGPL-3.0-only", ["mit", "gpl-3.0-only", "agpl-3.0-only"], 0.8),
    ("GPL-2.0-only WITH Classpath-exception-2.0 -->", ["gpl-2.0-only"], 0.4),
    ("MIT and", ["mit"], 0.2),
    ("MIT/GPL-2.0", ["mit", "gpl-2.0"], 0.2),
    ("MIT // see below", ["mit"], 0.2),
])
def test_license_expressions(source, names, bound):
    assert license_scan.parse_expression(source) == (names, bound)


@pytest.mark.parametrize("text,labels", [
    ("redistribute it under the terms of the GNU General Public License as published by\n# the Free Software Foundation", "gpl"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ('{"SPDX-License-Identifier": "GPL-3.0-only", "name": "x"}', "gpl-3.0-only"),
    ("spdx-license-identifier = 'MIT'", "mit"),
    ("the general public license holder", ""),
])
def test_common_notices(text, labels):
    assert license_scan.scan(text, license_scan.build_automaton())[5] == labels


@pytest.mark.parametrize("source", ["", "AND MIT", "()", "*/"])
def test_no_license_expression(source):
    assert license_scan.parse_expression(source) is None


def plain_quality(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_quality_measures_and_verdicts(spark):
    texts = [*ODD_TEXTS, prose(2, 60), "a b c\na b c\na b c x", "## ** $$ | <b>\n" * 30, "WORD " + prose(3, 90).upper(), "go go go go"]
    got = by_id(quality_rules.ledger(documents(spark, texts, failures=3, measures="x")).select("doc.doc_id", "measures", "failures"))
    for i, text in enumerate(texts):
        m = got[i]["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == plain_quality(text)
        base = m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]
        assert bool(got[i]["failures"] & quality_rules.BASIC.mask) == base


def test_policies_and_ablation_read_the_ledger(spark):
    docs = documents(spark, [prose(1, 200), "few words", "| x |\n" * 100, None])
    entries = quality_rules.ledger(docs)
    rows = {r["rule"]: r for r in quality_rules.ablation(entries, quality_rules.STANDARD).collect()}
    bits = [r["failures"] for r in entries.collect()]
    for name, bit in quality_rules.BITS.items():
        assert rows[name]["n_failed"] == sum(bool(b & bit) for b in bits)
        assert rows[name]["n_only_this_rule"] == sum(b == bit for b in bits)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [0]
    assert {r["n_failed"] for r in quality_rules.ablation(entries.limit(0), quality_rules.STANDARD).collect()} == {0}


def test_verdicts_and_ablation_share_a_stored_ledger(spark, tmp_path):
    documents(spark, [prose(1, 200), "few words", "| x |\n" * 100, None]).write.parquet(f"{tmp_path}/documents.parquet")
    entries = quality_rules.document_ledger(spark, str(tmp_path))
    verdicts = quality_rules.document_quality(spark, str(tmp_path), entries).collect()
    rows = {(r["policy"], r["rule"]): r["n_failed"] for r in quality_rules.document_rule_ablation(spark, "no texts are read", entries).collect()}
    assert len(rows) == len(quality_rules.BASIC.rules) + len(quality_rules.STANDARD.rules)
    for (_, rule), n in rows.items():
        assert n == sum(bool(r["failures"] & quality_rules.BITS[rule]) for r in verdicts)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TOKEN_TEXTS = [*ODD_TEXTS[:7], *ODD_TEXTS[8:], "x" * 3000, " lead and trail ", "line\n next  two   three", "<|endoftext|> a <|endoftext|>", prose(4, 900)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, tmp_path, name):
    import sentencepiece
    import tokenizers

    docs, cache = documents(spark, TOKEN_TEXTS, n_tokens=1, digest="x"), str(tmp_path / "cache")
    got = by_id(token_counts.count_tokens(docs, tokenizer(name), cache).select("doc.doc_id", "n_bytes", "n_tokens"))
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(name))
        expected = [len(model.encode(t or "")) for t in TOKEN_TEXTS]
    else:
        model = tokenizers.Tokenizer.from_file(tokenizer(name))
        expected = [len(model.encode(t or "", add_special_tokens=False).ids) for t in TOKEN_TEXTS]
    assert [got[i]["n_tokens"] for i in range(len(TOKEN_TEXTS))] == expected
    assert [got[i]["n_bytes"] for i in range(len(TOKEN_TEXTS))] == [len((t or "").encode()) for t in TOKEN_TEXTS]
    distinct = len({t or "" for t in TOKEN_TEXTS})
    assert spark.read.parquet(cache).count() == distinct
    more = documents(spark, [*TOKEN_TEXTS, "a new text"])
    assert token_counts.count_tokens(more, tokenizer(name), cache).count() == len(TOKEN_TEXTS) + 1
    assert spark.read.parquet(cache).count() == distinct + 1  # only the new text was encoded


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, prose(5, 500), "a▁b", "tabs\t\tand     spaces ", "日本語のテキスト です", "a" * 500, "\u0000\u0001 é́", "hello," * 200]
    got = by_id(piece_codec.encode_documents(documents(spark, texts, ids=1)))
    for i, text in enumerate(texts):
        assert got[i]["ids"] == model.encode(text or ""), text[:40]
        assert got[i]["round_trip"] == ("▁" not in (text or ""))
    ids = spark.createDataFrame([(i, model.encode(t or "")) for i, t in enumerate(texts)], "doc_id long, ids array<int>")
    back = by_id(ids.select("doc_id", piece_codec.decoded(spark, F.col("ids"), tokenizer("piece_bpe_32k.model")).alias("text")))
    assert all(back[i]["text"] == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_pieces_leave_the_window_before_the_text_ends():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    text = "▁" + prose(6, 300).replace(" ", "")
    runs = list(codec.search(text))
    assert len(runs) > 10 and max(map(len, runs[:-1])) < 300


# Made-up personal data.
PRIVATE = [
    "mail a.b@mail.example.com, x@y and b@c@d.example now",
    "at 10.0.0.255 and 300.1.1.1 or 1.2.3.4.5.6.7.8",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112 or 79927398713",
    "call +1 (202) 555-0143 today or +12 34",
    "x._a@b.c._d@e.f and @@ a@b.",
]


def plain_personal_data(text):
    text, spans = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        spans.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_personal_data_by_format(spark):
    texts = [*[t for t in ODD_TEXTS if len(t or "") < 5000], *PRIVATE]
    got = by_id(pii.personal_data(documents(spark, texts, spans=1)).select("doc_id", "base", "spans", pii.listed(F.col("base")).alias("listed")))
    for i, text in enumerate(texts):
        expected = plain_personal_data(text)
        assert [tuple(s) for s in got[i]["base"]] == expected
        assert set(got[i]["base"]) <= set(got[i]["spans"])
        assert got[i]["listed"] == ",".join(f"{pii.KINDS[k]}:{s}:{e}" for s, k, e in expected)


def test_long_runs_of_zeros_in_addresses():
    zeros = "0" * 5000
    assert pii.known_formats(f"{zeros}.1.1.{zeros}7") == [(0, 1, 10_006)]
    assert pii.known_formats(f"1.1.{zeros}256.1") == []


def test_personal_data_table(spark, tmp_path):
    documents(spark, PRIVATE).write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(pii.document_personal_data(spark, str(tmp_path)))
    for i, text in enumerate(PRIVATE):
        kinds = [k for _, k, _ in plain_personal_data(text)]
        assert [got[i][f"n_{name}"] for name in pii.KINDS] == [kinds.count(k) for k in range(4)]


def test_contexts_of_known_numbers_reveal_others(spark):
    # Made-up numbers; the last ones lack a format but stand behind the same words.
    known = [f"Please reach me on +1 (202) 555-01{i:02d} soon" for i in range(20)]
    hidden = ["Please reach me on 555-0199 soon", "The year was 1984 then", "room 4711b is free"]
    got = by_id(pii.redact_documents(documents(spark, known + hidden + [None, ""], doc="x")))
    assert all(got[i]["text"] == "Please reach me on [phone] soon" for i in range(20))
    assert got[20]["text"] == "Please reach me on [phone] soon" and got[20]["n_chars"] == 31
    assert [got[i]["text"] for i in range(21, 25)] == [*hidden[1:], None, ""]


def test_whole_identifiers_of_unknown_format():
    # Made-up numbers and addresses.
    for whole in ["01 23 45 67 89", "12-34-56", "(020) 7946 0958", "555-0199", "jane(at)mail.example", "jane [at] mail [dot] example",
                  "jane at mail dot example", "jane@localhost"]:
        text = f"Reach me on {whole} or later"
        assert [text[s:e] for s, e in pii.unknown_formats(text, [])] == [whole]
    assert pii.unknown_formats("look at page 12 at 7, or @ noon", []) == []
    text = "on 4711 10.0.0.1 12 34"
    assert [text[s:e] for s, e in pii.unknown_formats(text, pii.known_formats(text))] == ["4711", "12 34"]


def test_revealed_identifiers_reveal_further_contexts(spark):
    # Made-up numbers.  Only numbers without a format stand behind the second and third wording.
    texts = [f"Please reach me on +1 (202) 555-01{i:02d} soon" for i in range(60)]
    texts += [f"Please reach me on 01 23 45 67 {i} soon" for i in range(10, 20)]
    texts += [f"My desk extension: 01 23 45 67 {i} today" for i in range(10, 30)]
    texts += [f"Or ask under 01 23 45 67 {i} today" for i in range(20, 31)]
    texts += [f"Parcel number 01 23 45 {i} 67 came" for i in range(10, 20)]
    got = by_id(pii.redact_documents(documents(spark, texts)))
    assert all(got[i]["text"] == "Please reach me on [phone] soon" for i in range(70))
    assert all(got[i]["text"] == "My desk extension: [phone] today" for i in range(70, 90))
    assert all(got[i]["text"] == "Or ask under [phone] today" for i in range(90, 101))
    assert [got[i]["text"] for i in range(101, 111)] == texts[101:]


def test_ordinary_numbers_stay(spark):
    # Made-up servers and rents.  Their addresses are personal data by format, their ports and prices are not.
    texts = [f"the server listens on 10.0.{i}.7" for i in range(40)] + [f"the server listens on {8000 + i}" for i in range(70)]
    texts += [f"our flat costs about {8000 + i}" for i in range(58, 76)]
    got = by_id(pii.redact_documents(documents(spark, texts)))
    assert all(got[i]["text"] == "the server listens on [ip]" for i in range(40))
    assert [got[i]["text"] for i in range(40, len(texts))] == texts[40:]


def test_many_spans_in_a_long_text():
    # Made-up addresses.
    text = " and ".join(f"user{i}@mail.example, on line {i} of a long file" for i in range(200_000))
    spans = [{"start": s, "kind": k, "end": e} for s, k, e in pii.known_formats(text)]
    started = time.process_time()
    short = pii.blanked(text, spans)
    assert time.process_time() - started < 10 and short.count("[email]") == 200_000 and "@" not in short
    assert pii.blanked("abcdef", [{"start": 1, "kind": 0, "end": 4}, {"start": 2, "kind": 1, "end": 3}, {"start": 4, "kind": 3, "end": 5}]) == "a[email][phone]f"


def test_cached_texts_are_not_encoded_or_moved_again(spark, tmp_path):
    docs = documents(spark, [*TOKEN_TEXTS, *TOKEN_TEXTS[:2]])
    cache, file = str(tmp_path / "cache"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = {r["doc"]["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, file, cache).collect()}
    rows = spark.read.parquet(cache).count()
    assert {r["doc"]["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, file, cache).collect()} == first
    assert spark.read.parquet(cache).count() == rows == len({t or "" for t in TOKEN_TEXTS})


def test_workers_remember_short_words_only():
    counted = []
    count = token_counts.count_by_word(lambda words: counted.extend(words) or [1] * len(words), [])
    long = "x" * 500
    assert count([f"a {long}", f"a {long}"]) == [2, 2] == count([f"a {long}"]) * 2
    assert counted.count("a") == 1 and counted.count(" " + long) == 2


def test_toxicity_is_learnt_from_labels(spark):
    # Made-up insults in made-up prose.
    toxic = [prose(i, 80) + [" you dreadful blockhead", " what a nitwit"][i % 2] + prose(i + 500, 20) for i in range(60)]
    clean = [prose(i, 100) for i in range(1000, 1180)]
    rows = [(t, 1) for t in toxic[:40]] + [(t, 0) for t in clean[:120]]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    test = documents(spark, toxic[40:] + clean[120:] + [None, "", "ok", "x" * 30_000])
    got = by_id(test.select("doc_id", toxicity.toxicity_of(spark, F.col("text"), model).alias("score")))
    assert all(got[i]["score"] > 0.3 for i in range(20))
    assert all(got[i]["score"] < 0.3 for i in range(20, len(got)))
    none = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert 0 < none.score(toxicity.buckets_of("")) < 1


def plain_toxicity(text, model):
    """The score by its definition: one weight for each different n-gram bucket of the text."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    normal = b" " + b" ".join(words).ljust(toxicity.NGRAM - 2) + b" "
    seen = set()
    for i in range(len(normal) - toxicity.NGRAM + 1):
        seen.add(hashed(normal[i : i + toxicity.NGRAM]))
    return 1 / (1 + math.exp(-(model.intercept + sum(float(model.weights[b]) for b in seen))))


def hashed(ngram):
    full = 1 << 64
    factors = [pow(0x9E3779B97F4A7C15, k + 1, full) for k in range(len(ngram))]
    total = sum(c * f for c, f in zip(ngram, factors, strict=True)) % full
    return (total ^ total >> 29) * factors[1] % full >> 64 - toxicity.BUCKET_BITS


def test_document_toxicity_ignores_held_out_labels(spark, tmp_path):
    # Made-up insults in made-up prose; every third document has one.
    texts = [prose(i, 60) + (" you dreadful blockhead" if i % 3 == 0 else "") for i in range(240)] + [None, ""]
    held = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))]
    scores = []
    for run, flip in enumerate([0, 1]):
        folder = f"{tmp_path}/{run}"
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, int(i % 3 == 0) ^ (flip & held[i])) for i in range(240)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        rows = toxicity.document_toxicity(spark, folder).collect()
        assert len(rows) == len(texts)
        assert all(r["held_out"] == held[r["doc_id"]] and r["predicted"] == (r["score"] >= 0.3) for r in rows)
        scores.append({r["doc_id"]: r["score"] for r in rows})
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    assert all((scores[0][i] >= 0.3) == (i % 3 == 0) for i in range(240) if held[i])
    model = toxicity.fit(spark.createDataFrame([(texts[i], int(i % 3 == 0)) for i in range(240) if not held[i]], "text string, toxic int"))
    assert all(scores[0][i] == pytest.approx(plain_toxicity(t, model), abs=1e-6) for i, t in enumerate(texts))
