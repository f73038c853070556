"""Packing of small made-up documents: whole, gapless and as tight as can be."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from simledger.llm import sequence_packing as sp

WORD_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [*ODD_TEXTS, "<|ENDOFTEXT|> A.b. c). D., e.\n", "Σ. ΑΣ, İ. ǅ. ª. ß.", "<|endoftext|> a<|startoftext|>b", "é ́e x y\x1cz 'S it's 12 3", prose(3, 9000), "中文" * 500, "w" * 41 + " " + "w" * 41]


def fewest(lengths, size):
    """The least number of sequences, by trying every way."""
    lengths = sorted(lengths, reverse=True)
    best = [len(lengths)]

    def go(i, loads):
        if len(loads) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(loads)
            return
        for load in {x for x in loads if x + lengths[i] <= size}:
            rest = list(loads)
            rest.remove(load)
            go(i + 1, [*rest, load + lengths[i]])
        go(i + 1, [*loads, lengths[i]])

    go(0, [])
    return best[0]


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_close_to_the_best_of_all(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, rng.choice([5, 20])) for _ in range(rng.randint(1, 10))]
    plan = sp.packing_plan(np.bincount(lengths, minlength=21))
    packed = sorted(length for times, pattern in plan for length, copies in pattern for _ in range(times * copies))
    assert packed == sorted(lengths) and all(sum(a * b for a, b in pattern) <= 20 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= fewest(lengths, 20) + (len(lengths) > 6)


def test_exact_complements_of_one_two_and_three_are_found():
    for lengths in ([60, 40], [60, 30, 10], [60, 20, 15, 5], [50, 50], [70, 15, 15], [70, 10, 10, 10]):
        left = np.bincount([*lengths[1:], 7], minlength=101)
        sums = np.array([any(left[a] and left[s - a] and (2 * a != s or left[a] > 1) for a in range(1, s)) for s in range(101)])
        assert sum(sp.fill_exactly(left, 100 - lengths[0], sums)) == 100 - lengths[0]
    assert sp.fill_exactly(np.bincount([15], minlength=101), 30, np.ones(101, dtype=bool)) == []
    assert sp.fill_exactly(np.bincount([10, 10], minlength=101), 30, np.ones(101, dtype=bool)) == []


def ids_of(texts):
    model = tokenizers.Tokenizer.from_file(WORD_FILE)
    return [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_ids_are_those_of_the_library():
    with open(WORD_FILE, "rb") as file:
        encode = sp.encoder(file.read())
    assert [np.frombuffer(x, "<u4").tolist() for x in encode([t or "" for t in TEXTS])] == [x[:-1] for x in ids_of(TEXTS)]


def test_every_document_is_packed_whole(spark):
    docs = documents(spark, TEXTS, piece="x", length=5, ids=0, offset=1)
    pieces = sp.token_pieces(docs, WORD_FILE, 100)
    packed = sp.pack(pieces, 100).select("piece.doc.doc_id", "piece.piece", "piece.start", "piece.length", "piece.ids", "sequence_id", "offset").collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed):
        assert r["start"] == 100 * r["piece"] == len(whole[r["doc_id"]]) and len(r["ids"]) == 4 * r["length"]
        whole[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert [whole[i] for i in range(len(TEXTS))] == ids_of(TEXTS)
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 100
    total = sum(map(len, whole.values()))
    assert len(sequences) <= -(-total // 100) + 1 and sorted(sequences) == list(range(len(sequences)))

    corpus = sp.packed_sequences(docs, WORD_FILE, 100).collect()
    assert {r["sequence_id"] for r in corpus} == set(sequences) and sum(len(r["ids"]) for r in corpus) == 4 * total


def test_checksums_copies_and_empty_tables(spark, tmp_path):
    docs = documents(spark, ["one two three"] * 500 + [None])
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sp.document_sequences(spark, str(tmp_path), WORD_FILE).collect()
    ids = ids_of(["one two three", None])
    assert {(r["length"], r["ids_crc32"]) for r in rows} == {(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in ids}
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows) == 1002
    assert sp.pack(docs.select(F.lit(1).alias("length")).limit(0)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        sp.pack(docs.select(F.lit(0).alias("length")))
