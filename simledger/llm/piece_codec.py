"""SentencePiece encoding and decoding by a streaming Viterbi search.

For each place in a text, the search keeps the piece that ends there on the best path and so points
back to where that piece starts.  Only as many places as the longest piece has characters can still
be pointed at.  As soon as the paths of all of these run through one boundary, the ids before it
are final and leave the window.

In the byte-pair models handled here the best path is the one that merging would produce.  A piece
extends a path exactly if merging leaves it and the piece before it apart, so one step of the search
decides between pieces by that test instead of by a sum of scores, and ids equal the library's.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, text_udf

SPACE = "▁"
# Words whose ids a worker remembers, and pairs of pieces; it forgets all of them beyond this number.
MEMO_SIZE = 300_000
# Words up to this length, of this many common characters, are searched side by side.
SHORT = 40
ALPHABET = 160
# Characters of text that are encoded together at most, but for longer single texts.
GROUP = 2_000_000
NEVER = float("-inf")
PROBE = " Two  words, 3 lines\n\tand é中\U0001f600"


class PieceCodec:
    """Encoder and decoder of one model with byte-pair pieces, byte fallback and unchanged characters."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        # Every start of a piece, and whether it is a whole piece.
        self.starts = {piece[:n]: False for piece in self.ids for n in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [b""] * len(size)
        for i in plain:
            self.bytes_of[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.build_tables()
        self.steps: dict[str, tuple[list[float], list[str], list[str]] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}
        if self.encode_all([PROBE, PROBE.split()[0]]) != model.encode([PROBE, PROBE.split()[0]]):
            raise ValueError("the model is not a byte-pair model that keeps characters as they are")

    def merges(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging the best neighbours first builds a piece, or None where it ends differently.

        For each state on the way: the score of the next merge, the part at the left edge and the
        part at the right edge.
        """
        if piece not in self.steps:
            parts, scores, left, right = list(piece), [], [], []
            while True:
                best, at = max(((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))),
                               default=(NEVER, 0))
                scores.append(best)
                left.append(parts[0])
                right.append(parts[-1])
                if best == NEVER:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            self.steps[piece] = (scores, left, right) if len(parts) == 1 else None
        return self.steps[piece]

    def stays_apart(self, before: str, piece: str) -> bool:
        """Whether merging the text of two pieces gives these two again; `before` may be empty.

        Both sides merge as they would alone, unless at some point the parts that touch form a piece
        with a better score than the next merge on either side.  Of equal scores the leftmost goes first.
        """
        result, right_steps = False, self.merges(piece)
        if not before or right_steps is None:
            result = right_steps is not None
        else:
            (scores, _, edges), (next_scores, next_edges, _) = self.merges(before), right_steps
            i = j = 0
            while True:
                a, b = scores[i], next_scores[j]
                across = self.scores.get(edges[i] + next_edges[j], NEVER)
                if across > a and across >= b:
                    break
                if a == b == NEVER:
                    result = True
                    break
                if a >= b:
                    i += 1
                else:
                    j += 1
        return result

    def search(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, in runs that are final when they are given.

        `last` holds the piece that ends at each place of the window, which starts at `base`.
        """
        starts, apart, stays_apart, longest = self.starts, self.apart, self.stays_apart, self.longest
        last, base, length = ["", *[None] * min(len(text), longest)], 0, len(text)
        for start in range(length):
            before = last[start - base]
            for end in range(start + 1, min(start + longest, length) + 1):
                piece = text[start:end]
                whole = starts.get(piece)
                if whole is None:
                    break
                if whole and last[end - base] is None:
                    fits = apart.get((before, piece))
                    if fits is None:
                        fits = apart[before, piece] = stays_apart(before, piece)
                    if fits:
                        last[end - base] = piece
            if last[start + 1 - base] is None:
                last[start + 1 - base] = text[start]  # a character without a piece stands alone and becomes bytes
            if start - base < 4 * longest:
                if start + longest < length:
                    last.append(None)
                continue
            # Later pieces start behind this place, or end at places already pointing back before it.
            alive = {start + 1} | {base + q - len(last[q]) for q in range(start + 2 - base, len(last)) if last[q]}
            while len(alive) > 1:
                place = max(alive)
                alive.remove(place)
                alive.add(place - len(last[place - base]))
            common = alive.pop()
            if common > base:
                yield self.path(last, common - base)
                last, base = last[common - base :], common
            if start + longest < length:
                last.append(None)
        yield self.path(last, length - base)

    def path(self, last: list[str], place: int) -> list[int]:
        """Ids from the window's start to a place in it."""
        pieces = []
        while place > 0:
            pieces.append(last[place])
            place -= len(last[place])
        out: list[int] = []
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            out.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")])
        return out

    def build_tables(self) -> None:
        """Piece starts over common characters as a table of transitions, for searching many words at once."""
        alone = {chr(b): i for b, i in enumerate(self.byte_ids[:128]) if chr(b) not in self.ids}
        common = [c for c, _ in Counter("".join(self.ids)).most_common(ALPHABET - len(alone))] + list(alone)
        self.codes = np.full(max(map(ord, common)) + 2, -1, dtype=np.int16)
        self.codes[[ord(c) for c in common]] = np.arange(len(common))
        usable = set(common)
        nodes = {"": 0} | {x: n for n, x in enumerate((x for x in [*self.starts, *alone] if usable.issuperset(x)), 1)}
        self.step_to = np.zeros((len(nodes), len(common)), dtype=np.int32)
        self.whole = np.full(len(nodes), -1, dtype=np.int32)
        for text, node in nodes.items():
            if text:
                self.step_to[nodes[text[:-1]], self.codes[ord(text[-1])]] = node
                self.whole[node] = self.ids.get(text, alone.get(text, -1)) if self.starts.get(text, True) else -1
        self.texts = [""] * (len(self.bytes_of) + 1)
        for text, i in [*alone.items(), *self.ids.items()]:
            self.texts[i] = text
        self.lengths = np.array([len(x) for x in self.texts])
        self.known_pairs, self.known_fits = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=bool)

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """`stays_apart` for arrays of ids, remembering pairs in a table of fixed size."""
        pairs = before.astype(np.int64) * len(self.texts) + piece
        slots = (pairs * 0x9E3779B1 >> 11) & (1 << 20) - 1
        new = self.known_pairs[slots] != pairs
        result = self.known_fits[slots]
        if new.any():
            distinct, at = np.unique(pairs[new], return_inverse=True)
            found = np.array([self.stays_apart(self.texts[a], self.texts[b]) for a, b in zip(*(x.tolist() for x in divmod(distinct, len(self.texts))), strict=True)])
            result[new] = found[at]
            self.known_pairs[slots[new]], self.known_fits[slots[new]] = pairs[new], result[new]
        return result

    def search_words(self, words: list[str]) -> list[list[int]]:
        """Ids of short words, by the same search as `search` with all words moving on together."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        size = np.array([len(words[i]) for i in order])
        points = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = self.codes[np.minimum(points, len(self.codes) - 1)]
        first = np.cumsum(size) - size
        odd = np.minimum.reduceat(codes, first) < 0  # words with rarer characters are searched alone
        last = np.full((len(words), size[0] + 1), -1, dtype=np.int32)
        last[:, 0] = len(self.texts) - 1
        for start in range(size[0]):
            rows = np.flatnonzero((size > start) & ~odd)
            node = np.zeros(len(rows), dtype=np.int32)
            for end in range(start + 1, min(start + self.longest, size[0]) + 1):
                on = size[rows] >= end
                rows, node = rows[on], node[on]
                node = self.step_to[node, codes[first[rows] + end - 1]]
                rows, node = rows[node > 0], node[node > 0]
                if not len(rows):
                    break
                free = (self.whole[node] >= 0) & (last[rows, end] < 0)
                row, piece = rows[free], self.whole[node[free]]
                ok = self.fits(last[row, start], piece)
                last[row[ok], end] = piece[ok]
        found: list[list[int]] = [[] for _ in words]
        rows, place, columns = np.flatnonzero(~odd), size[~odd], []
        while len(rows):
            ids = last[rows, place]
            columns.append((rows, ids))
            place = place - self.lengths[ids]
            rows, place = rows[place > 0], place[place > 0]
        for rows, ids in reversed(columns):
            for row, i in zip(rows.tolist(), ids.tolist(), strict=True):
                found[order[row]].append(i)
        for row in np.flatnonzero(odd):
            found[order[row]] = [i for run in self.search(words[order[row]]) for i in run]
        return found

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of whole texts, without begin or end; none for a null or empty text.

        No piece goes on into the next word, so every path runs through the boundary before a word,
        and the ids of words that are alone between single spaces are remembered.
        """
        memo, split, out = self.words, {}, [[] for _ in texts]
        if len(memo) > MEMO_SIZE or len(self.apart) > MEMO_SIZE:
            memo.clear()
            self.apart.clear()
        for n, text in enumerate(texts):
            if text and (text[0] == " " or "  " in text or text[-1] == " " or SPACE in text):
                out[n] = [i for run in self.search(SPACE + text.replace(" ", SPACE)) for i in run]
            elif text:
                split[n] = text.split(" ")
        new = list({w for words in split.values() for w in words if w not in memo})
        short = [w for w in new if len(w) < SHORT]
        if short:
            memo.update(zip(short, self.search_words([SPACE + w for w in short]), strict=True))
        long = {w: [i for run in self.search(SPACE + w) for i in run] for w in new if len(w) >= SHORT}
        for n, words in split.items():
            ids = out[n]
            for word in words:
                ids += memo[word] if word in memo else long[word]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def codec(content: bytes) -> PieceCodec:
    """The codec of a model file's content.  Workers keep it, and what it remembers, between tasks."""
    return PieceCodec(content)


def encoded(spark: SparkSession, text: Column, model_file: str) -> Column:
    """A struct of each whole text's ids and whether they decode to it; no ids for null and empty texts."""
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a vocabulary file, whose size no corpus changes

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = codec(shared.value)
        for texts in batches:
            arrays, same, group, size = [], [], [], 0
            for n, text in enumerate(texts, 1):
                group.append(text or "")
                size += len(text or "")
                if size >= GROUP or n == len(texts):
                    for ids, source in zip(of.encode_all(group), group, strict=True):
                        arrays.append(np.array(ids, dtype=np.int32))
                        same.append(of.decode(ids) == source)
                    group, size = [], 0
            yield pd.DataFrame({"ids": pd.Series(arrays, dtype="object"), "round_trip": pd.Series(same, dtype=bool)})

    return text_udf(encode, "ids array<int>, round_trip boolean")(text)


def decoded(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text of each array of ids; null for null."""
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = codec(shared.value)
        for arrays in batches:
            yield pd.Series([None if ids is None else of.decode(ids.tolist()) for ids in arrays], dtype="object")

    return text_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Every document's ids, and whether they decode to its text: doc_id, n_pieces, ids, round_trip.

    The model defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.  A null text
    decodes to an empty one.  A text with the character U+2581, which stands for a space in pieces,
    does not come back unchanged.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", encoded(docs.sparkSession, F.col("text"), model_file).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_pieces"), "coded.*")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_documents(read_table(spark, tables_dir, "documents"))
