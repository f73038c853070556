"""Packing documents into token sequences of one length, by exact complements.

A plan needs only how many pieces there are of each length.  A sequence starts with the longest piece
left.  Sums of one, two and three lengths tell whether pieces at hand fill the gap exactly; if not,
the longest piece that fits goes in, and the smaller gap is looked up again.  Each such pattern is
repeated for as long as its lengths last, so the plan's size and the time to make it depend on the
sequence length and not on the corpus.  Spark then numbers the pieces of each length and gives them
their places.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.common import read_table, stored, text_udf
from simledger.llm.shard_tree import number_slots

SEQUENCE_TOKENS = 4096
END_ID = 1
# A worker remembers the ids of about twice as many words at most, of at most so many characters each.
MEMORY_WORDS, MEMORY_CHARACTERS = 700_000, 40
# A pattern for the parts of a text that are encoded by themselves.  None holds white space, and letters
# stand apart from the full stops and commas after them.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


# ---------------------------------------------------------------- tokens


def splits_latin_words(form: dict) -> bool:
    """Whether a tokenizer file lowers letters, drops white space, and parts letters from what follows them."""
    steps = (form.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    normalizers = (form.get("normalizer") or {}).get("normalizers") or []
    return ([x["type"] for x in normalizers] == ["NFC", "Replace", "Lowercase"]
            and normalizers[1]["pattern"] == {"Regex": r"\s+"} and normalizers[1]["content"] == " "
            and steps[0].get("pattern") == {"Regex": WORD_PARTS} and steps[0]["behavior"] == "Removed" and steps[0]["invert"])


class WordMemory:
    """Token ids of words, for tokenizers that encode each word by itself and in lower case.

    Two generations of words are held: a full one replaces the last, and words still in use move on.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], encode_letters: Callable[[list[str]], list[bytes]], special: list[str]):
        self.encode, self.encode_letters, self.special = encode, encode_letters, special
        self.ids, self.last = {}, {}

    def learn(self, words: list[str]) -> list[bytes]:
        """Ids of words that the present generation lacks."""
        found = list(map(self.last.get, words)) if self.last else [None] * len(words)
        kinds = ([], self.encode_letters), ([], self.encode)
        for i, ids in enumerate(found):
            if ids is None:
                # Letters up to U+024F have no marks to join and no lower case that depends on what is near.
                kinds[not (words[i].isalpha() and words[i].islower() and max(words[i]) < "\u0250")][0].append(i)
        for places, encode in kinds:
            for i, ids in zip(places, encode([words[i] for i in places]), strict=True):
                found[i] = ids
        self.ids.update((word, ids) for word, ids in zip(words, found, strict=True) if len(word) <= MEMORY_CHARACTERS)
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Looks each different word of the texts up once, and puts them together from numbered words."""
        column = pa.array(texts, pa.large_string())
        whole = functools.reduce(pc.or_, [pc.match_substring(column, x, ignore_case=True) for x in self.special], pa.array([False] * len(texts)))
        column = pc.ascii_lower(pc.if_else(whole, "", pc.replace_substring(column, "\n", " ")))
        # Stops after a letter are words of their own, but for the one letter whose small form ends in a mark.
        split = pc.split_pattern(pc.replace_substring_regex(column, r"([^\PL\x{130}])([.,]+) ", r"\1 \2 "), " ")
        numbered = split.flatten().dictionary_encode()
        words, number = numbered.dictionary.to_pylist(), numbered.indices.to_numpy()
        found = list(map(self.ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.learn([words[i] for i in new]), strict=True):
            found[i] = ids
        if len(self.ids) > MEMORY_WORDS:
            self.ids, self.last = {}, self.ids

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        size = sizes[number]
        ends = np.cumsum(size)
        places = np.repeat((np.cumsum(sizes) - sizes)[number] - ends + size, size) + np.arange(size.sum())
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        cuts = (4 * np.concatenate([[0], ends]))[split.offsets.to_numpy()].tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for i in np.flatnonzero(whole):
            (out[i],) = self.encode([texts[i]])
        return out


@functools.lru_cache(maxsize=2)
def encoder(content: bytes) -> Callable[[list[str]], list[bytes]]:
    """Texts to token ids, as little-endian unsigned 32-bit numbers.  Workers keep it between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    import tokenizers

    model = tokenizers.Tokenizer.from_str(content.decode())
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str], model: tokenizers.Tokenizer = model) -> list[bytes]:
        out = []
        for start in range(0, len(texts), 10_000):
            some = [x.ids for x in model.encode_batch_fast(texts[start : start + 10_000], add_special_tokens=False)]
            ids = np.fromiter(itertools.chain.from_iterable(some), dtype="<u4").tobytes()
            ends = list(itertools.accumulate(4 * len(x) for x in some))
            out += [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        return out

    form = json.loads(content)
    if not splits_latin_words(form):
        return encode
    letters = tokenizers.Tokenizer(model.model)  # a word of small letters needs no splitting and no other form
    letters.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return WordMemory(encode, functools.partial(encode, model=letters), [x["content"] for x in form["added_tokens"]])


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, text: str = "text") -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of `size` ids; the last may be shorter.

    Columns: doc (the document's own columns), piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit numbers).  A null text counts as empty and has only the end id.
    Special tokens are not added, but where a text spells one out it is read as the tokenizer does.
    """
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, whose size no corpus changes
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * size

    def cut(texts: pd.Series) -> pd.Series:
        whole = [ids + end for ids in encoder(shared.value)([t or "" for t in texts])]
        return pd.Series([[ids[i : i + step] for i in range(0, len(ids), step)] for ids in whole], dtype=object)

    pieces = docs.select(F.struct("*").alias("doc"), F.posexplode(text_udf(cut, "array<binary>")(F.col(text))).alias("piece", "ids"))
    length = F.octet_length("ids") / 4
    return pieces.select("doc", "piece", (F.col("piece").cast("long") * size).alias("start"), length.cast("long").alias("length"), "ids")


# ---------------------------------------------------------------- plan


def fill_exactly(left: np.ndarray, gap: int, pair_sums: np.ndarray) -> list[int]:
    """One, two or three lengths at hand that add up to `gap`, longest first; none if there are none.

    `left` counts the pieces of each length.  `pair_sums` marks sums of two lengths, some of which may
    have run out since.
    """
    if left[gap]:
        return [gap]

    def pair(total: int, taken: int = 0) -> list[int]:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        at_hand = (left[longer] > (longer == taken)) & (left[total - longer] > (total - longer == taken))
        twice = 2 * longer == total
        at_hand &= ~twice | (left[longer] - (longer == taken) >= 2)
        first = np.flatnonzero(at_hand)[:1]
        return [int(longer[i]) for i in first] + [int(total - longer[i]) for i in first]

    found = pair(gap) if pair_sums[gap] else []
    if found:
        return found
    longest = np.arange(gap - 2, 0, -1)
    for length in longest[(left[longest] > 0) & pair_sums[gap - longest]]:
        found = pair(gap - int(length), int(length))
        if found:
            return [int(length), *found]
    return []


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns of lengths for all pieces: how often each is used, and its (length, copies).

    `counts` has the number of pieces for each length from 0 to the sequence length.
    """
    left, size, plan = counts.copy(), len(counts) - 1, []
    left[0] = 0

    def sums_of_two() -> np.ndarray:
        held = np.fft.rfft(left > 0, 2 * size + 2)
        return (np.fft.irfft(held * held, 2 * size + 2) > 0.5)[: size + 1]

    pair_sums, held = sums_of_two(), np.count_nonzero(left)
    longest = size
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        if np.count_nonzero(left) < 0.95 * held:
            pair_sums, held = sums_of_two(), np.count_nonzero(left)
        pattern, gap, next_length = Counter(), size, longest
        while gap:
            exact = fill_exactly(left, gap, pair_sums) if pattern and gap <= 3 * next_length else []
            if exact:
                for length in exact:
                    pattern[length] += 1
                    left[length] -= 1
                break
            next_length = min(next_length, gap)
            while next_length and not left[next_length]:
                next_length -= 1
            if not next_length:
                break
            # As many at once as still leave a gap too large for three pieces.
            copies = min(int(left[next_length]), max(1, gap // next_length - 3) if pattern else 1)
            pattern[next_length] += copies
            left[next_length] -= copies
            gap -= copies * next_length
        more = min(int(left[length]) // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            left[length] -= more * copies
        plan.append((1 + more, sorted(pattern.items(), reverse=True)))


def places_of(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """The plan by length: from which number on its pieces go to which sequence and offset, how many in each."""
    rows, used, sequence = [], Counter(), 0
    for times, pattern in plan:
        offset = 0
        for length, copies in pattern:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"], dtype=np.int64).sort_values(["length", "first"])


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, length: str = "length") -> DataFrame:
    """Pieces of 1 to `size` tokens put into as few sequences as the plan finds.

    Returns `piece` (the piece's own columns), sequence_id (from 0) and offset, gapless within each
    sequence.  Equal rows are pieces of their own.  An empty table gives an empty result.

    Only the counts by length, `size` of them at most, and the plan made from them go through the driver.
    """
    kept = stored(pieces.select(F.struct("*").alias("piece"), F.col(length).cast("long").alias("length")))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in kept.groupBy("length").count().collect():
        if not 1 <= (row["length"] or 0) <= size:
            raise ValueError(f"a piece of {row['length']} tokens does not fit into sequences of 1 to {size}")
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(places_of(packing_plan(counts)).to_numpy())

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        table = places.value
        # Lengths and numbers as one sortable value each; a length has under 2**48 pieces.
        row = np.searchsorted((table[:, 0] << 48) + table[:, 1], (lengths.to_numpy() << 48) + numbers.to_numpy(), side="right") - 1
        _, first, copies, sequence, offset = table[row].T
        times, copy = np.divmod(numbers.to_numpy() - first, copies)
        return pd.DataFrame({"sequence_id": sequence + times, "offset": offset + copy * lengths.to_numpy()})

    place_of = F.pandas_udf(place, "sequence_id long, offset long")
    numbered = number_slots(kept, "length", "number")
    return numbered.select("piece", place_of("length", "number").alias("place")).select("piece", "place.sequence_id", "place.offset")


def packed_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The packed corpus: sequence_id and ids, one row per sequence.  `ids` is as in `token_pieces`."""
    packed = pack(token_pieces(docs, tokenizer_file, size, end_id).select("length", "ids"), size)

    def join(ordered: Column) -> Column:
        return F.aggregate(ordered, F.lit(b""), lambda ids, x: F.concat(ids, x["ids"]))

    return packed.groupBy("sequence_id").agg(join(F.sort_array(F.collect_list(F.struct("offset", "piece.ids")))).alias("ids"))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    The tokenizer defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_file).select("doc.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces).select("piece.*", "sequence_id", "offset")
