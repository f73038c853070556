"""Token counts behind a digest cache: a text is encoded once per tokenizer version, ever.

Texts are reduced to a SHA-256 digest of their normalised content.  Only distinct digests that the
cache lacks for this tokenizer version are encoded, and their counts are appended to the cache, so
copies, reruns and growing corpora cost a join instead of an encoding.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections import ChainMap
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger import session
from simledger.llm.common import bound_batches, read_table, stored
from simledger.sources.store import read_or_empty

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
# A worker remembers the counts of so many words of at most so many characters, and forgets them all beyond that.
MEMO_SIZE, MEMO_CHARACTERS = 500_000, 64


def count_whole(encode: Callable[[list[str]], list[int]], texts: list[str]) -> list[int]:
    """Counts of texts, encoded in groups of about a million characters to bound memory."""
    counts, group, size = [], [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= 1_000_000:
            counts += encode(group)
            group, size = [], 0
    return counts + encode(group)


def count_by_word(encode: Callable[[list[str]], list[int]], special: list[str]) -> Callable[[list[str]], list[int]]:
    """Counting for byte-level tokenizers, which always start a new piece at a space before a word.

    A text then has as many tokens as its words with their leading space, and words repeat, so
    their counts are remembered.  Texts with runs of white space around a space, or with a special
    token's string, are encoded whole.
    """
    memo: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        if len(memo) > MEMO_SIZE:
            memo.clear()
        split, whole = {}, []
        for i, text in enumerate(texts):
            if text[:1] == " " or text[-1:] == " " or "  " in text or any(s in text for s in special):
                whole.append(i)
            else:
                head, *rest = text.split(" ")
                split[i] = [head, *[" " + word for word in rest]]
        new = list({word for words in split.values() for word in words if word not in memo})
        fresh = dict(zip(new, count_whole(encode, new), strict=True))
        memo.update((word, n) for word, n in fresh.items() if len(word) <= MEMO_CHARACTERS)
        known = memo if all(len(word) <= MEMO_CHARACTERS for word in new) else ChainMap(memo, fresh)
        counts = dict(zip(whole, count_whole(encode, [texts[i] for i in whole]), strict=True))
        return [counts[i] if i in counts else sum(map(known.__getitem__, split[i])) for i in range(len(texts))]

    return count


@functools.lru_cache(maxsize=2)
def counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """The token counter of a tokenizer file: `.json` or `.model`.  Workers keep it between tasks."""
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return functools.partial(count_whole, lambda texts: [len(x) for x in model.encode(texts, num_threads=1)])
    if kind != ".json":
        raise ValueError(f"no tokenizer library for files of the kind {kind!r}")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    import tokenizers

    model = tokenizers.Tokenizer.from_str(content.decode())
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(x.ids) for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    form = json.loads(content)
    splitter = form.get("pre_tokenizer") or {}
    if form.get("normalizer") is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) \
            and not splitter.get("add_prefix_space"):
        return count_by_word(encode, [x["content"] for x in form.get("added_tokens", [])])
    return functools.partial(count_whole, encode)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, text: str = "text") -> DataFrame:
    """`docs` as structs with their texts' size and token count, in columns doc, n_bytes and n_tokens.

    Counts exclude begin, end and other added tokens; special strings inside a text are read as the
    library does by default.  Null texts count as empty, with no tokens.  `cache_dir` is a table on
    shared storage that any number of runs and tokenizers may share; a count appended twice by
    concurrent runs does no harm.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kind = os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)  # a vocabulary file, whose size no corpus changes
    schema = spark.createDataFrame([], CACHE_SCHEMA).schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(kind, shared.value)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version, "n_tokens": count(list(batch["text"]))})

    content_of = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(content_of.cast("binary"), 256)
    known = read_or_empty(spark, cache_dir, schema).filter(F.col("tokenizer") == version)
    # Digests ask the cache.  Texts move only if it lacks some.
    lacking = stored(docs.select(digest.alias("digest")).distinct().join(known, "digest", "left_anti"))
    misses = docs.select(digest.alias("digest"), content_of.alias("text")) if not lacking.isEmpty() else spark.createDataFrame([], "digest string, text string")
    misses = misses.join(lacking, "digest", "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    known = spark.read.schema(schema).parquet(cache_dir).filter(F.col("tokenizer") == version)
    counts = stored(known.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))
    rows = docs.select(F.struct("*").alias("doc"), digest.alias("digest"), F.octet_length(content_of).cast("long").alias("n_bytes"))
    return rows.join(counts, "digest", "left").select("doc", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                    cache_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes, tokens and whether the token limit is passed, for every document.

    The tokenizer defaults to byte_bpe_50k.json in the folder named by TOKENIZER_DIR, and the cache
    to a new table under the shared folder.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file, cache_dir or session.run_dir(spark, "token-counts"))
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
