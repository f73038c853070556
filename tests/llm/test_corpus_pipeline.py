"""The whole corpus pipeline on a small table.  All texts and addresses are made up."""

from __future__ import annotations

import os

import corpus_pipeline
from corpus import documents, prose
from pyspark.sql import functions as F

from simledger.llm.piece_codec import decoded


def test_pipeline_keeps_one_clean_redacted_copy(spark, tmp_path):
    good = [prose(i, 80) + f" write to person{i}@mail.example today" for i in range(30)]
    texts = [*good, good[0], good[0], "too short", None, "", "# | $ " * 100]
    documents(spark, texts, ids="clash").write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = out.select("doc_id", decoded(spark, F.col("ids"), model).alias("text")).collect()
    kept = {r["doc_id"] for r in rows}
    assert len(kept & {0, 30, 31}) <= 1 and kept <= set(range(32))
    assert len(kept) >= 15
    assert rows and all("@" not in r["text"] and "write to" in r["text"] for r in rows)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
