"""Operators that prepare a text corpus for language-model training, as Spark jobs over documents."""

from simledger.llm import (
    conversation_repair,
    exact_topk,
    hard_negatives,
    license_scan,
    pii,
    piece_codec,
    quality_rules,
    sequence_packing,
    shard_tree,
    simhash_dedup,
    source_mix,
    token_counts,
    toxicity,
)

__all__ = [
    "conversation_repair",
    "exact_topk",
    "hard_negatives",
    "license_scan",
    "pii",
    "piece_codec",
    "quality_rules",
    "sequence_packing",
    "shard_tree",
    "simhash_dedup",
    "source_mix",
    "token_counts",
    "toxicity",
]
