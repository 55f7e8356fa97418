"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

``run(spark, folder)`` applies the stages in order to the documents table of ``folder``.
Each stage's result is written to the cluster's shared folder and read by the next, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from aeflow.llm import jaccard_join, mixing, piece_encoding, quality, substring_dedup
from aeflow.llm.common import stored, table


def keep_good_documents(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate."""
    return quality.good_documents(docs)


def drop_near_copies(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 percent alike."""
    return jaccard_join.one_of_each_group(docs)


def drop_repeated_passages(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere."""
    return substring_dedup.without_repeated_strings(docs)


def mix_sources(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return piece_encoding.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
