"""Remove sentences that repeat an earlier passage of several consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.common import table

SPAN_SENTENCES = 3
# A span of short sentences goes on until it has this many words, so that stock phrases
# don't count as repeats.
SPAN_WORDS = 12
# A sentence that already has this many words also ends at its next comma or semicolon.
LONG_SENTENCE = 15
# A clause of this many words is cut before words that its content decides, so that equal
# passages are cut alike whatever stands around them.
LONG_CLAUSE = 40
# A cut's hash is the smallest among those of so many words on either side.
CUT_REACH = 4
# Fewer than SPAN_SENTENCES sentences make a span if they have this many words.
ENOUGH_WORDS = 50
SENTENCE = re.compile(r"[^.!?。！？\n]*[.!?。！？\n]+\s*|[^.!?。！？\n]+")
CLAUSE = re.compile(r"[^,;]*[,;]+\s*|[^,;]+")
SPACED_WORD = re.compile(r"\s*\S+\s*")
BASE = 0x9E3779B97F4A7C15


def clause_parts(clause: str) -> list[str]:
    """A clause, cut into parts if it is long; joined, they are the clause."""
    words = clause.lower().split()
    if len(words) < LONG_CLAUSE:
        return [clause]
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(words[i : i + 3])) for i in range(len(words) - 2)], np.uint64)
    near = np.lib.stride_tricks.sliding_window_view(hashes, 2 * CUT_REACH + 1)
    cuts = np.flatnonzero(near.min(axis=1) == near[:, CUT_REACH]) + CUT_REACH
    spaced = SPACED_WORD.findall(clause)
    return ["".join(spaced[a:b]) for a, b in zip([0, *cuts], [*cuts, len(spaced)])]


def sentences(text: str) -> list[str]:
    """The sentences of a text with all that stands between them; joined, they are the text."""
    found = []
    for sentence in SENTENCE.findall(text):
        if sentence.count(" ") < LONG_SENTENCE:
            found.append(sentence)
            continue
        part = ""
        for clause in CLAUSE.findall(sentence):
            parts = clause_parts(clause)
            if len(parts) > 1:
                found.extend([part, *parts] if part else parts)
                part = ""
                continue
            part += clause
            if part.count(" ") >= LONG_SENTENCE:
                found.append(part)
                part = ""
        if part:
            found.append(part)
    return found


def span_hashes(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first sentence and length of every span in texts given as sentences.

    A span starts at each sentence; it ignores case and spacing. A text of fewer than
    SPAN_SENTENCES sentences is one span if it has SPAN_WORDS words.
    """
    words = [s.lower().split() for sentences in texts for s in sentences]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(" ".join(w)) for w in words), np.uint64, len(words))
    counts = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))
    sizes = np.array([len(s) for s in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    text_end = np.repeat(sizes.cumsum(), sizes)
    first = np.arange(len(words))
    end = np.maximum(first + SPAN_SENTENCES, np.searchsorted(counts, counts[:-1] + SPAN_WORDS))
    end = np.minimum(end, np.searchsorted(counts, counts[:-1] + ENOUGH_WORDS))
    text_start = text_end - np.repeat(sizes, sizes)
    short = (first == text_start) & (text_end - first < SPAN_SENTENCES) & (counts[text_end] - counts[first] >= SPAN_WORDS)
    end = np.where(short, text_end, end)
    # The hash of a span is a polynomial in its sentences' hashes, modulo 2 ** 64.
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    whole = np.flatnonzero(end <= text_end)
    value = (sums[end[whole]] - sums[whole]) * inverse[whole] + (end - first)[whole].astype(np.uint64)
    return value.view(np.int64), text[whole], (first - text_start)[whole], (end - first)[whole]


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """Sentences to remove: doc_id, text_crc32 and covered, a list of (first, n) runs.

    Spans with equal hashes are joined over the whole table. The first occurrence, by
    doc_id and then by place, stays; the sentences of all others are covered. Counts and
    minima are combined before the shuffle.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("text_crc32", pa.int64()), ("span", pa.int64()), ("first", pa.int32()), ("n", pa.int32())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                value, text, first, n = span_hashes([sentences(t) for t in some.column(2).to_pylist()])
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(rows), some.column(1).take(rows), pa.array(value), pa.array(first, pa.int32()), pa.array(n, pa.int32())], schema=kind
                )

    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), F.crc32(text.cast("binary")), text).mapInArrow(spans, "doc_id long, text_crc32 long, span long, first int, n int")
    place = F.struct("doc_id", "text_crc32", "first")
    repeated = found.groupBy("span").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("span", "kept")
    later = found.join(repeated, "span").where(place != F.col("kept"))
    return later.groupBy("doc_id", "text_crc32").agg(F.collect_set(F.struct("first", "n")).alias("covered"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's text without sentences that repeat an earlier passage.

    Returns doc_id, text, n_sentences, n_removed and n_removed_bytes. Null texts count as
    empty. Rows equal in doc_id and text count as one document and keep what it keeps.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(text.cast("binary")).alias("text_crc32"), text.alias("text"))
    covered = repeated_sentences(docs).withColumnsRenamed({"doc_id": "id", "text_crc32": "crc"})
    rows = rows.join(covered, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_crc32") == F.col("crc")), "left")
    kind = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_sentences", pa.int64()), ("n_removed", pa.int64()), ("n_removed_bytes", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, covered in zip(*(c.to_pylist() for c in batch.columns)):
                parts = sentences(text)
                gone = {k for run in covered or () for k in range(run["first"], run["first"] + run["n"])}
                rest = "".join(s for k, s in enumerate(parts) if k not in gone) if gone else text
                found.append((doc_id, rest, len(parts), len(gone), len(text.encode()) - len(rest.encode())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), kind)] if found else [pa.array([], t.type) for t in kind], schema=kind)

    return rows.select("doc_id", "text", "covered").mapInArrow(cut, "doc_id long, text string, n_sentences long, n_removed long, n_removed_bytes long")


def remove_passages_from_all_documents(spark, folder: str) -> DataFrame:
    """The whole documents table without repeated passages."""
    return remove_repeated_passages(table(spark, folder, "documents"))
