"""Token ids of documents in binary files: one concatenated id array with Elias-Fano coded boundaries."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeflow.llm.common import stored, table, worker_cache
from aeflow.llm.elias_fano import MonotoneList
from aeflow.llm.word_lookup import WordLookup
from aeflow.session import new_run_dir

# A file is a row of blocks, each followed by a line feed. A block: this header (mark,
# bytes in the rest of the block, documents without id, smallest id, ids, bytes per
# token id), the document ids, the end of each document in the id array, the id array.
MARK = b"TOKS"
BLOCK = "<4sQIqQB"
BLOCK_IDS = 1 << 21
READ_FIELDS = "file_part long, block int, doc_id long, place long, n_tokens long, ids_crc32 long"
READ_TYPE = pa.schema([
    ("file_part", pa.int64()), ("block", pa.int32()), ("doc_id", pa.int64()),
    ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
])

# Marks that often follow a word.
MARKS = '.,;:!?"'


class Encoder:
    """Token ids of texts, equal to encoding each whole text without special tokens.

    A tokenizer that drops white space and never joins what it separates gives a text the
    ids of its words one after another. Each different word is then encoded once for a
    worker and looked up afterwards. Other tokenizers get whole texts.
    """

    def __init__(self, path: str, dtype: str):
        cache = worker_cache(path)
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_file(path)
        self.tokenizer, self.dtype = cache["tokenizer"], dtype
        self.lookup = WordLookup(cache.setdefault(dtype, {}), dtype, self._encode_words)
        ids = self._whole
        self.by_word = ids("\t ab \r\n\v\f c, ") == ids("ab") + ids("c,")
        # Whether ASCII letters, with or without marks after them, reach the model in lower case
        # and apart; this skips the costly steps before it for most new words.
        probes = ["ab", "The", "qzx", "internationalization", "Ab.", "the,", "of?!", 'X."']
        self.direct = self.by_word and all(ids(w) == self._plain(w) for w in probes)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: str) -> list[int]:
        letters = word.rstrip(MARKS)
        parts = [letters.lower(), word[len(letters) :]]
        return [t.id for part in parts if part for t in self.tokenizer.model.tokenize(part)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        plain = [self.direct and w.isascii() and w.rstrip(MARKS).isalpha() for w in words]
        rest = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [self._plain(w) if p else next(rest).ids for w, p in zip(words, plain)]

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text ends among them."""
        if self.by_word:
            return self.lookup(pc.ascii_split_whitespace(texts))
        found = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], self.dtype), np.cumsum([len(ids) for ids in found])


def write_block(doc_ids: list[int | None], ends: np.ndarray, ids: bytes, width: int) -> bytes:
    """One block. Documents come in ascending id order, those without id first."""
    named = np.array([d for d in doc_ids if d is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    # Differences of 64-bit ids can pass the signed range; as unsigned numbers they don't.
    rest = MonotoneList.of(named.astype(np.uint64) - np.uint64(least % (1 << 64))).to_bytes() + MonotoneList.of(ends).to_bytes() + ids
    return struct.pack(BLOCK, MARK, len(rest), len(doc_ids) - len(named), least, len(ids) // width, width) + rest


def read_blocks(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, ends and token ids of each block of a file."""
    view, at = memoryview(data), 0
    while at < len(view):
        mark, size, unnamed, least, count, width = struct.unpack_from(BLOCK, view, at)
        if mark != MARK:
            raise ValueError(f"no block starts at byte {at}")
        rest = view[at + struct.calcsize(BLOCK) : at + struct.calcsize(BLOCK) + size]
        named, a = MonotoneList.from_bytes(rest)
        ends, b = MonotoneList.from_bytes(rest[a:])
        ids = np.frombuffer(rest[a + b :], f"<u{width}", count)
        yield [None] * unnamed + (named.values() + least).tolist(), ends.values(), ids
        at += struct.calcsize(BLOCK) + size + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode documents (doc_id, text) and write their ids, ordered by doc_id, into a new folder.

    Each document ends with ``end_id``. Null texts count as empty. Documents are dealt to
    files by ranges of doc_id, so file after file gives ascending order. Blocks go
    through Spark's text writer, so files appear only when their task succeeds.
    """
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab_size()
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer, f"<u{width}")
        doc_ids, ends, parts, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            data = write_block(doc_ids, np.concatenate(ends), b"".join(parts), width)
            return pa.RecordBatch.from_pydict({"block": pa.array([data], pa.binary())})

        for batch in batches:
            for start in range(0, len(batch), 1024):
                some = batch.slice(start, 1024)
                ids, text_ends = encode(some.column(1))
                parts.append(np.insert(ids, text_ends, end_id).tobytes())
                doc_ids += some.column(0).to_pylist()
                ends.append(size + text_ends + np.arange(1, len(text_ends) + 1))
                size = int(ends[-1][-1])
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, ends, parts, size = [], [], [], 0
        if doc_ids:
            yield block()

    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.text(folder)


def read_token_files(spark, folder: str) -> DataFrame:
    """Documents as the files hold them: doc_id, start, n_tokens, ids_crc32, in no set row order.

    ``start`` counts the ids of all documents before it, over all files. ids_crc32 is
    taken over the ids as little-endian 32-bit numbers. An empty folder gives no rows.
    """
    part = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    files = spark.read.format("binaryFile").load(folder).select(part.alias("file_part"), "content")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_part, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                for k, (doc_ids, ends, ids) in enumerate(read_blocks(content.as_py())):
                    starts = np.concatenate(([0], ends[:-1]))
                    whole = ids.astype("<u4")
                    sums = [zlib.crc32(whole[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    n = len(doc_ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t.type) for x, t in zip(([file_part] * n, [k] * n, doc_ids, starts, ends - starts, sums), READ_TYPE)], schema=READ_TYPE
                    )

    rows = stored(files.mapInArrow(documents, READ_FIELDS), "token-documents")
    before = Window.orderBy("file_part", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block of some million ids.
    totals = rows.groupBy("file_part", "block").agg(F.sum("n_tokens").alias("ids"))
    totals = totals.select("file_part", "block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(totals, ["file_part", "block"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_all_documents(spark, folder: str) -> DataFrame:
    """Write the whole documents table as token files and report each document as read back."""
    files = new_run_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), files, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, files)
