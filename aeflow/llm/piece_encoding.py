"""Encode texts to SentencePiece ids and back, on the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aeflow.llm.common import table, worker_cache
from aeflow.llm.sentencepiece_models import BYTE, CONTROL, MARKER, UNKNOWN, build_tokenizer, read_model
from aeflow.llm.word_lookup import WordLookup

MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Ids of texts, and texts of ids, for one model file.

    Where no piece crosses a place before a marker, or a line feed, the parts between such
    places are encoded once for a worker and looked up afterwards. New parts go to the
    tokenizer in batches, which it encodes on several threads.
    """

    def __init__(self, data: bytes):
        cache = worker_cache(f"pieces-{hash(data)}")
        if not cache:
            model = read_model(data)
            tokenizer = build_tokenizer(model)
            cache.update(model=model, tokenizer=tokenizer, normalizer=tokenizer.normalizer, known={}, own=SentencePieceProcessor(model_proto=data))
            cache["pieces"] = [self._bytes(piece, kind) for piece, _, kind in model.pieces]
        self.model, self.tokenizer, self.known, self.pieces, self.own = (cache[k] for k in ("model", "tokenizer", "known", "pieces", "own"))
        self.normalizer = cache["normalizer"]
        self.by_part = self.tokenizer.pre_tokenizer is not None
        if self.by_part:
            self.tokenizer.normalizer = None  # parts are cut from normalised text
        self.lookup = WordLookup(self.known, "<i4", self._encode_parts)
        alone = "" if any("\n" in p and len(p) > 1 for p, _, _ in self.model.pieces) else "\n"
        self.parts = re.compile(f"{MARKER}*[^{MARKER}{alone}]+|{MARKER}+" + (f"|{alone}" if alone else ""))

    @staticmethod
    def _bytes(piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[3:5], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(kind, piece.replace(MARKER, " ").encode())

    def normalise(self, text: str) -> str:
        if self.model.charsmap or self.model.squeeze_spaces:
            return self.normalizer.normalize_str(text)
        return (MARKER if self.model.add_prefix and text else "") + text.replace(" ", MARKER)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(parts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text ends among them."""
        if self.by_part:
            return self.lookup(pa.array([self.parts.findall(self.normalise(text)) for text in texts], pa.list_(pa.string())))
        found = self._encode_parts(texts)
        return np.array([i for ids in found for i in ids], np.int32), np.cumsum([len(ids) for ids in found])

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.model.add_prefix and text.startswith(" ") else text


def _read(spark, path: str) -> bytes:
    """A model file, from any place that Spark can read."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids of each text: doc_id, ids, n_tokens, decodes (the ids give the text back), parity.

    ``parity`` says whether the sentencepiece library gives the same ids. ``decodes`` is false where the model itself loses
    something, such as a marker character in the text. Null texts count as empty and have
    no ids. Repeated rows are encoded one by one; other columns are ignored.
    """
    data = _read(docs.sparkSession, model_path)
    kind = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("decodes", pa.bool_()), ("parity", pa.bool_())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(data)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                some = batch.slice(start, 1024)
                texts = some.column(1).to_pylist()
                ids, ends = codec.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids))
                starts = np.concatenate(([0], ends[:-1]))
                each = [ids[a:b] for a, b in zip(starts, ends)]
                decodes = [codec.decode(i) == t for t, i in zip(texts, each)]
                parity = [codec.own.encode(t) == i.tolist() for t, i in zip(texts, each)]
                yield pa.RecordBatch.from_arrays([some.column(0), lists, pa.array(ends - starts), pa.array(decodes), pa.array(parity, pa.bool_())], schema=kind)

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long, decodes boolean, parity boolean")


def decode_ids(rows: DataFrame, model_path: str) -> DataFrame:
    """Texts of ids: doc_id and text. Null ids give a null text."""
    data = _read(rows.sparkSession, model_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(data)
        for batch in batches:
            texts = [codec.decode(np.array(x.as_py(), np.int32)) if x.is_valid else None for x in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return rows.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decoded, "doc_id long, text string")


def encode_all_documents(spark, folder: str) -> DataFrame:
    """Ids of the whole documents table, checked by decoding."""
    return encode_texts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
