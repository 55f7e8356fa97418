"""Unigram models: a small one, written out by hand, gives the ids of the sentencepiece library."""

import struct

import numpy as np

from aeflow.llm import piece_encoding

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def number(value: int) -> bytes:
    out = b""
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def block(field: int, data: bytes) -> bytes:
    return number(field << 3 | 2) + number(len(data)) + data


def flag(field: int, value: int) -> bytes:
    return number(field << 3) + number(value)


def unigram_model() -> bytes:
    """A model file with a few pieces of made-up scores and all 256 bytes."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)]
    words = ["▁", "▁river", "riv", "er", "ri", "v", "e", "r", "i", "▁st", "one", "stone", "s", "t", "o", "n", "▁stones", "é", "▁▁"]
    pieces += [(w, -1.37 * (k % 7) - 2.11 * (len(w) < 3) - 0.013 * k, NORMAL) for k, w in enumerate(words)]
    data = b"".join(block(1, block(1, p.encode()) + number(2 << 3 | 5) + struct.pack("<f", score) + flag(3, kind)) for p, score, kind in pieces)
    trainer = flag(3, 1) + flag(35, 1)  # unigram, with byte fallback
    normalizer = block(1, b"identity") + flag(3, 1) + flag(4, 0) + flag(5, 1)
    return data + block(2, trainer) + block(3, normalizer)


def test_unigram_scores_choose_the_same_pieces(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model())
    rng = np.random.default_rng(3)
    parts = ["river", "stones", "stone", " ", "  ", "é", "x", "rivers", "one", "\n", "漢", "er"]
    texts = ["", None, "river stones", *("".join(rng.choice(parts, 40)) for _ in range(200))]
    got = piece_encoding.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(path)).collect()
    assert len(got) == len(texts) and all(r["parity"] and r["decodes"] for r in got)
    assert sum(r["n_tokens"] for r in got) > 1000
