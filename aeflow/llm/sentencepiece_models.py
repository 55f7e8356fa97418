"""SentencePiece models rebuilt for the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"
# Piece types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


class Model(NamedTuple):
    """What a model file says about pieces and normalisation."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    squeeze_spaces: bool


def read_model(data: bytes) -> Model:
    """Parse a model file: pieces (field 1), trainer settings (2) and normaliser settings (3)."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            normaliser = dict(fields(value))
    return Model(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs that join to a piece, in the order in which they are joined: best score first."""
    usable = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for whole, i in usable.items():
        for k in range(1, len(whole)):
            left, right = usable.get(whole[:k]), usable.get(whole[k:])
            if left is not None and right is not None:
                found.append((-pieces[i][1], i, left, right))
    return [(pieces[a][0], pieces[b][0]) for _, _, a, b in sorted(found)]


def build_tokenizer(model: Model) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model.

    Spaces become a marker, with one before the text; characters without a piece become
    byte pieces if the model has them, else the unknown piece. Where no piece has a marker after another
    character, texts are cut there first: no merge or piece can cross such a place, and
    short parts are faster.
    """
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.kind == UNIGRAM:
        # Reserved pieces must not match text; a text cannot hold their altered names.
        names = [(p if kind in (NORMAL, USER_DEFINED, BYTE) else f"\0{kind}{p}", score) for p, score, kind in model.pieces]
        core = models.Unigram(names, unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        ids = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        name = None if unknown is None else model.pieces[unknown][0]
        core = models.BPE(ids, _merges(model.pieces), unk_token=name, fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    steps += [normalizers.Prepend(MARKER)] if model.add_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if not any(a != MARKER and b == MARKER for p, _, _ in model.pieces for a, b in zip(p, p[1:])):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    own = [AddedToken(p, normalized=True) for p, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    strip = [decoders.Strip(" ", 1, 0)] if model.add_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer
