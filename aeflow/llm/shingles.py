"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PRIME = np.uint64(0x9E3779B185EBCA87)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``length``-word shingles of all texts, and where each text ends among them.

    A-Z become lower case. A text with fewer words has one shingle of all its words; one
    without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, offsets = words.flatten(), words.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], real.cumsum()))[offsets - offsets[0]]
    coded = flat.filter(pa.array(real)).cast(pa.binary()).dictionary_encode()
    unique = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique), np.uint64, len(unique))[coded.indices.to_numpy()]
    joined = hashes[: max(0, len(hashes) - length + 1)].copy()
    for k in range(1, length):
        joined = joined * PRIME + hashes[k : k + len(joined)]
    joined = mix(joined)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= length:
            sets.append(np.unique(joined[start : end - length + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            for h in hashes[start:end]:
                whole = mix(np.array([whole]) * PRIME + h)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.cumsum([len(s) for s in sets], dtype=np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends
