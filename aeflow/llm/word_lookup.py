"""Token ids of many texts at once, when a text's ids are those of its words one after another."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# Some 40 bytes of memory each.
REMEMBERED_WORDS = 2_000_000


class WordLookup:
    """Encodes each different word once and puts texts together from what is known.

    ``encode`` gives the ids of a list of new words. What is known lies in ``memory``, which
    may outlive this object, as flat arrays: the ids of all words in the order in which they
    were learned, and 128-bit hashes of the words, ordered by their first half, with their
    numbers in that order. When REMEMBERED_WORDS are passed, it starts anew.
    """

    def __init__(self, memory: dict[str, np.ndarray], dtype: str, encode: Callable[[list[str]], list[list[int]]]):
        self.memory, self.dtype, self.encode = memory, np.dtype(dtype), encode
        if not memory:
            self._forget()

    def _forget(self) -> None:
        hashes = {"words": np.zeros(0, np.uint64), "checks": np.zeros(0, np.uint64)}
        self.memory.update(hashes, numbers=np.zeros(0, np.int32), ends=np.zeros(1, np.int32), ids=np.zeros(0, self.dtype))

    def _learn(self, words: list[str], marks: np.ndarray) -> None:
        found = [ids for start in range(0, len(words), 4096) for ids in self.encode(words[start : start + 4096])]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        numbers = np.arange(len(found), dtype=np.int32) + np.int32(len(self.memory["words"]))
        order = np.argsort(marks[:, 0])
        at = np.searchsorted(self.memory["words"], marks[order, 0])
        for name, new in (("words", marks[:, 0]), ("checks", marks[:, 1]), ("numbers", numbers)):
            self.memory[name] = np.insert(self.memory[name], at, new[order])
        ids = np.fromiter(chain.from_iterable(found), self.dtype, sizes.sum())
        self.memory["ends"] = np.concatenate((self.memory["ends"], self.memory["ends"][-1] + sizes.cumsum(dtype=np.int32)))
        self.memory["ids"] = np.concatenate((self.memory["ids"], ids))

    def _places(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words are in memory, and whether they are there."""
        words, checks = self.memory["words"], self.memory["checks"]
        order = np.argsort(marks[:, 0])  # ascending searches stay near each other in memory
        at = np.empty(len(marks), np.int64)
        at[order] = np.searchsorted(words, marks[order, 0])
        there = np.zeros(len(marks), bool)
        for _ in range(2):  # two words may share the first half of their hashes
            left = np.flatnonzero(~there & (at < len(words)))
            there[left] = (words[at[left]] == marks[left, 0]) & (checks[at[left]] == marks[left, 1])
            at[~there] += 1
        return at, there

    def __call__(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a list of words for each text, and where each text ends among them."""
        coded = words.flatten().dictionary_encode()
        unique, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.memory["words"]) > REMEMBERED_WORDS:
            self._forget()
        marks = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, unique)), np.uint64).reshape(-1, 2)
        at, there = self._places(marks)
        if not there.all():
            new = np.flatnonzero(~there)
            self._learn([unique[i] for i in new], marks[new])
            at, _ = self._places(marks)
        known = pa.LargeListArray.from_arrays(pa.array(self.memory["ends"], pa.int64()), pa.array(self.memory["ids"]))
        found = known.take(pa.array(self.memory["numbers"][at][codes]))
        ends = found.offsets.to_numpy()
        offsets = words.offsets.to_numpy()
        return found.values.to_numpy(), ends[offsets[1:] - offsets[0]]
