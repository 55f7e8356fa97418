"""Repeated strings of a fixed length by the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

# Positions, and the two ranks that a sorting step combines, fit into one 64-bit number.
BITS = 21
MAX_BYTES = 1 << BITS


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of a byte string, in the order of their first ``depth`` bytes.

    Known orders of short prefixes are combined into those of longer ones.
    """
    n, mask, places = len(text), np.uint64(MAX_BYTES - 1), np.arange(len(text), dtype=np.uint64)
    key, known = np.zeros(n, np.uint64), 5
    for k in range(known):
        key = (key << np.uint64(8)) | np.roll(text, -k).astype(np.uint64)
    while True:
        packed = np.sort((key << np.uint64(BITS)) | places)
        order = (packed & mask).astype(np.int64)
        if known >= depth:
            return order
        value = packed >> np.uint64(BITS)
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate(([0], np.cumsum(value[1:] != value[:-1], dtype=np.uint64)))
        step = min(known, depth - known)
        key = (rank << np.uint64(BITS)) | np.roll(rank, -step)
        known += step


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of a byte string, read as a ring, whether its next ``length`` bytes also start elsewhere.

    Works on the transform alone once that is built. Each interval of rotations that share
    a prefix is extended backward by every byte found before them, breadth first, so
    prefixes grow by one byte a round. An interval that ends where no border was known
    gives one: the rotations on its two sides share exactly as many bytes as the round
    says. Rounds stop at ``length``; borders not found by then lie between rotations that
    share at least that much.
    """
    n = len(text)
    order = sorted_rotations(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")  # place k of the sorted rotations comes from by_byte[k]
    moved = np.empty(n, np.int64)
    moved[by_byte] = np.arange(n)
    following = np.full(n, n)  # the next place with the same byte before it
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding = np.full(n, -1)
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    first, end = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = end - first
        place = np.repeat(first - (sizes.cumsum() - sizes), sizes) + np.arange(sizes.sum())
        last = place[following[place] >= np.repeat(end, sizes)]
        start = place[preceding[place] < np.repeat(first, sizes)]
        # In each interval, a byte's first and last place pair up once both are sorted by where they move.
        new_first, new_end = np.sort(moved[start]), np.sort(moved[last]) + 1
        new = ~border[new_end]
        first, end = new_first[new], new_end[new]
        border[end] = True
        if not len(first):
            break
    found = np.empty(n, bool)
    found[order] = ~(border[:-1] & border[1:])
    return found
