"""Elias-Fano coding of non-decreasing numbers, with constant-time access by position."""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<IIB"
# The place of every so many-th one is stored, so that access reads a bounded stretch.
SAMPLE = 256


class MonotoneList:
    """Non-decreasing numbers from 0 in about 2 + log2(largest / count) bits each.

    The low bits of each number are stored side by side. The high bits are written in
    unary: number i sets the bit (high part + i). Finding the i-th set bit gives the high
    part back; a sample of those places, 32 bits each, tells where to start.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> MonotoneList:
        values = np.asarray(values, np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), places[::SAMPLE].astype("<u4"))

    def to_bytes(self) -> bytes:
        return struct.pack(HEADER, self.count, len(self.high), self.low_bits) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[MonotoneList, int]:
        """The list at the start of ``data``, and the bytes it takes there."""
        count, n_high, low_bits = struct.unpack_from(HEADER, data)
        n_low, n_samples = (count * low_bits + 7) // 8, (count + SAMPLE - 1) // SAMPLE
        ends = np.cumsum([struct.calcsize(HEADER), n_low, n_high, 4 * n_samples])
        low, high = (np.frombuffer(data[a:b], np.uint8) for a, b in (ends[:2], ends[1:3]))
        return cls(count, low_bits, low, high, np.frombuffer(data[ends[2] : ends[3]], "<u4")), int(ends[3])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        start, wanted = int(self.samples[i // SAMPLE]), i % SAMPLE
        at, seen, width = start // 8, -1, SAMPLE // 4
        before = int(np.unpackbits(self.high[at : at + 1], bitorder="little")[: start % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[at : at + width], bitorder="little"))
            if seen + len(ones) - before >= wanted:
                place = at * 8 + int(ones[wanted - seen - 1 + before])
                break
            seen, before, at = seen + len(ones) - before, 0, at + width
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8], bitorder="little")[first % 8 :][: self.low_bits]
        return (place - i << self.low_bits) | sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All numbers at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return (places << self.low_bits) | low
