"""Elias-Fano codes: a rising list of integers in about 2 + log2(largest / count) bits each.

Each value's low bits are stored as they are. The high bits become one bit
vector in which the i-th set bit stands at (high part + i), so ``select(i)``
finds a value from the position of the i-th set bit. The position of every
``SAMPLE``-th set bit is kept, so a lookup reads only a few words after it.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 256


class EliasFano:
    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high, self.samples = low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode integers of 0 or more that never fall."""
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(len(values), low_bits, np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th value, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left = i % SAMPLE
        at = place // 8
        byte = self.high[at] >> (place % 8) << (place % 8)
        while (ones := byte.bit_count()) <= left:
            left -= ones
            at += 1
            byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        place = 8 * at + (byte & -byte).bit_length() - 1
        start, value = i * self.low_bits, 0
        if self.low_bits:
            stretch = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little")
            value = stretch >> (start % 8) & ((1 << self.low_bits) - 1)
        return (place - i) << self.low_bits | value

    def to_array(self) -> np.ndarray:
        """All values at once."""
        if not self.count:
            return np.zeros(0, np.int64)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        values = (places - np.arange(self.count)) << self.low_bits
        if self.low_bits:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little",
                                 count=self.count * self.low_bits).reshape(self.count, self.low_bits)
            values |= bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return values
