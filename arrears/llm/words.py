"""Vectorised word hashing over Arrow text columns.

A batch of texts is one byte buffer with offsets. ``hash_words`` finds every
word in it (maximal runs of bytes other than the six ASCII white-space bytes,
never crossing a text's border) and gives each a 64-bit hash, without a Python
loop over texts or words. The hash of a word is a polynomial of its bytes, so
prefix sums over the buffer yield all words' hashes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        n = max(2 * PIECE_BYTES, 2 * n)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(column: pa.Array, group_bytes: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of neighbouring texts of about ``group_bytes`` in all; a longer text is alone."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + group_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about a megabyte that end at white space, so that memory does not follow a text's length."""
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data):
            space = np.flatnonzero(_SPACE[data[end:end + PIECE_BYTES]])
            if len(space):
                end += int(space[0])
                break
            end = min(end + PIECE_BYTES, len(data))
        yield start, end
        start = end


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text number, first byte, end byte) of every word, in order; A-Z count as a-z."""
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    borders = offsets[1:-1]
    for a, b in _pieces(data):
        piece = data[a:b]
        word = ~_SPACE[piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inside = borders[np.searchsorted(borders, a):np.searchsorted(borders, b)] - a
        first[inside] = word[inside]
        before = inside[inside > 0] - 1
        last[before] = word[before]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * up[:b - a], out=sums[1:])
        out.append((mix((sums[end] - sums[start]) * down[start]), start + a, end + a))
    hashes, start, end = (np.concatenate(x) for x in zip(*out))
    return hashes, np.searchsorted(offsets, start, "right") - 1, start, end


def hash_shingles(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every run of ``width`` words within one text, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(_BASE) + words[k:n + k])
    whole = text[width - 1:] == text[:n]
    return runs[whole], text[:n][whole]
