"""Where texts follow benchmark items word by word, found by short runs of words that both share."""

from __future__ import annotations

import numpy as np

from arrears.llm.words import hash_shingles

# Words in a row that a copy shares with its item: fewer for short items, and all words of the shortest.
RUN, SHORT_RUN, SHORT = 4, 3, 24
TABLE_BITS = 20


def _runs(words: np.ndarray, of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every run of ``width`` words within one text."""
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return hash_shingles(words, of, width)[0], np.flatnonzero(of[width - 1:] == of[:len(of) - width + 1])


class ItemRuns:
    """All runs of a few words of the items, sorted by their hash."""

    def __init__(self, items: list[np.ndarray]) -> None:
        self.words = np.concatenate(items)
        self.size = np.array([len(w) for w in items])
        self.first = np.cumsum(self.size) - self.size
        of, widths = np.repeat(np.arange(len(items)), self.size), np.minimum(self.size, np.where(self.size > SHORT, RUN, SHORT_RUN))
        self.by_width = {}
        for width in np.unique(widths).tolist():
            hashes, place = _runs(self.words, of, width)
            own = np.flatnonzero(widths[of[place]] == width)
            own = own[np.argsort(hashes[own], kind="stable")]
            hashes, place = hashes[own], place[own]
            seen = np.zeros(1 << TABLE_BITS, bool)  # rules most runs of a text out before the search
            seen[hashes >> np.uint64(64 - TABLE_BITS)] = True
            self.by_width[width] = seen, hashes, of[place], place - self.first[of[place]]

    def alignments(self, words: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, place of the item's first word) wherever a text and an item share a run, each once and in order."""
        found = [np.zeros((3, 0), np.int64)]
        for width, (seen, hashes, item, offset) in self.by_width.items():
            runs, place = _runs(words, of, width)
            maybe = np.flatnonzero(seen[runs >> np.uint64(64 - TABLE_BITS)])
            low, high = (np.searchsorted(hashes, runs[maybe], side) for side in ("left", "right"))
            n = high - low
            entry, place = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum()), np.repeat(place[maybe], n)
            found.append(np.stack([of[place], item[entry], place - offset[entry]]))
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        text, item, start = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[:rows.shape[1]]]
        return text, item, start

    def stretches(self, words: np.ndarray, of: np.ndarray, least: float) -> np.ndarray:
        """Rows (text, first word, end) that agree with an item in a share ``least`` of its words, place by place.

        Of an item's whole copies in one text the first stands for all its alignments there.
        """
        text, item, start = self.alignments(words, of)
        size, equal = self.size[item], np.zeros(len(item), np.int64)
        for k in range(size.max(initial=0)):
            rows = np.flatnonzero((size > k) & (start + k >= 0) & (start + k < len(words)))
            place = start[rows] + k
            equal[rows] += (of[place] == text[rows]) & (words[place] == self.words[self.first[item[rows]] + k])
        pair = np.cumsum(np.append(0, (np.diff(text) != 0) | (np.diff(item) != 0)))[:len(item)]
        whole = np.flatnonzero(equal == size)
        whole = whole[np.unique(pair[whole], return_index=True)[1]]
        kept = (equal >= least * size) & ~np.isin(pair, pair[whole])
        kept[whole] = True
        text, start, size = text[kept], start[kept], size[kept]
        first, last = np.searchsorted(of, text), np.searchsorted(of, text, "right")
        return np.unique(np.stack([text, np.maximum(start, first), np.minimum(start + size, last)], axis=1), axis=0)
