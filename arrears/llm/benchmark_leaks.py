"""Benchmark items inside documents, paraphrased ones too, by latent semantic retrieval.

1. Words are weighted by their rarity over all documents. Stretches of documents
   that hold enough weight in words of the benchmark become passages; each item's
   own heaviest stretch would pass with half its weight, so no item is out of reach.
   Wherever a text follows an item word by word, that stretch is a passage of its
   own: a verbatim copy has exactly its item's direction in any latent space, so it
   is found however short or many the items are.
2. A randomised singular value decomposition of the passages' TF-IDF vectors,
   summed up by the workers, gives a latent space whose dimensions grow with the
   number of items.
3. Passages whose direction there is close to an item's are candidates.
4. A candidate is a leak if it has most of the item's words in their order
   (longest common subsequence), or half of them and nearly the whole answer,
   which is the item's last third.

Items are searched in blocks of fixed size and similar length, so what is broadcast
and how much text goes with a passage is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.item_runs import ItemRuns
from arrears.llm.staging import staged, sum_arrays
from arrears.llm.words import hash_words, text_groups

ITEM_BLOCK = 5_000
LENGTHS = (1_000, 10_000)  # items of more characters are searched apart
SPAN = 12  # words of a stretch
PASSAGE = 64  # words of a passage at most
DIMENSIONS, SPARE = 4_096, 8
# Dimensions of the latent space: one for so many items, within these bounds.
ITEMS_PER_RANK, LEAST_RANK, MOST_RANK = 10, 96, 512
ROWS_AT_ONCE = 512
LEAST_COSINE = 0.45
COPIED, HALF_COPIED, ANSWER_COPIED = 0.7, 0.5, 0.9
ALIGNED = COPIED / 2  # a word put in or left out spreads a copy over two alignments
PART_ROWS = 512


@dataclass
class Items:
    """A block of benchmark items as word hashes, with the weight of every word that they use."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray
    weights: np.ndarray
    least_mass: float

    @property
    def rank(self) -> int:
        return min(MOST_RANK, max(LEAST_RANK, len(self.ids) // ITEMS_PER_RANK))

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or its length for a word that no item has."""
        place = np.searchsorted(self.vocabulary, words)
        place[place == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[place] == words, place, len(self.vocabulary))

    def vectors(self, passages: list[np.ndarray]) -> np.ndarray:
        """TF-IDF vectors of length 1; words are spread over ``DIMENSIONS`` by their hash."""
        out = np.zeros((len(passages), DIMENSIONS), np.float32)
        terms = self.terms(np.concatenate(passages))
        row = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        known = terms < len(self.vocabulary)
        np.add.at(out, (row[known], (self.vocabulary[terms[known]] % DIMENSIONS).astype(np.int64)), self.weights[terms[known]])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def stretch_mass(weights: np.ndarray) -> np.ndarray:
    """Squared weight of every run of ``SPAN`` words; of all words if there are fewer."""
    total = np.concatenate([[0.0], np.cumsum(weights**2)])
    return total[SPAN:] - total[:-SPAN] if len(weights) > SPAN else total[-1:]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        if match := where.get(word):
            both = row & match
            row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def is_copied(item: np.ndarray, passage: np.ndarray) -> tuple[bool, float]:
    """Whether the passage holds the item, and the share of its words that it has in order."""
    share = common_words(item, passage) / len(item)
    answer = item[-max(1, len(item) // 3):]
    return share >= COPIED or share >= HALF_COPIED and common_words(answer, passage) >= ANSWER_COPIED * len(answer), share


def _item_words(rows: list) -> tuple[list[int], list[np.ndarray]]:
    texts = pa.array([r.text for r in rows], pa.large_string())
    found: list[np.ndarray] = []
    for row, end, data, offsets in text_groups(texts):
        words, of, _, _ = hash_words(data, offsets)
        found += np.split(words, np.cumsum(np.bincount(of, minlength=end - row))[:-1])
    kept = [i for i, w in enumerate(found) if len(w)]
    return [rows[i].item_id for i in kept], [found[i] for i in kept]


def weigh_items(documents: DataFrame, rows: list) -> Items | None:
    """The items with word weights from all documents; None if no item has a word."""
    ids, words = _item_words(rows)
    if not ids:
        return None
    items = Items(ids, words, np.unique(np.concatenate(words)), np.zeros(0), 0.0)
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        counts, texts = np.zeros(len(items.vocabulary) + 1, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, end, data, offsets in text_groups(batch.column(0)):
                found, of, _, _ = hash_words(data, offsets)
                pairs = np.unique(of * len(counts) + items.terms(found))
                counts += np.bincount(pairs % len(counts), minlength=len(counts))
        counts[-1] = texts
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    counts = np.zeros(len(items.vocabulary) + 1)
    for row in documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    items.weights = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1
    items.least_mass = 0.5 * min(stretch_mass(items.weights[items.terms(w)]).max() for w in words)
    return items


def find_passages(words: np.ndarray, of: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, first word, end, first word and end of its surroundings) of passages heavy in the items' words."""
    weights = np.append(items.weights, 0.0)[items.terms(words)]
    span, longest = min(SPAN, len(words)), max(map(len, items.words))
    if not span:
        return
    total = np.concatenate([[0.0], np.cumsum(weights**2)])
    opens = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    closes = np.append(opens[1:], len(words))
    text_open = np.repeat(opens, closes - opens)
    text_close = np.repeat(closes, closes - opens)
    ends = np.minimum(np.arange(len(words)) + span, text_close)  # a stretch never leaves its text
    heavy = np.flatnonzero(total[ends] - total[:-1] >= items.least_mass)
    if not len(heavy):
        return
    breaks = np.flatnonzero((np.diff(heavy) > span) | (of[heavy[1:]] != of[heavy[:-1]])) + 1
    for run in np.split(heavy, breaks):
        start, end = int(run[0]), int(ends[run[-1]])
        first, last = int(text_open[start]), int(text_close[start])
        for a in range(start, max(start + 1, end - PASSAGE // 2), PASSAGE // 2):
            b = min(a + PASSAGE, end)
            yield int(of[start]), a, b, max(first, a - longest), min(last, b + longest)


def aligned_passages(words: np.ndarray, of: np.ndarray, runs: ItemRuns) -> Iterator[tuple[int, int, int, int, int]]:
    """Passages, as ``find_passages`` gives them, that follow an item word by word."""
    longest = int(runs.size.max())
    for text, a, b in runs.stretches(words, of, ALIGNED).tolist():
        first, last = np.searchsorted(of, [text, text + 1]).tolist()
        yield text, a, b, max(first, a - longest), min(last, b + longest)


def _passages(documents: DataFrame, items: Items) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((items, ItemRuns(items.words)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, runs = shared.value
        for batch in batches:
            for row, _, data, offsets in text_groups(batch.column(1)):
                words, of, _, _ = hash_words(data, offsets)
                found = [*find_passages(words, of, items), *aligned_passages(words, of, runs)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([row + f[0] for f in found], pa.int64())),
                    pa.array([f[1] - f[3] for f in found], pa.int32()), pa.array([f[2] - f[3] for f in found], pa.int32()),
                    pa.array([words[f[3]:f[4]].tobytes() for f in found], pa.binary())], ["doc_id", "first", "last", "words"])

    return documents.mapInArrow(cut, "doc_id long, first int, last int, words binary")


def _passage_blocks(batches: Iterator[pa.RecordBatch]):
    """(doc_ids, passages, surroundings) of up to ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            ids, first, last, words = batch.slice(start, ROWS_AT_ONCE).columns
            around = [np.frombuffer(w.as_buffer(), np.uint64) for w in words]
            yield ids, [w[a:b] for w, a, b in zip(around, first.to_pylist(), last.to_pylist())], around


def latent_space(passages: DataFrame, items: Items, seed: int = 0) -> np.ndarray:
    """The passages' leading right singular vectors, (DIMENSIONS, rank), by a randomised decomposition.

    With A the matrix of all passages and items, the workers sum up A'A times a
    random matrix; its left singular vectors span nearly the same space as A's.
    """
    shared, rank = passages.sparkSession.sparkContext.broadcast(items), items.rank

    def project(vectors: np.ndarray) -> np.ndarray:
        test = np.random.default_rng(seed).standard_normal((DIMENSIONS, rank + SPARE), np.float32)
        return vectors.T @ (vectors @ test)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, inner, _ in _passage_blocks(batches):
            part = project(shared.value.vectors(inner))
            total = part if total is None else total + part
        if total is not None:
            parts = total.astype(np.float64).reshape(-1, PART_ROWS * total.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "data"])

    total = project(items.vectors(items.words)).astype(np.float64)
    for part, data in sum_arrays(passages.mapInArrow(sketch, "part int, data binary"), np.float64):
        total[part * PART_ROWS:(part + 1) * PART_ROWS] += data.reshape(PART_ROWS, -1)
    return np.linalg.svd(total, full_matrices=False)[0][:, :rank].astype(np.float32)


def _search(passages: DataFrame, items: Items) -> DataFrame:
    space = latent_space(passages, items)

    def place(vectors: np.ndarray) -> np.ndarray:
        found = vectors @ space
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    shared = passages.sparkSession.sparkContext.broadcast((items, space, place(items.vectors(items.words))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space, targets = shared.value
        for ids, inner, around in _passage_blocks(batches):
            found = items.vectors(inner) @ space
            cosine = found @ targets.T / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
            rows = []
            for p, i in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                copied, share = is_copied(items.words[i], around[p])
                if copied:
                    rows.append((p, items.ids[i], float(cosine[p, i]), share))
            places, item_ids, cosines, shares = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(places, pa.int64())), pa.array(item_ids, pa.int64()),
                                              pa.array(cosines, pa.float64()), pa.array(shares, pa.float64())],
                                             ["doc_id", "item_id", "cosine", "share"])

    return passages.mapInArrow(search, "doc_id long, item_id long, cosine double, share double")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, share) for every document and benchmark item that it holds.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. ``share`` is the share of the item's words found in
    order. Null and empty texts hold nothing and are held by nothing; repeated
    rows count once. An empty benchmark gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    # Long items need long surroundings, so they are searched apart from the others.
    length = sum((F.when(F.length("text") > limit, 1).otherwise(0) for limit in LENGTHS), F.lit(0))
    found = []
    for kind, count in items.groupBy(length).count().orderBy("count").collect():
        blocks = 1 + count // ITEM_BLOCK
        for block in range(blocks):
            rows = items.where((length == kind) & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
            weighed = weigh_items(documents, rows.orderBy("item_id", "text").collect())
            if weighed:
                found.append(_search(staged(_passages(documents, weighed), "leak-passages"), weighed))
    if not found:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, share double")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("share").alias("share"))
