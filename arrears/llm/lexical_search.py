"""Exact ranked search by words: the best documents for every query, found with ball trees.

A document is a sparse vector with one integer per word of the queries, a query a
vector of integer word weights; the score is their inner product. Every task packs
its documents into trees: a node stands for the documents below it by their
centroid and the radius around it, so no document below can score more than
query * centroid + |query| * radius. Texts share so many words that this alone
excludes little; each node therefore also keeps the greatest weight of every word
below it, and the smaller bound counts. Subtrees are visited best bound first and
dropped once their bound is below the worst of the best documents found so far.
Bounds are rounded up, and leaves are scored in integers, so nothing is lost.

Queries are searched in blocks of fixed size. Texts are read once per block; trees
are built from the stored sparse vectors.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.llm.staging import staged

QUERY_BLOCK = 2_000
TREE_DOCUMENTS = 1 << 14
TREE_BYTES = 128 << 20
LEAF = 64
SLACK = 1e-9

# Letters and digits of ASCII and every other character's bytes make up words; A-Z count as a-z.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


@dataclass
class Vectors:
    """Documents as rows of sparse integer vectors; no row is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def rows(self, chosen: np.ndarray) -> Vectors:
        lengths = (np.append(self.starts, len(self.terms))[1:] - self.starts)[chosen]
        starts = np.cumsum(lengths) - lengths
        at = np.repeat(self.starts[chosen] - starts, lengths) + np.arange(lengths.sum())
        return Vectors(self.ids[chosen], starts, self.terms[at], self.weights[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights * dense[self.terms], self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        own = slice(self.starts[row], self.starts[row + 1] if row + 1 < len(self.starts) else None)
        out = np.zeros(width)
        out[self.terms[own]] = self.weights[own]
        return out


@dataclass
class Node:
    """A ball of documents. ``most`` is the greatest weight of each word in it."""

    centroid: np.ndarray
    radius: float
    most: np.ndarray
    documents: Vectors | None = None
    children: tuple[Node, ...] = ()

    def bound(self, terms: np.ndarray, weights: np.ndarray, norm: float) -> float:
        """No document below scores more for the query; a sum of integers below 2^53 is exact."""
        ball = (float(self.centroid[terms] @ weights) + norm * self.radius) * (1 + SLACK) + 1
        return min(ball, int(self.most[terms] @ weights))


def build_tree(vectors: Vectors, width: int, leaf: int = LEAF) -> Node:
    count = len(vectors.ids)
    centroid = np.bincount(vectors.terms, vectors.weights, width) / count
    norms = np.add.reduceat(vectors.weights.astype(float) ** 2, vectors.starts)

    def distances(point: np.ndarray) -> np.ndarray:
        return norms - 2 * vectors.dot(point) + point @ point

    away = distances(centroid)
    # The expanded square loses digits where large terms cancel.
    lost = SLACK * (norms.max() + centroid @ centroid)
    radius = math.sqrt(max(away.max(), 0) + lost)
    if count <= leaf or away.max() <= lost:
        most = np.zeros(width, np.int64)
        np.maximum.at(most, vectors.terms, vectors.weights)
        return Node(centroid, radius, most, vectors)
    # Split between two documents far from each other, with equal numbers on both sides.
    first = vectors.dense(int(away.argmax()), width)
    second = vectors.dense(int(distances(first).argmax()), width)
    order = np.argsort(vectors.dot(first - second), kind="stable")
    left, right = (build_tree(vectors.rows(half), width, leaf) for half in (order[:count // 2], order[count // 2:]))
    return Node(centroid, radius, np.maximum(left.most, right.most), None, (left, right))


def search_tree(root: Node, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> int:
    """Put the tree's best documents into ``best``, a heap of (score, -doc_id); returns how many were scored."""
    query = np.zeros(len(root.most), np.int64)
    query[terms] = weights
    norm = math.sqrt(weights @ weights)

    def enough() -> int:
        return best[0][0] if len(best) == k else 1

    scored = pushed = 0
    waiting = [(-root.bound(terms, weights, norm), 0, root)]
    while waiting and -waiting[0][0] >= enough():
        node = heapq.heappop(waiting)[2]
        for child in node.children:
            pushed += 1
            heapq.heappush(waiting, (-child.bound(terms, weights, norm), pushed, child))
        if node.documents is not None:
            scores = node.documents.dot(query)
            scored += len(scores)
            for place in np.flatnonzero(scores >= enough()):
                found = (int(scores[place]), -int(node.documents.ids[place]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
    return scored


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts): all words of each document, and how often it has those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<long>")


def search_block(documents: DataFrame, queries: dict[int, list[bytes]], k: int) -> DataFrame:
    """(query int, doc_id, score): each task's best documents for every query of the block."""
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in queries.values() for t in terms}))}
    counted = staged(count_terms(documents, vocabulary), "term-counts")
    with_terms, all_terms = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    asked = {}
    for name, terms in queries.items():
        places = np.array([vocabulary[t] for t in terms], np.int64)
        places = places[weights[places] > 0]
        if len(places):
            asked[name] = places, weights[places]
    # A tree has up to 4 * documents / LEAF nodes with two numbers for every word of the vocabulary.
    most = max(LEAF, min(TREE_DOCUMENTS, TREE_BYTES * LEAF // (64 * max(1, len(vocabulary)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {name: [] for name in asked}
        waiting, size = [], 0

        def search_waiting() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            lengths = table["terms"].combine_chunks().value_lengths().to_numpy()
            terms = table["terms"].combine_chunks().flatten().to_numpy()
            counts = table["counts"].combine_chunks().flatten().to_numpy()
            # Long documents count less per word; Python's integers hold these products at any size.
            damping = np.array([10 + 90 * n * with_terms // all_terms for n in table["length"].to_pylist()], np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths))
            tree = build_tree(Vectors(table["doc_id"].to_numpy(), np.cumsum(lengths) - lengths, terms, values), len(vocabulary))
            for name, (places, query) in asked.items():
                search_tree(tree, places, query, k, best[name])

        for batch in batches:
            while batch.num_rows:
                part, batch = batch.slice(0, most - size), batch.slice(most - size)
                waiting.append(part)
                size += part.num_rows
                if size == most:
                    search_waiting()
                    waiting, size = [], 0
        if size:
            search_waiting()
        rows = [(name, -doc_id, score) for name, found in best.items() for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["query", "doc_id", "score"])

    return counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", "length", "terms", "counts") \
        .mapInArrow(search, "query long, doc_id long, score long")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10, block: int = QUERY_BLOCK) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query, best first, ties to the smaller doc_id.

    ``documents`` needs doc_id and text, ``queries`` item_id and text; other columns
    are ignored. A query's words count once each; several texts under one item_id,
    null included, are one query. Texts that are null or have no word match nothing,
    and only scores above 0 are listed, so a query may have fewer rows or none.
    Documents without an id count in the statistics but cannot be listed; rows that
    repeat an id are listed one by one. Scores are exact 64-bit integers that grow
    with a word's rarity and its share of the document.
    """
    queries = queries.select("item_id", "text")
    blocks = max(1, -(-queries.count() // block))
    found = []
    for number in range(blocks):
        named: dict[object, set[bytes]] = {}
        for item_id, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect():
            named.setdefault(item_id, set()).update(terms_of(text))
        terms = {i: sorted(words) for i, words in enumerate(named.values())}
        names = documents.sparkSession.createDataFrame(
            list(enumerate(named)), T.StructType([T.StructField("query", T.LongType()), queries.schema["item_id"]]))
        found.append(search_block(documents, terms, k).join(F.broadcast(names), "query").drop("query"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
