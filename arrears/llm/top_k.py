"""Exact top-k search by inner product, one term of the query at a time.

Vectors are treated as sparse rows of integer weights. A block of candidates
keeps one posting list per term: the candidates with a weight there. For a few
queries at a time, each term scatters weight times posting into dense score arrays
of the block; the best k are taken from them, and the blocks' winners are merged.
Blocks have a fixed size, queries come in blocks too, and each query block meets
each candidate block once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
# Queries scored together: their score arrays of one block still fit a core's cache.
TOGETHER = 8
_BLOCK = pa.schema([("ids", pa.binary()), ("weights", pa.binary()), ("terms", pa.int32())])


def quantise(vector: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vector.astype(np.float64)).astype(np.int64)


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows packed into blocks of integer weights; vectors with a null or non-finite component are left out."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        rows: list[np.ndarray] = []

        def finished() -> pa.RecordBatch:
            terms = max(map(len, rows))
            weights = np.zeros((len(rows), terms), np.int64)
            for i, row in enumerate(rows):
                weights[i, :len(row)] = row
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([weights.tobytes()], pa.binary()),
                 pa.array([terms], pa.int32())], schema=_BLOCK)

        size = 0
        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not vector.is_valid or vec_id is None or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False)
                if not np.isfinite(values).all():
                    continue
                ids.append(vec_id)
                rows.append(quantise(values, scale))
                size += 8 * max(1, len(values))
                if size >= BLOCK_BYTES:
                    yield finished()
                    ids, rows, size = [], [], 0
        if rows:
            yield finished()

    return vectors.mapInArrow(pack, "ids binary, weights binary, terms int")


def exact_type(queries: np.ndarray, weights: np.ndarray) -> type:
    """The fastest number type in which no score of these rows is rounded."""
    terms = min(queries.shape[1], weights.shape[1])
    most = sum(float(q) * float(w) for q, w in zip(*(np.abs(x[:, :terms].astype(np.float64)).max(0) for x in (queries, weights))))
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def scatter_scores(queries: np.ndarray, postings: list[tuple[np.ndarray | slice, np.ndarray]], count: int) -> np.ndarray:
    """Scores of all candidates of a block, a row per query."""
    scores = np.zeros((len(queries), count), queries.dtype)
    product = np.empty_like(scores)
    for term, (where, weights) in enumerate(postings[:queries.shape[1]]):
        asked = queries[:, term, None]
        if not asked.any():
            continue
        if isinstance(where, slice):
            scores += np.multiply(asked, weights, out=product)
        else:
            scores[:, where] += asked * weights
    return scores


def best_places(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by name."""
    kept = np.arange(len(scores))
    groups = 16 * k
    if len(scores) > 4 * groups:
        # At least k scores reach the k-th highest of the groups' maxima.
        heads = scores[:len(scores) // groups * groups].reshape(groups, -1).max(1)
        kept = np.flatnonzero(scores >= np.partition(heads, groups - k)[groups - k])
    if len(kept) > k:
        kept = kept[scores[kept] >= np.partition(scores[kept], len(kept) - k)[len(kept) - k]]
    return kept[np.lexsort((names[kept], -scores[kept]))[:k]]


def block_postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term the places of the candidates that have it, and their weights."""
    lists: list[tuple[np.ndarray | slice, np.ndarray]] = []
    for column in np.ascontiguousarray(weights.T):
        where = np.flatnonzero(column)
        lists.append((slice(None), column) if 2 * len(where) > len(column) else (where, column[where]))
    return lists


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other vectors, ties to the smaller vec_id.

    Components count as floor(scale * x). A vector that is null or has a null or
    non-finite component takes no part; shorter vectors count as zero where they
    end. Fewer than k other vectors give fewer rows. Rows with a query's own
    vec_id are never its candidates; of repeated query rows one is searched.
    Scores are 64-bit integers. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    queries = vectors.where(is_query).groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector"))
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = _blocks(rows, scale).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    asked = _blocks(queries, scale).select(
        F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"), F.col("terms").alias("query_terms"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, weights, terms, query_ids, query_weights, query_terms = (c[row].as_py() for c in batch.columns)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                block = np.frombuffer(weights, np.int64).reshape(len(ids), terms)
                queries = np.frombuffer(query_weights, np.int64).reshape(len(query_ids), query_terms)
                kind = exact_type(queries, block)
                postings, queries = block_postings(block.astype(kind)), queries.astype(kind)
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for start in range(0, len(queries), TOGETHER):
                    together = scatter_scores(queries[start:start + TOGETHER], postings, len(ids))
                    for query_id, scores in zip(query_ids[start:], together):
                        names = ids
                        if (own := ids == query_id).any():
                            scores, names = scores[~own], ids[~own]
                        best = best_places(scores, names, k)
                        found.append((np.full(len(best), query_id), names[best], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["query_id", "vec_id", "score"])

    pairs = candidates.join(asked, "lane").select("ids", "weights", "terms", "query_ids", "query_weights", "query_terms")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
