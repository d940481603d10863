"""Intermediate tables in the shared folder, so that later steps survive lost executors and read less."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.session import staged

BROADCAST_IDS = 500_000


def match_ids(documents: DataFrame, ids: DataFrame, how: str, key: Column | None = None) -> DataFrame:
    """Semi or anti join of ``key`` (the doc_id) with the ``doc_id`` of ``ids``; the texts stay where they are if these are few."""
    ids = staged(ids.select(F.col("doc_id").alias("matched_id")).distinct(), "ids")
    found = (F.col("doc_id") if key is None else key) == ids["matched_id"]
    return documents.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, found, how)


def sum_arrays(parts: DataFrame, dtype: type) -> Iterator[tuple[int, np.ndarray]]:
    """Add up the arrays that tasks have sent as rows (part int, data binary), part by part.

    A part's arrays are added one by one, so memory does not follow the number of tasks.
    """
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("data"):
                array = np.frombuffer(value.as_buffer(), dtype)
                total = array.copy() if total is None else total + array
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["part", "data"])

    for row in parts.groupBy("part").applyInArrow(add, "part int, data binary").collect():
        yield row.part, np.frombuffer(row.data, dtype)
