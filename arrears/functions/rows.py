"""Digests of whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row; together they tell different rows apart.

    Hashing skips nulls, so which columns are null is hashed too.
    """
    empty = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return [F.xxhash64(F.lit(seed), empty, *columns) for seed in (1, 2)]
