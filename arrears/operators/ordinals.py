"""Distributed running totals and ordinals.

A global rank or position ("1 + how many rows come before this one") is a
window without a partition key, which Spark runs in a single task. These
helpers compute the same numbers in parallel: rows are range-partitioned on
the order columns, each partition computes its local running total, and a
tiny table of per-partition totals (one row per partition and group, so its
size is bounded by the partition count plus the group count) supplies the
offset of every partition. The range-partitioned rows are stored, since
both steps must see the same ranges: a second range shuffle of the same rows
may draw other borders.

The order columns must be unique within a group so that the result does not
depend on how ties happen to be laid out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.session import staged


def _sort_cols(order_cols: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def running_total(df: DataFrame, order_cols: list, weight_col: str, out_col: str,
                  group_cols: list[str] | tuple = (), inclusive: bool = False) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over the rows of the same group
    ordered strictly before this row (or up to and including it when
    ``inclusive``)."""
    groups = list(group_cols)
    order = _sort_cols(order_cols)
    ranged = staged(df.repartitionByRange(*[F.col(g) for g in groups], *order)
                    .withColumn("_rt_pid", F.spark_partition_id()), "ranges")
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local_w = Window.partitionBy("_rt_pid", *groups).orderBy(*order).rowsBetween(*frame)
    local = ranged.withColumn("_rt_local", F.coalesce(F.sum(weight_col).over(local_w), F.lit(0)))
    totals = ranged.groupBy("_rt_pid", *groups).agg(F.sum(weight_col).alias("_rt_part"))
    offset_w = Window.partitionBy(*groups).orderBy("_rt_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rt_pid", *groups,
                            F.coalesce(F.sum("_rt_part").over(offset_w), F.lit(0)).alias("_rt_offset"))
    joined = local.join(F.broadcast(offsets), ["_rt_pid", *groups], "left")
    return (joined.withColumn(out_col, (F.col("_rt_local") + F.coalesce("_rt_offset", F.lit(0))).cast("long"))
            .drop("_rt_pid", "_rt_local", "_rt_offset"))


def ordinal(df: DataFrame, order_cols: list, out_col: str,
            group_cols: list[str] | tuple = ()) -> DataFrame:
    """1-based position of each row in ``order_cols`` order within its group."""
    with_one = df.withColumn("_ord_one", F.lit(1).cast("long"))
    out = running_total(with_one, order_cols, "_ord_one", out_col, group_cols, inclusive=True)
    return out.drop("_ord_one")
