"""Collectors' task status changes.

A change names a contract and a new status. Valid statuses are exactly the
four task statuses (case and spaces matter). Per contract the valid change
with the latest changed_at wins, ties to the highest change_id, so arrival
order and re-delivered rows do not matter. Winners are found with a hash
aggregate of ``max(struct(changed_at, change_id, new_status))``, which keeps
map-side partial aggregation even when one contract receives a large share
of all changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S


def snapshot_changes(log: DataFrame, snapshot_date: dt.date) -> DataFrame:
    return log.where(F.col("snapshot_date") == F.lit(snapshot_date))


def is_valid_status() -> F.Column:
    return F.coalesce(F.col("new_status").isin(*S.TASK_STATUSES), F.lit(False))


def rejection_reason() -> F.Column:
    return (F.when(F.col("new_status").isNull(), F.lit("missing_status"))
            .when(F.trim(F.col("new_status")) == "", F.lit("blank_status"))
            .otherwise(F.lit("unknown_status")))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Invalid changes with the reason, one row per change_id."""
    return (changes.where(~is_valid_status()).dropDuplicates(["change_id"])
            .withColumn("reason", rejection_reason()))


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per contract: the valid change that wins (new_status, change_id, changed_at)."""
    best = (changes.where(is_valid_status())
            .groupBy("contract_no")
            .agg(F.max(F.struct("changed_at", "change_id", "new_status")).alias("w")))
    return best.select("contract_no", F.col("w.new_status").alias("new_status"),
                       F.col("w.change_id").alias("last_change_id"),
                       F.col("w.changed_at").alias("changed_at"))


def merge_winners(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two winner tables; the later (changed_at, change_id) wins."""
    both = current.unionByName(incoming)
    best = both.groupBy("contract_no").agg(
        F.max(F.struct("changed_at", "last_change_id", "new_status")).alias("w"))
    return best.select("contract_no", F.col("w.new_status").alias("new_status"),
                       F.col("w.last_change_id").alias("last_change_id"),
                       F.col("w.changed_at").alias("changed_at"))


def apply_winners(tasks: DataFrame, winners: DataFrame) -> DataFrame:
    """Tasks with the winning status of their contract; others keep theirs.
    Adds last_change_id (null without a valid change)."""
    w = winners.select("contract_no", F.col("new_status").alias("_new_status"), "last_change_id")
    out = tasks.drop("last_change_id").join(w, "contract_no", "left")
    return (out.withColumn("task_status", F.coalesce("_new_status", "task_status"))
            .drop("_new_status"))


def apply_status_updates(tasks: DataFrame, log: DataFrame, snapshot_date: dt.date) -> DataFrame:
    return apply_winners(tasks, winning_changes(snapshot_changes(log, snapshot_date)))


def status_history(tasks: DataFrame, log: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Each task's periods of one displayed status, from what had been received at the time.

    A task shows PENDING until its first valid change is received, then always the
    change with the latest changed_at received so far (ties: highest change_id).
    Changes received together take effect together, and one that is overtaken
    before it could show has no period. Re-delivered changes count once.
    """
    valid = snapshot_changes(log, snapshot_date).where(is_valid_status())
    received = valid.groupBy("contract_no", "change_id").agg(
        F.min("received_at").alias("received_at"), F.min("changed_at").alias("changed_at"), F.min("new_status").alias("new_status"))
    # The best change of each moment is found with partial aggregation; only these are put in order.
    moments = received.groupBy("contract_no", "received_at").agg(F.max(F.struct("changed_at", "change_id", "new_status")).alias("best"))
    in_order = Window.partitionBy("contract_no").orderBy("received_at")
    shown = F.max("best").over(in_order)
    periods = moments.withColumn("shown", shown).where(F.col("shown") == F.col("best")) \
        .withColumn("shown_to", F.lead("received_at").over(in_order)) \
        .select("contract_no", F.col("best.change_id").alias("change_id"), F.col("best.new_status").alias("task_status"),
                F.col("received_at").alias("shown_from"), "shown_to")
    first = periods.groupBy("contract_no").agg(F.min("shown_from").alias("shown_to"))
    key = ["national_id", "contract_no"]
    initial = tasks.select(*key).join(first, "contract_no", "left").select(
        *key, F.lit(None).cast("long").alias("change_id"), F.lit(S.INITIAL_STATUS).alias("task_status"),
        F.lit(None).cast("timestamp").alias("shown_from"), "shown_to")
    changed = tasks.select(*key).join(periods, "contract_no").select(*initial.columns)
    return initial.unionByName(changed)
