"""The daily collection task mart: build one snapshot, backfill a range."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.operators.allocation import allocate, resolve_pools
from arrears.operators.scoring import full_weights, priority_rank, risk_scores
from arrears.operators.status import apply_winners, rejected_changes, snapshot_changes, winning_changes
from arrears.operators.tasks import (behind_by, classify, contract_features, delinquent_contracts, facts_per_day,
                                     latest_late_per_day, star_join, with_team)
from arrears.plans.weights import active_config, append_config
from arrears.session import staged
from arrears.sources.warehouse import FACT, MART_COLUMNS, Warehouse

DAY = ("snapshot_date",)
DAYS_AT_ONCE = 16
MEASURES = ("total_outstanding", "amount_due_current", "dpd_current", "num_overdue_6m", "max_dpd_6m")


def default_branch_code(branches: DataFrame) -> str | None:
    """Code of branch 1 (six-row reference table)."""
    rows = branches.where(F.col("branch_sk") == 1).select("branch_code_clean").limit(1).collect()
    return rows[0][0] if rows else None


def routable_tasks(facts: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each day's delinquent contracts with bucket and channel, from one read of the facts."""
    features = contract_features(facts_per_day(behind_by(facts, max(days)), days), F.col("snapshot_date"), by=DAY)
    return classify(delinquent_contracts(features, DAY))


def routed_each_day(facts: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``routable_tasks`` without behaviour: only a contract's latest delinquent installment is repeated for each day."""
    latest = latest_late_per_day(behind_by(facts, max(days)), days)
    tasks = delinquent_contracts(contract_features(latest, F.col("snapshot_date"), by=DAY), DAY)
    return classify(tasks.drop("num_overdue_6m", "max_dpd_6m"))


def open_tasks(facts: DataFrame, customers: DataFrame, branches: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """``routable_tasks`` with their customers' names and contacts and their branches' names."""
    return star_join(routable_tasks(facts, days), customers, branches)


def scored_tasks(tasks: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Score and rank tasks within their snapshot date."""
    return priority_rank(risk_scores(tasks, weights, by=DAY), by=DAY)


def allocated_tasks(tasks: DataFrame, collectors: DataFrame, default_code: str | None) -> DataFrame:
    pooled = resolve_pools(with_team(tasks), collectors, F.lit(default_code))
    return allocate(pooled, collectors, DAY)


def task_records(tasks: DataFrame, config_id: int) -> DataFrame:
    """Shape tasks into the stored mart layout: null measures become 0, texts
    and collectors stay null, every task starts PENDING."""
    cols = []
    for name in MART_COLUMNS:
        if name == "task_status":
            cols.append(F.lit(S.INITIAL_STATUS).alias(name))
        elif name == "config_id":
            cols.append(F.lit(int(config_id)).cast("int").alias(name))
        elif name in MEASURES:
            kind = "long" if name in ("total_outstanding", "amount_due_current") else "int"
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name))
        else:
            cols.append(F.col(name))
    return tasks.select(*cols)


def daily_task_frame(wh: Warehouse, *days: dt.date,
                     weights: Mapping[str, float] | None = None,
                     config_id: int | None = None) -> DataFrame:
    """The tasks of each day's snapshot, computed from the stored fact and dimensions
    with the active weight version (unless weights are given)."""
    if weights is None or config_id is None:
        active_id, active_weights = active_config(wh)
        weights = active_weights if weights is None else weights
        config_id = active_id if config_id is None else config_id
    branches = wh.table("dim_branch")
    # Bounds and ranks read the tasks again, as do the pool numbering and the
    # slot join; storing them in the shared folder computes each step once, and
    # Parquet takes a fraction of a checkpoint's space.
    tasks = staged(open_tasks(wh.table(FACT), wh.table("dim_customer"), branches, days), "open-tasks")
    tasks = staged(scored_tasks(tasks, weights), "scored-tasks")
    tasks = allocated_tasks(tasks, wh.table("dim_collector"), default_branch_code(branches))
    return task_records(tasks, config_id)


def build_daily_tasks(wh: Warehouse, snapshot_date: dt.date = S.AS_OF) -> DataFrame:
    """Build and store one snapshot; return the stored rows of that date.

    Only that date's partition is replaced. With no delinquent contract nothing
    is written and the date keeps whatever rows it had.
    """
    wh.write_snapshots(daily_task_frame(wh, snapshot_date))
    return wh.snapshot(snapshot_date)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def written_snapshot_dates(wh: Warehouse) -> set[dt.date]:
    """Snapshot dates already in the mart (partition listing, no data read)."""
    return {r[0] for r in wh.mart().select("snapshot_date").distinct().collect()}


def backfill(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Build the snapshot of every day in [start, end], each with its own as-of date.

    Missing days are built in groups of ``DAYS_AT_ONCE``, each from one read of the
    facts and committed together. Days already in the mart are skipped, so a rerun
    after a stop repeats one group at most; rebuilding a finished day gives the same
    rows. Returns per day: tasks, assigned tasks and summed balance (zeros
    for a day without tasks).
    """
    done = written_snapshot_dates(wh)
    missing = [day for day in days_between(start, end) if day not in done]
    for group in (missing[i:i + DAYS_AT_ONCE] for i in range(0, len(missing), DAYS_AT_ONCE)):
        # Rows of a day go together, and the planner splits days that are large: few files, no hot task.
        wh.write_snapshots(daily_task_frame(wh, *group).hint("rebalance", "snapshot_date"))
    return backfill_summary(wh, start, end)


def backfill_summary(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    spark = wh.spark
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("snapshot_date"))
    stats = (wh.mart().where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
             .groupBy("snapshot_date").agg(
                 F.count(F.lit(1)).alias("n_tasks"),
                 F.count("collector_code").alias("n_assigned"),
                 F.sum("total_outstanding").alias("total_outstanding")))
    return days.join(stats, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("n_tasks", F.lit(0)).cast("long").alias("n_tasks"),
        F.coalesce("n_assigned", F.lit(0)).cast("long").alias("n_assigned"),
        F.coalesce("total_outstanding", F.lit(0)).cast("long").alias("total_outstanding"))


def rescore_snapshot(wh: Warehouse, snapshot_date: dt.date, weights: Mapping[str, float] | None,
                     config_id: int) -> DataFrame:
    """The stored snapshot with risk_score, priority_rank and config_id
    recomputed under ``weights``; every other column (collector, channel,
    status) unchanged, even where the new ranks would allocate differently."""
    snapshot = wh.snapshot(snapshot_date)
    rescored = priority_rank(risk_scores(snapshot.drop("risk_score", "priority_rank"), weights))
    return rescored.withColumn("config_id", F.lit(int(config_id))).select(*MART_COLUMNS)


def apply_weights(wh: Warehouse, snapshot_date: dt.date, weights: Mapping[str, float], applied_by: str,
                  description: str, at: dt.datetime) -> DataFrame:
    """Record a new weight version and re-score the stored snapshot with it; returns the snapshot."""
    config_id = append_config(wh, full_weights(weights), applied_by, description, at)
    wh.rewrite_snapshot(rescore_snapshot(wh, snapshot_date, weights, config_id))
    return wh.snapshot(snapshot_date)


def apply_status_log(wh: Warehouse, log: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """Apply a status change log to the stored snapshot and set invalid changes aside.

    Returns per task its status and the change that gave it.
    """
    changes = snapshot_changes(log, snapshot_date)
    wh.overwrite("rejected_status_changes", rejected_changes(changes))
    winners = winning_changes(changes)
    wh.rewrite_snapshot(apply_winners(wh.snapshot(snapshot_date), winners))
    return (wh.snapshot(snapshot_date).select("national_id", "contract_no", "task_status")
            .join(winners.select("contract_no", "last_change_id"), "contract_no", "left")
            .select("national_id", "contract_no", "task_status", "last_change_id"))


def merge_scores(tasks: DataFrame, scores: DataFrame) -> DataFrame:
    """Take risk_score, priority_rank and config_id from ``scores`` by task key
    where it has the task; keys absent from ``tasks`` are ignored."""
    new = scores.select("national_id", "contract_no", F.col("risk_score").alias("_score"),
                        F.col("priority_rank").alias("_rank"), F.col("config_id").alias("_config"),
                        F.lit(True).alias("_matched"))
    out = tasks.join(new, ["national_id", "contract_no"], "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return (out.withColumn("risk_score", F.when(matched, F.col("_score")).otherwise(F.col("risk_score")))
            .withColumn("priority_rank", F.when(matched, F.col("_rank")).otherwise(F.col("priority_rank")))
            .withColumn("config_id", F.when(matched, F.col("_config")).otherwise(F.col("config_id")))
            .select(*MART_COLUMNS))
