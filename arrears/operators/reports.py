"""Reports over one snapshot of the task mart (and the facts behind it).

Every report is a single aggregation or a bounded per-group operation: no
report sends a snapshot through one task or to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import round_half_even, truncated_percent
from arrears.operators.tasks import lookback_cutoff

BUCKET_ORDER = [b for _, b, _ in S.DPD_BUCKETS]


def portfolio_kpis(tasks: DataFrame) -> DataFrame:
    """Headline figures in one aggregate; an empty snapshot gives zeros."""
    overdue = F.col("dpd_current") > 0
    agg = tasks.agg(
        F.count_distinct(F.when(overdue, F.col("contract_no"))).alias("kpi_overdue"),
        F.coalesce(F.sum(F.when(overdue, F.col("total_outstanding"))), F.lit(0)).cast("long")
        .alias("kpi_outstanding"),
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(F.col("task_status") == "DONE").alias("done_tasks"),
        F.count_distinct("collector_code").alias("kpi_active_collectors"),
    )
    pct = (F.lit(100.0) * F.col("done_tasks").cast("double")) / F.greatest(F.col("total_tasks"), F.lit(1)).cast("double")
    return agg.select("kpi_overdue", "kpi_outstanding", "total_tasks", "done_tasks",
                      round_half_even(pct, 1).alias("kpi_done_pct"), "kpi_active_collectors")


def approx_portfolio_kpis(tasks: DataFrame, log2_entries: int = 16) -> DataFrame:
    """Distinct counts estimated with theta sketches in one pass.

    A sketch of 2^16 entries is exact until it is full and has a standard error
    of about 0.4% beyond, so small and large snapshots take the same plan.
    """
    def distinct(column: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, log2_entries)), F.lit(0)).cast("double")

    overdue = F.col("dpd_current") > 0
    return tasks.agg(
        distinct(F.when(overdue, F.col("contract_no"))).alias("approx_overdue_contracts"),
        distinct(F.col("collector_code")).alias("approx_active_collectors"),
        distinct(F.col("national_id")).alias("approx_customers"),
        F.count(F.lit(1)).alias("total_tasks"),
        F.coalesce(F.sum(F.when(overdue, F.col("total_outstanding"))), F.lit(0)).cast("long").alias("kpi_outstanding"))


def count_by(tasks: DataFrame, col: str) -> DataFrame:
    return tasks.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def bucket_distribution(tasks: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(b) for b in BUCKET_ORDER]), F.col("dpd_bucket"))
    return count_by(tasks, "dpd_bucket").orderBy(order, "dpd_bucket")


def channel_distribution(tasks: DataFrame) -> DataFrame:
    return count_by(tasks, "assigned_channel")


def status_distribution(tasks: DataFrame) -> DataFrame:
    return count_by(tasks, "task_status")


def risk_bin(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for upper, label in S.RISK_BINS:
        expr = F.when(s < upper, F.lit(label)) if expr is None else expr.when(s < upper, F.lit(label))
    return expr.otherwise(F.lit(S.RISK_TOP_BIN))


def risk_histogram(tasks: DataFrame) -> DataFrame:
    """Tasks per dashboard risk bin; empty bins left out; by each bin's lowest score."""
    binned = tasks.groupBy(risk_bin("risk_score").alias("bucket")).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("risk_score").alias("_low"))
    return binned.orderBy("_low").select("bucket", "cnt")


def branch_portfolio_summary(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("branch_code_clean", "dpd_bucket").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("total_outstanding"), F.lit(0)).cast("long").alias("outstanding"),
        F.count("collector_code").alias("n_assigned"),
        F.max("dpd_current").cast("int").alias("max_dpd"))


def customer_exposure(tasks: DataFrame) -> DataFrame:
    """Per person across both systems; one balance per contract (mart rows are contracts)."""
    return tasks.groupBy("national_id").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if(F.col("product_source") == S.LOAN_SOURCE).alias("n_loan"),
        F.count_if(F.col("product_source") == S.CARD_SOURCE).alias("n_card"),
        F.coalesce(F.sum("total_outstanding"), F.lit(0)).cast("long").alias("outstanding"),
        F.max("dpd_current").cast("int").alias("max_dpd"),
        F.min("priority_rank").cast("int").alias("top_rank"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def risk_score_quantiles(tasks: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch: each value is an actual score whose
    rank is within n / accuracy of q * n (accuracy 10000 gives 0.01%)."""
    qs = [float(q) for q in quantiles]
    agg = tasks.agg(F.percentile_approx("risk_score", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "risk_score")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "risk_score")


def bucket_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Contracts moving between DPD buckets from one snapshot to the next."""
    a = earlier.select("national_id", "contract_no", F.col("dpd_bucket").alias("from_bucket"))
    b = later.select("national_id", "contract_no", F.col("dpd_bucket").alias("to_bucket"),
                     "total_outstanding")
    moved = a.join(b, ["national_id", "contract_no"], "full_outer")
    return moved.groupBy(F.coalesce("from_bucket", F.lit("NONE")).alias("from_bucket"),
                         F.coalesce("to_bucket", F.lit("NONE")).alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.coalesce(F.sum("total_outstanding"), F.lit(0)).cast("long").alias("outstanding"))


def collector_performance(tasks: DataFrame) -> DataFrame:
    """Per collector (unassigned tasks as a null group), most done first."""
    perf = tasks.groupBy("collector_code").agg(
        F.max("collector_name").alias("collector_name"),
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(F.col("task_status") == "DONE").alias("done"),
        F.count_if(F.col("task_status") == "SKIPPED").alias("skipped"),
        F.count_if(F.col("task_status") == "IN_PROGRESS").alias("in_progress"))
    return (perf.withColumn("pct_done", truncated_percent("done", "assigned"))
            .orderBy(F.col("done").desc(), F.col("collector_code").asc_nulls_last()))


def worklist_progress(tasks: DataFrame) -> DataFrame:
    prog = tasks.where(F.col("collector_code").isNotNull()).groupBy("collector_code").agg(
        F.count_if(F.col("task_status") == "DONE").alias("done"),
        F.count(F.lit(1)).alias("total"))
    return prog.withColumn("pct_done", truncated_percent("done", "total"))


WORKLIST_ORDER = ["priority_rank", "contract_no", "national_id"]


def collector_worklist(tasks: DataFrame) -> DataFrame:
    """Every collector's ordered list. A collector's list is bounded by their
    daily capacity, so the per-collector window is small; the output is
    clustered by collector and sorted within partitions."""
    w = Window.partitionBy("collector_code").orderBy(*WORKLIST_ORDER)
    listed = tasks.where(F.col("collector_code").isNotNull()).withColumn(
        "position", F.row_number().over(w).cast("int"))
    return listed.select("collector_code", "position", "national_id", "contract_no", "customer_name",
                         "phone", "priority_rank", "risk_score", "dpd_bucket", "assigned_channel",
                         "task_status")


def worklist_tiers(tasks: DataFrame) -> DataFrame:
    r = F.col("priority_rank")
    tier = None
    for limit, name in S.WORKLIST_TIERS:
        tier = F.when(r <= limit, F.lit(name)) if tier is None else tier.when(r <= limit, F.lit(name))
    return tasks.select("national_id", "contract_no", "priority_rank", tier.alias("tier"),
                        F.rint(F.col("total_outstanding").cast("double") / F.lit(1_000_000.0))
                        .cast("long").alias("outstanding_m"))


HISTORY_FIELDS = ("due_date", "amount_due", "amount_paid", "dpd", "status")


def payment_history(tasks: DataFrame, facts: DataFrame, snapshot_date: dt.date,
                    length: int = S.HISTORY_LENGTH, until: dt.date | None = None) -> DataFrame:
    """Per task, its contract's latest ``length`` installments due since the
    six-month cutoff (no upper bound unless ``until``). ``facts`` must carry
    dpd and status for the snapshot date.

    The row_number filter with a constant limit is planned as a group limit
    that runs before the shuffle, so a contract with very many rows sends
    only its top rows."""
    cutoff = lookback_cutoff(snapshot_date)
    f = facts.where(F.col("due_date") >= F.lit(cutoff))
    if until is not None:
        f = f.where(F.col("due_date") <= F.lit(until))
    keys = tasks.select("national_id", "contract_no").distinct()
    f = f.join(keys, ["national_id", "contract_no"], "left_semi")
    w = Window.partitionBy("national_id", "contract_no").orderBy(
        F.col("due_date").desc(), F.col("installment_no").desc(), F.col("amount_due").desc(),
        F.col("amount_paid").desc(), F.col("dpd").desc(), F.col("status").desc())
    top = f.withColumn("position", F.row_number().over(w)).where(F.col("position") <= length)
    return top.select("national_id", "contract_no", F.col("position").cast("int"), "due_date",
                      "installment_no", "amount_due", "amount_paid", "dpd", "status")


def task_details(tasks: DataFrame, history: DataFrame) -> DataFrame:
    """Each task with its history nested in position order (empty, not null)."""
    nested = history.groupBy("national_id", "contract_no").agg(
        F.sort_array(F.collect_list(F.struct("position", *HISTORY_FIELDS))).alias("_h"))
    hist_type = "array<struct<due_date:date,amount_due:bigint,amount_paid:bigint,dpd:int,status:string>>"
    out = tasks.join(nested, ["national_id", "contract_no"], "left")
    history_col = F.transform(F.col("_h"), lambda e: F.struct(*[e[f].alias(f) for f in HISTORY_FIELDS]))
    return out.select("national_id", "contract_no", "risk_score", "priority_rank", "dpd_current",
                      "collector_code", "task_status",
                      F.coalesce(history_col, F.array().cast(hist_type)).alias("history"))


def pool_capacity_usage(pooled_tasks: DataFrame, pools: DataFrame) -> DataFrame:
    """Per pool: staff, capacity, routed tasks (own and fallback), assigned and
    unassigned; tasks without a pool get a row per team with a null branch."""
    use = pooled_tasks.groupBy("team", "pool_branch").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(F.col("is_fallback")).alias("n_fallback"),
        F.count("collector_code").alias("n_assigned"))
    joined = pools.join(use, ["team", "pool_branch"], "full_outer")
    return joined.select(
        "team", "pool_branch",
        F.coalesce("n_collectors", F.lit(0)).cast("long").alias("n_collectors"),
        F.coalesce("capacity", F.lit(0)).cast("long").alias("capacity"),
        F.coalesce("n_tasks", F.lit(0)).cast("long").alias("n_tasks"),
        F.coalesce("n_fallback", F.lit(0)).cast("long").alias("n_fallback"),
        F.coalesce("n_assigned", F.lit(0)).cast("long").alias("n_assigned"),
        (F.coalesce("n_tasks", F.lit(0)) - F.coalesce("n_assigned", F.lit(0))).cast("long").alias("n_unassigned"))


# Tasks that one more collector of a team handles in a day.
TEAM_DAILY_TASKS = {"EMAIL_SMS": 60, "CALL": 40, "FIELD": 15}


def capacity_forecast(pooled_tasks: DataFrame, pools: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per day and pool: routed tasks against capacity, and the further collectors that would cover a shortfall.

    Pools without tasks have a row too; tasks without a pool form a row per team with no capacity.
    """
    zero, key = F.lit(0).cast("long"), ["snapshot_date", "team", "pool_branch"]
    staffed = pools.withColumn("snapshot_date", F.explode(F.array(*[F.lit(day) for day in days]))).select(
        *key, "n_collectors", "capacity", zero.alias("n_tasks"))
    routed = pooled_tasks.groupBy(*key).agg(F.count("*").alias("n_tasks")).select(
        *key, zero.alias("n_collectors"), zero.alias("capacity"), "n_tasks")
    use = staffed.unionByName(routed).groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ("n_collectors", "capacity", "n_tasks")])
    per_collector = F.create_map(*[F.lit(x) for pair in TEAM_DAILY_TASKS.items() for x in pair])[F.col("team")]
    return use.withColumn("shortfall", F.greatest(F.col("n_tasks") - F.col("capacity"), zero)).withColumn(
        "extra_collectors", F.ceil(F.col("shortfall") / per_collector).cast("long"))


def collection_cube(facts: DataFrame, branches: DataFrame, until: dt.date) -> DataFrame:
    """Installments due by a date, with subtotals over place, product and due period; null means all.

    Facts are totalled at the finest level first, so only those totals are repeated per level.
    """
    levels = [("region", "branch_code_clean"), ("product_source", "product_code"), ("year", "quarter")]
    columns = [c for level in levels for c in level]
    sums = ["n_installments", "n_late", "amount_due", "amount_remaining"]
    finest = facts.where(F.col("due_date") <= F.lit(until)).groupBy(
        "branch_code_clean", "product_source", "product_code", F.year("due_date").alias("year"),
        F.quarter("due_date").alias("quarter")).agg(
        F.count("*").alias("n_installments"), F.count_if(F.col("dpd") > 0).alias("n_late"),
        F.sum("amount_due").alias("amount_due"), F.sum("amount_remaining").alias("amount_remaining"))
    placed = finest.join(F.broadcast(branches.select("branch_code_clean", "region")), "branch_code_clean", "left")
    sets = [[F.col(c) for level, depth in zip(levels, depths) for c in level[:depth]] for depths in product(range(3), repeat=3)]
    return placed.groupingSets(sets, *[F.col(c) for c in columns]).agg(*[F.sum(c).alias(c) for c in sums]).select(
        *columns, *sums, (1 - F.try_divide("amount_remaining", "amount_due")).alias("collected_rate"))
