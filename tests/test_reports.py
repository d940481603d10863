"""Queries without a DuckDB statement, checked by brute force or by their laws
on the smallest feed folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arrears.operators import whatif as W
from arrears.plans import mart_jobs as M
from arrears.plans import queries as Q
from arrears.plans.workspace import base_workspace, fresh_workspace

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def feed_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tasks(spark, feed_dir):
    return base_workspace(spark, feed_dir).snapshot(AS_OF)


def test_task_details_nest_the_history(spark, feed_dir, tasks):
    details = {(r.national_id, r.contract_no): r for r in Q.task_details(spark, feed_dir).collect()}
    history = {}
    for r in Q.payment_history(spark, feed_dir).collect():
        history.setdefault((r.national_id, r.contract_no), []).append(r)
    assert len(details) == tasks.count()
    for key, row in details.items():
        expected = [(h.due_date, h.amount_due, h.amount_paid, h.dpd, h.status)
                    for h in sorted(history.get(key, []), key=lambda h: h.position)]
        assert [tuple(e) for e in row.history] == expected
        assert row.history is not None


def test_approx_kpis_are_exact_on_small_counts(spark, feed_dir):
    approx = Q.approx_portfolio_kpis(spark, feed_dir).collect()[0]
    exact = Q.portfolio_kpis(spark, feed_dir).collect()[0]
    customers = Q.task_records(spark, feed_dir).select("national_id").distinct().count()
    assert approx.approx_overdue_contracts == exact.kpi_overdue
    assert approx.approx_active_collectors == exact.kpi_active_collectors
    assert approx.approx_customers == customers
    assert (approx.total_tasks, approx.kpi_outstanding) == (exact.total_tasks, exact.kpi_outstanding)


def test_approx_distinct_within_two_percent(spark):
    from arrears.operators.reports import approx_portfolio_kpis
    df = spark.range(60000).select(
        F.col("id").cast("string").alias("contract_no"), F.lit(5).alias("dpd_current"),
        (F.col("id") % 4000).cast("string").alias("national_id"),
        F.lit(None).cast("string").alias("collector_code"), F.lit(1).cast("long").alias("total_outstanding"))
    r = approx_portfolio_kpis(df).collect()[0]
    assert abs(r.approx_overdue_contracts - 60000) <= 0.02 * 60000
    assert abs(r.approx_customers - 4000) <= 0.02 * 4000
    assert r.approx_active_collectors == 0


def test_quantiles_have_bounded_rank_error(spark, feed_dir, tasks):
    scores = sorted(r.risk_score for r in tasks.select("risk_score").collect())
    n = len(scores)
    got = Q.risk_score_quantiles(spark, feed_dir).orderBy("q").collect()
    assert [r.q for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    values = [r.risk_score for r in got]
    assert values == sorted(values)
    for r in got:
        positions = [i + 1 for i, s in enumerate(scores) if s == r.risk_score]
        assert positions, r
        assert min(abs(p - r.q * n) for p in positions) <= 0.01 * n + 1


def test_bucket_migration_accounts_for_every_contract(spark, feed_dir, tasks):
    ws = base_workspace(spark, feed_dir)
    earlier = ws.ensure_snapshot(dt.date(2024, 11, 30))
    moves = Q.snapshot_bucket_migration(spark, feed_dir).collect()
    keys = ["national_id", "contract_no"]
    union = earlier.select(*keys).union(tasks.select(*keys)).distinct().count()
    assert sum(r.n_contracts for r in moves) == union
    assert sum(r.n_contracts for r in moves if r.to_bucket != "NONE") == tasks.count()
    assert sum(r.n_contracts for r in moves if r.from_bucket != "NONE") == earlier.count()
    assert all(r.outstanding == 0 for r in moves if r.to_bucket == "NONE")
    assert sum(r.outstanding for r in moves) == tasks.agg(F.sum("total_outstanding")).collect()[0][0]


def test_replace_snapshot_scenario(spark, feed_dir, tasks):
    rows = {r.snapshot_date: r for r in Q.replace_snapshot(spark, feed_dir).collect()}
    earlier = base_workspace(spark, feed_dir).ensure_snapshot(AS_OF - dt.timedelta(days=1)).count()
    assert rows[AS_OF].n_rows == rows[AS_OF].n_pending == tasks.count()
    assert rows[AS_OF - dt.timedelta(days=1)].n_rows == earlier


def test_backfill_days_equal_single_builds_and_resume(spark, feed_dir):
    ws = fresh_workspace(spark, feed_dir, "backfill-test", copy_snapshots=())
    days = (dt.date(2024, 12, 29), dt.date(2024, 12, 30))
    M.build_daily_tasks(ws.wh, days[0])
    summary = {r.snapshot_date: r for r in M.backfill(ws.wh, days[0], days[1]).collect()}
    for day in days:
        single = M.daily_task_frame(base_workspace(spark, feed_dir).wh, day)
        stats = single.agg(F.count(F.lit(1)), F.count("collector_code"), F.sum("total_outstanding")).collect()[0]
        assert (summary[day].n_tasks, summary[day].n_assigned, summary[day].total_outstanding) == tuple(stats)
    again = {r.snapshot_date: tuple(r) for r in M.backfill(ws.wh, days[0], days[1]).collect()}
    assert again == {d: tuple(r) for d, r in summary.items()}


def test_weight_grid_matches_single_runs(spark, feed_dir, tasks):
    grid = W.weight_grid()
    assert len(grid) == 243
    picked = [grid[0], grid[121], grid[242]]
    got = {tuple(r[k] for k in ("alpha", "beta", "gamma", "delta", "epsilon")): r
           for r in W.whatif_weight_grid(tasks, picked).collect()}
    for weights in picked:
        deltas = W.score_deltas(tasks, weights, keep=("assigned_channel",))
        impact = W.whatif_impact(deltas).collect()[0]
        shift = W.mean_abs_rank_delta(W.whatif_top(deltas)).collect()[0][0]
        row = got[tuple(weights[k] for k in ("alpha", "beta", "gamma", "delta", "epsilon"))]
        assert (row.rank_changes, row.mean_abs_rank_delta) == (impact.rank_changes, shift)
    default = got[(20.0, 25.0, 0.5, 10.0, 5.0)]
    assert (default.rank_changes, default.mean_abs_rank_delta) == (0, 0.0)
