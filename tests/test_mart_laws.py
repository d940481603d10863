"""Laws of the daily task mart on a real feed folder: capacity, ranks,
independence from partitioning, idempotent rebuilds and partition-scoped
writes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arrears.operators.allocation import capacity_expr
from arrears.plans.mart_jobs import build_daily_tasks, daily_task_frame, merge_scores, rescore_snapshot
from arrears.plans.warehouse_jobs import build_warehouse
from arrears.plans.weights import active_config, append_config
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import Warehouse

AS_OF = dt.date(2024, 12, 31)
LOAD_TIME = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="arrears-test-"))
    audit = {r.table_name: r.n_rows for r in build_warehouse(feeds, wh, LOAD_TIME).collect()}
    return feeds, wh, audit


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_capacity_and_ranks(loaded):
    _, wh, _ = loaded
    tasks = build_daily_tasks(wh, AS_OF)
    staff = wh.table("dim_collector").select("collector_code", capacity_expr().alias("cap"))
    load = tasks.where(F.col("collector_code").isNotNull()).groupBy("collector_code").count()
    over = load.join(staff, "collector_code").where(F.col("count") > F.col("cap")).count()
    assert over == 0
    rows = tasks.select("risk_score", "priority_rank").collect()
    scores = [r.risk_score for r in rows]
    assert min(r.priority_rank for r in rows) == 1
    for r in rows[:200]:
        assert r.priority_rank == 1 + sum(1 for s in scores if s > r.risk_score)
    assert tasks.where(F.col("task_status") != "PENDING").count() == 0


def test_independent_of_partitioning(spark, loaded):
    _, wh, _ = loaded
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(daily_task_frame(wh, AS_OF))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        b = _rows(daily_task_frame(wh, AS_OF))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_reload_is_idempotent(loaded):
    feeds, wh, audit = loaded
    again = {r.table_name: r.n_rows for r in build_warehouse(feeds, wh, LOAD_TIME).collect()}
    assert again == audit
    assert audit["scoring_config"] == 1
    assert audit["fact_debt_installment"] == \
        audit["fact_debt_installment:COREBANK"] + audit["fact_debt_installment:CORECARD"]


def test_rebuild_replaces_only_its_date(loaded):
    _, wh, _ = loaded
    earlier = AS_OF - dt.timedelta(days=1)
    first_earlier = _rows(build_daily_tasks(wh, earlier))
    first = _rows(build_daily_tasks(wh, AS_OF))
    assert _rows(build_daily_tasks(wh, AS_OF)) == first
    assert _rows(wh.snapshot(earlier)) == first_earlier


def test_rescore_keeps_allocation_and_other_dates(loaded):
    _, wh, _ = loaded
    earlier = AS_OF - dt.timedelta(days=1)
    build_daily_tasks(wh, earlier)
    stored = build_daily_tasks(wh, AS_OF)
    before = _rows(stored.select("national_id", "contract_no", "collector_code", "assigned_channel", "task_status"))
    earlier_rows = _rows(wh.snapshot(earlier))
    new_id = append_config(wh, {"delta": 30.0}, "tester", "test", LOAD_TIME)
    assert active_config(wh)[0] == new_id
    wh.rewrite_snapshot(rescore_snapshot(wh, AS_OF, {"delta": 30.0}, new_id))
    after = wh.snapshot(AS_OF)
    assert _rows(after.select("national_id", "contract_no", "collector_code", "assigned_channel",
                              "task_status")) == before
    assert after.where(F.col("config_id") != new_id).count() == 0
    assert _rows(wh.snapshot(earlier)) == earlier_rows


def test_merge_ignores_unknown_keys(spark, loaded):
    _, wh, _ = loaded
    tasks = build_daily_tasks(wh, AS_OF)
    one = tasks.limit(1).collect()[0]
    # Made-up key that matches no task.
    scores = spark.createDataFrame(
        [(one.national_id, one.contract_no, 1.5, 99, 7), ("000000000000", "NO-SUCH", 2.0, 1, 7)],
        "national_id string, contract_no string, risk_score double, priority_rank int, config_id int")
    merged = merge_scores(tasks, scores)
    assert merged.count() == tasks.count()
    changed = merged.where(F.col("config_id") == 7).collect()
    assert [(r.national_id, r.contract_no, r.risk_score, r.priority_rank) for r in changed] == \
        [(one.national_id, one.contract_no, 1.5, 99)]


def test_no_delinquency_writes_nothing(spark, loaded):
    from arrears.sources.warehouse import DIMENSIONS, FACT
    _, wh, _ = loaded
    stored = _rows(build_daily_tasks(wh, AS_OF))
    quiet = Warehouse(spark, tempfile.mkdtemp(prefix="arrears-test-"))
    for name in DIMENSIONS:
        quiet.overwrite(name, wh.table(name))
    quiet.append("scoring_config", wh.table("scoring_config"))
    quiet.copy_snapshot_from(wh, AS_OF)
    # Only installments not yet due and unpaid: nothing is past due.
    quiet.overwrite(FACT, wh.table(FACT).where(F.col("payment_date").isNull() & (F.col("due_date") >= F.lit(AS_OF))))
    assert build_daily_tasks(quiet, AS_OF).count() == len(stored)
    assert _rows(quiet.snapshot(AS_OF)) == stored


def test_preview_of_empty_snapshot_fails(spark, loaded):
    from arrears.operators.whatif import whatif_preview
    _, wh, _ = loaded
    with pytest.raises(ValueError):
        whatif_preview(wh.snapshot(dt.date(2019, 1, 1)), {"delta": 30.0})


def test_append_twice_doubles_one_source(spark, loaded):
    from arrears.operators import facts as FA
    feeds, _, audit = loaded
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="arrears-test-"))
    wh.append("facts", FA.loan_facts(feeds, AS_OF))
    wh.append("facts", FA.card_facts(feeds, AS_OF))
    wh.append("facts", FA.loan_facts(feeds, AS_OF))
    counts = {r.product_source: r["count"] for r in wh.table("facts").groupBy("product_source").count().collect()}
    assert counts == {"COREBANK": 2 * audit["fact_debt_installment:COREBANK"],
                      "CORECARD": audit["fact_debt_installment:CORECARD"]}


def test_jobs_take_their_own_values(spark, loaded):
    from arrears.plans.mart_jobs import apply_status_log, apply_weights
    _, wh, _ = loaded
    day = dt.date(2024, 11, 30)
    before = build_daily_tasks(wh, day).orderBy("contract_no", "national_id").limit(2).collect()
    after = apply_weights(wh, day, {"gamma": 0.0, "epsilon": 9.0}, "analyst", "trial", LOAD_TIME)
    config_id, weights = active_config(wh)
    assert (weights["gamma"], weights["epsilon"]) == (0.0, 9.0)
    assert [r.config_id for r in after.select("config_id").distinct().collect()] == [config_id]
    # Status changes made up for the test: the later one wins, and an unknown status is set aside.
    at = dt.datetime(2024, 11, 30, 9)
    log = spark.createDataFrame(
        [(1, day, before[0].contract_no, "DONE", at + dt.timedelta(hours=1)), (2, day, before[0].contract_no, "SKIPPED", at),
         (3, day, before[1].contract_no, "LOST", at)],
        "change_id long, snapshot_date date, contract_no string, new_status string, changed_at timestamp") \
        .withColumns({"collector_code": F.lit("C"), "received_at": F.col("changed_at"), "note": F.lit("")})
    changed = {(r.contract_no, r.task_status, r.last_change_id) for r in apply_status_log(wh, log, day).collect()
               if r.task_status != "PENDING"}
    assert changed == {(before[0].contract_no, "DONE", 1)}
    assert [r.change_id for r in wh.table("rejected_status_changes").collect()] == [3]
