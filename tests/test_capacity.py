"""Capacity of collector pools against the tasks routed to them."""

import datetime as dt

from arrears.operators.reports import capacity_forecast
from arrears.operators.tasks import behind_by, latest_late_per_day
from arrears.plans.mart_jobs import routable_tasks, routed_each_day

DAYS = [dt.date(2024, 12, 1), dt.date(2024, 12, 2)]


def test_every_pool_and_day_has_a_row(spark):
    pools = spark.createDataFrame([("FIELD", "X", 2, 20)], "team string, pool_branch string, n_collectors long, capacity long")
    tasks = spark.createDataFrame([(DAYS[0], "FIELD", "X")] * 36 + [(DAYS[1], "CALL", None)],
                                  "snapshot_date date, team string, pool_branch string")
    rows = {tuple(r) for r in capacity_forecast(tasks, pools, DAYS).collect()}
    assert rows == {(DAYS[0], "FIELD", "X", 2, 20, 36, 16, 2), (DAYS[1], "FIELD", "X", 2, 20, 0, 0, 0),
                    (DAYS[1], "CALL", None, 0, 0, 1, 1, 1)}


def test_only_latest_late_installments_are_repeated_per_day(spark):
    days = [dt.date(2024, 12, d) for d in (1, 10, 20)]
    # (contract, due, paid on): unpaid ones overtake each other, late payments count on every day, two fall due together.
    rows = [("A", "2024-10-05", None), ("A", "2024-11-05", None), ("A", "2024-12-05", None), ("B", "2024-12-15", "2024-12-18"),
            ("B", "2024-11-15", None), ("C", "2024-11-20", None), ("C", "2024-11-20", "2024-11-25"), ("D", "2024-12-19", None)]
    facts = spark.createDataFrame(
        [("N", c, 1, dt.date.fromisoformat(due), paid and dt.date.fromisoformat(paid), 100 + i, 40, 900, "COREBANK", "CAR", f"B{i}")
         for i, (c, due, paid) in enumerate(rows)],
        "national_id string, contract_no string, installment_no int, due_date date, payment_date date, amount_due long, "
        "amount_paid long, total_outstanding long, product_source string, product_code string, branch_code_clean string")
    latest = latest_late_per_day(behind_by(facts, max(days)), days)
    assert latest.count() == 3 + 3 + 6 + 1
    found = routed_each_day(facts, days)
    expected = routable_tasks(facts, days).select(found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found.count() == 10
