"""What keeps the task mart's jobs small on large tables."""

import datetime as dt
import re

from arrears.operators import whatif as W
from arrears.operators.tasks import behind_by

DAY = dt.date(2024, 12, 31)


def test_weight_grid_sends_no_ranks_to_every_node(spark):
    snapshot = spark.createDataFrame(
        [("1", "A", 1, 3, 40, 40, 10**9, "COREBANK"), ("2", "B", 2, 1, 5, 5, 10**6, "CORECARD")],
        "national_id string, contract_no string, priority_rank int, num_overdue_6m int, max_dpd_6m int, dpd_current int, "
        "total_outstanding long, product_source string")
    plan = W.whatif_weight_grid(snapshot, W.weight_grid())._jdf.queryExecution().optimizedPlan().toString()
    by_score = [line for line in plan.splitlines() if re.search(r"Join Inner.*set_id.*score", line)]
    assert len(by_score) == 2
    assert all("rightHint=(strategy=merge)" in line or "leftHint=(strategy=broadcast)" in line for line in by_score)


def test_facts_paid_in_time_are_left_out(spark):
    facts = spark.createDataFrame([
        ("paid in time", dt.date(2024, 12, 1), dt.date(2024, 12, 1), 10, 10),
        ("paid late", dt.date(2024, 12, 1), dt.date(2024, 12, 2), 10, 10),
        ("partly paid in time", dt.date(2024, 12, 1), dt.date(2024, 12, 1), 10, 4),
        ("overdue", dt.date(2024, 12, 30), None, 10, 0),
        ("due that day", DAY, None, 10, 0),
    ], "name string, due_date date, payment_date date, amount_due long, amount_paid long")
    assert {r["name"] for r in behind_by(facts, DAY).collect()} == {"paid late", "partly paid in time", "overdue"}
