"""Month-end reports on contracts worked out by hand."""

import datetime as dt
import re

import pytest

from arrears.operators import forecasts as FO
from arrears.operators import month_ends as ME
from arrears.plans import queries as Q

DAYS = [dt.date(2024, 1, 31), dt.date(2024, 2, 29)]


def _installments(spark):
    """Three contracts as known at the end of January and of February."""
    return spark.createDataFrame([
        # Five days late in January, unpaid in February; half of the older installment is paid meanwhile.
        ("1", "A", "COREBANK", "CAR", 1, dt.date(2023, 12, 26), 100, 36, 50, 40),
        ("1", "A", "COREBANK", "CAR", 2, dt.date(2024, 1, 26), 100, 5, 100, 34),
        # On time in January, three days late in February.
        ("2", "B", "COREBANK", "CAR", 1, dt.date(2024, 1, 10), 0, 0, 0, 0),
        ("2", "B", "COREBANK", "CAR", 2, dt.date(2024, 2, 26), 80, 0, 80, 3),
        # First due after January, so not yet a contract then.
        ("3", "C", "COREBANK", "CAR", 1, dt.date(2024, 2, 10), 70, 0, 70, 19),
    ], "national_id string, contract_no string, product_source string, product_code string, installment_no int, "
       "due_date date, remaining_0 long, dpd_0 int, remaining_1 long, dpd_1 int")


def test_month_ends_clip_to_the_month():
    assert ME.month_ends(dt.date(2023, 12, 1), dt.date(2024, 2, 3)) == [dt.date(2023, 12, 31), *DAYS]


def test_roll_rates(spark):
    rows = ME.roll_rates(ME.contract_months(_installments(spark), DAYS)).collect()
    assert {tuple(r) for r in rows} == {(DAYS[1], "COREBANK", "CAR", "A", 1, 0, 1, 0.0),
                                        (DAYS[1], "COREBANK", "CAR", "ON_TIME", 1, 1, 1, 1.0)}


def test_arrears_recovery(spark):
    rows = ME.arrears_recovery(ME.contract_months(_installments(spark), DAYS)).collect()
    assert [tuple(r) for r in rows] == [(DAYS[0], "EMAIL", 1, 1, 200, 50, 0.25)]


def test_latest_late_installment_counts_whatever_its_number(spark):
    due = dt.date(2024, 1, 10)
    rows = [("1", "A", "COREBANK", code, number, due, 0, dpd, 0, dpd)
            for code, number, dpd in [("CAR", None, 90), ("HOME", -2, 80), ("CAR", 2**31 - 1, 7), ("CAR", 2**31 - 1, 9), ("CAR", 5, 60)]]
    found = ME.contract_months(spark.createDataFrame(rows, _installments(spark).schema), DAYS).collect()
    assert [(r.product_code, r.first_due, r.dpd, r.next_dpd) for r in found] == [("CAR", due, 9, 9)]


def test_installments_are_reduced_to_contracts_without_a_sort(spark):
    plan = FO.bucket_forecast(ME.contract_months(_installments(spark), DAYS), DAYS[1])._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"


def test_roll_rates_read_no_amounts(spark, data_dir):
    plan = Q.contract_dpd_roll_rates(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "payment_amount" not in plan


@pytest.mark.parametrize("job", [Q.arrears_recovery, Q.bucket_forecast, Q.contract_dpd_roll_rates])
def test_payment_totals_are_not_sent_to_every_node(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[[^\]]*installment_no", plan)
    assert not re.search(r"BroadcastHashJoin \[[^\]]*installment_no", plan)
