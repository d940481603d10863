"""Settlement, vintages, time to payment and forecasts on a few accounts worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from arrears.operators import forecasts as FO
from arrears.operators import settlement as SE
from arrears.sources.feeds import Feeds

AS_OF = dt.date(2024, 12, 31)


def day(month, number, year=2024):
    return dt.date(year, month, number)


def settled(spark, dues, payments):
    """(installment, open amount, settled on, days past due) of one account."""
    dues = [("COREBANK", 1, n, due, Decimal(amount)) for n, (due, amount) in enumerate(dues, 1)]
    payments = [("COREBANK", 1, on, Decimal(amount)) for on, amount in payments]
    rows = SE.settle_oldest_first(
        spark.createDataFrame(dues, "source string, ref_id long, installment_no int, due_date date, amount_due decimal(30,2)"),
        spark.createDataFrame(payments, "source string, ref_id long, day date, paid decimal(30,2)"), AS_OF).collect()
    return sorted((r.installment_no, int(r.amount_open), r.settled_on, r.dpd) for r in rows)


def test_payments_settle_the_oldest_installment(spark):
    dues = [(day(1, 10), 100), (day(2, 10), 100), (day(3, 10), 100)]
    assert settled(spark, dues, [(day(1, 5), 150), (day(2, 20), 50), (day(4, 1), 30)]) == [
        (1, 0, day(1, 10), 0), (2, 0, day(2, 20), 10), (3, 70, None, 296)]


def test_a_reversal_reopens_an_installment(spark):
    dues = [(day(1, 10), 100), (day(2, 10), 100)]
    payments = [(SE.START, 20), (day(1, 8), 100), (day(3, 1), -60), (day(6, 1), 40)]
    assert settled(spark, dues, payments) == [(1, 0, day(6, 1), 143), (2, 100, None, 325)]


def test_nothing_due_is_settled_without_payment(spark):
    assert settled(spark, [(day(1, 10), 0), (day(2, 10), 5)], []) == [(1, 0, day(1, 10), 0), (2, 5, None, 325)]


def test_time_to_payment(spark):
    due = day(12, 1)
    facts = [(due, day(12, 4), 10, 0, "PAID"), (due, day(12, 4), 10, 0, "PAID"), (due, day(12, 11), 10, 0, "PAID"),
             (due, None, 10, 10, "OVERDUE"), (day(12, 26), None, 10, 10, "OVERDUE"), (day(12, 26), day(12, 30), 10, 4, "PARTIAL"),
             # None of these is late: paid in time, nothing due, not due yet, nothing left of it.
             (due, due, 10, 0, "PAID"), (due, day(12, 9), 0, 0, "PAID"), (AS_OF, None, 10, 10, "PENDING"), (due, None, 10, 0, "OVERDUE")]
    frame = spark.createDataFrame([("COREBANK", "CAR", *f) for f in facts],
                                  "product_source string, product_code string, due_date date, payment_date date, amount_due long, "
                                  "amount_remaining long, status string")
    rows = sorted(tuple(r)[2:] for r in FO.time_to_payment(frame, AS_OF).collect())
    assert rows == [(3, 6, 2, pytest.approx(4 / 6)), (10, 2, 1, pytest.approx(4 / 6 / 2))]


def test_vintages_count_loans_by_age(spark):
    loans = [(day(8, 31), "CAR", day(9, 30)), (day(8, 31), "CAR", day(10, 1)), (day(9, 15), "CAR", None), (day(12, 15), "CAR", None),
             (day(1, 1, 2025), "CAR", None)]
    rows = FO.loan_vintages(spark.createDataFrame(loans, "start_date date, product_code string, behind_on date"), AS_OF)
    assert sorted(map(tuple, rows.collect())) == [
        (day(7, 1), "CAR", 1, 3, 1, 1 / 3), (day(7, 1), "CAR", 2, 3, 2, 2 / 3), (day(7, 1), "CAR", 3, 3, 2, 2 / 3),
        (day(7, 1), "CAR", 4, 2, 2, 1.0)]


def test_forecast_repeats_the_observed_moves(spark):
    months = [day(10, 31), day(11, 30), AS_OF]
    # Two on-time contracts, of which one falls behind each month; bucket B never held one before the end.
    standing = {"a": (0, 0, 5), "b": (0, 5, 5), "c": (None, 0, 12)}
    rows = [(name, "COREBANK", "CAR", day(11, 5) if name == "c" else day(1, 1), months[i], months[i + 1], dpd[i], dpd[i + 1])
            for name, dpd in standing.items() for i in (0, 1)]
    found = FO.bucket_forecast(spark.createDataFrame(
        rows, "contract_no string, product_source string, product_code string, first_due date, month_end date, next_month_end date, "
              "dpd int, next_dpd int"), AS_OF, months=2).collect()
    assert {(r.month_end, r.dpd_bucket): r.n_expected for r in found} == {
        (month, bucket): pytest.approx(n) for month in (day(1, 31, 2025), day(2, 28, 2025))
        for bucket, n in {"ON_TIME": 0, "A": 2, "B": 1, "C": 0, "D": 0}.items()}


def test_payments_are_reduced_to_single_copies_without_sorting(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    assert "SortAggregate" not in SE.account_payments(feeds, AS_OF)._jdf.queryExecution().toString()
