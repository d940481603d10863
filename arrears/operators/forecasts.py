"""How arrears develop: time until late installments are paid, loans by starting quarter, and expected buckets.

All three reduce the feeds to small tables of counts first (per product and number
of days, per quarter and age, per product and pair of buckets) and do the rest there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.dates import with_parsed_date
from arrears.functions.rules import days_past_due, dpd_bucket
from arrears.operators.month_ends import BUCKETS
from arrears.sources.feeds import Feeds

PRODUCT = ["product_source", "product_code"]


def time_to_payment(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of late installments still unpaid after each number of days, per product (Kaplan-Meier).

    ``facts`` hold what was known on the day. Installments still open count as
    unpaid for as long as they have been open, and not at all beyond.
    """
    paid = F.col("status") == S.PAID
    on_time = paid & (F.col("payment_date") <= F.col("due_date"))
    nothing_left = F.col("payment_date").isNull() & (F.col("amount_remaining") == 0)
    late = facts.where((F.col("amount_due") > 0) & (F.col("due_date") < F.lit(as_of)) & ~on_time & ~nothing_left)
    lasted = F.datediff(F.when(paid, F.col("payment_date")).otherwise(F.lit(as_of)), "due_date")
    ended = late.groupBy(*PRODUCT, lasted.alias("days")).agg(F.count("*").alias("n"), F.count_if(paid).alias("n_paid"))
    by_days = Window.partitionBy(*PRODUCT).orderBy("days")
    at_risk = ended.withColumn("n_open", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("n_paid > 0")
    return at_risk.select(*PRODUCT, "days", "n_open", "n_paid",
                          F.product(1 - F.col("n_paid") / F.col("n_open")).over(by_days).alias("share_unpaid"))


LATE_DAYS = 30


def late_loans(feeds: Feeds, installments: DataFrame, as_of: dt.date) -> DataFrame:
    """(start_date, product_code, behind_on): each loan and the first day on which an installment was 30 days behind.

    ``installments`` are loan installments with due date and latest payment date.
    """
    behind = installments.where((F.col("source") == S.LOAN_SOURCE)
                                & (days_past_due("due_date", "payment_date", as_of) >= LATE_DAYS)) \
        .groupBy("ref_id").agg(F.date_add(F.min("due_date"), LATE_DAYS).alias("behind_on"))
    products = [code for code, _ in S.LOAN_PRODUCTS]
    loans = with_parsed_date(feeds.cb_mortgage_loan, "start_date_raw", "start_date") \
        .where(F.col("product_code").isin(products) & F.col("start_date").isNotNull()).dropDuplicates(["mortgage_loan_id"])
    return loans.join(behind, F.col("mortgage_loan_id") == F.col("ref_id"), "left").select("start_date", "product_code", "behind_on")


def _months_until(start: F.Column, day: F.Column) -> F.Column:
    """Whole months from a start date to a day; a month ends on the start's day, or on its last day if shorter."""
    between = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return between - F.when(F.add_months(start, between) > day, 1).otherwise(0)


def loan_vintages(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Per starting quarter, product and age in months: the loans that reached it and those behind by then."""
    start, behind = F.col("start_date"), F.col("behind_on")
    age = _months_until(start, F.lit(as_of))
    # Behind by month m means on or before the day on which m months are complete.
    behind_age = _months_until(start, F.date_sub(behind, 1)) + 1
    ages = loans.groupBy(F.trunc(start, "quarter").alias("start_quarter"), "product_code", age.alias("age"),
                         behind_age.alias("behind_age")).agg(F.count("*").alias("n")).where("age >= 1")
    months = ages.withColumn("months", F.explode(F.sequence(F.lit(1), "age")))
    return months.groupBy("start_quarter", "product_code", "months").agg(
        F.sum("n").alias("n_loans"), F.sum(F.when(F.col("behind_age") <= F.col("months"), F.col("n")).otherwise(0)).alias("n_late")) \
        .withColumn("late_share", F.col("n_late") / F.col("n_loans"))


def bucket_forecast(contracts: DataFrame, start: dt.date, months: int = 12) -> DataFrame:
    """Expected contracts per bucket at the month-ends after ``start``, per product, if they keep moving as they did.

    ``contracts`` has a row per contract and pair of neighbouring month-ends, the
    last of them ``start``. A bucket that never held a contract keeps what it has.
    """
    def place(dpd: str) -> F.Column:
        return F.array_position(F.array(*map(F.lit, BUCKETS)), dpd_bucket(dpd)).cast("int")

    known = contracts.where(F.col("first_due") <= F.col("next_month_end")).groupBy(
        *PRODUCT, place("dpd").alias("a"), place("next_dpd").alias("b")).agg(
        F.count_if(F.col("first_due") <= F.col("month_end")).alias("moved"),
        F.count_if(F.col("next_month_end") == F.lit(start)).alias("now"))
    cells = [(a, b) for a in range(1, len(BUCKETS) + 1) for b in range(1, len(BUCKETS) + 1)]

    def total(column: str, condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("double")

    per_product = known.groupBy(*PRODUCT).agg(
        F.array(*(total("now", F.col("b") == b) for b in range(1, len(BUCKETS) + 1))).alias("now"),
        *(total("moved", (F.col("a") == a) & (F.col("b") == b)).alias(f"m{a}{b}") for a, b in cells)).where(
        F.aggregate("now", F.lit(0.0), lambda x, y: x + y) > 0)

    def chance(a: int, b: int) -> F.Column:
        held = sum((F.col(f"m{a}{c}") for c in range(1, len(BUCKETS) + 1)), F.lit(0.0))
        return F.when(held > 0, F.col(f"m{a}{b}") / held).otherwise(float(a == b))

    into = F.array(*(F.array(*(chance(a, b) for a in range(1, len(BUCKETS) + 1))) for b in range(1, len(BUCKETS) + 1)))
    chances = per_product.select(*PRODUCT, "now", into.alias("into"))

    def next_month(held: F.Column) -> F.Column:
        return F.transform("into", lambda shares: F.aggregate(
            F.zip_with(shares, held, lambda share, n: share * n), F.lit(0.0), lambda x, y: x + y))

    ahead = chances.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    held = F.aggregate(F.sequence(F.lit(1), "ahead"), F.col("now"), lambda held, _: next_month(held))
    buckets = F.arrays_zip(F.array(*map(F.lit, BUCKETS)).alias("dpd_bucket"), held.alias("n_expected"))
    return ahead.select(F.last_day(F.add_months(F.lit(start), F.col("ahead"))).alias("month_end"), *PRODUCT, F.inline(buckets))
