"""From installment facts to delinquent contracts with their features.

The latest delinquent installment, the six-month behaviour and the current
DPD of a contract all come out of one hash aggregate over the facts grouped by
(national_id, contract_no): one shuffle, with map-side partial aggregation,
instead of a window plus a second aggregate and a join.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import channel_team, contact_channel, dpd_bucket
from arrears.operators.facts import with_measures

CONTRACT_KEY = ["national_id", "contract_no"]


def months_before(day: dt.date, months: int) -> dt.date:
    """Calendar months back, clipping to the month's last day (2024-12-31 -> 2024-06-30)."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def lookback_cutoff(as_of: dt.date, months: int = S.LOOKBACK_MONTHS) -> dt.date:
    return months_before(as_of, months)


def facts_as_of(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Facts with days past due and status re-derived for a reporting date."""
    return with_measures(facts, as_of)


def behind_by(facts: DataFrame, day: dt.date) -> DataFrame:
    """Facts that are late or not fully paid on a day; on earlier days no others are.

    The rest says nothing about delinquent contracts, and is most of the table.
    """
    return with_measures(facts, day).where((F.col("dpd") > 0) | F.col("status").isin(S.OVERDUE, S.PARTIAL))


def facts_per_day(facts: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Facts as of each day, with that day as ``snapshot_date``.

    For several days, facts are shuffled by contract before each is repeated per
    day; grouping by contract and day then needs no second shuffle.
    """
    if len(days) > 1:
        facts = facts.repartition(*CONTRACT_KEY)
    dated = facts.withColumn("snapshot_date", F.explode(F.array(*[F.lit(day) for day in days])))
    return with_measures(dated, F.col("snapshot_date"))


def latest_late_per_day(facts: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each contract's late facts with the latest due date as of each day, with that day as ``snapshot_date``.

    A fact without a payment is late from the day after it is due, one paid late on
    every day. Once a fact due later is late too, it takes the older one's place.
    """
    since = F.when(F.col("payment_date").isNull(), F.col("due_date")).otherwise(F.lit(dt.date(1000, 1, 1)))
    due = F.datediff("due_date", F.lit(S.CALENDAR_START))
    due_later = Window.partitionBy(*CONTRACT_KEY).orderBy(due.desc()).rangeBetween(Window.unboundedPreceding, -1)
    late = facts.where(F.col("dpd") > 0).withColumn("_since", since).withColumn("_until", F.min("_since").over(due_later))
    day = F.explode(F.filter(F.array(*[F.lit(day) for day in days]), lambda d: (d > F.col("_since")) & (
        F.col("_until").isNull() | (d <= F.col("_until")))))
    return with_measures(late.withColumn("snapshot_date", day).drop("_since", "_until"), F.col("snapshot_date"))


def delinquent_installments(facts: DataFrame) -> DataFrame:
    """Every fact with dpd > 0, whatever its status; repeats kept."""
    return facts.where(F.col("dpd") > 0)


LATEST_FIELDS = ("due_date", "installment_no", "dpd", "amount_due", "total_outstanding",
                 "product_source", "product_code", "branch_code_clean")


def contract_features(facts: DataFrame, as_of: dt.date | F.Column,
                      lookback_months: int = S.LOOKBACK_MONTHS, by: Sequence[str] = ()) -> DataFrame:
    """Per (national_id, contract_no) of the facts: the latest delinquent row
    (latest due date, then highest installment number) as a struct ``latest``
    (null when the contract has no delinquent row) and the six-month
    behaviour counts, separately for each value of the ``by`` columns.
    ``facts`` must already carry dpd and status for as_of."""
    cutoff = F.add_months(F.lit(as_of), -lookback_months)
    recent = F.col("due_date") >= cutoff
    latest = F.max(F.when(F.col("dpd") > 0, F.struct(*LATEST_FIELDS)))
    return facts.groupBy(*by, *CONTRACT_KEY).agg(
        latest.alias("latest"),
        F.count_if(recent & F.col("status").isin(S.OVERDUE, S.PARTIAL)).cast("int").alias("num_overdue_6m"),
        F.coalesce(F.max(F.when(recent, F.col("dpd"))), F.lit(0)).cast("int").alias("max_dpd_6m"),
    )


def behavior_6m(features: DataFrame) -> DataFrame:
    return features.select(*CONTRACT_KEY, "num_overdue_6m", "max_dpd_6m")


def delinquent_contracts(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per contract with a delinquent installment, flattened: the
    latest delinquency plus its six-month behaviour (zeros when none)."""
    return features.where(F.col("latest").isNotNull()).select(
        *by, *CONTRACT_KEY,
        F.col("latest.due_date").alias("due_date"),
        F.col("latest.installment_no").alias("installment_no"),
        F.col("latest.dpd").alias("dpd_current"),
        F.col("latest.amount_due").alias("amount_due_current"),
        F.col("latest.total_outstanding").alias("total_outstanding"),
        F.col("latest.product_source").alias("product_source"),
        F.col("latest.product_code").alias("product_code"),
        F.col("latest.branch_code_clean").alias("branch_code_clean"),
        F.coalesce("num_overdue_6m", F.lit(0)).cast("int").alias("num_overdue_6m"),
        F.coalesce("max_dpd_6m", F.lit(0)).cast("int").alias("max_dpd_6m"),
    )


def classify(tasks: DataFrame) -> DataFrame:
    """DPD bucket and contact channel of the current DPD."""
    return (tasks.withColumn("dpd_bucket", dpd_bucket("dpd_current"))
            .withColumn("assigned_channel", contact_channel("dpd_current")))


def with_team(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("team", channel_team("assigned_channel"))


def star_join(tasks: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Customer name and contacts (by national_id) and branch name (by clean code).

    Inner joins: every fact resolves to a customer and to a master branch, so
    no task is lost. The branch dimension is fixed reference data and is
    broadcast; the customer dimension grows with the data and is left to the
    planner. Products need no join: every fact's product is in dim_product.
    """
    cust = customers.select("national_id", F.col("full_name").alias("customer_name"), "phone", "email")
    br = F.broadcast(branches.select("branch_code_clean", "branch_name"))
    return tasks.join(cust, "national_id", "inner").join(br, "branch_code_clean", "inner")
