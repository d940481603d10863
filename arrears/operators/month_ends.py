"""How contracts stood at consecutive month-ends, from one pass over the feeds.

A month-end sees the payments dated by then, and undated ones. Payments are
totalled once per installment for all month-ends together, and contracts are
aggregated once, so more months add columns but neither scans nor shuffles.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.dates import with_parsed_date
from arrears.functions.rules import contact_channel, days_past_due, dpd_bucket, whole_vnd
from arrears.operators.facts import (attach_card_owner, attach_loan_owner, card_statement_rows, loan_schedule_rows,
                                     rejection_reason, with_totals)
from arrears.operators.tasks import CONTRACT_KEY
from arrears.sources.feeds import Feeds

BUCKETS = (S.ON_TIME_BUCKET, *(bucket for _, bucket, _ in S.DPD_BUCKETS))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of the months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]


def _totals(payments: DataFrame, keys: list[str], days: Sequence[dt.date]) -> DataFrame:
    """Per key, ``amount_i`` and ``date_i``: the amount and the latest date of the payments known on the i-th day."""
    paid_on = F.col("_paid_on")
    known = []
    for i, day in enumerate(days):
        known += [F.sum(F.when(paid_on.isNull() | (paid_on <= F.lit(day)), F.col("payment_amount"))).alias(f"amount_{i}"),
                  F.max(F.when(paid_on <= F.lit(day), paid_on)).alias(f"date_{i}")]
    return with_parsed_date(payments, "payment_date_raw", "_paid_on").groupBy(*keys).agg(*known)


def payments_known_on(feeds: Feeds, days: Sequence[dt.date]) -> DataFrame:
    """Installments with contract and holder, and ``amount_i`` and ``date_i``: the amount and latest date paid as known on the i-th day."""
    loans = with_totals(loan_schedule_rows(feeds), _totals(
        feeds.cb_payment_transaction, ["mortgage_loan_id", "installment_no"], days)
        .withColumnRenamed("mortgage_loan_id", "ref_id"), ["ref_id", "installment_no"])
    cards = with_totals(card_statement_rows(feeds), _totals(feeds.cc_card_payment, ["statement_id"], days)
                        .withColumnRenamed("statement_id", "ref_id"), ["ref_id"])
    return attach_loan_owner(loans, feeds).unionByName(attach_card_owner(cards, feeds))


def installments_on(feeds: Feeds, days: Sequence[dt.date]) -> DataFrame:
    """Installment facts with ``remaining_i`` and ``dpd_i`` as known on the i-th day."""
    state = []
    for i, day in enumerate(days):
        state += [F.greatest(whole_vnd("amount_due_raw") - whole_vnd(f"amount_{i}"), F.lit(0)).alias(f"remaining_{i}"),
                  days_past_due("due_date", f"date_{i}", day).alias(f"dpd_{i}")]
    return payments_known_on(feeds, days).where(rejection_reason().isNull()).select(
        *CONTRACT_KEY, F.col("source").alias("product_source"), "product_code", "installment_no", "due_date", *state)


DPD_BITS, NUMBER_BITS = 15, 33


def _lateness(dpd: str) -> F.Column:
    """Due date, installment number and days past due as one number in that order, null if not late.

    Due dates lie in the warehouse calendar and no payment is known before it is
    made, so that both counts of days stay below 2^15. Unlike a struct, a number
    can be aggregated without sorting the rows.
    """
    due = F.datediff("due_date", F.lit(S.CALENDAR_START)).cast("long")
    number = F.coalesce(F.col("installment_no").cast("long") + F.lit(2**31 + 1), F.lit(0))
    return F.when(F.col(dpd) > 0, F.shiftleft(due, DPD_BITS + NUMBER_BITS) + F.shiftleft(number, DPD_BITS) + F.col(dpd))


def contract_months(installments: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """A row per contract and pair of neighbouring days.

    ``dpd`` and ``next_dpd`` are those of the latest delinquent installment, null
    without one. ``arrears`` is what remains on the first day of installments due
    before it, ``still_due`` what remains of the same ones on the second.
    """
    product, pairs = ["product_source", "product_code"], range(len(days) - 1)
    best = {"first_due": (F.min, F.col("due_date"))}
    for i, day in enumerate(days):
        best[f"late_{i}"] = F.max, _lateness(f"dpd_{i}")
        if i in pairs:
            due = F.col("due_date") < F.lit(day)
            best[f"arrears_{i}"] = F.sum, F.when(due, F.col(f"remaining_{i}")).otherwise(0)
            best[f"still_due_{i}"] = F.sum, F.when(due, F.col(f"remaining_{i + 1}")).otherwise(0)
    # Installments are reduced by hash first; only the few products of a contract, which are texts, need a sort.
    per_product = installments.groupBy(*CONTRACT_KEY, *product).agg(*(f(x).alias(name) for name, (f, x) in best.items()))
    contracts = per_product.groupBy(*CONTRACT_KEY).agg(
        F.min(F.struct(*product)).alias("product"), *(f(name).alias(name) for name, (f, _) in best.items()))

    def at(values: Sequence[F.Column]) -> F.Column:
        return F.array(*values)[F.col("pair")]

    def dpd(step: int) -> F.Column:
        return at([F.col(f"late_{i + step}") for i in pairs]).bitwiseAND(F.lit(2**DPD_BITS - 1)).cast("int")

    return contracts.withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(days) - 2)))).select(
        *CONTRACT_KEY, "product.*", "first_due", at([F.lit(day) for day in days[:-1]]).alias("month_end"),
        at([F.lit(day) for day in days[1:]]).alias("next_month_end"), dpd(0).alias("dpd"), dpd(1).alias("next_dpd"),
        at([F.col(f"arrears_{i}") for i in pairs]).alias("arrears"), at([F.col(f"still_due_{i}") for i in pairs]).alias("still_due"))


def roll_rates(contracts: DataFrame) -> DataFrame:
    """Per later month-end, product and earlier bucket: the contracts that moved to the next worse bucket, or to any worse."""
    def place(dpd: str) -> F.Column:
        return F.array_position(F.array(*[F.lit(b) for b in BUCKETS]), dpd_bucket(dpd))

    steps = place("next_dpd") - place("dpd")
    counted = contracts.where((F.col("first_due") <= F.col("month_end")) & (place("dpd") < len(BUCKETS)))
    return counted.groupBy(F.col("next_month_end").alias("month_end"), "product_source", "product_code",
                           dpd_bucket("dpd").alias("from_bucket")).agg(
        F.count("*").alias("n_contracts"), F.count_if(steps == 1).alias("n_next"), F.count_if(steps > 0).alias("n_worse")) \
        .withColumn("roll_rate", F.col("n_next") / F.col("n_contracts"))


def arrears_recovery(contracts: DataFrame) -> DataFrame:
    """Per month-end and contact channel: the arrears of its tasks and what was collected of them by the next month-end.

    Reversed payments can make ``recovered`` negative.
    """
    collected = F.col("arrears") - F.col("still_due")
    return contracts.where(F.col("dpd").isNotNull()).groupBy("month_end", contact_channel("dpd").alias("assigned_channel")).agg(
        F.count("*").alias("n_tasks"), F.count_if(collected > 0).alias("n_paying"),
        F.sum("arrears").alias("arrears"), F.sum(collected).alias("recovered")) \
        .withColumn("recovery_rate", F.try_divide("recovered", "arrears"))
