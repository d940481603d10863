"""What is really overdue when an account's payments settle its oldest installment first.

Payments name an installment, but money paid for the wrong one is still paid. Here
an account's payments form one running total, and an installment is settled once
that total covers it and all older ones, for good: a later reversal reopens it.

Matching the two running totals (dues and payments) is a join of overlapping
ranges. It is done by sorting instead: per account, the dues and the levels that
the payments keep are put in one order of amount, and a running minimum over it
finds the first day for each due. Payments are summed per account and day before
anything is sorted, so an account has at most one row per day, however many
payments it receives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.dates import with_parsed_date
from arrears.operators.facts import number_statements
from arrears.sources.feeds import Feeds

ACCOUNT = ["source", "ref_id"]
MONEY = "decimal(30,2)"
# Stands for the time before every dated payment.
START = dt.date(1000, 1, 1)


def account_dues(feeds: Feeds, as_of: dt.date) -> DataFrame:
    """Installments and statements due by a day, once each, under their loan or card account."""
    loans = with_parsed_date(feeds.cb_loan_schedule.distinct(), "installment_due_date_raw", "due_date").select(
        F.lit(S.LOAN_SOURCE).alias("source"), F.col("mortgage_loan_id").alias("ref_id"), "installment_no", "due_date",
        F.col("installment_amount").alias("amount"))
    statements = number_statements(feeds.with_feeds(cc_card_statement=feeds.cc_card_statement.distinct()))
    cards = with_parsed_date(statements, "payment_due_date_raw", "due_date").select(
        F.lit(S.CARD_SOURCE).alias("source"), F.col("card_account_id").alias("ref_id"), "installment_no", "due_date",
        F.col("minimum_amount_due").alias("amount"))
    return loans.unionByName(cards).where(F.col("due_date") <= F.lit(as_of)).select(
        *ACCOUNT, "installment_no", "due_date",
        F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0)).cast(MONEY).alias("amount_due"))


def _once(payments: DataFrame, payment_id: str, paid_for: str) -> DataFrame:
    """One row per payment id with its date; dates, unlike their texts, can be reduced without sorting the payments."""
    dated = with_parsed_date(payments, "payment_date_raw", "day")
    return dated.select(payment_id, paid_for, "day", "payment_amount").dropDuplicates([payment_id])


def account_payments(feeds: Feeds, as_of: dt.date) -> DataFrame:
    """(source, ref_id, day, paid): each account's payments per day; undated ones count from the start."""
    loans = _once(feeds.cb_payment_transaction, "transaction_id", "mortgage_loan_id").select(
        F.lit(S.LOAN_SOURCE).alias("source"), F.col("mortgage_loan_id").alias("ref_id"), "day", "payment_amount")
    accounts = feeds.cc_card_statement.select("statement_id", "card_account_id").distinct()
    cards = _once(feeds.cc_card_payment, "payment_id", "statement_id").join(accounts, "statement_id").select(
        F.lit(S.CARD_SOURCE).alias("source"), F.col("card_account_id").alias("ref_id"), "day", "payment_amount")
    return loans.unionByName(cards).withColumn("day", F.coalesce("day", F.lit(START))).where(F.col("day") <= F.lit(as_of)) \
        .groupBy(*ACCOUNT, "day").agg(F.coalesce(F.sum("payment_amount"), F.lit(0)).cast(MONEY).alias("paid"))


def settle_oldest_first(dues: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Each installment with what is open, the day it was settled for good, and its days past due.

    Installments of an account are settled by due date, number and amount. ``payments``
    holds at most one row per account and day.
    """
    account = Window.partitionBy(*ACCOUNT)
    # An account without payments has a level too: nothing paid from the start.
    levels = payments.unionByName(dues.select(*ACCOUNT, F.lit(START).alias("day"), F.lit(0).cast(MONEY).alias("paid")).distinct()) \
        .groupBy(*ACCOUNT, "day").agg(F.sum("paid").cast(MONEY).alias("paid"))
    by_day = account.orderBy("day")
    levels = levels.withColumn("total", F.sum("paid").over(by_day).cast(MONEY)) \
        .withColumn("kept", F.min("total").over(by_day.rowsBetween(0, Window.unboundedFollowing))) \
        .select(*ACCOUNT, F.col("kept").alias("level"), F.col("day").alias("reached"),
                F.when(F.lead("day").over(by_day).isNull(), F.col("total")).alias("final"))
    needs = dues.withColumn("level", F.sum("amount_due").over(
        account.orderBy("due_date", "installment_no", "amount_due").rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY))
    # From the highest level down, payments before dues: the earliest day so far is the first one whose level suffices.
    down = account.orderBy(F.desc("level"), F.col("reached").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    together = levels.unionByName(needs, allowMissingColumns=True) \
        .withColumn("first_day", F.min("reached").over(down)).withColumn("final", F.max("final").over(account))
    open_amount = F.greatest(F.least(F.col("level") - F.col("final"), F.col("amount_due")), F.lit(0)).cast(MONEY)
    return together.where("due_date is not null") \
        .withColumn("settled_on", F.when(F.col("first_day").isNotNull(), F.greatest("first_day", "due_date"))) \
        .select(*ACCOUNT, "installment_no", "due_date", "amount_due", open_amount.alias("amount_open"), "settled_on",
                F.datediff(F.coalesce("settled_on", F.lit(as_of)), "due_date").alias("dpd"))
