"""What became of every payment received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.operators.facts import rejection_reason, unpaid_owned
from arrears.sources.feeds import Feeds

INSTALLMENT = ["source", "ref_id", "number"]


def received_payments(feeds: Feeds) -> DataFrame:
    """A row per payment id with its number of copies; a card statement is its own installment, number 0."""
    loan = feeds.cb_payment_transaction.select(
        F.lit(S.LOAN_SOURCE).alias("source"), F.col("transaction_id").alias("payment_id"),
        F.col("mortgage_loan_id").alias("ref_id"), F.col("installment_no").alias("number"), "payment_amount")
    card = feeds.cc_card_payment.select(
        F.lit(S.CARD_SOURCE).alias("source"), "payment_id", F.col("statement_id").alias("ref_id"),
        F.lit(0).alias("number"), "payment_amount")
    return loan.unionByName(card).groupBy("source", "payment_id").agg(
        F.max("ref_id").alias("ref_id"), F.max("number").alias("number"),
        F.coalesce(F.max("payment_amount"), F.lit(0)).alias("amount"), F.count("*").alias("copies"))


def installment_outcomes(payments: DataFrame, feeds: Feeds) -> DataFrame:
    """Payments totalled per installment they name, with the facts that it gave.

    Totals go into the join, so an installment with very many payments is one row there.
    """
    number = F.when(F.col("source") == S.CARD_SOURCE, 0).otherwise(F.col("installment_no"))
    facts = unpaid_owned(feeds).groupBy("source", "ref_id", number.alias("number")).agg(
        F.count_if(rejection_reason().isNull()).alias("n_facts"))
    again = F.col("copies") - 1
    paid = payments.groupBy(*INSTALLMENT).agg(
        F.count("*").alias("n_first"), F.sum("amount").alias("first_amount"),
        F.sum(again).alias("n_again"), F.sum(F.col("amount") * again).alias("again_amount"))
    outcome = (F.when(F.col("n_facts").isNull(), "no_installment").when(F.col("n_facts") == 0, "rejected")
               .when(F.col("n_facts") == 1, "loaded").otherwise("multiplied"))
    return paid.join(facts, INSTALLMENT, "left").withColumn("outcome", outcome)


def payment_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Payment rows and money per source and outcome.

    ``booked`` counts an amount once for every fact that it reached, further
    copies of a payment included.
    """
    def part(outcome, rows: str, amount: str) -> F.Column:
        return F.struct(outcome.alias("outcome"), F.col(rows).alias("n"), F.col(amount).cast("decimal(30,2)").alias("amount"))

    parts = F.array(part(F.col("outcome"), "n_first", "first_amount"), part(F.lit("repeated"), "n_again", "again_amount"))
    rows = outcomes.select("source", F.coalesce("n_facts", F.lit(0)).alias("n_facts"), F.explode(parts).alias("part"))
    return rows.where("part.n > 0").groupBy("source", "part.outcome").agg(
        F.sum("part.n").alias("n_payments"), F.sum("part.amount").cast("decimal(30,2)").alias("amount"),
        F.sum(F.col("part.amount") * F.col("n_facts")).cast("decimal(30,2)").alias("booked"))


def unbooked_payments(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every payment row that reached no fact, with its outcome; further copies are 'repeated'."""
    lost = outcomes.where(F.coalesce("n_facts", F.lit(0)) == 0).select(
        *[F.col(c).alias(f"_{c}") for c in INSTALLMENT], "outcome")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in INSTALLMENT]
    return payments.join(lost, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "source", "payment_id", "ref_id", "number", "amount",
        F.when(F.col("copy") > 1, "repeated").otherwise(F.col("outcome")).alias("outcome"))
