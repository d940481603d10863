"""The installment fact: loan installments and card statements with their
payments, holder, product, branch, amounts, days past due and status.

Plan shape (per source): payments are totalled first (a hash aggregate with
map-side partial aggregation, so a loan holding a tenth of all payments is
collapsed before the shuffle), then joined to the schedule or statements on
their own key, then to the contract and holder. Branch reference data is the
only broadcast side; all other joins are left to the planner and AQE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.dates import date_key, with_parsed_date
from arrears.functions.rules import days_past_due, installment_status, whole_vnd
from arrears.functions.text import ustrip_or_null
from arrears.operators.cleansing import with_branch
from arrears.sources.feeds import Feeds

FACT_COLUMNS = (
    "product_source", "contract_no", "installment_no", "national_id", "product_code",
    "branch_code_clean", "due_date", "payment_date", "amount_due", "amount_paid",
    "amount_remaining", "dpd", "status", "total_outstanding",
)

LOAN_PRODUCT_CODES = tuple(code for code, _ in S.LOAN_PRODUCTS)


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------

def _totals(payments: DataFrame, keys: list[str]) -> DataFrame:
    keep = payments.where(F.col(keys[0]).isNotNull())
    for k in keys[1:]:
        keep = keep.where(F.col(k).isNotNull())
    keep = with_parsed_date(keep, "payment_date_raw", "_paid_on")
    return keep.groupBy(*keys).agg(
        F.sum("payment_amount").alias("payment_amount"),
        F.max("_paid_on").alias("payment_date"),
        F.count(F.lit(1)).alias("n_payments"),
    )


def with_totals(rows: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Attach payment totals to installments or statements, by a merge join.

    The planner judges totals by the size of the compressed payment files and
    would send every node tables that are many times larger than that.
    """
    return rows.join(totals.hint("merge"), keys, "left")


def known_by(feeds: Feeds, day: dt.date) -> Feeds:
    """The feeds without payments dated after a day; undated payments stay."""
    def known(payments: DataFrame) -> DataFrame:
        dated = with_parsed_date(payments, "payment_date_raw", "_paid_on")
        return dated.where(F.col("_paid_on").isNull() | (F.col("_paid_on") <= F.lit(day))).drop("_paid_on")

    return feeds.with_feeds(cb_payment_transaction=known(feeds.cb_payment_transaction),
                            cc_card_payment=known(feeds.cc_card_payment))


def loan_payment_totals(feeds: Feeds) -> DataFrame:
    """Per (mortgage_loan_id, installment_no): summed amount, latest readable date, row count."""
    return _totals(feeds.cb_payment_transaction, ["mortgage_loan_id", "installment_no"])


def card_payment_totals(feeds: Feeds) -> DataFrame:
    """Per statement_id: summed amount, latest readable date, row count."""
    return _totals(feeds.cc_card_payment, ["statement_id"])


def payment_totals(feeds: Feeds) -> DataFrame:
    loan = loan_payment_totals(feeds).select(
        F.lit(S.LOAN_SOURCE).alias("source"), F.col("mortgage_loan_id").alias("ref_id"),
        "installment_no", "payment_amount", "payment_date", "n_payments")
    card = card_payment_totals(feeds).select(
        F.lit(S.CARD_SOURCE).alias("source"), F.col("statement_id").alias("ref_id"),
        F.lit(None).cast("int").alias("installment_no"), "payment_amount", "payment_date",
        "n_payments")
    return loan.unionByName(card)


# --------------------------------------------------------------------------
# Installments and statements
# --------------------------------------------------------------------------

def number_statements(feeds: Feeds) -> DataFrame:
    """Number each account's statements from 1 by statement date (unreadable
    dates last, then statement_id). Accounts hold at most a year of monthly
    statements, so the per-account window is small."""
    order = Window.partitionBy("card_account_id").orderBy(
        F.col("statement_date").asc_nulls_last(), F.col("statement_id").asc())
    return (with_parsed_date(feeds.cc_card_statement, "statement_date_raw", "statement_date")
            .withColumn("installment_no", F.row_number().over(order).cast("int")))


def loan_schedule_rows(feeds: Feeds) -> DataFrame:
    """Schedule rows (repeats kept) with parsed due date, before payments."""
    return (with_parsed_date(feeds.cb_loan_schedule, "installment_due_date_raw", "due_date")
            .select(F.lit(S.LOAN_SOURCE).alias("source"), F.col("mortgage_loan_id").alias("ref_id"),
                    "installment_no", "due_date", F.col("installment_amount").alias("amount_due_raw")))


def card_statement_rows(feeds: Feeds) -> DataFrame:
    """Numbered statements with parsed due date, before payments."""
    return (with_parsed_date(number_statements(feeds), "payment_due_date_raw", "due_date")
            .select(F.lit(S.CARD_SOURCE).alias("source"), F.col("statement_id").alias("ref_id"),
                    "installment_no", "due_date", F.col("minimum_amount_due").alias("amount_due_raw"),
                    "card_account_id"))


def loan_installments(feeds: Feeds) -> DataFrame:
    """Schedule rows with payment totals attached."""
    totals = loan_payment_totals(feeds).select(
        F.col("mortgage_loan_id").alias("ref_id"), "installment_no", "payment_amount", "payment_date")
    return with_totals(loan_schedule_rows(feeds), totals, ["ref_id", "installment_no"])


def card_installments(feeds: Feeds) -> DataFrame:
    """Statements (numbered) with payment totals attached."""
    totals = card_payment_totals(feeds).select(
        F.col("statement_id").alias("ref_id"), "payment_amount", "payment_date")
    return with_totals(card_statement_rows(feeds), totals, ["ref_id"])


def match_payments(feeds: Feeds) -> DataFrame:
    cols = ["source", "ref_id", "installment_no", "due_date", "payment_amount", "payment_date"]
    return loan_installments(feeds).select(*cols).unionByName(card_installments(feeds).select(*cols))


# --------------------------------------------------------------------------
# Contract and holder
# --------------------------------------------------------------------------

OWNED_COLUMNS = ("source", "ref_id", "installment_no", "contract_no", "product_code", "branch_raw",
                 "balance", "national_id", "due_date", "amount_due_raw")
PAYMENT_COLUMNS = ("payment_amount", "payment_date")


def attach_loan_owner(rows: DataFrame, feeds: Feeds) -> DataFrame:
    """Loan rows with contract and holder. Repeated loan or customer rows
    multiply installment rows; unmatched keys give nulls."""
    owners = (feeds.cb_mortgage_loan.select(
                  F.col("mortgage_loan_id").alias("ref_id"), "customer_id", "contract_no",
                  "product_code", F.col("branch_code_raw").alias("branch_raw"),
                  F.col("total_outstanding").alias("balance"))
              .join(feeds.cb_customer.select("customer_id", F.col("national_id").alias("_nid")),
                    "customer_id", "left"))
    extra = [c for c in rows.columns if c not in OWNED_COLUMNS]
    return (rows.join(owners, "ref_id", "left")
            .withColumn("national_id", ustrip_or_null("_nid"))
            .select(*OWNED_COLUMNS, *extra))


def attach_card_owner(rows: DataFrame, feeds: Feeds) -> DataFrame:
    """Card rows with account and holder; the account number is the contract."""
    owners = (feeds.cc_card_account.select(
                  "card_account_id", "cc_user_id", F.col("account_no").alias("contract_no"),
                  F.concat(F.col("card_type"), F.lit(":"), F.col("product_type")).alias("product_code"),
                  F.col("issuing_branch_code_raw").alias("branch_raw"),
                  F.col("current_balance").alias("balance"))
              .join(feeds.cc_user.select("cc_user_id", F.col("national_id").alias("_nid")),
                    "cc_user_id", "left"))
    extra = [c for c in rows.columns if c not in OWNED_COLUMNS and c != "card_account_id"]
    return (rows.join(owners, "card_account_id", "left")
            .withColumn("national_id", ustrip_or_null("_nid"))
            .select(*OWNED_COLUMNS, *extra))


def loan_owned(feeds: Feeds) -> DataFrame:
    return attach_loan_owner(loan_installments(feeds), feeds)


def card_owned(feeds: Feeds) -> DataFrame:
    return attach_card_owner(card_installments(feeds), feeds)


def unpaid_owned(feeds: Feeds) -> DataFrame:
    """Owned installment rows of both systems without payment columns."""
    return attach_loan_owner(loan_schedule_rows(feeds), feeds).unionByName(
        attach_card_owner(card_statement_rows(feeds), feeds))


def attach_contract_owner(feeds: Feeds) -> DataFrame:
    return loan_owned(feeds).unionByName(card_owned(feeds))


# --------------------------------------------------------------------------
# Resolution, rejection and derivation
# --------------------------------------------------------------------------

def customer_resolves() -> F.Column:
    """The holder's national id is in dim_customer.

    dim_customer holds every non-empty stripped national id of both holder
    feeds, and a row's national_id is taken from one of those feeds, so the
    test is equivalent to a non-null id and needs no join.
    """
    return F.col("national_id").isNotNull()


def product_resolves() -> F.Column:
    """(source, product_code) is in dim_product, matched exactly.

    Loan codes must be one of the fixed loan products as typed; a card code is
    built from its account's (card_type, product_type), which dim_product
    lists whenever both parts are present.
    """
    return (F.when(F.col("source") == S.LOAN_SOURCE, F.col("product_code").isin(*LOAN_PRODUCT_CODES))
            .otherwise(F.col("product_code").isNotNull()))


def within_calendar_expr(start: dt.date = S.CALENDAR_START, end: dt.date = S.CALENDAR_END) -> F.Column:
    return F.col("due_date").between(F.lit(start), F.lit(end))


def rejection_reason(start: dt.date = S.CALENDAR_START, end: dt.date = S.CALENDAR_END) -> F.Column:
    """First reason a row does not become a fact, or null when it does."""
    return (F.when(~customer_resolves(), F.lit("no_customer"))
            .when(~F.coalesce(product_resolves(), F.lit(False)), F.lit("no_product"))
            .when(F.col("due_date").isNull(), F.lit("no_due_date"))
            .when(~within_calendar_expr(start, end), F.lit("outside_calendar")))


def resolve_keys(owned: DataFrame, feeds: Feeds) -> DataFrame:
    out = with_branch(owned, "branch_raw", feeds, code_col="_code")
    return out.select(
        "source", "ref_id", "installment_no",
        F.when(customer_resolves(), F.col("national_id")).alias("customer_key"),
        F.when(F.coalesce(product_resolves(), F.lit(False)), F.col("product_code")).alias("product_key"),
        "branch_id")


def derive_facts(owned: DataFrame, feeds: Feeds, as_of: dt.date = S.AS_OF,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows that resolve and fall in the calendar, as typed facts (plus the
    ``keep`` columns)."""
    kept = owned.where(rejection_reason().isNull())
    kept = with_branch(kept, "branch_raw", feeds, id_col=None)
    return kept.select(*keep,
        F.col("source").alias("product_source"), "contract_no",
        F.col("installment_no").cast("int").alias("installment_no"), "national_id", "product_code",
        "branch_code_clean", "due_date", "payment_date",
        whole_vnd("amount_due_raw").alias("amount_due"),
        whole_vnd("payment_amount").alias("amount_paid"),
        whole_vnd("balance").alias("total_outstanding"),
    ).transform(lambda df: with_measures(df, as_of)).select(*FACT_COLUMNS, *keep)


def with_measures(facts: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """(Re)derive remaining amount, days past due and status as of a date.

    These depend only on the row's own dates and amounts, so a mart for any
    reporting date can be built from one stored fact table.
    """
    return (facts
            .withColumn("amount_remaining",
                        F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0)).cast("long"))
            .withColumn("dpd", days_past_due("due_date", "payment_date", as_of))
            .withColumn("status", installment_status("due_date", "payment_date", "amount_due",
                                                     "amount_paid", as_of)))


def loan_facts(feeds: Feeds, as_of: dt.date = S.AS_OF) -> DataFrame:
    return derive_facts(loan_owned(feeds), feeds, as_of)


def card_facts(feeds: Feeds, as_of: dt.date = S.AS_OF) -> DataFrame:
    return derive_facts(card_owned(feeds), feeds, as_of)


def unified_facts(feeds: Feeds, as_of: dt.date = S.AS_OF) -> DataFrame:
    """Bag union of loan facts and card facts (one plan for both sources)."""
    return derive_facts(attach_contract_owner(feeds), feeds, as_of)


def quarantined_rows(owned: DataFrame) -> DataFrame:
    """Every owned row that does not become a fact, with its first failing reason."""
    return (owned.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select("source", "ref_id", F.col("installment_no").cast("int").alias("installment_no"),
                    "contract_no", "national_id", "reason"))


def resolution_counts(owned: DataFrame) -> DataFrame:
    """Per source: input rows, rows that resolve, and resolved rows inside the calendar."""
    resolved = customer_resolves() & F.coalesce(product_resolves(), F.lit(False)) & \
        F.col("due_date").isNotNull()
    return owned.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(resolved).alias("rows_resolved"),
        F.count_if(resolved & within_calendar_expr()).alias("rows_in_calendar"),
    )


def date_keys(matched: DataFrame) -> DataFrame:
    return matched.select("source", "ref_id", "installment_no",
                          date_key("due_date").alias("due_date_sk"),
                          date_key("payment_date").alias("payment_date_sk"))
