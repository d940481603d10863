"""Declared schemas of the raw feeds.

Every feed is read by column name and cast to these types, never inferred:
identifiers with leading zeros (national ids, phones) stay text, money is
decimal(20,2) and raw dates stay text until the cleansing step parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    "branch_master": _schema(
        ("branch_id", L), ("branch_code_clean", S), ("branch_name", S), ("city", S), ("region", S)),
    "branch_aliases": _schema(("raw_code", S), ("branch_code_clean", S)),
    "collector_staff": _schema(
        ("collector_staff_id", L), ("collector_code", S), ("collector_name", S), ("team", S),
        ("branch_code_raw", S), ("max_daily_cases", I), ("email", S), ("phone", S), ("is_active", I)),
    "cb_customer": _schema(
        ("customer_id", L), ("national_id", S), ("cif", S), ("full_name", S), ("phone", S),
        ("email", S), ("address", S)),
    "cc_user": _schema(
        ("cc_user_id", L), ("national_id", S), ("full_name", S), ("mobile_number", S),
        ("email_address", S), ("address", S)),
    "cb_mortgage_loan": _schema(
        ("mortgage_loan_id", L), ("customer_id", L), ("contract_no", S), ("product_code", S),
        ("branch_code_raw", S), ("total_outstanding", MONEY), ("disbursed_amount", MONEY),
        ("start_date_raw", S), ("term_months", I)),
    "cb_loan_schedule": _schema(
        ("mortgage_loan_id", L), ("installment_no", I), ("installment_due_date_raw", S),
        ("installment_amount", MONEY)),
    "cb_payment_transaction": _schema(
        ("transaction_id", L), ("mortgage_loan_id", L), ("installment_no", I), ("payment_date_raw", S),
        ("payment_amount", MONEY), ("channel", S)),
    "cc_card_account": _schema(
        ("card_account_id", L), ("cc_user_id", L), ("account_no", S), ("card_type", S),
        ("product_type", S), ("issuing_branch_code_raw", S), ("current_balance", MONEY),
        ("credit_limit", MONEY), ("opened_date_raw", S)),
    "cc_card_statement": _schema(
        ("statement_id", L), ("card_account_id", L), ("statement_date_raw", S),
        ("payment_due_date_raw", S), ("minimum_amount_due", MONEY), ("statement_balance", MONEY)),
    "cc_card_payment": _schema(
        ("payment_id", L), ("statement_id", L), ("payment_date_raw", S), ("payment_amount", MONEY)),
    "task_status_log": _schema(
        ("change_id", L), ("snapshot_date", T.DateType()), ("contract_no", S), ("collector_code", S),
        ("new_status", S), ("changed_at", T.TimestampType()), ("received_at", T.TimestampType()),
        ("note", S)),
}

# Raw text columns that hold dates, per feed.
RAW_DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "cb_mortgage_loan": ("start_date_raw",),
    "cb_loan_schedule": ("installment_due_date_raw",),
    "cb_payment_transaction": ("payment_date_raw",),
    "cc_card_account": ("opened_date_raw",),
    "cc_card_statement": ("statement_date_raw", "payment_due_date_raw"),
    "cc_card_payment": ("payment_date_raw",),
}

# Raw branch code columns, per feed.
RAW_BRANCH_COLUMNS: dict[str, str] = {
    "cb_mortgage_loan": "branch_code_raw",
    "cc_card_account": "issuing_branch_code_raw",
    "collector_staff": "branch_code_raw",
}
