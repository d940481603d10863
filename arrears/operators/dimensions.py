"""Dimension builders: branch, customer, product, collector and date.

Dimensions are rebuilt in full on every warehouse load. Keys:
- dim_branch: branch_sk = branch_id (branch 1 is the default branch);
- dim_collector: collector_sk = rank of collector_staff_id (roster order
  drives collector allocation), computed with a distributed ordinal;
- dim_customer and dim_product: the position of the natural key in order,
  unique and stable across reruns on the same feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.text import ustrip_or_null
from arrears.operators.cleansing import with_branch
from arrears.operators.ordinals import ordinal
from arrears.session import checkpoint_root
from arrears.sources.feeds import Feeds


def dim_branch(feeds: Feeds) -> DataFrame:
    return feeds.branch_master.select(
        F.col("branch_id").cast("int").alias("branch_sk"), "branch_code_clean", "branch_name",
        "city", "region")


def latest_records(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One record per stripped, non-empty national_id: the row with the highest id.

    A hash aggregate of ``max(struct(id, ...))`` keeps map-side partial
    aggregation, so one national id with very many rows cannot pile up in a
    single task. Rows equal in id are copies, so ties are harmless.
    """
    keyed = df.withColumn("_nid", ustrip_or_null("national_id")).where(F.col("_nid").isNotNull())
    best = keyed.groupBy("_nid").agg(F.max(F.struct(id_col, *cols)).alias("_r"))
    return best.select(F.col("_nid").alias("national_id"), F.col(f"_r.{id_col}").alias(id_col),
                       *[F.col(f"_r.{c}").alias(c) for c in cols])


def loan_customer_records(feeds: Feeds) -> DataFrame:
    return latest_records(feeds.cb_customer, "customer_id",
                          ["cif", "full_name", "phone", "email", "address"])


def card_customer_records(feeds: Feeds) -> DataFrame:
    return latest_records(feeds.cc_user, "cc_user_id",
                          ["full_name", "mobile_number", "email_address", "address"])


def dedupe_customers(feeds: Feeds) -> DataFrame:
    loan = loan_customer_records(feeds).select(
        F.lit(S.LOAN_SOURCE).alias("source"), "national_id",
        F.col("customer_id").alias("source_id"), "full_name", "phone")
    card = card_customer_records(feeds).select(
        F.lit(S.CARD_SOURCE).alias("source"), "national_id",
        F.col("cc_user_id").alias("source_id"), "full_name",
        F.col("mobile_number").alias("phone"))
    return loan.unionByName(card)


def dim_customer(feeds: Feeds) -> DataFrame:
    """One person per national id; the whole loan-side record wins when present.

    Both sides are aggregated by national_id, so the full outer join reuses
    their hash partitioning and adds no shuffle.
    """
    loan = loan_customer_records(feeds).alias("l")
    card = card_customer_records(feeds).alias("c")
    has_loan = F.col("l.customer_id").isNotNull()
    has_card = F.col("c.cc_user_id").isNotNull()
    joined = loan.join(card, F.col("l.national_id") == F.col("c.national_id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("l.national_id"), F.col("c.national_id")).alias("national_id"),
        F.when(has_loan, F.col("l.full_name")).otherwise(F.col("c.full_name")).alias("full_name"),
        F.when(has_loan, F.col("l.phone")).otherwise(F.col("c.mobile_number")).alias("phone"),
        F.when(has_loan, F.col("l.email")).otherwise(F.col("c.email_address")).alias("email"),
        F.when(has_loan, F.col("l.address")).otherwise(F.col("c.address")).alias("address"),
        has_loan.cast("int").alias("has_mortgage"),
        has_card.cast("int").alias("has_credit_card"),
        F.col("l.cif").alias("source_cif"),
        F.col("c.cc_user_id").alias("source_cc_user_id"),
    )


def dim_product(feeds: Feeds) -> DataFrame:
    """Fixed loan products plus one product per distinct card (type, product type)."""
    spark = feeds.spark
    loans = spark.createDataFrame(
        [(S.LOAN_SOURCE, code, name, None) for code, name in S.LOAN_PRODUCTS],
        "product_source string, product_code string, product_name string, card_type string")
    cards = (feeds.cc_card_account.select("card_type", "product_type")
             .where(F.col("card_type").isNotNull() & F.col("product_type").isNotNull())
             .distinct()
             .select(F.lit(S.CARD_SOURCE).alias("product_source"),
                     F.concat("card_type", F.lit(":"), "product_type").alias("product_code"),
                     F.concat("card_type", F.lit(" "), "product_type").alias("product_name"),
                     "card_type"))
    return loans.unionByName(cards)


def dim_collector(feeds: Feeds) -> DataFrame:
    """Staff roster with branches resolved (unknown gives branch 1); inactive staff kept."""
    staff = with_branch(feeds.collector_staff, "branch_code_raw", feeds, id_col="branch_id")
    staff = ordinal(staff, ["collector_staff_id"], "collector_sk")
    return staff.select(
        F.col("collector_sk").cast("int").alias("collector_sk"), "collector_code", "collector_name",
        "team", "branch_code_clean", "max_daily_cases", "email", "phone", "is_active",
        "collector_staff_id", F.col("branch_id").alias("branch_sk"))


def dim_date(spark, start: dt.date = S.CALENDAR_START, end: dt.date = S.CALENDAR_END) -> DataFrame:
    """One row per calendar day with ISO weekday (Monday 1); no holidays."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    dow = (F.weekday("full_date") + 1).cast("int")
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
        .cast("int").alias("date_sk"),
        "full_date",
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.month("full_date").cast("int").alias("month"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.year("full_date").cast("int").alias("year"),
        (dow >= 6).cast("int").alias("is_weekend"),
        (dow < 6).cast("int").alias("is_working_day"),
    )


def with_key(dimension: DataFrame, natural_key: list[str], name: str) -> DataFrame:
    """Add the surrogate key ``name``: the position of the row's natural key in order, from 1.

    Keys are unique and the same for every load of the same feeds. The rows are
    stored first, so that numbering does not compute them again.
    """
    checkpoint_root(dimension.sparkSession)
    dimension = dimension.checkpoint()
    return dimension.join(ordinal(dimension.select(*natural_key), natural_key, name), natural_key)


def surrogate_keys(feeds: Feeds) -> DataFrame:
    branch = dim_branch(feeds).select(
        F.lit("dim_branch").alias("table_name"), F.col("branch_code_clean").alias("natural_key"),
        F.col("branch_sk").cast("long").alias("surrogate"))
    collector = dim_collector(feeds).select(
        F.lit("dim_collector").alias("table_name"), F.col("collector_code").alias("natural_key"),
        F.col("collector_sk").cast("long").alias("surrogate"))
    product = ordinal(dim_product(feeds).select("product_source", "product_code"), ["product_source", "product_code"],
                      "surrogate").select(
        F.lit("dim_product").alias("table_name"),
        F.concat("product_source", F.lit(":"), "product_code").alias("natural_key"), "surrogate")
    customer = ordinal(dim_customer(feeds).select("national_id"), ["national_id"], "surrogate").select(
        F.lit("dim_customer").alias("table_name"), F.col("national_id").alias("natural_key"), "surrogate")
    return branch.unionByName(collector).unionByName(product).unionByName(customer)


def insert_if_absent(stored: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows of ``batch`` to append to ``stored``: per new natural key, the
    batch row that comes first in ``order_col`` order. Stored rows win, so
    applying the same batch again adds nothing."""
    cols = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(F.min(F.struct(order_col, *[c for c in cols if c != order_col])).alias("_r"))
    first = first.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    return first.join(stored.select(*keys), keys, "left_anti")
