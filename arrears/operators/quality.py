"""Data-quality report over the raw feeds.

Each check is a count of failing rows. Checks on one feed's columns share one
scan and one aggregate; orphan checks are anti joins on the reference key;
repeated rows are counted as rows minus distinct rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.dates import is_missing_date, with_parsed_date
from arrears.functions.rows import row_hashes
from arrears.functions.text import ustrip_or_null
from arrears.sources.feeds import Feeds
from arrears.sources.schemas import FEED_SCHEMAS, RAW_BRANCH_COLUMNS, RAW_DATE_COLUMNS

ORPHANS = (
    # (feed, its key columns, referenced feed, referenced columns)
    ("cb_mortgage_loan", ("customer_id",), "cb_customer", ("customer_id",)),
    ("cb_loan_schedule", ("mortgage_loan_id",), "cb_mortgage_loan", ("mortgage_loan_id",)),
    ("cb_payment_transaction", ("mortgage_loan_id", "installment_no"), "cb_loan_schedule",
     ("mortgage_loan_id", "installment_no")),
    ("cc_card_account", ("cc_user_id",), "cc_user", ("cc_user_id",)),
    ("cc_card_statement", ("card_account_id",), "cc_card_account", ("card_account_id",)),
    ("cc_card_payment", ("statement_id",), "cc_card_statement", ("statement_id",)),
)
NATIONAL_ID_FEEDS = ("cb_customer", "cc_user")


def _rows(feed: str, counts: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Unpivot one-row counts into (feed, column_name, check_name, n_rows)."""
    structs = [F.struct(F.lit(feed).alias("feed"), F.lit(col).alias("column_name"),
                        F.lit(check).alias("check_name"), F.col(f"{col}:{check}").cast("long").alias("n_rows"))
               for col, check in checks]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_checks(feeds: Feeds, feed: str) -> DataFrame | None:
    df = feeds.get(feed)
    aggs, checks = [], []
    for col in RAW_DATE_COLUMNS.get(feed, ()):
        df = with_parsed_date(df, col, f"_{col}_parsed")
        missing = is_missing_date(col)
        aggs += [F.count_if(~missing & F.col(f"_{col}_parsed").isNull()).alias(f"{col}:unreadable_date"),
                 F.count_if(missing).alias(f"{col}:missing_date")]
        checks += [(col, "unreadable_date"), (col, "missing_date")]
    if feed in NATIONAL_ID_FEEDS:
        aggs.append(F.count_if(ustrip_or_null("national_id").isNull()).alias("national_id:missing_national_id"))
        checks.append(("national_id", "missing_national_id"))
    if feed in RAW_BRANCH_COLUMNS:
        col = RAW_BRANCH_COLUMNS[feed]
        aliases = F.broadcast(feeds.branch_aliases.select(F.col("raw_code").alias("_alias"), F.lit(True).alias("_known")))
        df = df.withColumn("_branch", ustrip_or_null(col)).join(aliases, F.col("_branch") == F.col("_alias"), "left")
        aggs.append(F.count_if(F.col("_branch").isNotNull() & F.col("_known").isNull()).alias(f"{col}:unknown_branch"))
        checks.append((col, "unknown_branch"))
    if not aggs:
        return None
    return _rows(feed, df.agg(*aggs), checks)


def orphan_checks(feeds: Feeds) -> list[DataFrame]:
    out = []
    for feed, keys, ref, ref_keys in ORPHANS:
        child = feeds.get(feed).groupBy(*keys).agg(F.count("*").alias("_rows"))  # one row per key, however often it occurs
        parent = feeds.get(ref).select(*[F.col(r).alias(k) for k, r in zip(keys, ref_keys)]).distinct()
        missing = child.join(parent, list(keys), "left_anti")
        counts = missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias(f"{keys[0]}:orphan"))
        if len(keys) > 1:
            counts = counts.withColumnRenamed(f"{keys[0]}:orphan", f"{','.join(keys)}:orphan")
        out.append(_rows(feed, counts, [(",".join(keys) if len(keys) > 1 else keys[0], "orphan")]))
    return out


def repeated_rows(feeds: Feeds, feed: str) -> DataFrame:
    df = feeds.get(feed)
    first, second = row_hashes(df.columns)  # only digests are shuffled, not the rows
    dup = df.groupBy(first.alias("_a"), second.alias("_b")).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    counts = dup.agg(F.coalesce(F.sum("_extra"), F.lit(0)).alias("*:repeated_row"))
    return _rows(feed, counts, [("*", "repeated_row")])


def validate_feeds(feeds: Feeds) -> DataFrame:
    parts = [p for feed in FEED_SCHEMAS if (p := column_checks(feeds, feed)) is not None]
    parts += orphan_checks(feeds)
    parts += [repeated_rows(feeds, feed) for feed in FEED_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)
