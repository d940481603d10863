"""Cleansing of raw texts: dates and branch codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.dates import with_parsed_date
from arrears.functions.text import ustrip_or_null
from arrears.sources.feeds import Feeds
from arrears.sources.schemas import RAW_BRANCH_COLUMNS, RAW_DATE_COLUMNS

DEFAULT_BRANCH_ID = 1


def standardize_dates(feeds: Feeds) -> DataFrame:
    """One row per distinct non-null raw date text of the loan and card feeds,
    with the date it parses to (null when unreadable).

    Each feed's texts are de-duplicated before the union, so the shuffle
    carries distinct values only.
    """
    parts = [
        feeds.get(feed).select(F.col(col).alias("raw_text")).where(F.col("raw_text").isNotNull())
        for feed, cols in RAW_DATE_COLUMNS.items() for col in cols
    ]
    texts = reduce(DataFrame.unionByName, parts).distinct()
    return with_parsed_date(texts, "raw_text", "parsed_date")


def branch_tables(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Broadcastable lookups: alias spelling -> clean code, clean code -> id,
    and the default branch's code (a scalar subquery). Branch reference data
    is a fixed, small list (six branches, four spellings each), so
    broadcasting it is safe."""
    aliases = F.broadcast(feeds.branch_aliases.select(
        F.col("raw_code").alias("_br_alias"), F.col("branch_code_clean").alias("_br_alias_clean")))
    master = F.broadcast(feeds.branch_master.select(
        F.col("branch_id").alias("_br_id"), F.col("branch_code_clean").alias("_br_code")))
    default = (feeds.branch_master.where(F.col("branch_id") == DEFAULT_BRANCH_ID)
               .select("branch_code_clean").scalar())
    return aliases, master, default


def with_branch(df: DataFrame, raw_col: str, feeds: Feeds, *, code_col: str = "branch_code_clean",
                id_col: str | None = "branch_id", canonical_col: str | None = None) -> DataFrame:
    """Resolve a raw branch column.

    Adds ``code_col`` (the branch master code of the resolved branch; unknown,
    null and blank codes give the default branch's code) and ``id_col`` (the
    master id, default 1). ``canonical_col``, when given, receives the clean
    code before the master lookup: unknown codes pass through unchanged there.
    Alias matching is exact and case-sensitive after stripping.
    """
    aliases, master, default = branch_tables(feeds)
    out = (df.withColumn("_br_raw", ustrip_or_null(raw_col))
           .join(aliases, F.col("_br_raw") == F.col("_br_alias"), "left")
           .withColumn("_br_candidate", F.coalesce("_br_alias_clean", "_br_raw"))
           .join(master, F.col("_br_candidate") == F.col("_br_code"), "left")
           .withColumn("_br_default", default))
    if canonical_col:
        out = out.withColumn(canonical_col, F.coalesce("_br_candidate", "_br_default"))
    out = out.withColumn(code_col, F.coalesce("_br_code", "_br_default"))
    if id_col:
        out = out.withColumn(id_col, F.coalesce("_br_id", F.lit(DEFAULT_BRANCH_ID).cast("long")))
    return out.drop("_br_raw", "_br_alias", "_br_alias_clean", "_br_candidate", "_br_id",
                    "_br_code", "_br_default")


def canonicalize_branches(feeds: Feeds) -> DataFrame:
    """One row per distinct raw branch code of loans, card accounts and staff
    (null as one row), with its clean code and branch id."""
    parts = [feeds.get(feed).select(F.col(col).alias("raw_code"))
             for feed, col in RAW_BRANCH_COLUMNS.items()]
    codes = reduce(DataFrame.unionByName, parts).distinct()
    resolved = with_branch(codes, "raw_code", feeds, code_col="_master_code",
                           canonical_col="branch_code_clean")
    return resolved.select("raw_code", "branch_code_clean", "branch_id")
