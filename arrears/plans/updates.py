"""Bring a stored warehouse up to date with the feeds by rewriting only what changed.

The result equals a full load, whatever changed in between. Dimensions are compared
as a whole and replaced if they differ. The fact table is stored by due month: each
month's rows are summed up in a digest, and only months whose digest changed are
compared row by row and written. Weight history and task snapshots
are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rows import row_hashes
from arrears.operators.facts import unified_facts
from arrears.plans.warehouse_jobs import dimension_frames
from arrears.session import staged
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import DUE_MONTH, FACT, Warehouse, with_due_month

CHANGES = ("kept", "removed", "added")
# Columns that follow from a row's place or from other columns; a row that differs only there counts as kept.
DERIVED = {"dim_customer": ("customer_sk",), "dim_product": ("product_sk",), "dim_collector": ("collector_staff_id", "branch_sk")}


def compare_rows(before: DataFrame, after: DataFrame) -> dict[str, int]:
    """How many rows two versions of a table share, and how many only one of them has; repeated rows count each time."""
    columns = before.columns
    both = before.withColumn("side", F.lit(0)).unionByName(after.select(*columns).withColumn("side", F.lit(1)))
    old, new = F.count_if(F.col("side") == 0), F.count_if(F.col("side") == 1)
    counted = both.groupBy(*columns).agg(old.alias("m"), new.alias("n"))
    row = counted.agg(F.sum(F.least("m", "n")), F.sum(F.greatest(F.col("m") - F.col("n"), F.lit(0))),
                      F.sum(F.greatest(F.col("n") - F.col("m"), F.lit(0)))).first()
    return {change: n or 0 for change, n in zip(CHANGES, row)}


def month_digests(facts: DataFrame) -> dict[int, tuple]:
    """Row count and two sums of row hashes per due month; the calendar bounds the number of months."""
    columns = [c for c in facts.columns if c != DUE_MONTH]
    sums = [F.sum(digest.cast("decimal(38,0)")) for digest in row_hashes(columns)]
    return {row[0]: tuple(row)[1:] for row in facts.groupBy(DUE_MONTH).agg(F.count("*"), *sums).collect()}


def update_dimension(wh: Warehouse, name: str, frame: DataFrame) -> dict[str, int]:
    """Replace a stored dimension if the new rows differ from it."""
    path = wh.staging_path(name)
    frame.write.parquet(path)
    new, stored = wh.spark.read.parquet(path), wh.table(name)
    changes = compare_rows(stored, new)
    if changes["removed"] or changes["added"]:
        if name in DERIVED:
            changes = compare_rows(stored.drop(*DERIVED[name]), new.drop(*DERIVED[name]))
        wh.overwrite(name, new)
    return changes


def update_facts(wh: Warehouse, facts: DataFrame) -> dict[str, int]:
    """Rewrite the months of the stored fact table in which ``facts`` differ from it."""
    facts, stored = staged(with_due_month(facts), "new-facts"), wh.facts_by_month()
    before, after = month_digests(stored), month_digests(facts)
    changed = sorted(month for month in before.keys() | after.keys() if before.get(month) != after.get(month))
    kept = sum(before[month][0] for month in before if month not in changed)
    if not changed:
        return {"kept": kept, "removed": 0, "added": 0}
    new = facts.where(F.col(DUE_MONTH).isin(changed))
    changes = compare_rows(stored.where(F.col(DUE_MONTH).isin(changed)), new)
    wh.replace_fact_months(new, [month for month in changed if month not in after])
    return changes | {"kept": changes["kept"] + kept}


def update_warehouse(feeds: Feeds, wh: Warehouse, as_of: dt.date = S.AS_OF) -> DataFrame:
    """(table_name, change, n_rows): rows kept, removed and added per table, after bringing the tables to the feeds.

    The warehouse must have been loaded with its facts stored by month. An
    interrupted update is finished by running it again.
    """
    changes = {name: update_dimension(wh, name, frame) for name, frame in dimension_frames(feeds).items()}
    changes[FACT] = update_facts(wh, unified_facts(feeds, as_of))
    return wh.spark.createDataFrame([(name, change, n) for name, counts in changes.items() for change, n in counts.items()],
                                    "table_name string, change string, n_rows long")
