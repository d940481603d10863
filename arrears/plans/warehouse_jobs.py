"""Warehouse load: dimensions, installment fact, weight seed and load audit."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.operators import dimensions as D
from arrears.operators.facts import attach_contract_owner, derive_facts, quarantined_rows
from arrears.plans.weights import config_history, seed_config
from arrears.session import staged
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import CONFIG, FACT, Warehouse

AUDIT_TABLES = ("dim_branch", "dim_customer", "dim_product", "dim_collector", "dim_date")


def dimension_frames(feeds: Feeds) -> dict[str, DataFrame]:
    return {
        "dim_branch": D.dim_branch(feeds),
        "dim_customer": D.with_key(D.dim_customer(feeds), ["national_id"], "customer_sk"),
        "dim_product": D.with_key(D.dim_product(feeds), ["product_source", "product_code"], "product_sk"),
        "dim_collector": D.dim_collector(feeds),
        "dim_date": D.dim_date(feeds.spark),
    }


def build_warehouse(feeds: Feeds, wh: Warehouse, when: dt.datetime | None = None,
                    as_of: dt.date = S.AS_OF, quarantine: bool = True, by_month: bool = False) -> DataFrame:
    """Full refresh: overwrite the five dimensions and the fact, seed the
    weight history if empty (existing versions and snapshots are kept), write
    rejected rows aside, and return the load audit. With ``by_month`` the facts are
    stored by due month, so that ``update_warehouse`` can rewrite single months."""
    when = when or dt.datetime.now(dt.timezone.utc)
    for name, frame in dimension_frames(feeds).items():
        wh.overwrite(name, frame)
    owned = attach_contract_owner(feeds)
    if quarantine:  # facts and rejected rows are parts of the same installments, which are joined once
        owned = staged(owned, "owned-installments")
    facts = derive_facts(owned, feeds, as_of)
    wh.overwrite_facts_by_month(facts) if by_month else wh.overwrite(FACT, facts)
    if quarantine:
        wh.overwrite("quarantine_fact_rows", quarantined_rows(owned))
    seed_config(wh, when)
    return load_audit(wh)


def load_audit(wh: Warehouse) -> DataFrame:
    """Row counts of the warehouse tables, and fact rows per source system."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in AUDIT_TABLES]
    parts.append(config_history(wh).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(CONFIG).alias("table_name"), "n_rows"))
    fact = wh.table(FACT).agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("product_source") == S.LOAN_SOURCE).alias("loan"),
        F.count_if(F.col("product_source") == S.CARD_SOURCE).alias("card"))
    parts.append(fact.select(F.explode(F.array(
        F.struct(F.lit(FACT).alias("table_name"), F.col("all").alias("n_rows")),
        F.struct(F.lit(f"{FACT}:{S.LOAN_SOURCE}").alias("table_name"), F.col("loan").alias("n_rows")),
        F.struct(F.lit(f"{FACT}:{S.CARD_SOURCE}").alias("table_name"), F.col("card").alias("n_rows")),
    )).alias("r")).select("r.table_name", "r.n_rows"))
    return reduce(DataFrame.unionByName, parts)
