"""An updated warehouse equals a full load, whatever changed in between."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arrears.plans.updates import compare_rows, update_warehouse
from arrears.plans.warehouse_jobs import build_warehouse
from arrears.session import new_run_folder
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import FACT, Warehouse

LOADED = dt.datetime(2025, 1, 1)


def test_repeated_rows_count_each_time(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "a int, b string")
    after = spark.createDataFrame([(1, None), (2, "b"), (3, "b"), (3, "b")], "a int, b string")
    assert compare_rows(before, after) == {"kept": 2, "removed": 2, "added": 2}


def changes(frame):
    return {(r.table_name, r.change): r.n_rows for r in frame.collect()}


def modified_files(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("reverse", [False, True])
def test_update_equals_full_load(spark, data_dir, reverse):
    now = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    # Corrected customers, a withdrawn product, no installment due in 2025, and payments still missing.
    then = now.with_feeds(
        cb_customer=now.cb_customer.where("customer_id % 7 <> 0").withColumn("phone", F.when(F.col("customer_id") % 5 == 0, "1").otherwise(F.col("phone"))),
        cb_loan_schedule=now.cb_loan_schedule.where("not installment_due_date_raw like '%2025%'"),
        cc_card_statement=now.cc_card_statement.where("not payment_due_date_raw like '%2025%'"),
        cb_payment_transaction=now.cb_payment_transaction.where("transaction_id % 50 <> 0"))
    first, second = (now, then) if reverse else (then, now)
    updated, full = (Warehouse(spark, new_run_folder(spark, "test-update")) for _ in range(2))
    build_warehouse(first, updated, LOADED, quarantine=False, by_month=True)
    old = {name: updated.table(name).count() for name in ("dim_customer", FACT)}
    found = changes(update_warehouse(second, updated))
    build_warehouse(second, full, LOADED, quarantine=False)
    for name in ("dim_branch", "dim_customer", "dim_product", "dim_collector", FACT):
        same = compare_rows(full.table(name), updated.table(name))
        assert same == {"kept": full.table(name).count(), "removed": 0, "added": 0}, name
    for name, n in old.items():
        assert found[name, "kept"] + found[name, "removed"] == n
        assert found[name, "kept"] + found[name, "added"] == full.table(name).count()
        assert found[name, "removed"] and found[name, "added"]
    assert found["dim_product", "added"] == found["dim_product", "removed"] == 0

    files = modified_files(updated.root)
    again = changes(update_warehouse(second, updated))
    assert all(not n for (_, change), n in again.items() if change != "kept")
    assert files == {f for f in modified_files(updated.root) if "_staging" not in f} | {f for f in files if "_staging" in f}
