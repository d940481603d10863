"""Streaming jobs equal their batch counterparts, across several batches and
a restart. Arrival is simulated by writing the feed rows into a landing
folder in two rounds; the second run resumes from the first run's
checkpoint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from arrears.operators import facts as FA
from arrears.operators import status as ST
from arrears.plans.mart_jobs import build_daily_tasks
from arrears.plans.warehouse_jobs import build_warehouse
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import Warehouse
from arrears.streaming.payment_facts import STREAM_FACT_COLUMNS, PaymentFactStream
from arrears.streaming.sources import feed_stream_path
from arrears.streaming.status_updates import StatusUpdateStream

AS_OF = dt.date(2024, 12, 31)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_payment_stream_equals_batch_facts(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="arrears-test-")
    loan_dir, card_dir = os.path.join(work, "loan_payments"), os.path.join(work, "card_payments")
    loans = feeds.cb_payment_transaction.withColumn("_late", F.col("transaction_id") % 2 == 0)
    cards = feeds.cc_card_payment.withColumn("_late", F.col("payment_id") % 2 == 0)
    # First arrivals, in two files per stream.
    loans.where(~F.col("_late")).drop("_late").repartition(2).write.parquet(loan_dir)
    cards.where(~F.col("_late")).drop("_late").repartition(2).write.parquet(card_dir)
    job = PaymentFactStream(spark, feeds, os.path.join(work, "warehouse"), AS_OF, rows_per_bucket=500)
    job.run(loan_dir, card_dir, max_files_per_trigger=1)
    assert job.buckets > 3
    # Later arrivals (including repeated rows), then a restart on the same checkpoint.
    loans.where(F.col("_late")).drop("_late").repartition(3).write.mode("append").parquet(loan_dir)
    cards.where(F.col("_late")).drop("_late").repartition(3).write.mode("append").parquet(card_dir)
    job = PaymentFactStream(spark, feeds, os.path.join(work, "warehouse"), AS_OF)
    job.run(loan_dir, card_dir, max_files_per_trigger=1)
    # Running again with nothing new changes nothing, also when all totals are merged first.
    job.batches_apart = 2
    job.run(loan_dir, card_dir, max_files_per_trigger=1)
    expected = _sorted(FA.unified_facts(feeds, AS_OF).select(*STREAM_FACT_COLUMNS))
    assert _sorted(job.facts()) == expected
    assert job.merged_until() >= 3 and job.totals(None).count() > 0
    job.write_facts(None)
    assert _sorted(job.facts()) == expected


def test_status_stream_equals_batch_updates(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="arrears-test-")
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    build_warehouse(feeds, wh, dt.datetime(2025, 1, 1))
    tasks = build_daily_tasks(wh, AS_OF)
    expected = _sorted(ST.apply_status_updates(tasks, feeds.task_status_log, AS_OF)
                       .select("national_id", "contract_no", "task_status", "last_change_id"))
    log = feeds.task_status_log
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)")).collect()[0][0]
    landing = os.path.join(work, "status_log")
    # Later-received rows first, so old changes arrive after newer ones.
    log.where(F.col("received_at") > cut).repartition(2).write.parquet(landing)
    job = StatusUpdateStream(wh, AS_OF)
    job.run(landing, max_files_per_trigger=1)
    log.where(F.col("received_at") <= cut).repartition(2).write.mode("append").parquet(landing)
    # Re-delivered rows.
    log.limit(20).write.mode("append").parquet(landing)
    job = StatusUpdateStream(wh, AS_OF)
    job.run(landing, max_files_per_trigger=1)
    assert _sorted(job.current()) == expected


def test_status_stream_keeps_scores_written_between_batches(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="arrears-test-")
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    build_warehouse(feeds, wh, dt.datetime(2025, 1, 1), quarantine=False)
    build_daily_tasks(wh, AS_OF)
    landing = os.path.join(work, "status_log")
    feeds.task_status_log.where("change_id % 2 = 0").write.parquet(landing)
    StatusUpdateStream(wh, AS_OF).run(landing)
    wh.rewrite_snapshot(wh.snapshot(AS_OF).withColumn("config_id", F.lit(2)).withColumn("risk_score", F.lit(1.5)))
    feeds.task_status_log.where("change_id % 2 = 1").write.mode("append").parquet(landing)
    StatusUpdateStream(wh, AS_OF).run(landing)
    assert {tuple(r) for r in wh.snapshot(AS_OF).select("config_id", "risk_score").collect()} == {(2, 1.5)}


def test_streams_start_with_batches_that_hold_nothing_usable(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    work = tempfile.mkdtemp(prefix="arrears-test-")
    # Payments without a loan or statement, and changes for another day or without a status.
    loan_dir, card_dir, log_dir = (os.path.join(work, name) for name in ("loans", "cards", "log"))
    loans, cards, log = feeds.cb_payment_transaction, feeds.cc_card_payment, feeds.task_status_log
    loans.limit(3).withColumn("mortgage_loan_id", F.lit(None).cast("long")).write.parquet(loan_dir)
    cards.limit(3).withColumn("statement_id", F.lit(None).cast("long")).write.parquet(card_dir)
    job = PaymentFactStream(spark, feeds, os.path.join(work, "facts"), AS_OF)
    job.run(loan_dir, card_dir)
    unpaid = feeds.with_feeds(cb_payment_transaction=loans.limit(0), cc_card_payment=cards.limit(0))
    assert _sorted(job.facts()) == _sorted(FA.unified_facts(unpaid, AS_OF).select(*STREAM_FACT_COLUMNS))
    loans.write.mode("append").parquet(loan_dir)
    cards.write.mode("append").parquet(card_dir)
    job.run(loan_dir, card_dir)
    assert _sorted(job.facts()) == _sorted(FA.unified_facts(feeds, AS_OF).select(*STREAM_FACT_COLUMNS))

    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    build_warehouse(feeds, wh, dt.datetime(2025, 1, 1), quarantine=False)
    tasks = build_daily_tasks(wh, AS_OF).select("national_id", "contract_no", "task_status")
    expected = _sorted(ST.apply_status_updates(tasks, log, AS_OF).select("national_id", "contract_no", "task_status", "last_change_id"))
    log.limit(3).withColumn("snapshot_date", F.lit(dt.date(2020, 1, 1))).write.parquet(log_dir)
    updates = StatusUpdateStream(wh, AS_OF)
    updates.run(log_dir)
    assert updates.rejects().count() == 0 and updates.current().where("last_change_id is not null").count() == 0
    log.write.mode("append").parquet(log_dir)
    updates.run(log_dir)
    assert _sorted(updates.current()) == expected


def test_payment_stream_writes_one_file_per_bucket(spark, data_dir):
    root = tempfile.mkdtemp(prefix="arrears-test-")
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    job = PaymentFactStream(spark, feeds, root, AS_OF, rows_per_bucket=500)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        job.run(*(feed_stream_path(spark, feeds.folder, name) for name in ("cb_payment_transaction", "cc_card_payment")))
    finally:
        spark.conf.set(coalesce, "true")
    for path in (job.facts_path, job.totals_path):
        files = [sum(name.endswith(".parquet") for name in names) for _, _, names in os.walk(path)]
        assert max(files) == 1
