"""Installment facts kept current while loan and card payments stream in.

Design (exactly-once by idempotent writes):

- Each micro-batch of payments is totalled per installment key and written
  as its own partition ``epoch=<batch id>`` of a payment-totals table, under
  a hash bucket of the key. A replayed batch (after a restart) has the same
  id and the same rows, so rewriting its partition cannot count a payment
  twice, and Spark's checkpoint guarantees no batch is skipped.
- The fact table is partitioned by the same bucket. After each batch, the
  facts of the buckets it touched are recomputed from the static
  installment rows and the totals of all epochs of those buckets, and only
  those bucket partitions are overwritten: a payment updates its
  installment's row instead of adding one.
- Before the first batch the fact table is initialised with every
  installment and no payments, in as many buckets as its size asks for.
- A run that finds the totals of many batches first adds them up into one
  table of their own, and reads only that and later batches from then on.

The final table equals the batch facts computed with all payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.dates import with_parsed_date
from arrears.operators import facts as FA
from arrears.session import join_path, path_exists
from arrears.sources.feeds import Feeds
from arrears.streaming.sources import read_feed_stream

# Installments per hash bucket of the fact table. A micro-batch rewrites only the
# buckets that its payments touch, so smaller buckets mean smaller rewrites.
ROWS_PER_BUCKET = 100_000
# Batches whose totals are read one by one before they are added up.
BATCHES_APART = 50
KEY = ["source", "ref_id", "installment_no"]
# A batch may hold no usable payment, so tables are read with declared columns rather than those of their files.
TOTALS = ("source string, ref_id long, installment_no int, payment_amount decimal(30,2), payment_date date, n_payments long, "
          "bucket int, epoch int")
FACTS = ("product_source string, contract_no string, installment_no int, national_id string, due_date date, payment_date date, "
         "amount_due long, amount_paid long, amount_remaining long, dpd int, status string, bucket int")
STREAM_FACT_COLUMNS = ("product_source", "contract_no", "installment_no", "national_id", "due_date",
                       "payment_date", "amount_due", "amount_paid", "amount_remaining", "dpd", "status")


def bucket_of(buckets: int, source: str = "source", ref_id: str = "ref_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(source), F.col(ref_id)), F.lit(buckets)).cast("int")


def payment_events(loan: DataFrame, card: DataFrame) -> DataFrame:
    """Both payment streams in one shape keyed like the installments."""
    loan_rows = loan.select(F.lit(S.LOAN_SOURCE).alias("source"), F.col("mortgage_loan_id").alias("ref_id"),
                            "installment_no", "payment_date_raw", "payment_amount")
    card_rows = card.select(F.lit(S.CARD_SOURCE).alias("source"), F.col("statement_id").alias("ref_id"),
                            F.lit(None).cast("int").alias("installment_no"), "payment_date_raw", "payment_amount")
    return loan_rows.unionByName(card_rows)


def batch_totals(events: DataFrame) -> DataFrame:
    keyed = events.where(F.col("ref_id").isNotNull() & (
        (F.col("source") == S.CARD_SOURCE) | F.col("installment_no").isNotNull()))
    keyed = with_parsed_date(keyed, "payment_date_raw", "_paid_on")
    return keyed.groupBy(*KEY).agg(F.sum("payment_amount").alias("payment_amount"),
                                   F.max("_paid_on").alias("payment_date"),
                                   F.count(F.lit(1)).alias("n_payments"))


class PaymentFactStream:
    def __init__(self, spark: SparkSession, feeds: Feeds, root: str, as_of: dt.date = S.AS_OF,
                 rows_per_bucket: int = ROWS_PER_BUCKET, batches_apart: int = BATCHES_APART):
        self.spark = spark
        self.rows_per_bucket = rows_per_bucket
        self.batches_apart = batches_apart
        self.feeds = feeds
        self.as_of = as_of
        self.totals_path = join_path(root, "stream_payment_totals")
        self.installments_path = join_path(root, "stream_installments")
        self.facts_path = join_path(root, "stream_fact_debt_installment")
        self.first_write = join_path(root, "stream_fact_first_write")  # written once the first facts are complete
        self.merged_path = join_path(root, "stream_merged_totals")
        self.merges_path = join_path(root, "stream_merges")  # last batch of every finished merge
        self.checkpoint = join_path(root, "_checkpoint")

    @property
    def buckets(self) -> int:
        """The number of buckets, fixed by the first write."""
        return self.spark.read.schema("buckets int").parquet(self.first_write).first().buckets

    # static side ----------------------------------------------------------
    def installments(self, buckets: list[int] | None) -> DataFrame:
        """Owned installment rows without payments, stored by bucket; only the given buckets are read."""
        rows = self.spark.read.parquet(self.installments_path)
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    def merged_until(self) -> int:
        """Number of the last batch in the merged totals; -1 if there are none."""
        if not path_exists(self.spark, self.merges_path):
            return -1
        return self.spark.read.schema("epoch int").parquet(self.merges_path).agg(F.max("epoch")).first()[0]

    def totals(self, buckets: list[int] | None) -> DataFrame | None:
        """Payment totals over every processed batch, per installment key."""
        if not path_exists(self.spark, self.totals_path):
            return None
        merged = self.merged_until()
        stored = self.spark.read.schema(TOTALS).parquet(self.totals_path).where(F.col("epoch") > merged)
        if merged >= 0:
            stored = stored.unionByName(self.spark.read.schema(TOTALS).parquet(join_path(self.merged_path, f"until={merged}")))
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))
        return stored.groupBy(*KEY, "bucket").agg(F.sum("payment_amount").cast("decimal(30,2)").alias("payment_amount"),
                                                  F.max("payment_date").alias("payment_date")).drop("bucket")

    def merge_totals(self) -> None:
        """Add up the totals of all batches so far if they have become many. An unfinished merge is not used, but done again."""
        if not path_exists(self.spark, self.totals_path):
            return
        apart = self.spark.read.schema(TOTALS).parquet(self.totals_path).where(F.col("epoch") > self.merged_until()) \
            .agg(F.count_distinct("epoch"), F.max("epoch")).first()
        if apart[0] > self.batches_apart:
            (self.totals(None).withColumn("bucket", bucket_of(self.buckets)).repartition("bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(join_path(self.merged_path, f"until={apart[1]}")))
            self.spark.createDataFrame([(apart[1],)], "epoch int").write.mode("append").parquet(self.merges_path)

    def facts_for(self, buckets: list[int] | None) -> DataFrame:
        inst = self.installments(buckets)
        totals = self.totals(buckets)
        if totals is None:
            paid = (inst.withColumn("payment_amount", F.lit(None).cast("decimal(30,2)"))
                    .withColumn("payment_date", F.lit(None).cast("date")))
        else:
            t = totals.select(*[F.col(c).alias(f"_t_{c}") for c in totals.columns])
            # Card payments name a statement, which is one installment; loan payments name the installment too.
            number, paid_number = (F.when(F.col(source) == S.CARD_SOURCE, 0).otherwise(F.col(no)) for source, no in (
                ("source", "installment_no"), ("_t_source", "_t_installment_no")))
            match = ((F.col("source") == F.col("_t_source")) & (F.col("ref_id") == F.col("_t_ref_id"))
                     & (number == paid_number))
            paid = (inst.join(t, match, "left")
                    .withColumnRenamed("_t_payment_amount", "payment_amount")
                    .withColumnRenamed("_t_payment_date", "payment_date")
                    .drop("_t_source", "_t_ref_id", "_t_installment_no"))
        return FA.derive_facts(paid, self.feeds, self.as_of, keep=("bucket",))

    def write_facts(self, buckets: list[int] | None) -> None:
        """Overwrite the fact partitions of the given buckets (all when None)."""
        (self.facts_for(buckets).repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.facts_path))

    # stream side ----------------------------------------------------------
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        totals = (batch_totals(batch).withColumn("bucket", bucket_of(self.buckets))
                  .withColumn("epoch", F.lit(int(epoch_id))))
        # Rows of a bucket go together, or every task would write a file into every bucket.
        (totals.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "epoch").parquet(self.totals_path))
        touched = [r[0] for r in self.spark.read.schema(TOTALS).parquet(self.totals_path)
                   .where(F.col("epoch") == int(epoch_id)).select("bucket").distinct().collect()]
        if touched:
            self.write_facts(sorted(touched))

    def run(self, loan_path: str, card_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop (restartable)."""
        if not path_exists(self.spark, join_path(self.first_write, "_SUCCESS")):
            rows = self.feeds.cb_loan_schedule.count() + self.feeds.cc_card_statement.count()
            buckets = 1 + rows // self.rows_per_bucket
            (FA.unpaid_owned(self.feeds).withColumn("bucket", bucket_of(buckets)).repartition("bucket").write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(self.installments_path))
            self.write_facts(None)
            self.spark.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(self.first_write)
        self.merge_totals()
        loan = read_feed_stream(self.spark, loan_path, "cb_payment_transaction", max_files_per_trigger)
        card = read_feed_stream(self.spark, card_path, "cc_card_payment", max_files_per_trigger)
        query = (payment_events(loan, card).writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def facts(self) -> DataFrame:
        return self.spark.read.schema(FACTS).parquet(self.facts_path).select(*STREAM_FACT_COLUMNS)
