"""The stored warehouse: dimension, fact, weight-history and mart tables as
Parquet folders under one root.

- Dimensions and the fact are replaced whole on each load (overwrite).
- The weight history is append-only.
- The task mart is partitioned by snapshot_date; a rebuild overwrites only the
  partitions it writes (dynamic partition overwrite), so other dates stay.
- A job that rewrites a partition from that same partition's rows (re-scoring,
  status updates) first writes the new slice to a staging folder and then
  overwrites the partition from there, so no job overwrites files it is still
  reading. This assumes one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.session import join_path, path_exists

MART = "dm_daily_collection_tasks"
FACT = "fact_debt_installment"
CONFIG = "scoring_config"
# Partition column of a fact table stored by the month in which installments fall due.
DUE_MONTH = "due_month"
DIMENSIONS = ("dim_branch", "dim_customer", "dim_product", "dim_collector", "dim_date")

MART_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("national_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("contract_no", T.StringType()),
    T.StructField("product_source", T.StringType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("branch_code_clean", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("total_outstanding", T.LongType()),
    T.StructField("amount_due_current", T.LongType()),
    T.StructField("dpd_current", T.IntegerType()),
    T.StructField("dpd_bucket", T.StringType()),
    T.StructField("assigned_channel", T.StringType()),
    T.StructField("num_overdue_6m", T.IntegerType()),
    T.StructField("max_dpd_6m", T.IntegerType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("priority_rank", T.IntegerType()),
    T.StructField("collector_code", T.StringType()),
    T.StructField("collector_name", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("config_id", T.IntegerType()),
])
MART_COLUMNS = tuple(f.name for f in MART_SCHEMA.fields)

CONFIG_SCHEMA = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("effective_date", T.TimestampNTZType()),
    T.StructField("alpha_num_overdue_6m", T.DoubleType()),
    T.StructField("beta_max_dpd_6m", T.DoubleType()),
    T.StructField("gamma_dpd_current", T.DoubleType()),
    T.StructField("delta_amount_band", T.DoubleType()),
    T.StructField("epsilon_product_source_mortgage", T.DoubleType()),
    T.StructField("applied_by", T.StringType()),
    T.StructField("description", T.StringType()),
])


def with_due_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn(DUE_MONTH, (F.year("due_date") * 100 + F.month("due_date")).cast("int"))


class Warehouse:
    """Paths and writes of one warehouse.

    ``root`` holds the mutable tables (weight history, mart, quarantine and
    reject tables). ``shared_root``, when given, holds dimensions and the fact
    built by another run and is only read.
    """

    def __init__(self, spark: SparkSession, root: str, shared_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.shared_root = (shared_root or root).rstrip("/")

    # paths -----------------------------------------------------------------
    def path(self, name: str) -> str:
        base = self.shared_root if (name in DIMENSIONS or name == FACT) else self.root
        return join_path(base, name)

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def staging_path(self, label: str) -> str:
        return join_path(self.root, "_staging", f"{label}-{uuid.uuid4().hex[:12]}")

    # reads -----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name == MART:
            return self.mart()
        if name == CONFIG:
            return self.spark.read.schema(CONFIG_SCHEMA).parquet(self.path(name))
        stored = self.spark.read.parquet(self.path(name))
        return stored.drop(DUE_MONTH) if name == FACT else stored

    def mart(self) -> DataFrame:
        if not self.exists(MART):
            return self.spark.createDataFrame([], MART_SCHEMA)
        df = self.spark.read.schema(MART_SCHEMA).parquet(self.path(MART))
        return df.select(*MART_COLUMNS)

    def snapshot(self, snapshot_date: dt.date) -> DataFrame:
        """One snapshot's tasks (partition pruning on snapshot_date)."""
        return self.mart().where(F.col("snapshot_date") == F.lit(snapshot_date))

    # writes ----------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def overwrite_facts_by_month(self, facts: DataFrame) -> None:
        """Replace the whole fact table, stored in one partition per due month."""
        (with_due_month(facts).hint("rebalance", DUE_MONTH).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(DUE_MONTH).parquet(self.path(FACT)))

    def facts_by_month(self) -> DataFrame:
        """The facts of a table stored by month, with that month as yyyyMM."""
        return self.spark.read.parquet(self.path(FACT))

    def replace_fact_months(self, facts: DataFrame, emptied: Sequence[int] = ()) -> None:
        """Overwrite the months that ``facts`` (with due_month) hold, and leave the ``emptied`` ones without rows."""
        (facts.hint("rebalance", DUE_MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DUE_MONTH).parquet(self.path(FACT)))
        for month in emptied:  # a partition without new rows is not touched by a dynamic overwrite
            facts.drop(DUE_MONTH).limit(0).write.mode("overwrite").parquet(join_path(self.path(FACT), f"{DUE_MONTH}={month}"))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def write_snapshots(self, tasks: DataFrame) -> None:
        """Overwrite only the snapshot partitions present in ``tasks``.

        An empty frame writes no partition, so stored rows stay in place.
        ``tasks`` must not be computed from the partitions it replaces; use
        ``rewrite_snapshot`` for that.
        """
        (tasks.select(*MART_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(self.path(MART)))

    def rewrite_snapshot(self, tasks: DataFrame) -> None:
        """Replace partitions with rows computed from those same partitions:
        stage the new rows first, then overwrite from the staged copy."""
        staging = self.staging_path("mart")
        tasks.select(*MART_COLUMNS).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(MART_SCHEMA).parquet(staging).select(*MART_COLUMNS)
        self.write_snapshots(staged)

    def copy_snapshot_from(self, other: "Warehouse", snapshot_date: dt.date) -> None:
        self.write_snapshots(other.snapshot(snapshot_date))
