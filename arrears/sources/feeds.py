"""Reading the raw feeds with declared types.

A feed folder holds one file set per feed, ``<name>.parquet`` or
``<name>.csv`` (headed, UTF-8). Columns are selected by name and cast to the
declared schema, so column order in the files does not matter. CSV fields are
read as text and converted with ``try_cast``, which turns unreadable values
into nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.text import ustrip_or_null
from arrears.session import join_path, path_exists
from arrears.settings import CARD_SOURCE, LOAN_SOURCE
from arrears.sources.schemas import FEED_SCHEMAS


def typed(df: DataFrame, schema: T.StructType, lenient: bool, feed: str) -> DataFrame:
    """Select the schema's columns by name, cast to its types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"feed {feed} lacks the column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        cols.append((src.try_cast(field.dataType) if lenient else src.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed from a folder as a typed DataFrame."""
    schema = FEED_SCHEMAS[name]
    parquet_path = join_path(folder, f"{name}.parquet")
    if path_exists(spark, parquet_path):
        return typed(spark.read.parquet(parquet_path), schema, lenient=False, feed=name)
    csv_path = join_path(folder, f"{name}.csv")
    if path_exists(spark, csv_path):
        raw = (spark.read.option("header", True).option("encoding", "UTF-8")
               .option("inferSchema", False).csv(csv_path))
        return typed(raw, schema, lenient=True, feed=name)
    raise FileNotFoundError(f"feed {name} not found in {folder}")


class Feeds:
    """Lazy access to all feeds of one folder: ``feeds.cb_customer`` etc."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.folder, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_feeds(self, **frames: DataFrame) -> Feeds:
        """The same folder with some feeds replaced by the given frames."""
        out = Feeds(self.spark, self.folder)
        out._cache = {**self._cache, **frames}
        return out


def customer_feeds(feeds: Feeds) -> DataFrame:
    """Both systems' customer feeds in one shape (source, source_id, contacts).

    national_id is stripped of Unicode white space and null when empty; all
    other texts are kept as given, with real nulls.
    """
    loan = feeds.cb_customer.select(
        F.lit(LOAN_SOURCE).alias("source"), F.col("customer_id").alias("source_id"),
        ustrip_or_null("national_id").alias("national_id"), "full_name", "phone", "email", "address")
    card = feeds.cc_user.select(
        F.lit(CARD_SOURCE).alias("source"), F.col("cc_user_id").alias("source_id"),
        ustrip_or_null("national_id").alias("national_id"), "full_name",
        F.col("mobile_number").alias("phone"), F.col("email_address").alias("email"), "address")
    return loan.unionByName(card)
