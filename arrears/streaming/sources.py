"""File stream sources for arriving feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.session import join_path
from arrears.sources.schemas import FEED_SCHEMAS


def feed_stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a feed's files arrive: ``<folder>/<name>.parquet`` when it is a
    folder of part files; a single file is matched through a glob of its own
    name, because a file stream source lists a folder or a glob."""
    path = join_path(folder, f"{name}.parquet")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[t]"


def read_feed_stream(spark: SparkSession, path: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
