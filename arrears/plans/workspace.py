"""A warehouse built from one feed folder, shared by the jobs that read it.

The base workspace of a feed folder loads the warehouse once (dimensions,
fact, weight seed) and builds the reporting-date snapshot once; report jobs
then only read the stored mart, as they would in production after the
nightly load. Jobs that change stored tables (re-scoring, status updates,
rebuilds, backfills) work in a fresh workspace of their own: it reads the
base's dimensions and fact and gets its own copy of the mart, so no job
changes what another one reads.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from arrears import settings as S
from arrears.plans.mart_jobs import build_daily_tasks
from arrears.plans.warehouse_jobs import build_warehouse
from arrears.session import apply_sql_settings, join_path, new_run_folder, path_exists
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import CONFIG, FACT, MART, Warehouse

_LOCK = threading.RLock()
_BASES: dict[tuple[str, str], "Workspace"] = {}
_FOLDERS: dict[tuple[str, str], str] = {}

# Fixed load time of the base workspace, so reruns give identical tables.
BASE_LOAD_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


class Workspace:
    def __init__(self, spark: SparkSession, feed_dir: str, wh: Warehouse):
        self.spark = spark
        self.feed_dir = feed_dir
        self.feeds = Feeds(spark, feed_dir)
        self.wh = wh

    def snapshot(self, snapshot_date: dt.date = S.AS_OF) -> DataFrame:
        return self.wh.snapshot(snapshot_date)

    def has_snapshot(self, snapshot_date: dt.date) -> bool:
        return path_exists(self.spark, join_path(self.wh.path(MART), f"snapshot_date={snapshot_date.isoformat()}"))

    def ensure_snapshot(self, snapshot_date: dt.date) -> DataFrame:
        with _LOCK:
            if not self.has_snapshot(snapshot_date):
                build_daily_tasks(self.wh, snapshot_date)
        return self.snapshot(snapshot_date)


def load_folder(spark: SparkSession, feed_dir: str) -> str:
    """Where this session's load of a feed folder writes, whether or not it has run yet."""
    key = (spark.sparkContext.applicationId, feed_dir.rstrip("/"))
    with _LOCK:
        if key not in _FOLDERS:
            _FOLDERS[key] = new_run_folder(spark, "warehouse")
        return _FOLDERS[key]


def base_workspace(spark: SparkSession, feed_dir: str) -> Workspace:
    """The shared, loaded warehouse of a feed folder with the reporting-date snapshot."""
    apply_sql_settings(spark)
    key = (spark.sparkContext.applicationId, feed_dir.rstrip("/"))
    with _LOCK:
        ws = _BASES.get(key)
        if ws is None or not ws.wh.exists(FACT) or not ws.wh.exists(CONFIG):
            wh = Warehouse(spark, load_folder(spark, feed_dir))
            ws = Workspace(spark, feed_dir, wh)
            build_warehouse(ws.feeds, wh, BASE_LOAD_TIME)
            _BASES[key] = ws
        ws.ensure_snapshot(S.AS_OF)
        return ws


def fresh_workspace(spark: SparkSession, feed_dir: str, label: str,
                    copy_snapshots: tuple[dt.date, ...] = (S.AS_OF,)) -> Workspace:
    """A workspace with its own weight history and mart, reading the base's
    dimensions and fact; the listed base snapshots are copied in."""
    base = base_workspace(spark, feed_dir)
    wh = Warehouse(spark, new_run_folder(spark, label), shared_root=base.wh.shared_root)
    wh.append(CONFIG, base.wh.table(CONFIG))
    for day in copy_snapshots:
        base.ensure_snapshot(day)
        wh.copy_snapshot_from(base.wh, day)
    return Workspace(spark, feed_dir, wh)
