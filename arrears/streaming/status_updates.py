"""Task statuses kept current while collectors' changes stream in.

Changes arrive in any order and may be re-delivered. Each micro-batch's
valid changes are reduced to one winner per contract and written as the
partition ``epoch=<batch id>`` of a winners table; invalid ones go to the
reject table the same way. Rewriting a replayed batch's partition is
idempotent, so a restart neither loses nor repeats a change. The winner of
a contract is the maximum of (changed_at, change_id) over all epochs, which
is independent of arrival order: a late change with an earlier changed_at
never overrides a later one. Once all available batches are done, the winners are
applied to the snapshot as it is stored then, changing nothing but task_status, so
scores and tasks written meanwhile by a re-scoring or a rebuild stay. Applying
winners again is harmless, so a run that was stopped early is made good by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import settings as S
from arrears.operators import status as ST
from arrears.session import join_path, path_exists
from arrears.sources.schemas import FEED_SCHEMAS
from arrears.sources.warehouse import Warehouse
from arrears.streaming.sources import read_feed_stream


# A batch may have no row for a table, so tables are read with declared columns rather than those of their files.
WINNERS = "contract_no string, new_status string, last_change_id long, changed_at timestamp, epoch int"
REJECTS = T.StructType([*FEED_SCHEMAS["task_status_log"].fields, T.StructField("reason", T.StringType()),
                        T.StructField("epoch", T.IntegerType())])


class StatusUpdateStream:
    def __init__(self, wh: Warehouse, snapshot_date: dt.date = S.AS_OF):
        self.wh = wh
        self.spark: SparkSession = wh.spark
        self.snapshot_date = snapshot_date
        self.winners_path = join_path(wh.root, "stream_status_winners")
        self.rejects_path = join_path(wh.root, "stream_status_rejects")
        self.checkpoint = join_path(wh.root, "_status_checkpoint")

    def winners(self) -> DataFrame | None:
        if not path_exists(self.spark, self.winners_path):
            return None
        stored = self.spark.read.schema(WINNERS).parquet(self.winners_path).drop("epoch")
        return ST.merge_winners(stored.limit(0), stored)

    def rejects(self) -> DataFrame | None:
        if not path_exists(self.spark, self.rejects_path):
            return None
        return self.spark.read.schema(REJECTS).parquet(self.rejects_path).drop("epoch").dropDuplicates(["change_id"])

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        changes = ST.snapshot_changes(batch, self.snapshot_date)
        epoch = F.lit(int(epoch_id))
        (ST.winning_changes(changes).withColumn("epoch", epoch)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.winners_path))
        (ST.rejected_changes(changes).withColumn("epoch", epoch)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.rejects_path))

    def refresh_snapshot(self) -> None:
        """Apply every winner so far to the stored snapshot."""
        winners = self.winners()
        if winners is not None:
            self.wh.rewrite_snapshot(ST.apply_winners(self.wh.snapshot(self.snapshot_date), winners).drop("last_change_id"))

    def run(self, log_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process every change available now, update the snapshot once, then stop (restartable)."""
        log = read_feed_stream(self.spark, log_path, "task_status_log", max_files_per_trigger)
        query = (log.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        self.refresh_snapshot()

    def current(self) -> DataFrame:
        """Per task: status and winning change id."""
        tasks = self.wh.snapshot(self.snapshot_date).select("national_id", "contract_no", "task_status")
        winners = self.winners()
        if winners is None:
            return tasks.withColumn("last_change_id", F.lit(None).cast("long"))
        return tasks.join(winners.select("contract_no", "last_change_id"), "contract_no", "left").select(
            "national_id", "contract_no", "task_status", "last_change_id")
