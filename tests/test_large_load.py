"""Work done by a load of the warehouse."""

import os
import tempfile

from pyspark.sql import functions as F

from arrears.plans.warehouse_jobs import build_warehouse
from arrears.sources.feeds import Feeds
from arrears.sources.warehouse import Warehouse


def test_load_joins_every_installment_once(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(number):
        read.add(1)
        return number

    schedule = feeds.cb_loan_schedule.withColumn("installment_no", counted("installment_no"))
    build_warehouse(feeds.with_feeds(cb_loan_schedule=schedule), Warehouse(spark, tempfile.mkdtemp(prefix="arrears-test-")))
    assert read.value == schedule.count()
