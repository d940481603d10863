import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from arrears.operators.ordinals import ordinal, running_total


def test_running_total_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, k, rng.randint(0, 5)) for g in ("a", "b", "c") for k in rng.sample(range(1000), 60)]
    df = spark.createDataFrame(rows, "g string, k int, w int").repartition(5)
    out = running_total(df, ["k"], "w", "before", group_cols=["g"]).collect()
    for r in out:
        expected = sum(w for g, k, w in rows if g == r.g and k < r.k)
        assert r.before == expected


def test_ordinal_is_dense_and_ordered(spark):
    keys = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(7)
    out = sorted((r.k, r.pos) for r in ordinal(df, ["k"], "pos").collect())
    assert [p for _, p in out] == list(range(1, len(keys) + 1))


def test_wide_rows_get_every_position_once(spark):
    rows = spark.range(100_000).select(((F.col("id") * 7919) % 100_003).alias("k"), F.repeat(F.lit("x"), 200).alias("wide"))
    out = ordinal(rows, ["k"], "pos")
    rank = out.select("pos", F.row_number().over(Window.orderBy("k")).alias("expected"))
    assert rank.agg(F.count("*"), F.count_distinct("pos"), F.count_if(F.col("pos") != F.col("expected"))).first() == (
        100_000, 100_000, 0)
