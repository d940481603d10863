import datetime as dt

from pyspark.sql import functions as F

from arrears.functions.rules import (amount_band, channel_team, contact_channel, days_past_due, dpd_bucket,
                                     installment_status, round_half_even, source_points, truncated_percent,
                                     whole_vnd)
from arrears.operators.reports import risk_bin
from arrears.operators.scoring import minmax_normalize
from arrears.operators.whatif import bin_of

AS_OF = dt.date(2024, 12, 31)


def test_buckets_and_channels(spark):
    rows = spark.createDataFrame([(d,) for d in [None, -3, 0, 1, 9, 10, 19, 20, 29, 30, 400]], "d int") \
        .select(dpd_bucket("d").alias("b"), contact_channel("d").alias("c")).collect()
    assert [r.b for r in rows] == ["ON_TIME", "ON_TIME", "ON_TIME", "A", "A", "B", "B", "C", "C", "D", "D"]
    assert [r.c for r in rows] == ["NONE", "NONE", "NONE", "EMAIL", "EMAIL", "SMS", "SMS", "CALL", "CALL",
                                   "FIELD", "FIELD"]


def test_teams(spark):
    rows = spark.createDataFrame([(c,) for c in ["EMAIL", "SMS", "CALL", "FIELD", "NONE", None]], "c string") \
        .select(channel_team("c").alias("t")).collect()
    assert [r.t for r in rows] == ["EMAIL_SMS", "EMAIL_SMS", "CALL", "FIELD", None, None]


def test_amount_bands(spark):
    values = [None, 99_999_999, 100_000_000, 499_999_999, 500_000_000, 999_999_999, 1_000_000_000]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(amount_band("v").alias("b")).collect()
    assert [r.b for r in rows] == [10, 10, 30, 30, 60, 60, 100]


def test_source_points(spark):
    rows = spark.createDataFrame([(s,) for s in ["COREBANK", "corebank", "CORECARD", None]], "s string") \
        .select(source_points("s").alias("p")).collect()
    assert [r.p for r in rows] == [10, 10, 5, 5]


def test_installment_worked_cases(spark):
    # (due, paid on, amount paid) with amount due 100 -> remaining, dpd, status
    cases = [
        (dt.date(2024, 12, 1), dt.date(2024, 11, 28), 120, 0, 0, "PAID"),
        (dt.date(2024, 12, 1), dt.date(2024, 12, 11), 100, 0, 10, "PAID"),
        (dt.date(2024, 12, 1), dt.date(2024, 12, 1), 40, 60, 0, "PARTIAL"),
        (dt.date(2024, 12, 1), None, 0, 100, 30, "OVERDUE"),
        (dt.date(2024, 12, 1), None, 100, 0, 30, "OVERDUE"),
        (dt.date(2024, 12, 1), dt.date(2025, 1, 5), 100, 0, 35, "PAID"),
        (dt.date(2024, 12, 31), None, 0, 100, 0, "PENDING"),
    ]
    df = spark.createDataFrame([(c[0], c[1], 100, c[2]) for c in cases],
                               "due date, paid date, amount_due long, amount_paid long")
    out = df.select(F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0)).alias("rem"),
                    days_past_due("due", "paid", AS_OF).alias("dpd"),
                    installment_status("due", "paid", "amount_due", "amount_paid", AS_OF).alias("st")).collect()
    assert [(r.rem, r.dpd, r.st) for r in out] == [(c[3], c[4], c[5]) for c in cases]


def test_money_truncates_toward_zero(spark):
    df = spark.createDataFrame([("99.99",), ("-0.50",), (None,), ("-12.70",)], "v string") \
        .select(whole_vnd(F.col("v").cast("decimal(20,2)")).alias("x"))
    assert [r.x for r in df.collect()] == [99, 0, 0, -12]


def test_minmax_constant_column_is_zero(spark):
    df = spark.createDataFrame([(7, 1), (7, 3), (7, None)], "a int, b int")
    out = minmax_normalize(df, {"a": "na", "b": "nb"}).collect()
    assert [r.na for r in out] == [0.0, 0.0, 0.0]
    assert sorted(r.nb for r in out) == [0.0, (1 - 0) / (3 - 0) * 100, 100.0]


def test_rounding_and_percent(spark):
    df = spark.createDataFrame([(0.125, 29, 100), (0.135, 1, 3), (2.5, 2, 2)], "x double, p long, w long")
    out = df.select(round_half_even("x", 2).alias("r"), truncated_percent("p", "w").alias("pct")).collect()
    assert [r.pct for r in out] == [28, 33, 100]
    assert out[2].r == 2.5


def test_risk_bins(spark):
    df = spark.createDataFrame([(-1.0,), (19.99,), (20.0,), (99.99,), (100.0,)], "s double")
    assert [r.b for r in df.select(risk_bin("s").alias("b")).collect()] == \
        ["0–20", "0–20", "20–40", "80–100", "100+"]


def test_whatif_bins(spark):
    df = spark.createDataFrame([(0.0,), (500.0,), (500.01,), (10000.0,), (10000.01,)], "s double")
    assert [r.b for r in df.select(bin_of("s").alias("b")).collect()] == [None, 1, 2, 10, None]
