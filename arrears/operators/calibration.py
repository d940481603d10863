"""Scoring weights learned from what contracts did next.

Tasks are built as they were known at a month-end, and each is late or punctual by
the installments that fell due in the following month. Good weights put late tasks
above punctual ones, so weights are judged by the share of such pairs in the right
order (the area under the ROC curve).

Scores depend on five features only. Tasks are counted once per set of features;
the search then tries many weights at a time on these counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import amount_band, round_half_even, source_points
from arrears.operators.facts import OWNED_COLUMNS, derive_facts
from arrears.operators.month_ends import payments_known_on
from arrears.operators.scoring import NORMALISED, SCORE_RANGE_WIDTH, full_weights, minmax_normalize
from arrears.operators.tasks import CONTRACT_KEY, contract_features, delinquent_contracts
from arrears.sources.feeds import Feeds

DAY = "snapshot_date"
FEATURES = ("norm_overdue", "norm_max_dpd", "dpd", "band", "points")
# Each round of the search multiplies one weight at a time by these; 0 drops it.
FACTORS = (0.0, 0.25, 0.5, 0.8, 1.25, 2.0, 4.0)
ROUNDS = 8
LEAST_GAIN = 0.0005


def outcome_counts(feeds: Feeds, days: Sequence[dt.date], as_of: dt.date) -> DataFrame:
    """Per month-end and set of score features: the tasks that were late next month, and those that were not.

    A task counts if its contract has an installment due in the month after. It is
    late if any of these has days past due, by all payments known since.
    """
    ever = dt.date.max
    views = F.array(*(F.struct(F.lit(day).alias(DAY), F.lit(later).alias("later"), F.col(f"amount_{i}").alias("payment_amount"),
                               F.col(f"date_{i}").alias("payment_date"))
                      for i, (day, later) in enumerate([*((day, False) for day in days), (as_of, True)])))
    known = payments_known_on(feeds, [*days, ever]).withColumn("view", F.explode(views)).select(*OWNED_COLUMNS, "view.*")
    facts = derive_facts(known, feeds, F.col(DAY), keep=(DAY, "later"))
    tasks = delinquent_contracts(contract_features(facts.where("not later"), F.col(DAY), by=(DAY,)), (DAY,))
    month_before = F.last_day(F.add_months(F.trunc("due_date", "month"), -1))
    next_month = facts.where("later").withColumn(DAY, month_before).where(F.col(DAY).isin(*days)) \
        .groupBy(DAY, *CONTRACT_KEY).agg(F.max(F.col("dpd") > 0).alias("late"))
    scored = minmax_normalize(tasks, NORMALISED, (DAY,)).select(
        DAY, *CONTRACT_KEY, "norm_overdue", "norm_max_dpd", F.coalesce("dpd_current", F.lit(0)).cast("double").alias("dpd"),
        amount_band("total_outstanding").cast("double").alias("band"), source_points("product_source").cast("double").alias("points"))
    return scored.join(next_month, [DAY, *CONTRACT_KEY]).groupBy(DAY, *FEATURES).agg(
        F.count_if("late").alias("n_late"), F.count_if(~F.col("late")).alias("n_punctual"))


def ordered_pairs(counts: DataFrame, weights: Sequence[Mapping[str, float]], by: Sequence[str] = (DAY,)) -> DataFrame:
    """Per group and weight set (its place in ``weights``): n_late, n_punctual, and the share ``auc`` of rightly ordered pairs.

    Ties count half; without a pair the share is null. Tasks are counted per score,
    and scores are put in order within ranges that hold a bounded number of them.
    """
    sets = F.array(*(F.struct(F.lit(i).alias("set_id"), *(F.lit(float(w[name])).alias(name) for name in S.WEIGHT_NAMES))
                     for i, w in enumerate(weights)))
    terms = [F.col(f"w.{name}") * F.col(feature) for name, feature in zip(S.WEIGHT_NAMES, FEATURES)]
    score: Column = round_half_even(terms[0] + terms[1] + terms[2] + terms[3] + terms[4], 2)
    groups = [*by, "set_id"]
    scores = counts.withColumn("w", F.explode(sets)).groupBy(*by, F.col("w.set_id").alias("set_id"), score.alias("score")).agg(
        F.sum("n_late").alias("late"), F.sum("n_punctual").alias("punctual")) \
        .withColumn("range", F.floor(F.col("score") / SCORE_RANGE_WIDTH))
    earlier = (Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("punctual").over(Window.partitionBy(*groups, "range").orderBy("score").rowsBetween(*earlier)), F.lit(0))
    ranges = scores.withColumn("right", F.col("late") * (inside + F.col("punctual") / 2)).groupBy(*groups, "range").agg(
        F.sum("late").alias("late"), F.sum("punctual").alias("punctual"), F.sum("right").alias("right"))
    lower = F.coalesce(F.sum("punctual").over(Window.partitionBy(*groups).orderBy("range").rowsBetween(*earlier)), F.lit(0))
    return ranges.withColumn("right", F.col("right") + F.col("late") * lower).groupBy(*groups).agg(
        F.sum("late").alias("n_late"), F.sum("punctual").alias("n_punctual"),
        F.try_divide(F.sum("right"), F.sum("late") * F.sum("punctual").cast("double")).alias("auc"))


def learn_weights(counts: DataFrame, start: Mapping[str, float] | None = None, rounds: int = ROUNDS) -> dict[str, float]:
    """Non-negative weights that order more pairs of ``counts`` rightly than ``start`` (the defaults) does, if any do.

    Each round tries every weight at several multiples and keeps the best set; the
    search ends when none orders ``LEAST_GAIN`` more of the pairs rightly. Without
    pairs the start stays.
    """
    best = full_weights(start)
    for _ in range(rounds):
        tried = [best] + [{**best, name: best[name] * factor} for name in S.WEIGHT_NAMES if best[name] for factor in FACTORS]
        tried = [weights for weights in tried if any(weights.values())]
        shares = {row.set_id: row.auc for row in ordered_pairs(counts, tried, ()).collect() if row.auc is not None}
        place = min(shares, key=lambda i: (-shares[i], i), default=0)
        if place == 0 or shares[place] - shares[0] < LEAST_GAIN:
            break
        best = tried[place]
    return best


def calibration_report(counts: DataFrame, learned: Mapping[str, float], periods: Mapping[str, dt.date]) -> DataFrame:
    """One row per named month-end: the learned weights, and how well these and the defaults order its tasks."""
    spark = counts.sparkSession
    names = spark.createDataFrame(list(periods.items()), f"period string, {DAY} date")
    shares = ordered_pairs(counts, [full_weights(), learned]).groupBy(DAY).agg(
        F.max("n_late").alias("n_late"), F.max("n_punctual").alias("n_punctual"),
        F.max(F.when(F.col("set_id") == 0, F.col("auc"))).alias("auc_default"),
        F.max(F.when(F.col("set_id") == 1, F.col("auc"))).alias("auc_learned"))
    return F.broadcast(names).join(shares, DAY, "left").select(
        "period", *(F.lit(float(learned[name])).alias(name) for name in S.WEIGHT_NAMES),
        F.coalesce(F.col("n_late") + F.col("n_punctual"), F.lit(0)).alias("n_tasks"), F.coalesce("n_late", F.lit(0)).alias("n_late"),
        "auc_default", "auc_learned")
