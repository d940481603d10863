"""What-if re-scoring of a stored snapshot under other weights.

Scores are recomputed from the stored features (recent overdue count,
recent maximum DPD, current DPD, balance and source) and normalised over the
whole snapshot, exactly as the daily build does, then compared with the
stored score and rank.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import amount_band, contact_channel, round_half_even, source_points
from arrears.operators.scoring import (NORMALISED, full_weights, minmax_normalize, priority_rank, rank_from_counts,
                                       risk_scores)

DELTA_COLUMNS = ("national_id", "contract_no", "customer_name", "dpd_current", "total_outstanding",
                 "old_risk_score", "old_priority_rank", "risk_score", "priority_rank", "rank_delta",
                 "score_delta")
TOP_ORDER = ["priority_rank", "contract_no", "national_id"]


def score_deltas(snapshot: DataFrame, weights: Mapping[str, float] | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Every stored task re-scored under ``weights`` (omitted ones default),
    with its stored score and rank and the differences."""
    base = (snapshot.withColumnRenamed("risk_score", "old_risk_score")
            .withColumnRenamed("priority_rank", "old_priority_rank"))
    scored = priority_rank(risk_scores(base, full_weights(weights)))
    out = (scored.withColumn("rank_delta", (F.col("old_priority_rank") - F.col("priority_rank")).cast("int"))
           .withColumn("score_delta", round_half_even(F.col("risk_score") - F.col("old_risk_score"), 2)))
    return out.select(*DELTA_COLUMNS, *keep)


def whatif_preview(snapshot: DataFrame, weights: Mapping[str, float] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The full comparison for a stored snapshot; nothing is written. An empty
    snapshot is an error: there is nothing to compare."""
    if snapshot.isEmpty():
        raise ValueError("the snapshot has no tasks to re-score")
    return score_deltas(snapshot, weights, keep)


def whatif_top(deltas: DataFrame, n: int = S.WHATIF_TOP_N) -> DataFrame:
    """The n most urgent tasks under the new weights (ties cut by contract_no,
    national_id), planned as a single take-ordered step."""
    top = deltas.orderBy(*TOP_ORDER).limit(n)
    w = Window.orderBy(*TOP_ORDER)
    return (top.withColumn("direction", F.signum("rank_delta").cast("int"))
            .withColumn("position", F.row_number().over(w).cast("int")))


def whatif_impact(deltas: DataFrame) -> DataFrame:
    """Tasks whose rank changes, and tasks whose channel would change (0 on a
    consistent snapshot: weights never move a channel). ``deltas`` needs the
    stored assigned_channel."""
    return deltas.agg(
        F.count_if(F.col("priority_rank") != F.col("old_priority_rank")).alias("rank_changes"),
        F.count_if(contact_channel("dpd_current") != F.col("assigned_channel")).alias("channel_changes"))


def histogram_bins(spark, edges: Sequence[float] = S.WHATIF_EDGES) -> DataFrame:
    rows = [(i + 1, f"({lo}, {hi}]", float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return spark.createDataFrame(rows, "bin_order int, label string, lo double, hi double")


def bin_of(score: str, edges: Sequence[float] = S.WHATIF_EDGES) -> F.Column:
    """1-based right-closed bin (lo, hi]; null outside (edges[0], edges[-1]]."""
    s = F.col(score)
    expr = F.when((s <= edges[0]) | (s > edges[-1]), F.lit(None).cast("int"))
    for i, hi in enumerate(edges[1:], start=1):
        expr = expr.when(s <= hi, F.lit(i))
    return expr


def whatif_histogram(deltas: DataFrame, edges: Sequence[float] = S.WHATIF_EDGES) -> DataFrame:
    """Old and new score counts per fixed bin; all bins kept."""
    counts = deltas.select(bin_of("old_risk_score", edges).alias("old_bin"),
                           bin_of("risk_score", edges).alias("new_bin"))
    old = counts.groupBy(F.col("old_bin").alias("bin_order")).agg(F.count(F.lit(1)).alias("old_count"))
    new = counts.groupBy(F.col("new_bin").alias("bin_order")).agg(F.count(F.lit(1)).alias("new_count"))
    bins = F.broadcast(histogram_bins(deltas.sparkSession, edges))
    return (bins.join(old, "bin_order", "left").join(new, "bin_order", "left")
            .select("bin_order", "label",
                    F.coalesce("old_count", F.lit(0)).cast("long").alias("old_count"),
                    F.coalesce("new_count", F.lit(0)).cast("long").alias("new_count"))
            .orderBy("bin_order"))


def mean_abs_rank_delta(top: DataFrame) -> DataFrame:
    return top.agg(round_half_even(F.avg(F.abs(F.col("rank_delta")).cast("double")), 1)
                   .alias("mean_abs_rank_delta"))


def weight_grid(factors: Sequence[float] = (0.5, 1.0, 2.0)) -> list[dict[str, float]]:
    """Every combination of each default weight scaled by each factor."""
    names = S.WEIGHT_NAMES
    return [{k: S.DEFAULT_WEIGHTS[k] * f for k, f in zip(names, combo)}
            for combo in itertools.product(factors, repeat=len(names))]


def whatif_weight_grid(snapshot: DataFrame, grid: Sequence[Mapping[str, float]],
                       n: int = S.WHATIF_TOP_N) -> DataFrame:
    """Rank changes and top-n mean rank shift for every weight set in one job.

    A score depends only on five features, so tasks are first counted per
    feature set and stored rank, and only these counts are repeated for every
    weight set. A set's top n are among the first n tasks of each feature set.
    """
    grid = [full_weights(g) for g in grid]
    base = minmax_normalize(snapshot, NORMALISED)
    base = base.select(
        "national_id", "contract_no", F.col("priority_rank").alias("old_priority_rank"),
        "norm_overdue", "norm_max_dpd",
        F.coalesce(F.col("dpd_current"), F.lit(0)).cast("double").alias("_dpd"),
        amount_band("total_outstanding").cast("double").alias("_band"),
        source_points("product_source").cast("double").alias("_src"))
    sets = F.array(*[F.struct(F.lit(i).alias("set_id"),
                              *[F.lit(float(g[k])).alias(k) for k in S.WEIGHT_NAMES])
                     for i, g in enumerate(grid)])
    raw = (F.col("w.alpha") * F.col("norm_overdue") + F.col("w.beta") * F.col("norm_max_dpd")
           + F.col("w.gamma") * F.col("_dpd") + F.col("w.delta") * F.col("_band")
           + F.col("w.epsilon") * F.col("_src"))

    def scored(rows: DataFrame) -> DataFrame:
        return rows.withColumn("w", F.explode(sets)).withColumn("score", round_half_even(raw, 2)) \
            .withColumn("set_id", F.col("w.set_id")).drop("w", *features)

    features = ["norm_overdue", "norm_max_dpd", "_dpd", "_band", "_src"]
    groups = base.groupBy(*features, "old_priority_rank").agg(F.count("*").alias("_n"))
    alike = Window.partitionBy(*features).orderBy("contract_no", "national_id")
    first = base.withColumn("_pos", F.row_number().over(alike)).where(F.col("_pos") <= n).drop("_pos")
    # A new rank depends only on (set, score): aggregate tasks by set, score
    # and stored rank once, rank the distinct scores, and compare on the
    # aggregated rows instead of joining ranks back to every task. Both sides
    # hold rows for every weight set, far more than the snapshot's size tells
    # the planner, so they are merged and not sent to every node.
    by_old = scored(groups).groupBy("set_id", "score", "old_priority_rank").agg(F.sum("_n").alias("_n"))
    counts = by_old.groupBy("set_id", "score").agg(F.sum("_n").alias("_n"))
    ranks = rank_from_counts(counts, "score", "_n", "priority_rank", ("set_id",)).select(
        "set_id", "score", "priority_rank")
    changes = (by_old.join(ranks.hint("merge"), ["set_id", "score"], "inner")
               .groupBy("set_id").agg(F.sum(F.when(F.col("priority_rank") != F.col("old_priority_rank"),
                                                   F.col("_n")).otherwise(F.lit(0))).alias("rank_changes")))
    # Rank order is score order, so each set's top n comes straight from the
    # scores (a group limit before the shuffle); only those rows need ranks.
    w = Window.partitionBy("set_id").orderBy(F.col("score").desc(), "contract_no", "national_id")
    leading = scored(first).withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n)
    top = (F.broadcast(leading).join(ranks, ["set_id", "score"], "inner")
           .withColumn("rank_delta", F.col("old_priority_rank") - F.col("priority_rank")))
    shift = top.groupBy("set_id").agg(
        round_half_even(F.avg(F.abs("rank_delta").cast("double")), 1).alias("mean_abs_rank_delta"))
    spark = snapshot.sparkSession
    params = spark.createDataFrame(
        [(i, *[float(g[k]) for k in S.WEIGHT_NAMES]) for i, g in enumerate(grid)],
        "set_id int, " + ", ".join(f"{k} double" for k in S.WEIGHT_NAMES))
    return (F.broadcast(params).join(changes, "set_id", "left").join(shift, "set_id", "left")
            .select(*S.WEIGHT_NAMES, F.coalesce("rank_changes", F.lit(0)).cast("long").alias("rank_changes"),
                    F.coalesce("mean_abs_rank_delta", F.lit(0.0)).alias("mean_abs_rank_delta")))


def whatif_summaries(deltas: DataFrame) -> dict[str, DataFrame]:
    """Top list, impact counts, score histogram and mean rank shift of one comparison."""
    top = whatif_top(deltas)
    return {"top": top, "impact": whatif_impact(deltas), "histogram": whatif_histogram(deltas),
            "mean_shift": mean_abs_rank_delta(top)}
