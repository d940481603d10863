"""Risk scores and the global priority rank."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears import settings as S
from arrears.functions.rules import amount_band, round_half_even, source_points


def full_weights(weights: Mapping[str, float] | None = None) -> dict[str, float]:
    """Weights with omitted ones taken from the defaults."""
    out = dict(S.DEFAULT_WEIGHTS)
    for key, value in (weights or {}).items():
        if key not in out:
            raise ValueError(f"unknown weight {key!r}")
        if value is not None:
            out[key] = float(value)
    return out


def minmax_normalize(tasks: DataFrame, cols: Mapping[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Add (x - min) / (max - min) * 100 for each source column (nulls as 0),
    with min and max over the whole frame; 0 for a constant column. With ``by``
    (snapshot dates: few values), the bounds are those of each group.

    The bounds are one global aggregate used as a scalar subquery: Spark runs
    it once, with partial aggregation, and every task reads the single row.
    """
    aggs = []
    for src in cols:
        x = F.coalesce(F.col(src), F.lit(0)).cast("double")
        aggs += [F.min(x).alias(f"mn_{src}"), F.max(x).alias(f"mx_{src}")]
    if by:
        bounds = tasks.groupBy(*by).agg(F.struct(*aggs).alias("_bound"))
        out, bound = tasks.join(F.broadcast(bounds), list(by)), F.col("_bound")
    else:
        bounds = tasks.agg(*aggs)
        out, bound = tasks, bounds.select(F.struct(*bounds.columns).alias("b")).scalar()
    for src, dst in cols.items():
        x = F.coalesce(F.col(src), F.lit(0)).cast("double")
        mn, mx = bound.getField(f"mn_{src}"), bound.getField(f"mx_{src}")
        out = out.withColumn(dst, F.when(mx == mn, F.lit(0.0)).otherwise((x - mn) / (mx - mn) * F.lit(100.0)))
    return out.drop("_bound")


NORMALISED = {"num_overdue_6m": "norm_overdue", "max_dpd_6m": "norm_max_dpd"}


def risk_scores(tasks: DataFrame, weights: Mapping[str, float] | None = None,
                score_col: str = "risk_score", by: Sequence[str] = ()) -> DataFrame:
    """Weighted sum of normalised behaviour, current DPD, balance band and
    source points, in double precision and that order, rounded to 2 places
    (halves to even on the scaled value)."""
    w = full_weights(weights)
    scored = minmax_normalize(tasks, NORMALISED, by)
    raw = (F.lit(w["alpha"]) * F.col("norm_overdue")
           + F.lit(w["beta"]) * F.col("norm_max_dpd")
           + F.lit(w["gamma"]) * F.coalesce(F.col("dpd_current"), F.lit(0)).cast("double")
           + F.lit(w["delta"]) * amount_band("total_outstanding").cast("double")
           + F.lit(w["epsilon"]) * source_points("product_source").cast("double"))
    return scored.withColumn(score_col, round_half_even(raw, 2)).drop(*NORMALISED.values())


# Width of the score ranges used to rank distinct scores. Scores carry two
# decimals, so one range holds at most 100 * 100 = 10,000 distinct scores.
SCORE_RANGE_WIDTH = 100.0


def rank_from_counts(counts: DataFrame, score_col: str, n_col: str, rank_col: str,
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Competition rank (highest score first) of each distinct score from
    per-score task counts: 1 + the number of tasks with a higher score.

    Scores are grouped into fixed-width ranges. A window over the per-range
    totals (one row per range) gives the tasks in higher ranges, and a window
    within each range (at most 10,000 distinct two-decimal scores) gives the
    tasks with higher scores in the same range. Both windows work on bounded
    partitions, whatever the number of tasks or the skew between scores.
    """
    groups = list(group_cols)
    ranged = counts.withColumn("_range", F.floor(F.col(score_col) / F.lit(SCORE_RANGE_WIDTH)))
    totals = ranged.groupBy(*groups, "_range").agg(F.sum(n_col).alias("_range_n"))
    higher_ranges = Window.partitionBy(*groups).orderBy(F.col("_range").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_range",
                            F.coalesce(F.sum("_range_n").over(higher_ranges), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*groups, "_range").orderBy(F.col(score_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_inside", F.coalesce(F.sum(n_col).over(within), F.lit(0)))
    return (ranked.join(F.broadcast(offsets), [*groups, "_range"], "inner")
            .withColumn(rank_col, (F.lit(1) + F.col("_before") + F.col("_inside")).cast("int"))
            .drop("_range", "_before", "_inside"))


def priority_rank(tasks: DataFrame, score_col: str = "risk_score",
                  rank_col: str = "priority_rank", by: Sequence[str] = ()) -> DataFrame:
    """Rank over all tasks (or those equal in ``by``), highest score first; ties share the lowest rank (1, 2, 2, 4).

    rank = 1 + number of tasks with a strictly higher score. Tasks are counted
    per distinct score (a table bounded by the score range, not the task
    count), ranks are computed on that table (``rank_from_counts``) and joined
    back; no step puts all tasks into one partition.
    """
    counts = tasks.groupBy(*by, score_col).agg(F.count(F.lit(1)).alias("_n"))
    ranks = rank_from_counts(counts, score_col, "_n", rank_col, tuple(by)).select(*by, score_col, rank_col)
    return tasks.join(ranks, [*by, score_col], "left")
