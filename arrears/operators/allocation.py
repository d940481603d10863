"""Collector pools and capacity-limited round-robin allocation.

The allocation reads like a sequential loop (walk tasks in rank order, deal
them round-robin, skip full collectors), but it has a closed form:

- pool choice never depends on load, and each collector is in one pool, so
  pools are independent;
- within a pool, pass r gives one slot to every member whose capacity is at
  least r, in roster order, so slot positions are fixed by the capacities;
- the task in position t of its pool gets the collector holding slot t.

So tasks and slots are each numbered within their pool by a distributed
ordinal, and one equi-join on (pool, position) deals them. A pool is a
(team, branch) pair; branches are fixed reference data and tasks use three
teams, so the pool tables are tiny and broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.operators.ordinals import ordinal

POOL = ["team", "pool_branch"]


def capacity_expr() -> F.Column:
    """Daily capacity: null or negative counts as 0."""
    return F.greatest(F.coalesce(F.col("max_daily_cases"), F.lit(0)), F.lit(0)).cast("long")


def active_members(collectors: DataFrame) -> DataFrame:
    return (collectors.where(F.col("is_active") == 1)
            .select("team", F.col("branch_code_clean").alias("pool_branch"), "collector_staff_id",
                    "collector_code", "collector_name", capacity_expr().alias("capacity")))


def pools(collectors: DataFrame) -> DataFrame:
    """Every (team, branch) with at least one active collector, even with zero capacity."""
    return active_members(collectors).groupBy(*POOL).agg(
        F.count(F.lit(1)).alias("n_collectors"), F.sum("capacity").alias("capacity"))


def team_fallbacks(collectors: DataFrame) -> DataFrame:
    """Per team, the branch of its active collector with the lowest roster id."""
    return active_members(collectors).groupBy("team").agg(
        F.min_by("pool_branch", "collector_staff_id").alias("fallback_branch"))


def resolve_pools(tasks: DataFrame, collectors: DataFrame, default_branch_code: F.Column) -> DataFrame:
    """Add ``pool_branch`` and ``is_fallback`` to tasks that carry ``team``.

    A task uses its own (team, branch) pool when that pool exists (a null
    branch is the default branch), else the pool of its team's first active
    collector, else none. Fallback depends only on absence, never on a full pool.
    """
    own = pools(collectors).select("team", F.col("pool_branch").alias("_own_branch"),
                                   F.lit(True).alias("_own_exists"))
    fb = team_fallbacks(collectors)
    t = tasks.withColumn("_own_branch", F.coalesce(F.col("branch_code_clean"), default_branch_code))
    t = (t.join(F.broadcast(own), ["team", "_own_branch"], "left")
         .join(F.broadcast(fb), "team", "left"))
    has_own = F.coalesce(F.col("_own_exists"), F.lit(False))
    pool_branch = (F.when(F.col("team").isNull(), F.lit(None).cast("string"))
                   .when(has_own, F.col("_own_branch"))
                   .otherwise(F.col("fallback_branch")))
    return (t.withColumn("pool_branch", pool_branch)
            .withColumn("is_fallback", F.col("pool_branch").isNotNull() & ~has_own)
            .drop("_own_branch", "_own_exists", "fallback_branch"))


def _pool_offsets(df: DataFrame, name: str, pool: Sequence[str] = POOL) -> DataFrame:
    """Rows per pool and the number of rows in earlier pools (tiny table)."""
    w = Window.orderBy(*pool).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*pool).agg(F.count(F.lit(1)).alias(f"{name}_n"))
    return counts.withColumn(f"{name}_offset", F.coalesce(F.sum(f"{name}_n").over(w), F.lit(0)))


def slots(collectors: DataFrame, tasks_per_pool: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Capacity slots in dealing order: (pool, position) -> collector.

    A member's slot r lies at position >= r, so slots beyond the pool's task
    count can never be used and are not generated.
    """
    members = (active_members(collectors).where(F.col("capacity") > 0)
               .join(F.broadcast(tasks_per_pool.select(*by, *POOL, "task_n")), POOL, "inner"))
    exploded = members.withColumn(
        "pass_no", F.explode(F.sequence(F.lit(1).cast("long"), F.least("capacity", "task_n"))))
    numbered = ordinal(exploded, [*by, "team", "pool_branch", "pass_no", "collector_staff_id"], "_g")
    offsets = _pool_offsets(exploded, "slot", [*by, *POOL])
    return (numbered.join(F.broadcast(offsets), [*by, *POOL], "inner")
            .select(*by, *POOL, (F.col("_g") - F.col("slot_offset")).alias("position"),
                    "collector_code", "collector_name", "collector_staff_id"))


def allocate(tasks: DataFrame, collectors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give pooled tasks a collector within capacity; others get nulls.

    ``tasks`` needs team, pool_branch, priority_rank, contract_no and
    national_id. Within a pool, tasks are ordered by priority_rank, then
    contract_no, then national_id. Each value of the ``by`` columns (snapshot
    dates) has the collectors' whole capacity.
    """
    pool = [*by, *POOL]
    pooled = tasks.where(F.col("pool_branch").isNotNull())
    per_pool = _pool_offsets(pooled, "task", pool)
    numbered = ordinal(pooled.select(*pool, "priority_rank", "contract_no", "national_id"),
                       [*pool, "priority_rank", "contract_no", "national_id"], "_g")
    positioned = (numbered.join(F.broadcast(per_pool), pool, "inner")
                  .withColumn("position", F.col("_g") - F.col("task_offset")))
    dealt = (positioned.join(slots(collectors, per_pool, by), [*pool, "position"], "inner")
             .select(*by, "national_id", "contract_no", "collector_code", "collector_name"))
    return tasks.join(dealt, [*by, "national_id", "contract_no"], "left")
