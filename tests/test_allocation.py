"""Collector pools and allocation: the worked case, and agreement with a
plain sequential dealer on generated rosters and task lists."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrears.operators.allocation import allocate, resolve_pools

COLLECTOR_SCHEMA = ("collector_staff_id long, collector_code string, collector_name string, team string, "
                    "branch_code_clean string, max_daily_cases int, is_active int")
TASK_SCHEMA = "national_id string, contract_no string, priority_rank int, team string, branch_code_clean string"


def run(spark, collectors, tasks):
    coll = spark.createDataFrame(collectors, COLLECTOR_SCHEMA)
    t = spark.createDataFrame(tasks, TASK_SCHEMA)
    pooled = resolve_pools(t, coll, F.lit("B1"))
    out = allocate(pooled, coll).collect()
    return {r.contract_no: (r.pool_branch, r.is_fallback, r.collector_code) for r in out}


def test_worked_case(spark):
    collectors = [
        (1, "c1", "n1", "CALL", "B2", 1, 1),
        (2, "c2", "n2", "CALL", "B2", 3, 1),
        (3, "c3", "n3", "CALL", "B1", 5, 1),
        (4, "c4", "n4", "CALL", "B3", 5, 0),
        (5, "c5", "n5", "CALL", "B4", 0, 1),
    ]
    tasks = [
        ("p1", "k1", 1, "CALL", "B2"), ("p2", "k2", 2, "CALL", "B3"), ("p3", "k3", 3, "CALL", "B2"),
        ("p4", "k4", 4, "CALL", "B2"), ("p5", "k5", 5, "CALL", "B2"), ("p6", "k6", 6, "CALL", None),
        ("p7", "k7", 7, "CALL", "B4"), ("p8", "k8", 8, "FIELD", "B1"), ("p9", "k9", 9, None, "B1"),
    ]
    got = run(spark, collectors, tasks)
    assert {k: v[2] for k, v in got.items()} == {
        "k1": "c1", "k2": "c2", "k3": "c2", "k4": "c2", "k5": None, "k6": "c3", "k7": None, "k8": None,
        "k9": None}
    assert got["k2"][:2] == ("B2", True)
    assert got["k6"][:2] == ("B1", False)
    assert got["k8"][:2] == (None, False)


def sequential_dealer(collectors, tasks):
    """Walk tasks in order; deal each pool's tasks round-robin, skipping full collectors."""
    active = [c for c in collectors if c[6] == 1]
    pools = {}
    for c in sorted(active, key=lambda c: c[0]):
        pools.setdefault((c[3], c[4]), []).append(c)
    first = {}
    for c in sorted(active, key=lambda c: c[0]):
        first.setdefault(c[3], c[4])
    load, pointer, result = {}, {}, {}
    for t in sorted(tasks, key=lambda t: (t[2], t[1], t[0])):
        team, branch = t[3], t[4] or "B1"
        key = (team, branch) if (team, branch) in pools else ((team, first[team]) if team in first else None)
        result[t[1]] = None
        if key is None:
            continue
        members = pools[key]
        start = pointer.get(key, 0)
        for step in range(len(members)):
            c = members[(start + step) % len(members)]
            if load.get(c[0], 0) < max(c[5] or 0, 0):
                load[c[0]] = load.get(c[0], 0) + 1
                pointer[key] = (start + step + 1) % len(members)
                result[t[1]] = c[1]
                break
    return result


collector_st = st.lists(
    st.tuples(st.sampled_from(["CALL", "FIELD"]), st.sampled_from(["B1", "B2", "B3"]),
              st.one_of(st.none(), st.integers(-1, 4)), st.sampled_from([0, 1, 1])),
    min_size=1, max_size=8)
task_st = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["CALL", "FIELD", None]),
              st.sampled_from(["B1", "B2", "B3", None])),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(collector_st, task_st)
def test_matches_sequential_dealer(spark, raw_collectors, raw_tasks):
    collectors = [(i + 1, f"c{i + 1}", f"n{i + 1}", team, branch, cap, active)
                  for i, (team, branch, cap, active) in enumerate(raw_collectors)]
    tasks = [(f"p{i}", f"k{i:03d}", rank, team, branch) for i, (rank, team, branch) in enumerate(raw_tasks)]
    got = {k: v[2] for k, v in run(spark, collectors, tasks).items()}
    assert got == sequential_dealer(collectors, tasks)
