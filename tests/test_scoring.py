"""The five-task worked example: default weights, then delta raised to 30."""

import pytest

from arrears.operators.scoring import priority_rank, risk_scores
from arrears.operators.whatif import mean_abs_rank_delta, score_deltas, whatif_impact, whatif_top

TASKS = [
    # key, overdue 6m, max dpd 6m, dpd, balance, source, stored channel
    ("t1", 0, 0, 1, 50_000_000, "CORECARD", "EMAIL"),
    ("t2", 2, 30, 15, 100_000_000, "COREBANK", "SMS"),
    ("t3", 2, 30, 15, 100_000_000, "COREBANK", "SMS"),
    ("t4", 4, 120, 30, 1_000_000_000, "COREBANK", "FIELD"),
    ("t5", 1, 40, 20, 500_000_000, "CORECARD", "CALL"),
]


@pytest.fixture(scope="module")
def tasks(spark):
    return spark.createDataFrame(
        [(k, k, "Name", o, m, d, b, s, c) for k, o, m, d, b, s, c in TASKS],
        "national_id string, contract_no string, customer_name string, num_overdue_6m int, max_dpd_6m int, "
        "dpd_current int, total_outstanding long, product_source string, assigned_channel string")


def test_default_scores_and_ranks(tasks):
    out = {r.national_id: (r.risk_score, r.priority_rank) for r in priority_rank(risk_scores(tasks)).collect()}
    assert out == {"t1": (125.5, 5), "t2": (1982.5, 2), "t3": (1982.5, 2), "t4": (5565.0, 1), "t5": (1968.33, 4)}


def test_whatif_delta_30(tasks):
    stored = priority_rank(risk_scores(tasks))
    deltas = score_deltas(stored, {"delta": 30.0}, keep=("assigned_channel",))
    out = {r.national_id: (r.risk_score, r.priority_rank) for r in deltas.collect()}
    assert out == {"t1": (325.5, 5), "t2": (2582.5, 3), "t3": (2582.5, 3), "t4": (7565.0, 1), "t5": (3168.33, 2)}
    impact = whatif_impact(deltas).collect()[0]
    assert (impact.rank_changes, impact.channel_changes) == (3, 0)
    top = whatif_top(deltas)
    assert [r.position for r in top.collect()] == [1, 2, 3, 4, 5]
    assert mean_abs_rank_delta(top).collect()[0][0] == 0.8


def test_unchanged_weights_move_nothing(tasks):
    stored = priority_rank(risk_scores(tasks))
    deltas = score_deltas(stored, {}).collect()
    assert all(r.rank_delta == 0 and r.score_delta == 0.0 for r in deltas)


def test_rank_from_counts_matches_rank(spark):
    import random

    from arrears.operators.scoring import rank_from_counts
    rng = random.Random(11)
    scores = [round(rng.choice([rng.uniform(-300, 5000), 99.99, 100.0, 1982.5]), 2) for _ in range(400)]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    counts = df.groupBy("s").count()
    got = {r.s: r.rk for r in rank_from_counts(counts, "s", "count", "rk").collect()}
    for s in set(scores):
        assert got[s] == 1 + sum(1 for x in scores if x > s)
