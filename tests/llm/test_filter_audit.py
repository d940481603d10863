"""The filter audit against filtering in every order, on rows made up for the test."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from arrears.llm.filter_audit import audit_filters, lattice_edges, mark_repeats, text_failures, text_print


def test_every_order_takes_one_edge_per_step():
    edges = lattice_edges(4)
    assert len(edges) == 4 * 2 ** 3
    for size in range(4):
        assert sum(n for state, _, n in edges if state.bit_count() == size) == 24


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["web", "news", None]), *(rng.choice([True, False, False, None]) for _ in range(3)), rng.choice([True, False, None]))
            for _ in range(300)]
    frame = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean")
    found = audit_filters(frame, {x: F.col(x) for x in "abc"}, F.coalesce("part", F.lit("")), {"good_lost": F.col("good")})
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    expected, totals = {}, {}
    for part in ("web", "news", ""):
        own = [row for row in rows if (row[0] or "") == part]
        for order in permutations("abc"):
            left = own
            for step, name in enumerate(order, 1):
                at = "abc".index(name) + 1
                gone = [row for row in left if row[at]]
                left = [row for row in left if not row[at]]
                failing = [row for row in own if row[at]]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(map(bool, row[1:4])) == 1 for row in failing),
                    sum(bool(row[4]) for row in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert got == {key: (*values, totals[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_audit_of_nothing(spark):
    frame = spark.createDataFrame([], "part string, a boolean")
    assert audit_filters(frame, {"a": F.col("a")}, F.col("part"), {}).count() == 0
    with pytest.raises(ValueError):
        audit_filters(frame, {}, F.col("part"), {})


def test_repeats(spark):
    rows = [(3, "x", 1), (1, "x", 2), (2, None, 3), (9, "", 4), (4, "X", 5), (1, "x", 6), (None, "y", 7), (5, "y", 8), (5, "z", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, first_id int").select(
        "doc_id", text_print(F.col("text")).alias("text_print"), F.col("first_id").alias("row"))
    assert {r.row for r in mark_repeats(frame).collect() if r.repeated} == {1, 4, 8}


def test_signs_of_poor_text(spark):
    texts = ["word " * 199 + "é", "\tone two\x0bone  ", "A" + "b" * 48, "A" + "b" * 49, "fifty% off", None, "", "a a a", " Z "]
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = frame.select("n", *(c.alias(name) for name, c in text_failures(F.col("text")).items())).orderBy("n").collect()
    assert [r.short for r in rows] == [False] + [True] * 8
    assert [r.repetitive for r in rows] == [True, False, False, False, False, False, False, True, False]
    assert [r.shouting for r in rows] == [False, False, True, False, False, False, False, False, True]
    assert [r.symbols for r in rows] == [False] * 4 + [True] + [False] * 4
