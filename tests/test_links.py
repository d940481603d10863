"""Persons behind customer records, on records made up for the test."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from arrears.operators.links import connected, link_persons, plain_name


def test_names_without_case_and_diacritics(spark):
    names = [" Nguyễn  Văn\tĐức ", "NGUYEN VAN DUC", "Nguyễn Văn ḍuc", "  ", None]
    found = [r[0] for r in spark.createDataFrame(list(enumerate(names)), "n int, name string").orderBy("n").select(plain_name(F.col("name"))).collect()]
    assert found == ["nguyen van duc"] * 3 + [None, None]


def test_chains_are_connected_to_their_smallest_node(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(40)]
    edges = spark.createDataFrame(chain + [("x", "y"), ("z", "y"), ("x", "x"), ("y", "x")], "a string, b string")
    assert {tuple(r) for r in connected(edges).collect()} == {(b, "n000") for _, b in chain} | {("y", "x"), ("z", "x")}
    assert connected(edges.limit(0)).count() == 0


def belong(a, b):
    """The rule as told, for two records."""
    if a["national_id"] and a["national_id"] == b["national_id"]:
        return True
    if not (a["name"] and a["name"] == b["name"]):
        return False
    if not any(a[c] and a[c] == b[c] for c in ("phone", "email")):
        return False
    x, y = a["national_id"], b["national_id"]
    if not (x and y):
        return True
    if len(x) != len(y):
        return False
    off = [i for i in range(len(x)) if x[i] != y[i]]
    return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and x[off[0]] == y[off[1]] and x[off[1]] == y[off[0]]


def test_persons_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    records = []
    for i in range(260):
        records.append({"record": f"S:{i}", "source": "S", "source_id": i, "name": rng.choice(["an", "binh", "chi", "dung", None]),
                        "national_id": rng.choice([None, "".join(rng.choices("0123", k=rng.choice([3, 4, 5])))]),
                        "phone": rng.choice([None, str(rng.randint(1, 40))]), "email": rng.choice([None, str(rng.randint(1, 40))])})
    group = {r["record"]: r["record"] for r in records}
    for a, b in combinations(records, 2):
        if belong(a, b):
            old, new = sorted((group[a["record"]], group[b["record"]]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    schema = "source string, source_id long, record string, national_id string, name string, phone string, email string"
    frame = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in records], schema)
    found = {r.source_id: tuple(r)[2:] for r in link_persons(frame).collect()}
    for r in records:
        own = [x for x in records if group[x["record"]] == group[r["record"]]]
        assert found[r["source_id"]] == (min(x["record"] for x in own), len(own), len({x["national_id"] for x in own} - {None}))
    assert len({p for p, *_ in found.values()}) > 20
