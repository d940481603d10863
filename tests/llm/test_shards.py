"""Slot maps keep shards even and move few records, on rows made up for the tests."""

import random
import zlib

import pytest

from arrears.llm.shards import balance, map_versions, measure_records, read_map, shard_records, store_map
from arrears.session import new_run_folder

SLOTS = 512


def loads(sizes, placed, shards):
    out = [0] * shards
    for size, shard in zip(sizes, placed):
        out[shard] += size
    return out


def test_growth_and_loss_of_shards_move_little():
    rng = random.Random(1)
    sizes = [rng.randint(0, 1_000) for _ in range(4_096)]
    placed = balance(sizes, 10)
    assert max(loads(sizes, placed, 10)) - min(loads(sizes, placed, 10)) <= 1_000
    assert balance(sizes, 10, placed) == placed or max(loads(sizes, balance(sizes, 10, placed), 10)) <= max(loads(sizes, placed, 10))
    grown = balance(sizes, 11, placed)
    moved = [i for i in range(len(sizes)) if grown[i] != placed[i]]
    assert {grown[i] for i in moved} == {10}
    assert sum(sizes[i] for i in moved) <= sum(sizes) / 11 + 1_000
    assert max(loads(sizes, grown, 11)) - min(loads(sizes, grown, 11)) <= 11_000
    shrunk = balance(sizes, 9, placed)
    assert all(shrunk[i] == placed[i] for i in range(len(sizes)) if placed[i] < 9)
    assert max(loads(sizes, shrunk, 9)) - min(loads(sizes, shrunk, 9)) <= 1_000
    assert balance([0] * 8, 3) and balance([5], 3, [7]) in ([0], [1], [2])


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(2)
    texts = [None, "", "é", "x" * 50_000] + ["copy " * 40] * 500 + ["w " * rng.randint(1, 90) for _ in range(1_500)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(7, texts[7], "y", 2), (None, "no id", "z", 3), (None, None, "z", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int").repartition(5)
    return rows, measure_records(documents, SLOTS)


def test_records_get_even_shards_and_places(spark, records):
    rows, measured = records
    path = new_run_folder(spark, "test-maps")
    assert store_map(measured, path, 6, SLOTS) == 1
    found = shard_records(measured, read_map(spark, path, 1)).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted(
        (i or -1, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for i, text, *_ in rows)
    held = {}
    for r in found:
        held.setdefault(r.shard, []).append(r)
    assert set(held) == set(range(6))
    for shard in held.values():
        assert sorted(r.place for r in shard) == list(range(len(shard)))
    totals = [sum(r.size for r in shard) for shard in held.values()]
    assert max(totals) <= max(50_008 + 2_000, sum(totals) / 6 + 2_000)


def test_versions_build_on_each_other(spark, records):
    _, measured = records
    path = new_run_folder(spark, "test-maps")
    assert map_versions(spark, path) == []
    assert [store_map(measured, path, shards, SLOTS) for shards in (6, 7)] == [1, 2]
    assert map_versions(spark, path) == [1, 2]
    first, second = ({r.slot: r.shard for r in read_map(spark, path, v).collect()} for v in (1, 2))
    assert {second[slot] for slot in first if second[slot] != first[slot]} == {6}
    with pytest.raises(ValueError):
        store_map(measured, path, 7, SLOTS // 2)


def test_no_records(spark):
    path = new_run_folder(spark, "test-maps")
    measured = measure_records(spark.createDataFrame([], "doc_id long, text string"), SLOTS)
    store_map(measured, path, 3, SLOTS)
    assert shard_records(measured, read_map(spark, path, 1)).count() == 0
