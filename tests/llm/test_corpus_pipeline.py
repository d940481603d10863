"""Every stage of the pipeline on odd documents made up for the tests: missing and repeated ids, missing texts, no rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, size int, component_id long"
ITEM = "which of the two rivers that meet below the old mill carries more water in a dry summer month"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, i % 2) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def frame(spark, rows):
    return spark.createDataFrame([(*row, "web", 7, 1) for row in rows], SCHEMA).repartition(3)


def rows_of(docs):
    assert docs.columns == ["doc_id", "text", "source", "size", "component_id"]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_quality_stage(spark, tables):
    texts = [f"{words(i)} {'lovely' if i % 2 else 'dreadful'} {words(i + 1)} {'garden' if i % 2 else 'rubbish'}" for i in range(400)]
    kept = rows_of(pipeline.keep_good(spark, frame(spark, [*enumerate(texts), (None, None)]), tables))
    assert len([i for i, _ in kept if i is not None and i % 2]) >= 190
    assert len([i for i, _ in kept if i is not None and not i % 2]) <= 10
    unlabelled = [(1_000, texts[0]), (1_001, None), (None, "x")]
    assert rows_of(pipeline.keep_good(spark, frame(spark, unlabelled), tables)) == sorted(unlabelled, key=str)


def test_near_copy_stage(spark, tables):
    a, b, c = words(1), words(2), words(3)
    ordinary = [(1, a), (2, a + " more"), (3, b), (4, None), (5, "")]
    assert rows_of(pipeline.keep_one_of_each(spark, frame(spark, ordinary), tables)) == sorted([(1, a), (3, b), (4, None), (5, "")], key=str)
    # Id 7 names two texts, one of them a copy; one row is there twice; two documents have no id.
    odd = [(1, a), (7, a), (7, b), (8, c), (8, c), (None, words(4)), (None, words(5))]
    kept = rows_of(pipeline.keep_one_of_each(spark, frame(spark, odd), tables))
    assert sorted(text for _, text in kept) == sorted([a, b, c, words(4), words(5)])


def test_leak_stage(spark, tables):
    clean, leaking = words(6), f"{words(7)} {ITEM} {words(8)}"
    odd = [(1, clean), (2, leaking), (None, leaking), (None, clean), (3, leaking), (3, clean), (4, None)]
    assert rows_of(pipeline.drop_leaks(spark, frame(spark, odd), tables)) == sorted(
        [(1, clean), (None, clean), (3, clean), (4, None)], key=str)


def test_mix_stage(spark, tables):
    odd = [(1, words(1)), (None, words(2)), (2, None), (3, words(3)), (3, words(3))]
    mixed = rows_of(pipeline.mix(spark, frame(spark, odd), tables))
    assert {text for _, text in mixed} <= {text for _, text in odd} and len(mixed) >= 4


def test_stages_without_documents(spark, tables):
    nothing = frame(spark, [(1, "x")]).limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, nothing, tables).count() == 0, name


def test_whole_pipeline(spark, tables):
    docs = [(i, f"{words(i)} {'lovely' if i % 2 else 'dreadful'}") for i in range(60)] + [(None, None), (900, f"{ITEM} lovely")]
    frame(spark, docs).write.parquet(f"{tables}/documents.parquet")
    assert pipeline.run(spark, tables).count() > 20
