import random

import pytest

from arrears.llm.benchmark_leaks import find_leaks


@pytest.fixture(scope="module")
def corpus():
    """Texts of made-up words, some of them common, and items of 3 to 40 words copied from them."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(3000)]
    often = [1 / (i + 3) for i in range(len(words))]
    texts = [rng.choices(words, often, k=rng.randint(100, 300)) for _ in range(200)]
    items = []
    for item in range(2000):
        doc, size = rng.randrange(len(texts)), rng.choice([3, 5, 8, 10, 12, 20, 40])
        start = rng.randrange(len(texts[doc]) - size)
        items.append((doc, item, texts[doc][start:start + size]))
    return texts, items


@pytest.mark.parametrize("count", [100, 2000])
def test_every_verbatim_item_is_found(spark, corpus, count):
    texts, items = corpus
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for _, i, w in items[:count]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert {(doc, item) for doc, item, _ in items[:count]} <= found


def test_paraphrases_of_short_items_among_thousands(spark, corpus):
    """Every fourth word of a twelve-word item is another one."""
    rng, texts = random.Random(7), corpus[0]
    items = []
    for _ in range(5_000):
        text = rng.choice(texts)
        start = rng.randrange(len(text) - 12)
        items.append(text[start:start + 12])
    rows = []
    for doc in range(150):
        copy, place = list(items[doc]), rng.randrange(80)
        copy[rng.randrange(4)::4] = ["".join(rng.choices("bcdfg", k=5)) for _ in range(3)]
        own = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(160)]
        rows.append((doc, " ".join(own[:place] + copy + own[place:])))
    found = {(r.doc_id, r.item_id) for r in find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    assert sum((doc, doc) in found for doc in range(150)) >= 135


def test_long_and_short_items_together(spark):
    rng = random.Random(8)
    text = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(4_000)]
    items = [(1, " ".join(text[10:30])), (2, " ".join(text[100:900])), (3, " ".join(text[1_000:3_500])), (4, "nowhere at all")]
    found = find_leaks(spark.createDataFrame([(5, " ".join(text)), (6, None)], "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(5, 1), (5, 2), (5, 3)}
