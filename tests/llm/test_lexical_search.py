"""Ranked search by words against scoring every document, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from arrears.llm.lexical_search import Vectors, build_tree, search_documents, search_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(documents, queries, k):
    """The scoring rule as told, for every pair of query and document."""
    counted = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in documents]
    with_terms, all_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held[t] + 1))) for t in terms}
        scores = []
        for i, c in counted:
            if i is not None and c:
                m = 10 + 90 * c.total() * with_terms // all_terms
                scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return rows


@pytest.mark.parametrize("block", [2_000, 3])
def test_search_equals_scoring_every_document(spark, block):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)] + ["Über", "über", "日本", "don't", "A1", "a1", "É", "é"]
    texts = [None, "", "...", "common " * 30_000] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(700)]
    documents = [(i, text) for i, text in enumerate(texts)] + [(4, texts[4]), (None, texts[5])] + [(1_000 + i, texts[9]) for i in range(40)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(12)] + [
        (20, None), (21, "!"), (22, "nowhere"), (23, texts[9]), (24, "common"), (0, "w1 w2"), (None, "über W3"), (23, texts[9])]
    found = search_documents(spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string").repartition(4),
                             spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, rank int"), 5, block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(documents, queries, 5), key=str)


def test_search_in_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search_documents(empty, items).count() == 0
    assert search_documents(empty.union(items), items.limit(0)).count() == 0


def test_tree_leaves_out_far_documents():
    """Groups of documents with their own words: a query in one group scores few of the others."""
    rng = np.random.default_rng(6)
    groups, size, own = 16, 100, 20
    terms = np.concatenate([np.sort(rng.choice(own, 5, replace=False)) + own * (i // size) for i in range(groups * size)])
    vectors = Vectors(np.arange(groups * size), np.arange(groups * size) * 5, terms, rng.integers(1, 1_000_000, len(terms)))
    tree = build_tree(vectors, groups * own, leaf=16)
    query, weights = np.array([41, 45, 59]), np.array([900, 1_200, 4_000])
    best = []
    scored = search_tree(tree, query, weights, 10, best)
    dense = np.zeros(groups * own, np.int64)
    dense[query] = weights
    scores = vectors.dot(dense)
    order = np.lexsort((vectors.ids, -scores))[:10]
    assert sorted(best, reverse=True) == [(scores[i], -i) for i in order]
    assert scored <= 2 * size
