"""Learned operators and searches, against brute force or on held-out rows made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm.benchmark_leaks import common_words, find_leaks
from arrears.llm.components import smallest_reachable
from arrears.llm.near_copies import near_copies
from arrears.llm.page_text import extract_pages, marginals
from arrears.llm.quality import learn_quality, score_quality
from arrears.llm.top_k import best_places, block_postings, exact_type, scatter_scores, top_k

WORDS = [a + b + c for a in ("ba", "ko", "mi", "tu") for b in ("re", "la", "si", "no", "du") for c in ("n", "st", "rk", "l", "")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(3)
    base = prose(rng, 120).split()
    texts = [None, "", " \n", "one two", "One TWO", "a b c d e", "a b c d e f g", "É a", "é a"]
    for _ in range(60):  # copies with more and more words changed
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    for n in (5, 6, 7, 8, 9, 12, 20, 40) * 4:
        words = prose(rng, n).split()
        texts += [" ".join(words), " ".join(words[:-1]), " ".join(words + ["end"]), "\n".join(words)]
    rows = [(1_000 - i, t, 5) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(4)).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, _ in rows:
        words = (text or "").translate(lower).split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_long_path(spark):
    path = list(range(40))
    random.Random(1).shuffle(path)
    edges = spark.createDataFrame([*zip(path, path[1:]), (100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in smallest_reachable(edges).collect()} == {(i, 0) for i in range(1, 40)} | {(101, 100)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {i: [float(x) for x in rng.normal(0, 0.3, 6).round(1)] for i in range(200)}
    odd = [(300, None), (350, [0.1, None]), (400, [float("nan")] * 6), (450, [float("inf")] * 6), (301, [])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    found = sorted(map(tuple, top_k(frame, F.col("vec_id") % 50 == 0, 5).collect()))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()} | {301: np.zeros(6, int)}
    expected = []
    for q in (0, 50, 100, 150):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == expected


@pytest.mark.parametrize("largest, kind", [(100, np.float32), (10**5, np.float64), (10**9, np.int64)])
def test_scores_are_exact_in_the_fastest_type_that_holds_them(largest, kind):
    rng = np.random.default_rng(1)
    weights, queries = rng.integers(-largest, largest, (900, 7)), rng.integers(-largest, largest, (5, 9))
    weights[rng.random(weights.shape) < 0.6], weights[0], queries[0] = 0, largest, largest
    assert exact_type(queries, weights) is kind
    scores = scatter_scores(queries.astype(kind), block_postings(weights.astype(kind)), len(weights))
    expected = queries[:, :7] @ weights.T
    assert (scores.astype(np.int64) == expected).all()
    for row in (*expected, expected[1] // largest):
        assert best_places(row, np.arange(900), 5).tolist() == sorted(range(900), key=lambda i: (-row[i], i))[:5]


def test_tree_marginals_equal_enumeration():
    rng = random.Random(4)
    parents = [-1, 0, 0, 1, 1, 2, 4]
    scores, pair = [rng.uniform(-2, 2) for _ in parents], [[1.5, 0.4], [0.7, 2.0]]
    total, on = 0.0, [0.0] * len(parents)
    for states in itertools.product((0, 1), repeat=len(parents)):
        p = np.exp(sum(s * x for s, x in zip(states, scores))) * np.prod([pair[states[parents[i]]][states[i]] for i in range(1, 7)])
        total += p
        on = [o + p * s for o, s in zip(on, states)]
    assert marginals(scores, parents, pair)[0] == pytest.approx([o / total for o in on])


def test_page_text(spark):
    story = "The ferry to the island will stop for the winter, the company said on Monday, and start again in April."
    pages = [None, "", "<p>", f"<nav><a href='/'>Home</a></nav><article><h1>No&nbsp;ferry</h1><p>{story}<br>So <b>sad</b>.<p>A &amp;lt; B"
             f"<script>var a='<p>no</p>';</script></article><footer>(c) us</footer>",
             f"<div class='menu'><a href='/'>All news</a></div><main><p>{story}</p></main><div id=comments><p>{story}</p></div>"]
    rows = extract_pages(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit(1))).collect()
    assert {r.page_id: r.text for r in rows} == {
        0: "", 1: "", 2: "", 3: f"No ferry\n{story} So sad.\nA &lt; B", 4: story}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        good, words = i % 3 > 0, prose(rng, rng.randint(20, 300)).split()
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    frame = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int").repartition(4)
    model = learn_quality(frame.drop("quality"), frame.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = score_quality(frame, model).where("doc_id % 2 = 1 or doc_id = 900").collect()
    assert all(0 <= r.quality_score <= 1 for r in scored)
    tested = [r for r in scored if r.doc_id < 400]
    assert sum((r.quality_score >= 0.7) == (r.quality == 1) for r in tested) >= 0.97 * len(tested)
    none = learn_quality(frame.drop("quality"), frame.limit(0).select("doc_id", "quality"))
    assert {r.quality_score for r in score_quality(frame, none).collect()} == {0.5}


def test_leaks_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randint(16, 60))) for i in range(20)] + [(90, None), (91, "")]
    texts, planted = [None, ""], set()
    for i in range(200):
        text = prose(rng, rng.randint(0, 300))
        if i < 40:
            words = items[i % 20][1].split()
            if i >= 20:  # a light paraphrase
                words[len(words) // 3] = "other"
            text = f"{text} {' '.join(words)} {prose(rng, 30)}"
            planted.add((len(texts), i % 20))
        texts.append(text)
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, share double")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame.repartition(3), benchmark).collect()} == planted
    assert find_leaks(frame, benchmark.limit(0)).count() == 0
    assert common_words(np.array([1, 2, 3, 2, 5]), np.array([2, 3, 9, 5, 1])) == 3
