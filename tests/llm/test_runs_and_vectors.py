"""Periodic runs, exact k-means and exact top-k search against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import lloyd, periodic_runs, top_products


def brute_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    return [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def made_up_text(rng: random.Random) -> list[bytes]:
    """Random words with some stretches repeated, made up for these tests."""
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3) if words else 0):
        at, period = rng.randrange(len(words)), rng.randint(1, 15)
        words[at:at] = (words[at:at + period] * 7)[:rng.randint(1, 90)]
    return [b"w%d" % w for w in words]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_many_texts_equal_brute_force(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        for words, (runs, kept) in zip(texts, periodic_runs.texts_runs(texts, least)):
            expected = brute_runs(words, least)
            assert [tuple(r) for r in runs.tolist()] == expected
            assert kept == without_repeats(words, expected)


def test_runs_of_a_fibonacci_word_equal_brute_force():
    before, word = [b"a"], [b"a", b"b"]
    while len(word) < 400:
        before, word = word, word + before
    (runs, _), = periodic_runs.texts_runs([word], 12)
    assert [tuple(r) for r in runs.tolist()] == brute_runs(word, 12)


def test_find_runs_on_odd_rows(spark):
    rows = [(1, None, 7), (1, "", 7), (None, " \t\n", 7), (2, "a b " * 8, 7), (2, "a b " * 8, 7),
            (3, "é x " * 5000, None), (4, "one two three", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept)
           for r in periodic_runs.find_runs(docs).orderBy("doc_id", "n_words").collect()]
    assert got == [(None, 0, [], ""), (1, 0, [], ""), (1, 0, [], ""), (2, 16, [(0, 16, 2)], "a b"),
                   (2, 16, [(0, 16, 2)], "a b"), (3, 5000, [(0, 5000, 1)], "é x"), (4, 3, [], "one two three")]
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.find_runs(docs), "doc_id").collect()}
    assert digests[2][1:6] == (1, 0, 16, 2, 8000)
    assert digests[2].runs_sha256 == hashlib.sha256(b"0,16,2\n").hexdigest()
    assert digests[4][1:7] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest())
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def brute_clusters(ids, x, clusters, rounds, seed=1):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), *x[i]))
    centres = x[order[:clusters]].copy()
    nearest = lambda: ((x[:, None] - centres) ** 2).sum(2)
    for _ in range(rounds):
        cluster = nearest().argmin(1)
        for k in set(cluster):
            centres[k] = x[cluster == k].sum(0) // (cluster == k).sum()
    return nearest().argmin(1), nearest().min(1), centres


@pytest.mark.parametrize("count, clusters", [(300, 5), (3, 5)])
def test_clusters_equal_brute_force(spark, count, clusters):
    rng = np.random.default_rng(count)
    x = rng.integers(-40, 40, (count, 7))
    x[: count // 3] = x[0]
    ids = rng.permutation(count)
    odd = [(None, [1] * 6), (5, None), (6, [1, None, 1, 1, 1, 1, 1])]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)] + odd
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    members, centroids = lloyd.cluster_vectors(vectors, 7, clusters, rounds=2, width=3)
    cluster, distance, centres = brute_clusters(ids, x, clusters, 2)
    assert sorted(map(tuple, members.collect())) == sorted(zip(ids.tolist(), cluster.tolist(), distance.tolist()))
    got = {(r.cluster, r.position): r.value for r in centroids.collect()}
    assert got == {(k, j): v for k, row in enumerate(centres.tolist()) for j, v in enumerate(row)}


def test_clusters_keep_rows_that_share_an_id(spark):
    vectors = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (1, [9, 9]), (None, [9, 8])], "id long, vector array<long>")
    members, _ = lloyd.cluster_vectors(vectors, 2, clusters=2)
    assert members.count() == 4
    members, centroids = lloyd.cluster_vectors(vectors.limit(0), 2)
    assert members.count() == centroids.count() == 0


def test_steps_and_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.where(lloyd.finite(table.v)).select(lloyd.steps(table.v, 64)).collect()] == [[32, -1]]


def test_ball_tree_search_equals_brute_force(monkeypatch):
    monkeypatch.setattr(top_products, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    for trial in range(100):
        count, k = int(rng.integers(1, 150)), int(rng.integers(1, 7))
        x = rng.integers(-3, 4, (count, 3))
        x[: count // 2 * (trial % 2)] = x[0]
        ids = rng.permutation(count).astype(np.int64)
        asked = rng.integers(0, count, 9)
        best = top_products.Best(len(asked), k)
        half = count // 2  # two shards, one after the other
        for part in (slice(0, half), slice(half, count)):
            if len(ids[part]):
                top_products.search(top_products.BallTree(ids[part], x[part].astype(np.float32)), x[asked], ids[asked], best)
        for row, i in enumerate(asked):
            expected = sorted((-int(x[j] @ x[i]), int(ids[j])) for j in range(count) if j != i)[:k]
            got = [(-s, n) for s, n in zip(best.scores[row], best.ids[row]) if s > -np.inf]
            assert got == expected


def test_top_products_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(top_products, "WORTH_A_TASK", 40)
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    x = np.vstack([np.tile(rng.integers(-99, 99, 5), (90, 1)), rng.integers(-99, 99, (110, 5)) * 70000])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame([*rows, (None, [0] * 5), (900, None), (901, [1])], "id long, vector array<long>")
    got = sorted(map(tuple, top_products.top_products(vectors, vectors.where("id % 10 = 0"), 5, k=3).collect()))
    expected = [(i, rank + 1, n, -s) for i in range(0, 200, 10) for rank, (s, n) in
                enumerate(sorted((-int(x[j] @ x[i]), j) for j in range(200) if j != i)[:3])]
    assert got == expected
    assert top_products.top_products(vectors, vectors.limit(0), 5).count() == 0
    assert top_products.top_products(vectors.limit(0), vectors, 5).count() == 0


def test_repeated_queries_are_answered_one_by_one(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [3, 4])], "id long, vector array<long>")
    asked = spark.createDataFrame([(1, [1, 2]), (1, [1, 2])], "id long, vector array<long>")
    got = [tuple(r) for r in top_products.top_products(vectors, asked, 2, k=5).collect()]
    assert sorted(got) == [(1, 1, 2, 11), (1, 1, 2, 11), (1, 2, 2, 11), (1, 2, 2, 11)]
