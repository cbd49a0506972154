import numpy as np
import pytest

from aerogauge.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, seed, n=700, dims=12):
    """Random vectors with repeats, and rows that take no part."""
    rng = np.random.default_rng(seed)
    data = rng.normal(0, 0.3, (n, dims)).astype(np.float32)
    data[n // 2:n // 2 + 40] = data[0]
    odd = [(n, None), (n + 1, []), (n + 2, [None] * dims), (n + 3, [float("nan")] * dims), (n + 4, [float("inf")] * dims)]
    rows = [(i, v, "x") for i, v in [*enumerate(data.tolist()), *odd]]
    return spark.createDataFrame(rows, SCHEMA), data


def nearest(scores, own, k):
    scores = [(-s, i) for i, s in enumerate(scores) if i != own]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_exact_top_k_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 100)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 30)
    df, data = table(spark, 1)
    found = {}
    for r in vectors.exact_top_k(df, df.where("vec_id % 10 = 0"), k=5, leaf=8).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(256 * data.astype(float)).astype(int)
    assert found == {q: nearest((whole @ whole[q]).tolist(), q, 5) for q in range(0, 700, 10)}


def test_ties_of_negative_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 20)
    for seed in range(3):
        rng = np.random.default_rng(seed)
        few = rng.uniform(0.1, 1, (4, 3)) * 40
        data = few[rng.integers(0, 4, 80)]
        data[::10] *= -1
        df = spark.createDataFrame([(i, v, "") for i, v in enumerate(data.tolist())], SCHEMA)
        whole = np.floor(256 * data.astype(np.float32).astype(float)).astype(int)
        found = {}
        for r in vectors.exact_top_k(df, df.where("vec_id % 10 = 0"), k=60, leaf=4).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert found == {q: nearest((whole @ whole[q]).tolist(), q, 60) for q in range(0, 80, 10)}


def test_near_neighbours_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 200)
    df, data = table(spark, 2)
    data = data.astype(float)
    hits = total = 0
    rows = vectors.near_neighbours(df, df.where("vec_id % 20 = 0"), k=10).collect()
    for q in range(0, 700, 20):
        own = {r["vec_id"]: r["score"] for r in rows if r["query_id"] == q}
        assert len(own) == 10 and q not in own
        assert all(s == pytest.approx(data[i] @ data[q], abs=1e-12) for i, s in own.items())
        hits += len(own.keys() & {i for i, _ in nearest(data @ data[q], q, 10)})
        total += 10
    assert hits / total >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.5, 0.5], ""), (3, [1.0], "")], SCHEMA)
    got = vectors.exact_top_k(df, df, k=5).orderBy("query_id").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in got] == [(1, 2, 256 * 128), (2, 1, 256 * 128)]
    assert vectors.near_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_chi_square_point():
    # The median of two degrees of freedom is 2 ln 2.
    assert vectors.chi_square_point(0.5, 2) == pytest.approx(1.386294, abs=1e-5)
