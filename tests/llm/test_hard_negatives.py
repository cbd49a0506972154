import numpy as np
import pytest

from aerogauge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def all_pairs(data, labels, anchors, positives=5, negatives=3):
    """The same by sorting every row for every anchor."""
    whole, out = np.floor(256 * data.astype(float)).astype(int), []
    for a in anchors:
        scores = whole @ whole[a]
        order = sorted((i for i in range(len(data)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(a, p, r + 1, n, scores[p], scores[n]) for r, n in enumerate(fit[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("shift,small", [(0.0, False), (0.2, True)])
def test_equals_all_pairs(spark, monkeypatch, shift, small):
    if small:  # several shards, one cell larger than a shard
        monkeypatch.setattr(hard_negatives, "SHARD_BYTES", 90 * 8 * 8)
        monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 20)
    rng = np.random.default_rng(5)
    data = (rng.normal(shift, 0.3, (700, 8))).astype(np.float32)
    data[300:440] = data[0]
    labels = rng.integers(0, 4, 700)
    odd = [(900, None, 1, ""), (901, [], 1, ""), (902, [None] * 8, 1, ""), (903, [float("nan")] * 8, 1, ""),
           (904, [0.5] * 8, None, ""), (905, [0.5] * 3, 1, ""), (None, [0.5] * 8, 1, "")]
    df = spark.createDataFrame([*((i, v, int(label), "") for i, (v, label) in enumerate(zip(data.tolist(), labels))), *odd], SCHEMA)
    found = hard_negatives.mine(df, df.where("vec_id % 10 = 0 or vec_id > 899"))
    assert sorted(map(tuple, found.collect())) == all_pairs(data, labels, range(0, 700, 10))


def test_no_vectors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(df, df).count() == 0
