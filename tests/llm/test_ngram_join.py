import random
import re
from itertools import combinations

import pytest

from aerogauge.llm import ngram_join


def corpus():
    """Random words made up for the test: singles, exact copies, a chain of near
    copies, a large group of them, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(60)]
    texts = base + base[:10] + [base[11].upper() + "!"]
    for source, copies in ((12, 12), (13, 70)):
        text = base[source].split()
        for _ in range(copies):
            changed = list(text)
            changed[rng.randrange(len(changed))] = "changed" + str(rng.randrange(100))
            texts.append(" ".join(changed))
            if source == 12:
                text = changed
    return texts + ["", None, "   ", "...", "one two", "One, two.", "one"]


def brute_force(texts, similarity):
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"\w+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and both >= similarity * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (top(i), links[i]) for i in sets}


def test_join_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    texts = corpus()
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in ngram_join.near_duplicates(df).collect()}
    assert got == brute_force(texts, 0.8)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "a b c d e f g"), (None, "a b c d e f g")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["class_id"], r["links"]) for r in ngram_join.near_duplicates(df).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, None, 0)]
    assert ngram_join.near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in ngram_join.components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_prefixes_are_shortened_until_recall_is_reached():
    assert ngram_join.prefix_length(0.8, trees=20, recall=0.999, longest=10) == 5
    assert ngram_join.prefix_length(0.8, trees=20, recall=0.9, longest=10) == 9


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_a_short_text_alone_has_one_shingle(spark, text):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(r) for r in ngram_join.near_duplicates(df).collect()] == [(1, 1, 0)]
