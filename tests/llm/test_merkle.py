import hashlib

import pytest

from aerogauge.llm import merkle

FIELDS = ("doc_id", "source", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """Root of some digests, and the siblings of each from the bottom up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, members in enumerate(below):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            for m in members:
                siblings[m] += run[:i % 16] + run[i % 16 + 1:]
        below = [sum(below[a:a + 16], []) for a in runs]
        nodes = [digest(*nodes[a:a + 16]) for a in runs]
    return nodes[0], siblings


def prove(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, now string, leaf int")
    return merkle.prove(df, FIELDS, {"text": "now"}).collect()


@pytest.mark.parametrize("sizes", [[1], [17, 1, 3], [300] + [1] * 17])
def test_proofs_equal_a_plain_tree(spark, sizes):
    names = [None, "", "Z", "a", "é", *[f"é{i:02}" for i in range(20)]]
    groups = [[(1000 * g + i, names[g], [None, "", f"Text {i}"][i % 3]) for i in range(n)] for g, n in enumerate(sizes)]
    # Every seventh text is changed for the test.
    rows = [(*r, "changed" if r[0] % 7 == 3 else r[2], 0) for group in groups for r in group]
    trees = [plain_tree([leaf(*r) for r in group]) for group in groups]
    root, upper = plain_tree([t[0] for t in trees])
    expected = {}
    for group, (subroot, siblings), above in zip(groups, trees, upper):
        for r, own in zip(group, siblings):
            expected[r[0]] = (leaf(*r), subroot, root, digest(*own, *above), r[0] % 7 != 3)
    found = prove(spark, rows[::-1])
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found} == expected
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_repeated_and_missing_keys(spark):
    rows = [(k, "s", t, t, 0) for k, t in [(None, "b"), (None, "a"), (5, "x"), (5, "x"), (5, "y")]]
    found = prove(spark, rows)
    leaves = sorted([leaf(None, "s", t) for t in "ab"]) + sorted([leaf(5, "s", t) for t in "xxy"])
    assert sorted(r["leaf"] for r in found) == sorted(leaves)
    assert {r["root"] for r in found} == {digest(*leaves)} and all(r["verified"] for r in found)


def test_empty_table(spark):
    assert prove(spark, []) == []
