import re

from aerogauge.llm import credentials

# All credentials here are made up for the test.
HEX = "0123456789abcdef" * 2
TEXTS = [
    "token = \"" + HEX + "\" and Password:abc12 secret=longer_value",
    "AKIA" + "A1" * 10 + " AKIASHORT é𝄞 api_key: 'k-123456'",
    "secret=token=abcdef apikey==xyz12345", "", None, "no secrets", "xx" + "f" * 23 + " " + "f" * 24,
    "tok Zx9" + "aB3" * 12, "tok Zx8" + "aB3" * 12, "tok Zx8" + "aB3" * 12,
]
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def expected(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [s for _, _, s in sorted(found)]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, f"owner {i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_patterned_spans_equal_a_plain_search(spark):
    rows = credentials.digest(credentials.scan(table(spark))).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        spans = [s for s in r["spans"].split(",") if s and not s.startswith("owned")]
        assert spans == expected(TEXTS[r["doc_id"]])


def test_free_tokens_count_until_they_are_copied_examples(spark):
    tokens = ["tok Zx7" + "aB3" * 12] * 3
    spans = {r["doc_id"]: r["spans"] for r in credentials.digest(credentials.scan(table(spark, TEXTS + tokens))).collect()}
    assert spans[7] == spans[8] == spans[9] == "owned:4:43"
    assert spans[10] == spans[11] == spans[12] == ""


def test_free_tokens_of_two_owners_and_rows_without_a_key_are_masked(spark):
    df = spark.createDataFrame([(1, TEXTS[8], "a"), (None, TEXTS[8], "b"), (None, "token=private-123", "b"), (None, "plain", "b")],
                               "doc_id long, text string, source string")
    texts = sorted(r["text"] for r in credentials.mask(df, credentials.scan(df)).collect())
    assert texts == ["plain", "tok [SECRET]", "tok [SECRET]", "token=[SECRET]"]


def test_copied_examples_are_told_from_live_values(spark):
    df = table(spark, ["token=example-123"] * 3 + ["x token=private-123 y", None])
    scanned = credentials.scan(df)
    assert {r["doc_id"]: (r["n_live"], r["n_copied"]) for r in scanned.collect()} == {
        0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (1, 0), 4: (0, 0)}
    texts = {r["doc_id"]: r["text"] for r in credentials.mask(df, scanned).collect()}
    assert texts == {0: "token=[EXAMPLE]", 1: "token=[EXAMPLE]", 2: "token=[EXAMPLE]", 3: "x token=[SECRET] y", 4: None}


def test_no_documents(spark):
    assert credentials.scan(table(spark).limit(0)).count() == 0


def test_masking_keeps_columns_of_any_name(spark):
    # The credential is made up for the test.
    rows = [(1, "password=hunter2!", "a", 5, "x"), (2, None, "b", 6, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _spans int, _key string")
    got = credentials.mask(df, credentials.scan(df)).orderBy("doc_id")
    assert got.columns == df.columns
    assert [tuple(r) for r in got.collect()] == [(1, "password=[SECRET]!", "a", 5, "x"), rows[1]]
