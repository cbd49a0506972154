import hashlib
import os

import numpy as np
import pytest

from aerogauge.llm import word_table

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", None, "  ", "One two, three!", "été À é naïve don't DON'T x's", "a\x1cb \x1d c d e\x85f", "日本 ß İ Σας",
         "foo<|endoftext|>bar <|startoftext|>", "word " * 3000 + "rare", "x" * 300 + " y", "1234 ... ?!", "\U0001f600 \x00 ퟿"]


@pytest.mark.parametrize("frequent", [500_000, 5, 0])
def test_equals_the_tokenizer(spark, frequent):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(PATH)
    # Keys repeat, and some are null.
    rows = [(None if i % 17 == 3 else i % 20, t, "x") for i, t in enumerate(TEXTS * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = word_table.digest(word_table.decode(word_table.encode(df, PATH, frequent), PATH)).collect()
    expected = []
    for key, text, _ in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids
        decoded = model.decode(ids, skip_special_tokens=False)
        expected.append((key, len(ids), hashlib.sha256(np.asarray(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_words_are_counted(spark):
    df = spark.createDataFrame([("a b a",), ("b  c",), (None,)], "text string")
    assert sorted(map(tuple, word_table.count_words(df).collect())) == [("a", 2), ("b", 2), ("c", 1)]


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert word_table.decode(word_table.encode(df, PATH), PATH).count() == 0
