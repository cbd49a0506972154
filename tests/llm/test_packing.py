import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerogauge.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", None, "One two, three!", "été À naïve don't DON'T x's", "a\x1cb  c", "日本 ß İ Σας", "foo<|endoftext|>bar",
         "word " * 5000, "x" * 300, "1234 ... ?!"]


def library_ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_ids_equal_the_tokenizer():
    texts = [t or "" for t in TEXTS]
    assert [np.frombuffer(b, "<u4").tolist() for b in packing.WordIds(PATH)(texts)] == library_ids(texts)


def test_all_ids_are_packed_once(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 30)], "doc_id long, text string, length string")
    rows = packing.with_checksum(packing.pack_documents(df, PATH, capacity=64)).collect()
    ids = library_ids(TEXTS)
    for doc in range(len(TEXTS) * 30):
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        whole = np.array([*ids[doc % len(TEXTS)], 0], "<u4")
        cut = [whole[a:a + 64] for a in range(0, len(whole), 64)]
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (i, 64 * i, len(c), zlib.crc32(c.tobytes())) for i, c in enumerate(cut)]
        assert [r["ids"] for r in own] == [c.tolist() for c in cut]
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, PATH).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 19), max_size=12))
def test_bins_hold_all_and_beat_best_fit(lengths):
    bins = packing.complete_bins(lengths, 20)
    assert sorted(n for b in bins for n in b) == sorted(lengths)
    assert all(sum(b) <= 20 for b in bins)
    assert len(bins) <= len(packing._best_fit(lengths, 20))


def test_completion_finds_what_best_fit_misses():
    # Best fit joins 6 and 5 and needs three bins; 6+3+3 and 5+4+3 fill two.
    assert len(packing._best_fit([6, 5, 4, 3, 3, 3], 12)) == 3
    assert len(packing.complete_bins([6, 5, 4, 3, 3, 3], 12)) == 2
