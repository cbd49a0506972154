import os
import random

import numpy as np

from aerogauge.llm import arrays, masked_lm, piece_codec

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = ["", None, " ", "a  b é\n€𝄞 <s> ab", "def f(x):\n        return    x+1\n", "=====-----......", "日本語のテキスト hello",
         "👩‍👩‍👧 family", "word " * 3000, "thionanble reingwhth, " * 3, "0123456789" * 9]


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    rows = piece_codec.decode(piece_codec.encode(df, MODEL), MODEL).collect()
    library = SentencePieceProcessor(model_file=MODEL)
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text)
        assert r["decoded"] == text


def test_network_learns_what_surrounds_a_word(spark):
    # A made-up language in which every word determines the next one.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]

    def text():
        start = rng.randrange(30)
        return " ".join(words[(start + 7 * i) % 30] for i in range(120))

    shuffled = [" ".join(rng.choices(words, k=120)) for _ in range(20)]
    df = spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string")
    network = masked_lm.train(df.repartition(2), masked=0.5)
    odd = spark.createDataFrame(
        [(0, text()), (1, text()), *[(2 + i, t) for i, t in enumerate(shuffled)], (90, None), (91, ""), (92, "..")],
        "doc_id long, text string")
    score = {r["doc_id"]: r for r in masked_lm.score(odd, network).collect()}
    assert min(score[0]["per_word"], score[1]["per_word"]) > max(score[2 + i]["per_word"] for i in range(20))
    # Better than the words' own frequencies could be.
    assert score[0]["per_word"] > -np.log(30)
    assert all((score[i]["words"], score[i]["log_likelihood"], score[i]["per_word"]) == (0, 0, None) for i in (90, 91, 92))


def test_training_on_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert masked_lm.score(df, masked_lm.train(df)).count() == 0


def test_a_rare_word_is_likelier_than_gibberish(spark):
    # Words made up for the test: 1,000 frequent ones, a rare one and one that no text holds.
    def group(word):
        h, *_ = arrays.words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
        return int(h[0]) % masked_lm.RARE

    gibberish = next(w for i in range(100_000) if group(w := f"xq{i}zz") == group("seldom"))
    common = " ".join(f"w{i}" for i in range(1000))
    df = spark.createDataFrame([(i, common + (" seldom" if i < 6 else "")) for i in range(20)], "doc_id long, text string")
    network = masked_lm.train(df)
    odd = spark.createDataFrame([(0, "w1 w2 seldom w3"), (1, f"w1 w2 {gibberish} w3")], "doc_id long, text string")
    score = {r["doc_id"]: r["log_likelihood"] for r in masked_lm.score(odd, network).collect()}
    assert score[0] > score[1] + 1
    shares = np.bincount(network.words.number, np.exp(network.words.share), masked_lm.WORDS)
    assert shares.max() <= 1 + 1e-9
    every = masked_lm.train(df, masked=1.0)
    assert np.allclose(network.weights(), every.weights(), atol=1e-4)
