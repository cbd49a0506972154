import random

import pytest

from aerogauge.llm import quality, toxicity

WORDS = "river stone light garden winter music letter window bread morning paper silver".split()


def labelled_corpus(spark, spoil, n=400):
    """Texts and labels made up for the test; every fourth text is spoilt."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "y"]) for _ in range(rng.randint(20, 60))]
        rows.append((i, spoil(words, rng) if i % 4 == 0 else " ".join(words) + ".", int(i % 4 == 0), "x"))
    df = spark.createDataFrame(rows, "doc_id long, text string, mark int, label string")
    return df.drop("mark"), df.select("doc_id", "mark")


def accuracy(scored, labels, above):
    rows = scored.join(labels, "doc_id").where("doc_id >= 300").collect()
    return sum((r["score"] >= above) == bool(r["mark"]) for r in rows) / len(rows)


def test_quality_of_held_out_texts(spark):
    df, labels = labelled_corpus(spark, lambda words, rng: " ".join(w.upper() + "!!" for w in words))
    model = quality.fit(df, labels.where("doc_id < 300"), label="mark")
    assert accuracy(quality.score(df, model), labels, 0.5) >= 0.97


def test_toxicity_of_held_out_texts(spark):
    # "grubnik" stands for an insult that only the labels reveal.
    def spoil(words, rng):
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["grubnik", "idiot"]))
        return " ".join(words)

    df, labels = labelled_corpus(spark, spoil)
    grammar = toxicity.fit(df, labels.where("doc_id < 300"), label="mark")
    assert "grubnik" in grammar.insults
    assert accuracy(toxicity.score(df, grammar), labels, 0.5) >= 0.97


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_texts_and_no_labels(spark, module):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (3, "!!"), (None, "word")], "doc_id long, text string")
    none = spark.createDataFrame([(9, None), (1, None)], "doc_id long, mark int")
    rows = module.score(df, module.fit(df, none, label="mark")).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert module.score(df.limit(0), module.fit(df.limit(0), none, label="mark")).count() == 0


def test_clauses_weigh_by_what_surrounds_the_insult():
    grammar = toxicity.Grammar({"fool": 1.0})

    def total(text):
        return grammar.evidence(text)[0]

    assert total("a quiet day") == 0
    assert total("you fool") > total("the fool") > total("not a fool") > 0
    assert total("he said fool") < total("the fool")
    assert total("we kill you") > 0 and total("we kill time") == 0


@pytest.mark.parametrize("text", ["you “fool”", "you «fool»", "you 'fool'", "¡fool!", "you fool…", "you—fool"])
def test_insults_are_found_next_to_any_mark(text):
    # Insults made up for the test.
    assert toxicity.Grammar({"fool": 1.0}).evidence(text)[0] > 0
