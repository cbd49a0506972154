"""Toxic clauses found by a weighted grammar of finite-state transducers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import labelled
from aerogauge.llm.ngram_join import signatures
from aerogauge.session import checkpoint_root, ship_package

# Words that start the lexicon, in English, French, German and Spanish. Labels
# add to them, and remove those that clean documents use as often.
INSULTS = """
idiot moron stupid fool loser scum trash worthless pathetic disgusting clown imbecile jerk
imbécile crétin abruti ordure minable
trottel dummkopf abschaum widerlich
idiota imbécil estúpido escoria patético
""".split()
THREATS = "kill hurt destroy punish tuer frapper töten schlagen matar golpear".split()
TARGETS = "you your he she they tu toi vous du ihr sie usted ustedes".split()
NEGATIONS = "not never isn't aren't ne jamais nicht nie kein nunca jamás".split()
REPORTS = "said says wrote quoted called dit écrit sagte schrieb dijo escribió".split()

# A transducer maps (state, symbol) to (next state, output symbol, weight); a
# missing entry for a symbol keeps the state and copies the symbol at no weight.
# Symbols: i insult, h threat, t target, n negation, r report, o other;
# written: I plain insult, W one that is denied or reported, H threat.
Transducer = dict[tuple[int, str], tuple[int, str, float]]
INSULT: Transducer = {(0, "i"): (0, "I", 1.0)}
THREAT: Transducer = {(0, "t"): (1, "t", 0.0), (1, "h"): (0, "H", 1.0), (0, "h"): (2, "h", 0.0), (2, "t"): (0, "H", 1.0)}
# A negation reaches over the next two words.
NEGATION: Transducer = {
    (0, "n"): (2, "n", 0.0), (1, "n"): (2, "n", 0.0),
    (2, "I"): (0, "W", -0.3), (1, "I"): (0, "W", -0.3),
    (2, "o"): (1, "o", 0.0), (2, "t"): (1, "t", 0.0), (1, "o"): (0, "o", 0.0), (1, "t"): (0, "t", 0.0),
}
REPORT: Transducer = {(0, "r"): (1, "r", 0.0), (1, "I"): (1, "W", -0.3), (1, "H"): (1, "W", -0.3)}
TARGET: Transducer = {
    (0, "t"): (1, "t", 0.0), (1, "I"): (1, "I", 0.3), (0, "I"): (2, "I", 0.0), (2, "t"): (1, "t", 0.3),
}
_COPY = {"i": "i", "h": "h", "t": "t", "n": "n", "r": "r", "o": "o", "I": "I", "W": "W", "H": "H"}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that feeds what ``first`` writes to ``second``."""

    def states(t: Transducer) -> set[int]:
        return {0} | {s for s, _ in t} | {to for to, _, _ in t.values()}

    wide = 1 + max(states(second))
    out: Transducer = {}
    for a in states(first):
        for b in states(second):
            for symbol in _COPY:
                to, written, weight = first.get((a, symbol), (a, symbol, 0.0))
                then, last, more = second.get((b, written), (b, written, 0.0))
                out[a * wide + b, symbol] = (to * wide + then, last, weight + more)
    return out


GRAMMAR = compose(compose(compose(compose(INSULT, THREAT), NEGATION), REPORT), TARGET)

_CLAUSES = re.compile(r"[.,;:!?|\n]+")
_WORDS = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


@dataclass
class Grammar:
    """The lexicon (word to weight) and how evidence turns into a chance."""

    insults: dict[str, float]
    slope: tuple[float, float] = (3.0, 0.0)
    level: float = -3.0
    symbols: dict[str, str] = field(init=False)

    def __post_init__(self):
        self.symbols = {w: s for s, words in (("r", REPORTS), ("n", NEGATIONS), ("t", TARGETS), ("h", THREATS),
                                              ("i", self.insults)) for w in words}
        self.triggers = {w for w, s in self.symbols.items() if s in "ih"}

    def evidence(self, text: str) -> tuple[float, float]:
        """The summed weight of all matched clauses, and per hundred words."""
        low = text.lower()
        words = _WORDS.findall(low)
        if self.triggers.isdisjoint(words):
            return 0.0, 0.0
        total = 0.0
        for clause in _CLAUSES.split(low):
            found = _WORDS.findall(clause)
            if not self.triggers.isdisjoint(found):
                state, score = 0, 0.0
                for word in found:
                    state, _, weight = GRAMMAR[state, self.symbols.get(word, "o")]
                    score += weight * self.insults.get(word, 1.0)
                total += max(0.0, score)
        return total, 100 * total / len(words)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        """Evidence, a row per text, as a chance from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(np.log1p(evidence) @ np.array(self.slope) + self.level, -30, 30)))


def _calibrated(evidence: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, held near zero slopes."""
    x = np.column_stack([np.log1p(evidence), np.ones(len(label))])
    w = np.array([1.0, 0.0, -2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hold = np.array([0.05, 0.05, 0.001])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (p - label) + hold * w)
        w -= np.clip(step, -2, 2)
    return w[:2], float(w[2])


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 12_000, lexicon: int = 5_000,
        key: str = "doc_id", text: str = "text") -> Grammar:
    """Learns insults and their weights from at most ``rows`` labelled documents.

    A word is an insult if it stands in at least three toxic documents of the
    sample, and in one of 200 of them, and is ten times as frequent among them
    as among clean ones. Near copies of a document count once. At most
    ``lexicon`` words are kept, those in most toxic documents first. A third of
    the sample only sets how evidence turns into a chance.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    drawn = labelled.sample(documents, labels, label, rows, key, text).checkpoint()
    single = signatures(drawn, "doc_id", "text", 3, 1, 1).groupBy("prefix").agg(F.min("doc_id").alias("doc_id"))
    third = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)) == 0
    taught = drawn.join(single.select("doc_id"), "doc_id", "left_semi").where(~third)
    number = {r["label"]: r["n"] for r in taught.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = number.get(1, 0), number.get(0, 0)
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
    often = (
        taught.select("label", word.alias("word")).where("length(word) > 2")
        .groupBy("word").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    )
    lift = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    learned = (
        often.withColumn("lift", lift).where((F.col("bad") >= max(3, toxic / 200)) & (F.col("lift") >= 10))
        .orderBy(F.desc("bad"), "word").limit(lexicon).collect()
    )
    harmless = {r["word"] for r in often.where(F.col("word").isin(INSULTS)).withColumn("lift", lift)
                .where("good >= 5 and lift < 3").collect()}
    grammar = Grammar({w: 1.0 for w in INSULTS if w not in harmless} | {r["word"]: 1.0 for r in learned})
    held = spark.sparkContext.broadcast(grammar)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([held.value.evidence(t) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"label": batch["label"], "total": found[:, 0], "dense": found[:, 1]})

    tuned = drawn.where(third).mapInPandas(weigh, "label int, total double, dense double").toPandas()
    if tuned["label"].nunique() == 2:
        slope, grammar.level = _calibrated(tuned[["total", "dense"]].to_numpy(float), tuned["label"].to_numpy(float))
        grammar.slope = tuple(slope)
    return grammar


def score(documents: DataFrame, grammar: Grammar, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the chance from 0 to 1 that each document is toxic.

    Whole texts are read, and every row gets a score of its own. Null and empty
    texts have no evidence.
    """
    ship_package(documents.sparkSession)
    held = documents.sparkSession.sparkContext.broadcast(grammar)

    def judge(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in series:
            found = [held.value.evidence(t or "") for t in column.to_pylist()]
            yield pa.array(held.value.chance(np.array(found, float).reshape(-1, 2)), pa.float64())

    return documents.withColumn(to, F.arrow_udf(judge, "double")(F.col(text)))
