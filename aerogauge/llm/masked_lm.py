"""Scores texts by masked pseudo-likelihood under a network trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays
from aerogauge.session import checkpoint_root, ship_package

# Words are numbered in classes of equal size; the network first predicts the
# class of a word, then the number within it. The most frequent words have
# numbers of their own. All others share the last ones by hash; among the words
# of a shared number, each is as likely as its count in the corpus says.
CLASSES, MEMBERS = 32, 32
WORDS = CLASSES * MEMBERS
RARE = WORDS // 4
HIDDEN = 32
SIDE = 3
STEP_WORDS = 2048


@dataclass
class Vocabulary:
    """The number of every word and its log-share among the words of that number.

    ``known`` holds the sorted hashes of the listed words. Words that are not
    listed have the share ``seldom`` of their number.
    """

    known: np.ndarray
    number: np.ndarray
    share: np.ndarray
    seldom: np.ndarray

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and log-shares of word hashes."""
        group = (h % np.uint64(RARE)).astype(np.int64)
        number, share = WORDS - RARE + group, self.seldom[group]
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)
            hit = self.known[at] == h
            number[hit], share[hit] = self.number[at[hit]], self.share[at[hit]]
        return number, share


@dataclass
class Network:
    """Predicts a word from the three words on each side of it."""

    words: Vocabulary
    context: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @staticmethod
    def new(words: Vocabulary, seed: int = 11) -> Network:
        """Untrained weights for a vocabulary."""
        rng = np.random.default_rng(seed)
        return Network(
            words, rng.normal(0, 0.1, (2 * SIDE, WORDS + 1, HIDDEN)).astype(np.float32),
            np.zeros((HIDDEN + 1, CLASSES), np.float32), np.zeros((CLASSES, HIDDEN + 1, MEMBERS), np.float32))

    def weights(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.classes.ravel(), self.members.ravel()])

    def with_weights(self, flat: np.ndarray) -> Network:
        a, b = self.context.size, self.context.size + self.classes.size
        flat = flat.astype(np.float32)
        return replace(self, context=flat[:a].reshape(self.context.shape).copy(),
                       classes=flat[a:b].reshape(self.classes.shape).copy(),
                       members=flat[b:].reshape(self.members.shape).copy())

    def sides(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The neighbours of every word; places outside its text hold a mark of their own."""
        out = np.full((2 * SIDE, len(word)), WORDS, np.int64)
        for k in range(1, SIDE + 1):
            same = row[k:] == row[:-k]
            out[SIDE - k, k:] = np.where(same, word[:-k], WORDS)
            out[SIDE + k - 1, :-k] = np.where(same, word[k:], WORDS)
        return out

    def _hidden(self, sides: np.ndarray) -> np.ndarray:
        out = np.ones((sides.shape[1], HIDDEN + 1), np.float32)
        out[:, :-1] = np.tanh(sum(self.context[p][sides[p]] for p in range(2 * SIDE)))
        return out

    def log_chance(self, word: np.ndarray, sides: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """The log-probability of every word given its neighbours. With a
        ``rate``, the weights also take a step of gradient descent."""
        hidden = self._hidden(sides)
        group, member = word // MEMBERS, word % MEMBERS
        chance = _softmax(hidden @ self.classes)
        every = np.arange(len(word))
        out = np.log(chance[every, group] + 1e-30)
        back = np.zeros_like(hidden)
        if rate:
            chance[every, group] -= 1
            back += chance @ self.classes.T
            self.classes -= rate / len(word) * (hidden.T @ chance)
        order = np.argsort(group, kind="stable")
        begin = arrays.runs(group[order])
        for a, b in zip(begin, [*begin[1:], len(order)]):
            some = order[a:b]
            weight = self.members[group[some[0]]]
            chance = _softmax(hidden[some] @ weight)
            own = np.arange(b - a), member[some]
            out[some] += np.log(chance[own] + 1e-30)
            if rate:
                chance[own] -= 1
                back[some] += chance @ weight.T
                weight -= rate / len(word) * (hidden[some].T @ chance)
        if rate:
            back = back[:, :-1] * (1 - hidden[:, :-1] ** 2) * np.float32(rate / len(word))
            for p in range(2 * SIDE):
                order = np.argsort(sides[p], kind="stable")
                begin = arrays.runs(sides[p][order])
                self.context[p][sides[p][order[begin]]] -= np.add.reduceat(back[order], begin, axis=0)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the hash and row of each of their words, in lower case."""
    for batch in batches:
        for part in arrays.slices(batch, "text"):
            h, row, _, _ = arrays.words(*arrays.utf8(pc.utf8_lower(part.column("text"))))
            yield part, h, row


def vocabulary(rows: DataFrame, least: int = 5) -> Vocabulary:
    """All words that the texts hold at least ``least`` times, with their counts.

    It grows with the corpus. Words below that count are equally likely among
    those of their number, and one more such word stands for all unseen ones.
    """
    checkpoint_root(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, h, _ in _texts(batches):
            word, n = np.unique(h, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS - RARE).checkpoint()
    rest = counts.join(top, "word", "left_anti")
    few = F.col("n") < least
    total, mass, kinds = np.zeros(RARE), np.zeros(RARE), np.zeros(RARE)
    for r in rest.groupBy(F.col("word").bitwiseAND(F.lit(RARE - 1)).alias("group")).agg(
            F.sum("n").alias("total"), F.sum(F.when(few, F.col("n")).otherwise(0)).alias("mass"),
            F.count(F.when(few, 1)).alias("kinds")).collect():
        total[r["group"]], mass[r["group"]], kinds[r["group"]] = r["total"], r["mass"], r["kinds"]
    listed = rest.where(~few).toArrow()
    own = np.array([r["word"] for r in top.orderBy(F.desc("n"), "word").collect()], np.int64).view(np.uint64)
    other = listed.column("word").to_numpy().view(np.uint64)
    group = (other % np.uint64(RARE)).astype(np.int64)
    known = np.concatenate([own, other])
    order = np.argsort(known)
    number = np.concatenate([np.arange(len(own)), WORDS - RARE + group])
    share = np.concatenate([np.zeros(len(own)), np.log(listed.column("n").to_numpy() / (total[group] + 1))])
    return Vocabulary(known[order], number[order], share[order], np.log((mass + 1) / (total + 1) / (kinds + 1)))


def train(documents: DataFrame, rounds: int = 3, masked: float = 1.0, rate: float = 2.0, key: str = "doc_id",
          text: str = "text") -> Network:
    """Trains the network on all documents.

    The documents are split over ``rounds`` rounds by hash. In a round every
    task starts from the same weights and learns to predict a share ``masked``
    of the words of its texts, by default every word; the weights of all tasks
    are then averaged in proportion to their words. Only the averages and the
    vocabulary reach the driver.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("length(text) > 0")
    network = Network.new(vocabulary(rows))
    for turn in range(rounds):
        held = documents.sparkSession.sparkContext.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, total = held.value.with_weights(held.value.weights()), 0
            for _, h, row in _texts(batches):
                word, _ = own.words.find(h)
                sides = own.sides(word, row)
                # The choice follows the words, so that a task run again learns the same.
                chosen = np.flatnonzero(np.random.default_rng(len(h)).random(len(h)) < masked)
                chosen = np.random.default_rng(turn).permutation(chosen)
                for at in range(0, len(chosen), STEP_WORDS):
                    some = chosen[at:at + STEP_WORDS]
                    own.log_chance(word[some], sides[:, some], rate * min(1.0, len(some) / STEP_WORDS))
                total += len(chosen)
            if total:
                flat = own.weights().astype(np.float64) * total
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), total))],
                    ["place", "value", "words"])

        part = rows.where(F.pmod(F.xxhash64("key"), F.lit(rounds)) == turn)
        mean = part.mapInArrow(learn, "place long, value double, words long").groupBy("place").agg(
            (F.sum("value") / F.sum("words")).alias("value")).toPandas()
        if len(mean):
            network = network.with_weights(mean.sort_values("place")["value"].to_numpy())
    return network


def score(documents: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pseudo-likelihood of every whole text, as (key, words, log_likelihood, per_word).

    ``log_likelihood`` sums the log-probability of each word given the words
    around it. Null, empty and wordless texts have no words, a sum of 0 and no
    mean.
    """
    ship_package(documents.sparkSession)
    held = documents.sparkSession.sparkContext.broadcast(network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, h, row in _texts(batches):
            word, share = held.value.words.find(h)
            sides = held.value.sides(word, row)
            chance = [held.value.log_chance(word[a:a + 65536], sides[:, a:a + 65536]) for a in range(0, len(h), 65536)]
            total = np.bincount(row, np.concatenate(chance) + share if chance else None, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.bincount(row, minlength=part.num_rows)), pa.array(total.astype(float))],
                ["key", "words", "log_likelihood"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(judge, "key long, words long, log_likelihood double").select(
        F.col("key").alias(key), "words", "log_likelihood",
        F.when(F.col("words") > 0, F.col("log_likelihood") / F.col("words")).alias("per_word"))
