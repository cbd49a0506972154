"""Document quality by votes of the nearest labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays, labelled
from aerogauge.session import ship_package

# Kinds of bytes: letters in lower case (with all multi-byte characters),
# capitals, digits, blanks, line ends, each frequent mark, and other marks.
_MARKS = ".,!?|#*$%&"
_KIND = np.full(256, 15, np.int64)
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[128:] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[[ord(" "), ord("\t")]] = 3
_KIND[[ord("\n"), ord("\r")]] = 4
for _i, _mark in enumerate(_MARKS):
    _KIND[ord(_mark)] = 5 + _i

SHAPES, WORDS, REPEATS = 1024, 1024, 8
TERMS = SHAPES + WORDS + REPEATS


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of terms per text: triples of byte kinds with equal neighbours
    taken as one, hashed words, and words by how often they stand in a row."""
    data, at = arrays.utf8(column)
    n = len(column)
    out = np.zeros((n, TERMS), np.float32)
    if not len(data):
        return out
    row = np.repeat(np.arange(n), np.diff(at))
    kind = _KIND[data]
    new = np.append(True, (kind[1:] != kind[:-1]) | (row[1:] != row[:-1]))
    kind, of = kind[new], row[new]
    if len(kind) > 2:
        triple = (kind[:-2] * 256 + kind[1:-1] * 16 + kind[2:]).astype(np.uint64)
        whole = of[:-2] == of[2:]
        term = (arrays.mix(triple[whole]) % np.uint64(SHAPES)).astype(np.int64)
        out[:, :SHAPES] = np.bincount(of[:-2][whole] * SHAPES + term, minlength=n * SHAPES).reshape(n, SHAPES)
    h, of, _, _ = arrays.words(data, at)
    if len(h):
        term = (h % np.uint64(WORDS)).astype(np.int64)
        out[:, SHAPES:-REPEATS] = np.bincount(of * WORDS + term, minlength=n * WORDS).reshape(n, WORDS)
        begin = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (of[1:] != of[:-1])))
        length = np.diff(np.append(begin, len(h)))
        term = np.minimum(length, REPEATS) - 1
        out[:, -REPEATS:] = np.bincount(
            of[begin] * REPEATS + term, weights=length, minlength=n * REPEATS).reshape(n, REPEATS)
    return out


@dataclass
class Neighbours:
    """Labelled documents as unit vectors in a latent space of terms."""

    weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int = 15
    sharpness: int = 8

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Texts as unit vectors; zero for texts without any term."""
        spot = _weighted(counts, self.weight) @ self.axes
        return spot / np.maximum(np.sqrt((spot ** 2).sum(1, keepdims=True)), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, each
        counting by a power of its cosine. Texts without terms get the share
        among all labelled documents."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        usual = float(self.labels.mean())
        near = self.place(counts) @ self.vectors.T
        k = min(self.votes, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        say = np.maximum(np.take_along_axis(near, best, 1), 0) ** self.sharpness
        total = say.sum(1)
        share = (say * self.labels[best]).sum(1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, np.clip(share, 0, 1), usual)


def _weighted(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Damped, weighted counts; shapes, words and repeats have equal say."""
    out = np.log1p(counts) * weight
    share = counts[:, -REPEATS:]
    out[:, -REPEATS:] = share / np.maximum(share.sum(1, keepdims=True), 1)
    for a, b in ((0, SHAPES), (SHAPES, TERMS - REPEATS), (TERMS - REPEATS, TERMS)):
        part = out[:, a:b]
        part /= np.maximum(np.sqrt((part ** 2).sum(1, keepdims=True)), 1e-12)
    return out


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 3000, dims: int = 64,
        key: str = "doc_id", text: str = "text") -> Neighbours:
    """Places at most ``rows`` labelled documents in a latent space of ``dims``.

    The bound on the sample also bounds what the driver holds and broadcasts:
    one vector of term counts per labelled document. If no document has a
    label, every text scores 0.5.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text", rows=1000):
                counts = term_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([c.tobytes() for c in counts], pa.binary())],
                    ["doc_id", "label", "counts"])

    found = labelled.sample(documents, labels, label, rows, key, text).mapInArrow(
        count, "doc_id long, label int, counts binary").toPandas().sort_values("doc_id")
    if found.empty:
        return Neighbours(np.ones(TERMS, np.float32), np.zeros((TERMS, dims), np.float32), np.zeros((0, dims)), np.zeros(0))
    counts = np.stack([np.frombuffer(c, np.float32) for c in found["counts"]])
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    terms = _weighted(counts, weight)
    _, axes = np.linalg.eigh(terms.T @ terms)
    model = Neighbours(weight, axes[:, ::-1][:, :dims].astype(np.float32), np.zeros(0), found["label"].to_numpy(float))
    model.vectors = model.place(counts)
    return model


def score(documents: DataFrame, model: Neighbours, text: str = "text", to: str = "score") -> DataFrame:
    """Adds the chance from 0 to 1 that each document has label 1.

    Whole texts are read, and every row gets a score of its own. Null texts
    count as empty.
    """
    ship_package(documents.sparkSession)
    held = documents.sparkSession.sparkContext.broadcast(model)

    def judge(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in series:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            found = [held.value.score(term_counts(part.column("text"))) for part in arrays.slices(batch, "text", rows=1000)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return documents.withColumn(to, F.arrow_udf(judge, "double")(F.col(text)))
