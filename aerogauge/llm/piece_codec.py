"""SentencePiece encoding and decoding by shortest paths through transducers."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays
from aerogauge.session import ship_package

SPACE = "▁"
UNIGRAM, BPE = 1, 2
_CACHED_WORDS = 400_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffer message as (number, value)."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, message[at:at + size]
        at += size


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece model file.

    Three transducers are composed with each input. The normaliser marks
    spaces and the beginning; a trie reads the text as pieces; characters
    without a piece fall back to their bytes. The ids are those on the
    shortest path in the tropical semiring. In a unigram model a piece weighs
    its negated score. In a byte-pair model two pieces may follow each other
    at no weight if merging their joint text gives just these two, and not at
    all otherwise; that leaves one path, the one that merging finds.

    Only models without a character map are read (ValueError otherwise).
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = dict(_fields(file.read()))
        trainer, normaliser = dict(_fields(model[2])), dict(_fields(model[3]))
        if normaliser.get(2):
            raise ValueError(f"{path} maps characters, which this codec does not")
        self.kind = trainer.get(3, UNIGRAM)
        self.prefix = SPACE if normaliser.get(3, 1) else ""
        self.squeeze = bool(normaliser.get(4, 1))
        names = SentencePieceProcessor(model_file=path)
        self.names = [names.id_to_piece(i) for i in range(names.get_piece_size())]
        self.bytes = {int(n[3:5], 16): i for i, n in enumerate(self.names) if names.is_byte(i)}
        self.unknown = names.unk_id()
        special = {i for i in range(len(self.names))
                   if names.is_byte(i) or names.is_control(i) or names.is_unknown(i) or names.is_unused(i)}
        self.ids = {n: i for i, n in enumerate(self.names) if i not in special}
        self.rank = {n: names.get_score(i) for n, i in self.ids.items()}
        self.trie = {n[:k] for n in self.ids for k in range(1, len(n) + 1)}
        self.longest = max(map(len, self.ids))
        # Two neighbours that no piece holds side by side are always cut apart.
        self.joined = {n[k:k + 2] for n in self.ids for k in range(len(n) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self.joined):
            raise ValueError(f"{path} has pieces that reach into the next word")
        # A word is a run of spaces and what follows up to the next space or line.
        line = "" if any("\n" in pair for pair in self.joined) else "\n"
        self.word = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + (line and "|\n+"))
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.coded: dict[str, bytes] = {}
        self.surface = [b"" if i in special else n.replace(SPACE, " ").encode() for i, n in enumerate(self.names)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.surface[self.unknown] = " ⁇ ".encode()

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merging: the neighbours with the best joint piece first."""
        parts, rank = list(text), self.rank.get
        joint = [rank(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while joint and (best := max(joint)) > -math.inf:
            i = joint.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = rank(parts[i - 1] + parts[i], -math.inf)
            if i < len(joint):
                joint[i] = rank(parts[i] + parts[i + 1], -math.inf)
        return parts

    def _weight(self, before: str, piece: str) -> float:
        """What it costs to read ``piece`` after ``before``."""
        if self.kind != BPE:
            return -self.rank[piece]
        pair = before, piece
        if pair not in self.follows:
            if before and before[-1] + piece[0] not in self.joined:
                before = ""
            self.follows[pair] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return 0.0 if self.follows[pair] else math.inf

    def shortest_path(self, text: str) -> list[str]:
        """The pieces of a normalised text; characters without a piece stand alone."""
        if self.kind == BPE:
            return self._only_path(text)
        n, costly = len(text), 1e6
        cost, back = [0.0] + [math.inf] * n, [""] * (n + 1)
        for at in range(n):
            if cost[at] == math.inf:
                continue
            end = at + 1
            while end <= n and (piece := text[at:end]) in self.trie:
                if piece in self.ids and (total := cost[at] + self._weight(back[at], piece)) < cost[end]:
                    cost[end], back[end] = total, piece
                end += 1
            if text[at] not in self.ids and cost[at] + costly < cost[at + 1]:
                cost[at + 1], back[at + 1] = cost[at] + costly, text[at]
        out = []
        while n:
            out.append(back[n])
            n -= len(back[n])
        return out[::-1]

    def _only_path(self, text: str) -> list[str]:
        """The shortest path where pieces weigh nothing or may not follow each
        other: any path that gets through. Long pieces are tried first. Only one
        piece can end at each place, so a place that led nowhere stays closed."""
        n, ids, follows, longest = len(text), self.ids, self.follows, self.longest
        path, closed, at, end = [""], set(), 0, min(len(text), self.longest)
        while at < n:
            before = path[-1]
            while end > at:
                piece = text[at:end]
                if piece in ids:
                    free = follows.get((before, piece))
                    if (free or free is None and self._weight(before, piece) == 0) and end not in closed:
                        break
                elif end == at + 1:
                    break
                end -= 1
            if end > at:
                path.append(piece)
                at, end = end, min(n, end + longest)
            else:
                closed.add(at)
                at, end = at - len(path.pop()), at - 1
        return path[1:]

    def _coded(self, piece: str) -> bytes:
        """The ids of a piece or of a character without one."""
        ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return np.array([self.ids[piece]] if piece in self.ids else ids, "<i4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of one word. A long one is cut where no piece can reach across."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined] if len(word) > 24 else []
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(word)]):
            for piece in self.shortest_path(word[a:b]):
                if piece not in self.coded:
                    self.coded[piece] = self._coded(piece)
                out.append(self.coded[piece])
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return b""
        words = self.word.findall(self.prefix + text.replace(" ", SPACE))
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        if len(self.follows) > 4 * _CACHED_WORDS:
            self.follows.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._word(word)
        return b"".join([self.known[w] for w in words])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character are replaced."""
        text = b"".join([self.surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_loaded: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of this worker process, compiled once."""
    if path not in _loaded:
        _loaded[path] = PieceCodec(path)
    return _loaded[path]


def model_path(model: str | None = None) -> str:
    """The given model file, or ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(documents: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the ids of its whole text, as (key, text, ids).

    Null and empty texts have no ids. The model file must exist on every
    machine.
    """
    ship_package(documents.sparkSession)
    path = model_path(model)
    schema = pa.schema([("key", pa.int64()), ("text", pa.string()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                found = [codec(path).encode(t or "") for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *[len(f) // 4 for f in found]]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("text").cast(pa.string()), ids],
                                                 schema=schema)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, text string, ids array<int>").withColumnsRenamed({"key": key, "text": text})


def decode(encoded: DataFrame, model: str | None = None, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the text that a column of ids stands for; null ids give null."""
    ship_package(encoded.sparkSession)
    path = model_path(model)

    def run(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in series:
            ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            valid = column.is_valid().to_pylist()
            yield pa.array([codec(path).decode(values[a:b]) if v else None
                            for a, b, v in zip(ends[:-1], ends[1:], valid)], pa.string())

    return encoded.withColumn(to, F.arrow_udf(run, "string")(F.col(ids)))
