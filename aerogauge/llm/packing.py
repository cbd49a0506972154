"""Packs tokenised documents into training sequences by bin completion."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays
from aerogauge.session import run_folder, ship_package

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids array<int>"
# Characters that Python's split() takes for white space and the tokenizer does not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_CACHED_WORDS = 600_000
# Letters of one character in composed form, whose lower case does not depend on their place.
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


class WordMerges:
    """Byte-pair merging of many words at once.

    ``merges`` lists the pairs that may be joined, first ones first. In every
    step each word joins its first-ranked pair, the leftmost if there are
    several.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        key = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._rank = np.argsort(key)
        self._key = key[self._rank]
        self._joined = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = (b for b in range(256) if b not in plain)
        sign = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}
        self._inner = np.array([vocabulary[sign[b]] for b in range(256)])
        self._last = np.array([vocabulary[sign[b] + suffix] for b in range(256)])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self._key, key), len(self._key) - 1)
        return np.where(self._key[at] == key, self._rank[at], len(self._key))

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of non-empty words, as little-endian 32-bit values."""
        out: list[bytes] = [b""] * len(words)
        coded = [w.encode() for w in words]
        length = np.array([len(c) for c in coded])
        # Words of like length share a matrix, so that long ones cost no space for others.
        order = np.argsort(length, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(length[order] // 8)) + 1):
            wide = int(length[some].max()) + 1
            ids = np.full((len(some), wide), -1, np.int64)
            data = np.frombuffer(b"".join([coded[i] for i in some]), np.uint8)
            ids[np.arange(wide) < length[some][:, None]] = self._inner[data]
            end = np.cumsum(length[some]) - 1
            ids[np.arange(len(some)), length[some] - 1] = self._last[data[end]]
            rank = self._ranks(ids[:, :-1], ids[:, 1:])
            left = np.arange(len(some))
            done = np.full_like(ids, -1)
            while len(left):
                first = rank.argmin(1)
                every = np.arange(len(left))
                best = rank[every, first]
                open_ = best < len(self._key)
                done[left[~open_]] = ids[~open_]
                left, ids, rank, first, best = left[open_], ids[open_], rank[open_], first[open_], best[open_]
                every = np.arange(len(left))
                ids[every, first] = self._joined[best]
                # Close the gap behind the joined pair.
                ahead = np.arange(wide - 1) > first[:, None]
                ids[:, :-1] = np.where(ahead, ids[:, 1:], ids[:, :-1])
                ids[:, -1] = -1
                rank[:, :-1] = np.where(ahead[:, :-1], rank[:, 1:], rank[:, :-1])
                rank[every, first] = self._ranks(ids[every, first], ids[every, first + 1])
                before = np.maximum(first - 1, 0)
                rank[every, before] = self._ranks(ids[every, before], ids[every, before + 1])
            count = (done >= 0).sum(1)
            flat, ends = done[done >= 0].astype("<u4").tobytes(), np.cumsum(count) * 4
            for i, a, b in zip(some.tolist(), (ends - count * 4).tolist(), ends.tolist()):
                out[i] = flat[a:b]
        return out


class WordIds:
    """Token ids of whole texts, as little-endian 32-bit values, from a cache
    of the ids of their white-space separated words.

    For lower-casing byte-pair tokenizers that drop white space and mark the
    ends of words. Words of letters are merged here, many at once; all others
    go to the tokenizer itself. The cache is emptied when it holds
    ``_CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._merge = WordMerges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.asarray(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, missing: list[str]) -> None:
        known = self._known
        # A run of Latin letters and the mark after it are separate tokens, so
        # the run alone is looked up, in lower case.
        stems = {}
        for w in missing:
            stem = w[:-1] if w[-1] in ".,!?;:" else w
            if _LATIN.fullmatch(stem):
                stems[w] = stem.lower(), w[len(stem):]
        letters = list({s for s, _ in stems.values()}.difference(known))
        others = list({m for _, m in stems.values() if m}.union(w for w in missing if w not in stems).difference(known))
        known.update(zip(letters, self._merge(letters)))
        known.update(zip(others, self._encode(others)))
        for w, (stem, mark) in stems.items():
            known[w] = known[stem] + known[mark] if mark else known[stem]

    def __call__(self, texts: list[str]) -> list[bytes]:
        whole = [bool(_ODD_SPACE.search(t)) or any(s in t for s in self._specials) for t in texts]
        words = [[] if w else t.split() for t, w in zip(texts, whole)]
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        if missing := set().union(*words).difference(known):
            self._learn(list(missing))
        return [self._encode([t])[0] if w else b"".join([known[x] for x in found])
                for t, found, w in zip(texts, words, whole)]


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer of this worker process, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as runs of at most ``capacity`` token ids, ``end_id`` closing each.

    Only longer documents are cut; all their pieces but the last are full.
    Null and empty texts give one piece that holds ``end_id`` alone. Columns:
    doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer)
        for batch in batches:
            for part in arrays.slices(batch, "t", 4 << 20):
                found = [ids + end for ids in encode([t or "" for t in part.column("t").to_pylist()])]
                size = np.array([len(ids) // 4 for ids in found])
                count = -(-size // capacity)
                row = np.repeat(np.arange(len(found)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(size[row] - piece * capacity, capacity)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("k").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                     pa.array(length), ids], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t")).mapInArrow(cut, PIECE_SCHEMA)


class _Stock:
    """How many pieces of each length are left; finds the longest that fits."""

    def __init__(self, lengths: list[int]):
        self.count: dict[int, int] = {}
        self.bits = 0
        for n in lengths:
            self.put(n)

    def put(self, n: int) -> None:
        self.count[n] = self.count.get(n, 0) + 1
        self.bits |= 1 << n

    def take(self, n: int) -> None:
        self.count[n] -= 1
        if not self.count[n]:
            self.bits ^= 1 << n

    def longest(self, room: int) -> int:
        """The longest length left of at most ``room``, or 0."""
        return (self.bits & ((2 << room) - 1)).bit_length() - 1 if room > 0 and self.bits else 0


def _fillings(stock: _Stock, room: int, most_waste: int, effort: int) -> list[tuple[int, list[int]]]:
    """Fillings of ``room`` as (waste, lengths), least waste first.

    Longer pieces are tried first, so a filling that another one dominates (it
    has the same pieces but two shorter ones in place of a longer one) comes
    after it and is kept only if it wastes less. A branch is left once it
    cannot waste less than the best found, and all end at a full sequence.
    """
    found: list[tuple[int, list[int]]] = []
    best, steps = most_waste + 1, effort

    def branch(room: int, longest: int, chosen: list[int]) -> None:
        nonlocal best, steps
        n = max(0, stock.longest(min(room, longest)))
        if not n:
            if room < best:
                best = room
                found.append((room, list(chosen)))
            return
        while n > 0 and best > 0 and steps > 0:
            steps -= 1
            stock.take(n)
            chosen.append(n)
            branch(room - n, n, chosen)
            chosen.pop()
            stock.put(n)
            # With n the longest piece left, at most room // n + 1 shorter ones follow.
            n = max(0, stock.longest(n - 1))

    branch(room, room, [])
    return sorted(found, key=lambda f: f[0])[:3]


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    stock, bins = _Stock(lengths), []
    for _ in range(len(lengths)):
        room, chosen = capacity, []
        while (n := max(0, stock.longest(room))) > 0:
            stock.take(n)
            chosen.append(n)
            room -= n
        if not chosen:
            break
        bins.append(chosen)
    return bins


def complete_bins(lengths: list[int], capacity: int, effort: int = 60, retries: int = 200) -> list[list[int]]:
    """Splits ``lengths`` into as few bins of ``capacity`` as it finds.

    Each bin starts with the longest piece left and is completed by one of its
    undominated fillings. The best-fit packing is the incumbent: a branch may
    waste no more than what would still save a bin against it. When a branch
    wastes more, the last bins are opened again and completed by their next
    filling, at most ``retries`` times.
    """
    total = sum(lengths)
    fewest = -(-total // capacity)
    incumbent = _best_fit(lengths, capacity)
    if len(incumbent) > fewest:
        spare = (len(incumbent) - 1) * capacity - total
        stock, bins, others = _Stock(lengths), [], []
        while True:
            first = max(0, stock.longest(capacity))
            if not first:
                incumbent = bins
                break
            stock.take(first)
            options = _fillings(stock, capacity - first, spare, effort)
            stock.put(first)
            while not options and retries and others:
                options = others.pop()
                waste = capacity - sum(last := bins.pop())
                spare += waste
                for n in last:
                    stock.put(n)
                first = last[0]
                options = [o for o in options if o[0] <= spare]
                retries -= 1
            if not options:
                break
            (waste, filling), *rest = options
            bins.append([first, *filling])
            others.append(rest)
            spare -= waste
            for n in bins[-1]:
                stock.take(n)
    return incumbent


def _pack_group(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Gives every piece of a group a sequence and its place there."""
    group = group.sort_values(["length", "doc_id", "piece"], ignore_index=True)
    at = {n: list(rows) for n, rows in group.groupby("length").indices.items()}
    order, sequence, offset, room = [], [], [], []
    for number, chosen in enumerate(complete_bins(group["length"].tolist(), capacity)):
        place = 0
        for n in chosen:
            order.append(at[n].pop())
            sequence.append(number)
            offset.append(place)
            place += n
        room += [capacity - place] * len(chosen)
    out = group.iloc[order].copy()
    out["sequence"], out["offset"], out["room"] = sequence, offset, room
    return out


def pack(cut: DataFrame, capacity: int = 2048, group_size: int = 4096, rounds: int = 3) -> DataFrame:
    """Packs the pieces of ``pieces()`` into sequences of at most ``capacity`` ids.

    Full pieces are sequences of their own. The others are dealt at random to
    groups of about ``group_size`` and packed group by group. Pieces from
    sequences that stay partly empty go to another round with fewer groups, so
    that what is left over in many groups meets; the last round keeps all.
    Adds ``sequence_id`` and ``offset``, gapless from 0 in each sequence: the
    ids of its pieces, joined by offset, are the sequence.

    The pieces are written once as Parquet in the shared checkpoint folder.
    Only their lengths are packed; the ids join their places at the end.
    """
    spark = cut.sparkSession
    path = run_folder(spark, "pieces")
    cut.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    whole = stored.where(F.col("length") == capacity).select(
        *cut.columns, F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = stored.where(F.col("length") < capacity)
    left, done = short.select("row", "doc_id", "piece", "length"), []
    for turn in range(1, rounds + 1):
        groups = max(1, -(-left.count() // group_size))
        last = turn == rounds or groups == 1
        schema = "row long, doc_id long, piece int, length long, part int, sequence long, offset long, room long"
        packed = (
            left.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).cast("int"))
            .groupBy("part").applyInPandas(lambda g: _pack_group(g, capacity), schema).checkpoint()
        )
        # 2^40 sequences of a round's group and 2^20 groups fit beside the round.
        number = F.lit(-turn) * F.lit(1 << 60) + F.col("part").cast("long") * F.lit(1 << 24) + F.col("sequence")
        named = packed.withColumn("sequence_id", number)
        done.append(named if last else named.where("room = 0"))
        if last:
            break
        left = packed.where("room > 0").select(*left.columns)
    places = reduce(DataFrame.unionByName, [part.select("row", "sequence_id", "offset") for part in done])
    return whole.unionByName(short.join(places, "row").select(*whole.columns))


def with_checksum(packed: DataFrame) -> DataFrame:
    """Adds ids_crc32, the CRC-32 of each piece's ids as little-endian 32-bit values."""

    def checksum(column: pa.Array) -> pa.Array:
        data, at = column.flatten().to_numpy().astype("<i4", copy=False), np.append(0, np.cumsum(pc.list_value_length(column)))
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64())

    return packed.withColumn("ids_crc32", F.arrow_udf(checksum, "long")("ids"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenises all documents and packs them; see ``pieces`` and ``pack``.

    ``tokenizer`` is the tokenizer's file and must exist on every machine; by
    default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(documents.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(pieces(documents, path, capacity), capacity)
