"""Byte-pair encoding through a table of distinct words.

Texts are split into words, every distinct word of the corpus is encoded once,
and its ids are joined back to where the word stands. The most frequent words,
a bounded number, reach all tasks by broadcast. The others are dealt out by
word, encoded there and joined to their documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays
from aerogauge.session import run_folder, ship_package

FREQUENT_WORDS = 500_000
# Longer words are never broadcast, so that its size has a bound.
FREQUENT_LENGTH = 48
# Characters that Python's split() takes for white space and tokenizers do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
_WORD = re.compile("(?:[^\\s]|[\x1c-\x1f])+")
SLICE_BYTES = 4 << 20


def split_words(text: str | None) -> list[str]:
    """The white-space separated words of a text."""
    if not text:
        return []
    return _WORD.findall(text) if _ODD_SPACE.search(text) else text.split()


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct word of the corpus with its count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "t", SLICE_BYTES):
                found = Counter(chain.from_iterable(map(split_words, part.column("t").to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    words = documents.select(F.col(text).alias("t")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``ids``, as little-endian 32-bit values, to a table with a column
    ``word``. Words that a batch repeats are encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(tokenizer)
        for batch in batches:
            word = batch.column(batch.schema.get_field_index("word")).dictionary_encode()
            found = model.encode_batch_fast(word.dictionary.to_pylist(), add_special_tokens=False)
            ids = pa.array([np.asarray(e.ids, "<u4").tobytes() for e in found], pa.binary()).take(word.indices)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    return words.mapInArrow(encode, f"{columns}, ids binary")


_looked_up: list = [None, {}]


def _lookup(shared) -> dict[str, bytes]:
    """The broadcast words, made into a dictionary once in each worker process."""
    if _looked_up[0] is not shared.value:
        words, ids = shared.value
        _looked_up[:] = shared.value, dict(zip(words.split(" "), ids)) if ids else {}
    return _looked_up[1]


def _rare(words: list[str], known: dict[str, bytes]) -> list[str]:
    """The distinct words without known ids, in order of their first place."""
    return [w for w in dict.fromkeys(words) if w not in known]


def _type(documents: DataFrame) -> str:
    return f"k {documents.schema['k'].dataType.simpleString()}"


def _missing(documents: DataFrame, shared) -> DataFrame:
    """The rare words of every text, numbered, as (k, h, nth, word)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lookup(shared)
        for batch in batches:
            for part in arrays.slices(batch, "t", SLICE_BYTES):
                found = [_rare(split_words(t), known) for t in part.column("t").to_pylist()]
                count = np.array([len(f) for f in found])
                row = pa.array(np.repeat(np.arange(len(found)), count))
                nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("k").take(row), part.column("h").take(row), pa.array(nth, pa.int32()),
                     pa.array(list(chain.from_iterable(found)), pa.string())], ["k", "h", "nth", "word"])

    return documents.mapInArrow(run, f"{_type(documents)}, h long, nth int, word string")


def _packed(documents: DataFrame) -> DataFrame:
    """Texts compressed for the way to the join, as (k, h, size, packed)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("t").to_pylist()]
            packed = [pa.compress(t, "zstd", asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), batch.column("h"), pa.array([len(t) for t in texts], pa.int32()),
                 pa.array(packed, pa.binary())], ["k", "h", "size", "packed"])

    return documents.mapInArrow(run, f"{_type(documents)}, h long, size int, packed binary")


def _joined(rows: DataFrame, shared) -> DataFrame:
    """The ids of all words of every text, in their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lookup(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, whole = batch.slice(at, 1000), []
                for size, packed, rare in zip(*(part.column(c).to_pylist() for c in ("size", "packed", "rare"))):
                    words = split_words(pa.decompress(packed, size, "zstd", asbytes=True).decode())
                    if rare:
                        own = dict(zip(_rare(words, known), rare, strict=True))
                        whole.append(b"".join([known.get(w) or own.get(w, b"") for w in words]))
                    else:
                        whole.append(b"".join([known[w] for w in words]))
                ends = np.append(0, np.cumsum([len(ids) // 4 for ids in whole]))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(whole), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("k"), ids], ["k", "ids"])

    return rows.mapInArrow(run, f"{_type(rows)}, ids array<int>")


def encode(documents: DataFrame, tokenizer: str, frequent: int = FREQUENT_WORDS, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The token ``ids`` of every whole text, without special tokens.

    ``tokenizer`` is a file of the tokenizers library. It must encode words
    between white space apart from each other and drop the white space. Null
    and empty texts have no ids, and rows with equal keys keep their own.
    Columns: the key and ids.
    """
    spark = documents.sparkSession
    ship_package(spark)
    often = count_words(documents, text).where((F.length("word") <= FREQUENT_LENGTH) & (F.col("n") > 1))
    often = often.orderBy(F.desc("n"), "word").limit(frequent).select("word").repartition("word")
    table = encode_words(often, tokenizer).toArrow()
    shared = spark.sparkContext.broadcast((" ".join(table.column("word").to_pylist()), table.column("ids").to_pylist()))

    # A key may come more than once, so rows also meet on the hash of their text.
    rows = documents.select(F.col(key).alias("k"), F.xxhash64(text).alias("h"), F.col(text).alias("t"))
    # Rebalancing brings equal words together and splits only a word that fills several tasks.
    dealt = _missing(rows, shared).hint("rebalance", "word")
    rare = encode_words(dealt.sortWithinPartitions("word"), tokenizer).groupBy(
        F.col("k").alias("_k"), F.col("h").alias("_h")).agg(F.array_sort(F.collect_set(F.struct("nth", "ids"))).alias("rare"))
    both = _packed(rows).join(rare, F.col("k").eqNullSafe(F.col("_k")) & (F.col("h") == F.col("_h")), "left")
    return _joined(both.select("k", "size", "packed", F.col("rare.ids").alias("rare")), shared).withColumnRenamed("k", key)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``: the pieces of all ids, special ones too, with spaces between.

    Ids meet their pieces in a join with the tokenizer's table of pieces, which
    is broadcast, as it is no larger than the vocabulary. Null ids stay null.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    pieces = _tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    listed = [None] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        listed[i] = piece
    shared = spark.sparkContext.broadcast(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.array(shared.value, pa.large_string())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            found = pa.ListArray.from_arrays(ids.offsets, piece.take(ids.values), mask=ids.is_null() if ids.null_count else None)
            text = pc.binary_join(found, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")


def digest(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts the ids of every row and takes the SHA-256 of its ids, as
    little-endian 32-bit values, and of its decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = np.asarray(ids.values, "<i4"), np.asarray(ids.offsets)
            found = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), pc.list_value_length(ids).cast(pa.int64()), pa.array(found), batch.column("decoded_sha256")],
                ["k", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = decoded.select(F.col(key).alias("k"), "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
    return rows.mapInArrow(
        run, f"{_type(rows)}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("k", key)
