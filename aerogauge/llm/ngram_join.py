"""Near-duplicate join on word n-grams: a MinHash LSH forest with exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogauge.llm import arrays
from aerogauge.session import checkpoint_root, ship_package

# A bucket is verified in blocks of at most so many documents and shingles.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1_500_000
# Rows verified together in a task hold at most so many shingles.
BATCH_SHINGLES = 4_000_000


def prefix_length(similarity: float, trees: int, recall: float, longest: int) -> int:
    """How far matched prefixes are shortened: the longest prefix with which
    two documents of the given similarity meet in one of the trees with
    probability ``recall``."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    raise ValueError("no prefix reaches this recall; use more trees")


def signatures(documents: DataFrame, key: str, text: str, size: int, trees: int, length: int) -> DataFrame:
    """Per document with words: a hash of its shingles as a whole, their number,
    and its prefix of ``length`` MinHash values in every tree, as one hash each."""
    factors = np.random.default_rng(trees).integers(1, 2**64, (trees, length), dtype=np.uint64) | np.uint64(1)
    schema = pa.schema([("doc_id", pa.int64()), ("same", pa.int64()), ("size", pa.int64()),
                        ("prefix", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "t"):
                h, row, _, _ = arrays.words(*arrays.utf8(_lower(part.column("t"))))
                s, row = arrays.shingles(h, row, size)
                if not len(s):
                    continue
                begin = arrays.runs(row)
                prefix = np.zeros((len(begin), trees), np.uint64)
                for tree in range(trees):
                    for level in range(length):
                        least = np.minimum.reduceat(s * factors[tree, level], begin)
                        prefix[:, tree] = arrays.mix(prefix[:, tree] + least)
                same, count = _same(s, begin)
                yield pa.RecordBatch.from_arrays([
                    part.column("k").take(pa.array(row[begin])), pa.array(same), pa.array(count),
                    pa.ListArray.from_arrays(np.arange(0, prefix.size + 1, trees, dtype=np.int32),
                                             pa.array(prefix.ravel().view(np.int64))),
                ], schema=schema)

    rows = documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(sign, "doc_id long, same long, size long, prefix array<long>")


def _same(s: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the shingles of each row, whatever their order, and their number."""
    count = np.diff(np.append(begin, len(s)))
    return arrays.mix(np.add.reduceat(arrays.mix(s), begin) + count.astype(np.uint64)).view(np.int64), count


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column)


def shingle_sets(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """The distinct shingles of every document with words, sorted, and their hash as a whole."""
    schema = pa.schema([("doc_id", pa.int64()), ("same", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.slices(batch, "t"):
                h, row, _, _ = arrays.words(*arrays.utf8(_lower(part.column("t"))))
                s, row = arrays.shingles(h, row, size)
                if not len(s):
                    continue
                same, _ = _same(s, arrays.runs(row))
                order = np.lexsort((s, row))
                s, row = s[order], row[order]
                new = np.append(True, (s[1:] != s[:-1]) | (row[1:] != row[:-1]))
                s, row = s[new], row[new]
                begin = arrays.runs(row)
                yield pa.RecordBatch.from_arrays([
                    part.column("k").take(pa.array(row[begin])), pa.array(same),
                    pa.ListArray.from_arrays(np.append(begin, len(s)).astype(np.int32), pa.array(s.view(np.int64))),
                ], schema=schema)

    rows = documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(collect, "doc_id long, same long, shingles array<long>")


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begin = arrays.runs(values)
    count = np.diff(np.append(begin, len(values)))
    column = np.repeat(np.cumsum(count > 1) - 1, count)
    common = np.repeat(count > 1, count)
    owner, column = owner[common], column[common]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def _links(tree: int, blocks: np.ndarray, prefix: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which documents of a cell are similar. A pair that already met in an
    earlier tree, or in the cell of one of its blocks alone, is left to that cell."""
    open_ = np.ones((len(sets), len(sets)), dtype=bool)
    np.fill_diagonal(open_, False)
    if blocks.min() != blocks.max():
        open_ &= blocks[:, None] != blocks[None, :]
    for earlier in range(tree):
        open_ &= prefix[:, None, earlier] != prefix[None, :, earlier]
    some = np.flatnonzero(open_.any(1))
    if not len(some):
        return open_
    size = np.array([len(sets[i]) for i in some])
    both = shared([sets[i] for i in some])
    near = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
    open_[np.ix_(some, some)] &= near
    return open_


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Per cell and document: the copies it is linked to, and the least document
    of its group within the cell."""
    schema = pa.schema([("doc_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
    cell, rows = None, []

    def close() -> tuple[np.ndarray, ...] | None:
        if len(rows) < 2:
            return None
        tree = cell[0]
        ids = np.array([r[0] for r in rows])
        copies = np.array([r[1] for r in rows])
        links = _links(tree, np.array([r[2] for r in rows]), np.stack([r[3] for r in rows]), [r[4] for r in rows],
                       similarity)
        some = links.any(1)
        if not some.any():
            return None
        ids, copies, links = ids[some], copies[some], links[np.ix_(some, some)]
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                return ids, links @ copies, root
            root = least

    def batch_of(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)

    found = []
    for batch in batches:
        column = {n: batch.column(n).to_numpy(zero_copy_only=False)
                  for n in ("tree", "bucket", "low", "high", "doc_id", "copies", "block", "prefix", "shingles")}
        for i in range(batch.num_rows):
            here = (column["tree"][i], column["bucket"][i], column["low"][i], column["high"][i])
            if here != cell:
                if cell and (done := close()):
                    found.append(done)
                cell, rows = here, []
            # Copied, as the batch's memory goes with the batch.
            rows.append((column["doc_id"][i], column["copies"][i], column["block"][i], column["prefix"][i].copy(),
                         column["shingles"][i].copy()))
        if len(found) > 1000:
            yield batch_of(found)
            found = []
    if cell and (done := close()):
        found.append(done)
    if found:
        yield batch_of(found)


def components(edges: DataFrame, rounds: int = 100) -> DataFrame:
    """The least node of every node's connected component, as (node, root).

    ``edges`` has columns a and b. In each round nodes are ranked by a new hash
    and join their first-ranked neighbour if it ranks before them; the graph
    shrinks to the nodes that were joined. Long chains thus take few rounds.
    """
    edges = edges.where("a <> b").distinct().checkpoint()
    total = None
    for turn in range(rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))

        step = both.groupBy("a").agg(F.min(ranked("b")).alias("least")).select(
            F.col("a").alias("node"), F.least("least", ranked("a"))["node"].alias("to")).checkpoint()
        if total is None:
            total = step.withColumnRenamed("to", "root")
        else:
            total = total.join(step.withColumnRenamed("node", "last"), F.col("root") == F.col("last"), "left").select(
                "node", F.coalesce("to", "root").alias("root"))
        total = total.checkpoint()
        for end in ("a", "b"):
            edges = edges.join(step, edges[end] == step["node"]).drop(end, "node").withColumnRenamed("to", end)
        edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
        if edges.isEmpty():
            least = total.groupBy(F.col("root").alias("last")).agg(F.min("node").alias("first"))
            return total.join(least, F.col("root") == F.col("last")).select("node", F.col("first").alias("root"))
    raise RuntimeError(f"the links do not settle in {rounds} rounds")


def near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5, trees: int = 20,
                    longest: int = 10, recall: float = 0.999, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Joins every document with all whose sets of word n-grams are similar.

    Words are runs of letters, digits and underscores in lower case; a
    document with fewer than ``size`` words has one n-gram of all its words.
    Two documents are linked if the Jaccard similarity of their sets is at
    least ``similarity``. Documents with the same n-grams count as copies and
    go through the search once. The others meet where their MinHash prefixes
    match in one of ``trees`` prefix trees. Prefixes are shortened from
    ``longest`` until linked documents meet with probability ``recall``, and
    every pair that meets is verified on the full sets. Large buckets are
    verified in pairs of blocks, so no pair is left out and none is written.

    Returns a row per document: key, class_id (the least key among documents
    linked directly or through others) and links (the number of documents
    linked to it). Null, empty and wordless texts are in classes of their own.
    Rows that repeat a key are one document, with the text of one of them. A
    null key has no class and no links.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    length = prefix_length(similarity, trees, recall, longest)
    signed = (
        signatures(documents.where(F.col(key).isNotNull()), key, text, size, trees, length)
        .groupBy("doc_id").agg(F.min(F.struct("same", "size", "prefix")).alias("s")).select("doc_id", "s.*").checkpoint()
    )
    groups = signed.groupBy("same", "size").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).checkpoint()
    heads = signed.join(groups.select("doc_id", "copies"), "doc_id")
    met = heads.select("doc_id", "size", F.posexplode("prefix").alias("tree", "bucket"))
    # Trees often hold the same documents together; the first such bucket is enough.
    buckets = (
        met.groupBy("tree", "bucket").agg(
            F.count("*").alias("n"), F.sum("size").alias("shingles"), F.min("doc_id").alias("least"),
            F.max("doc_id").alias("most"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("all"))
        .where("n > 1")
        .groupBy("n", "shingles", "least", "most", "all").agg(F.min(F.struct("tree", "bucket")).alias("b"))
        .select("b.tree", "b.bucket", F.greatest(
            F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    members = met.join(buckets, ["tree", "bucket"]).select("tree", "bucket", "blocks", "doc_id").checkpoint()
    # Only documents that met another one are read again.
    sets = shingle_sets(
        documents.join(members.select(F.col("doc_id").alias(key)).distinct(), key, "left_semi"), key, text, size)
    held = sets.join(heads.select("doc_id", "same", "copies", "prefix"), ["doc_id", "same"]).dropDuplicates(["doc_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn("other", other)
        .select("tree", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "doc_id")
        .join(held, "doc_id")
    )
    cell = ["tree", "bucket", "low", "high"]
    verified = cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(
        lambda batches: _verify(batches, similarity), "doc_id long, links long, root long").checkpoint()
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links"))
    roots = components(verified.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    classes = (
        groups.join(links, "doc_id", "left").join(roots, F.col("doc_id") == roots["node"], "left")
        .select("same", "size", F.coalesce("root", "doc_id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        .where("links > 0")
    )
    found = signed.select("doc_id", "same", "size").join(classes, ["same", "size"]).select(
        F.col("doc_id").alias("_doc"), "class_id", "links")
    return documents.select(F.col(key)).join(found, F.col(key) == F.col("_doc"), "left").select(
        key, F.coalesce("class_id", F.col(key).cast("long")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))
