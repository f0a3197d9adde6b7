"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds 64 bits, so all documents with one fingerprint are one
node of the search.  The search is exact: it finds every pair of fingerprints
within the given number of differing bits.  A vantage-point tree cuts the
fingerprints into shards by their distance to chosen points.  Each fingerprint
lives in one shard and also visits the shards whose boundary lies within the
radius, which by the triangle inequality are the only ones that can hold a
neighbour.  Inside a shard the tree goes on in memory.

A shard reports a spanning forest of its links, never all pairs, so a group of
thousands of near copies costs as many rows as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfspark.llm.tasks import map_batches
from shelfspark.operators.graph import connected_components
from shelfspark.session import checkpoint_root

HASH_SEED = 42

# Fingerprints of a shard; more shards mean more visits, larger ones more work in a task.
SHARD_FINGERPRINTS = 40_000

# Fingerprints that visit a shard together; more of them come in blocks, which each meet the shard's own ones.
BLOCK_VISITORS = 200_000

# Fingerprints drawn to choose vantage points and boundaries.
VANTAGE_SAMPLE = 20_000

# Below this many fingerprints, all distances are computed at once.
BLOCK = 512


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of ``text`` (A-Z in lower case), repeats included.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is zero.  A bit is set if it is set in over half the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text",
                 keep: Sequence[Column] = ()) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed bigint, then the columns to ``keep``."""
    given = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *keep)
    schema = StructType([given.schema["doc_id"], StructField("fingerprint", LongType()), *given.schema[2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             schema.names)

    return given.transform(map_batches, run, schema)


@dataclass
class Vantage:
    """A node of the tree: fingerprints within ``boundary`` bits of ``point`` go to ``near``."""

    point: np.uint64
    boundary: int
    near: Vantage | int
    far: Vantage | int


def distances(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def split_point(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and the median distance to it; None if all points are equally far.

    Of a few candidates, the one whose distances spread most prunes best.
    """
    best = None
    for candidate in points[:: max(1, len(points) // 8)][:8]:
        d = distances(points, candidate)
        boundary = min(int(np.median(d)), int(d.max()) - 1)
        if boundary >= d.min() and (best is None or d.std() > best[0]):
            best = d.std(), candidate, boundary
    return None if best is None else best[1:]


def vantage_tree(sample: np.ndarray, depth: int) -> tuple[Vantage | int, int]:
    """A tree of the given depth over ``sample`` and its number of shards."""
    shards = 0

    def build(points: np.ndarray, depth: int) -> Vantage | int:
        nonlocal shards
        split = split_point(points) if depth and len(points) > 1 else None
        if split is None:
            shards += 1
            return shards - 1
        near = distances(points, split[0]) <= split[1]
        return Vantage(*split, build(points[near], depth - 1), build(points[~near], depth - 1))

    return build(sample, depth), shards


def route(tree: Vantage | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard, the positions of the points it gets and whether they live there.

    A point visits only shards that come after its own: of a pair in two
    shards, the point of the earlier one does the visit.
    """

    def walk(node: Vantage | int, at: np.ndarray, own: np.ndarray, gone: np.ndarray):
        # own: the way so far is the point's own; gone: the point's own shard lies before this node
        if not len(at):
            return
        if isinstance(node, int):
            yield node, at, own
            return
        d = distances(points[at], node.point).astype(np.int64)
        is_near = d <= node.boundary
        left = (own & is_near) | (gone & (d <= node.boundary + radius))
        yield from walk(node.near, at[left], (own & is_near)[left], gone[left])
        behind = gone | (own & is_near)
        right = (own & ~is_near) | (behind & (d > node.boundary - radius))
        yield from walk(node.far, at[right], (own & ~is_near)[right], behind[right])

    everything = np.ones(len(points), dtype=bool)
    yield from walk(tree, np.arange(len(points)), everything, ~everything)


class Forest:
    """Groups of linked positions; each group is named by its smallest position."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above


def link_within(values: np.ndarray, living: np.ndarray, asking: np.ndarray, radius: int) -> np.ndarray:
    """Links each of the ``asking`` values to the ``living`` ones within ``radius`` bits; returns group names."""
    forest = Forest(len(values))

    def search(points: np.ndarray, queries: np.ndarray) -> None:
        if not len(points) or not len(queries):
            return
        split = split_point(values[points]) if len(points) > BLOCK else None
        if split is None:
            for i in range(0, len(points), 4 * BLOCK):
                for j in range(0, len(queries), BLOCK):
                    p, q = points[i:i + 4 * BLOCK], queries[j:j + BLOCK]
                    a, b = np.nonzero(np.bitwise_count(values[q][:, None] ^ values[p][None, :]) <= radius)
                    forest.link(q[a], p[b])
            return
        point, boundary = split
        near, reach = distances(values[points], point) <= boundary, distances(values[queries], point).astype(np.int64)
        search(points[near], queries[reach <= boundary + radius])
        search(points[~near], queries[reach > boundary - radius])

    search(np.flatnonzero(living), np.flatnonzero(asking))
    return forest.root


def fingerprint_links(spark: SparkSession, distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints linked within ``radius`` bits.

    ``distinct`` has one row per fingerprint.
    """
    n = distinct.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / SHARD_FINGERPRINTS)))
    share = min(1.0, 1.2 * VANTAGE_SAMPLE / max(1, n))
    drawn = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.array([r[0] for r in drawn.select("fingerprint").limit(VANTAGE_SAMPLE).collect()] if depth else [],
                      dtype=np.int64)
    sample = np.sort(sample).view(np.uint64)
    tree, shards = vantage_tree(sample, depth)
    blocks = np.ones(shards, dtype=np.int64)
    for shard, _, own in route(tree, sample, radius):
        blocks[shard] += int((~own).sum() / len(sample) * n / BLOCK_VISITORS)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            for shard, at, own in route(tree, values.view(np.uint64), radius):
                living, visitors, n_blocks = values[at[own]], values[at[~own]], blocks[shard]
                yield pd.DataFrame({"shard": np.int32(shard), "block": visitors % n_blocks, "fingerprint": visitors,
                                    "own": False})
                for block in range(n_blocks):
                    yield pd.DataFrame({"shard": np.int32(shard), "block": block, "fingerprint": living, "own": True})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        values, own = frame["fingerprint"].to_numpy(np.int64), frame["own"].to_numpy(bool)
        asking = ~own | (frame["block"].iloc[0] == 0)  # a shard's own ones meet each other in one block only
        root = link_within(values.view(np.uint64), own, asking, radius)
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})

    dealt = distinct.select("fingerprint").mapInPandas(
        deal, "shard int, block bigint, fingerprint bigint, own boolean")
    return dealt.groupBy("shard", "block").applyInPandas(link, "a bigint, b bigint")


def fingerprint_groups(spark: SparkSession, distinct: DataFrame, radius: int) -> DataFrame:
    """Adds ``root`` to ``distinct``, which has one row per fingerprint: equal for all that links connect."""
    linked = connected_components(spark, fingerprint_links(spark, distinct, radius))
    return (distinct.join(linked, distinct["fingerprint"] == linked["id"], "left")
            .select(*distinct.columns, F.coalesce("component", "fingerprint").alias("root")).checkpoint())


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints link if at most ``radius`` bits differ; ``component_id`` is
    the smallest doc_id that links reach, the document's own included.  Null
    and empty texts have fingerprint zero and link like any other.  Repeated
    rows each come back.  Rows without an id get the smallest id of their
    group, or null if the group has none.
    """
    checkpoint_root(spark)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    grouped = fingerprint_groups(spark, distinct, radius)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row left of each near-duplicate group, one with its smallest id.

    Rows are told apart by id and text together, so an id on two different texts
    loses neither.  Rows without an id stay only if no row of their group has one.
    """
    checkpoint_root(spark)
    row_id, text = F.col(id_col).cast("bigint"), F.col(text_col).cast("string")
    names = [F.coalesce(row_id, F.lit(0)).alias("a"), F.xxhash64(row_id.isNull(), text).alias("b")]
    prints = fingerprints(docs, shingle_words, id_col, text_col, keep=[row_id.isNull().alias("unnamed"), *names]).checkpoint()
    copies = prints.groupBy("fingerprint", "unnamed", "a", "b").agg(F.count(F.lit(1)).alias("copies"))
    distinct = copies.groupBy("fingerprint").agg(F.min(F.struct("unnamed", "a", "b", "copies")).alias("first")).checkpoint()
    chosen = (fingerprint_groups(spark, distinct, radius).groupBy("root").agg(F.min("first").alias("first"))
              .select("first.*").checkpoint())
    rows = docs.select(F.struct("*").alias("row"), *names)
    once = rows.join(chosen.filter("copies = 1"), ["a", "b"], "left_semi")
    repeated = rows.join(chosen.filter("copies > 1"), ["a", "b"], "left_semi").dropDuplicates(["a", "b"])
    return once.unionByName(repeated).select("row.*")
