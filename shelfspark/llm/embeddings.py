"""Near-duplicate embeddings by iterative quantisation.

A rotation learned from a sample turns each vector into a binary code whose bits
are balanced and lose little of the angles.  Several hash tables over groups of
code bits bring likely neighbours together, and their original vectors decide.

The number of tables follows from the sample: artificial neighbours exactly at
the similarity threshold must share a table with the wanted recall.  Equal
vectors are searched once, large buckets are cut into blocks that meet pairwise,
and tasks return counts and spanning forests of links, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.simhash import Forest
from shelfspark.llm.tasks import map_batches
from shelfspark.operators.graph import connected_components
from shelfspark.session import checkpoint_root

MIN_COSINE = 0.93
RECALL = 0.98

# Distinct vectors that the rotation is learned from.
FIT_VECTORS = 10_000
CODE_BITS = 64
MAX_TABLES = 64

# Rows of a bucket that meet in one task; larger buckets are cut into blocks.
BLOCK_ROWS = 2000


class Coder(NamedTuple):
    """Codes ``(vectors - mean) @ planes > 0`` and the bits that each table looks at."""

    mean: np.ndarray
    planes: np.ndarray
    tables: np.ndarray

    def codes(self, units: np.ndarray) -> np.ndarray:
        """The bits of each unit vector as an unsigned number."""
        bits = (units - self.mean) @ self.planes > 0
        return (bits.astype(np.uint64) << np.arange(bits.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def learn_rotation(units: np.ndarray, rounds: int = 40, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and planes: principal axes, turned until the signs lie close to the projections."""
    mean = units.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov((units - mean).T) if len(units) > 1 else np.eye(units.shape[1]))
    axes = axes[:, ::-1][:, :CODE_BITS]
    projected = (units - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def fit_coder(units: np.ndarray, rows: int, min_cosine: float, recall: float, seed: int = 0) -> Coder:
    """Learns the rotation and draws tables until simulated neighbours are found with ``recall``.

    Tables look at more bits as ``rows`` grows, which keeps buckets small.
    """
    mean, planes = learn_rotation(units, seed=seed)
    coder = Coder(mean, planes, np.empty(0, dtype=np.uint64))
    rng = np.random.default_rng(seed)
    width = min(planes.shape[1], max(4, math.ceil(math.log2(max(1, rows) / 4096))))
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    near = min_cosine * units + math.sqrt(1 - min_cosine**2) * aside
    differing = coder.codes(units) ^ coder.codes(near)
    tables: list[int] = []
    missed = np.ones(len(units), dtype=bool)
    order: list[int] = []
    while missed.mean() > 1 - recall:
        if len(tables) == MAX_TABLES:  # too few bits agree: start again with fewer in each table, at last with none
            width, tables, missed = width - 1, [], np.ones(len(units), dtype=bool)
        if len(order) < width:
            order = rng.permutation(planes.shape[1]).tolist()
        tables.append(sum(1 << bit for bit in order[:width]))
        order = order[width:]
        missed &= differing & np.uint64(tables[-1]) != 0
    return coder._replace(tables=np.array(tables, dtype=np.uint64))


def _vectors(column: pa.Array, number: str) -> np.ndarray:
    """Unit vectors in double precision from binary rows of ``number``, the format of one component."""
    values = np.frombuffer(b"".join(column.to_pylist()), number).reshape(len(column), -1).astype("<f8")
    largest = np.abs(values).max(axis=1, keepdims=True)
    values = values / largest  # keeps squares within range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _usable(value: list | None) -> np.ndarray | None:
    """The vector in double precision; None if it is missing, zero, or holds nulls or no numbers."""
    if value is None or None in value:
        return None
    vector = np.array(value, dtype="<f8") + 0.0  # turns -0.0 into 0.0
    return vector if np.isfinite(vector).all() and vector.any() else None


def _mark(rows: DataFrame, number: str) -> DataFrame:
    """``(vec_id, label, vector, key)``: equal vectors of one label share a 16-byte key; others have none.

    Vectors are kept as binary rows of ``number``, as precise as they came.
    """
    out = pa.schema([("vec_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary()), ("key", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, keys = [], []
            for label, value in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                vector = None if label is None else _usable(value)
                vectors.append(None if vector is None else vector.astype(number).tobytes())
                # the length keeps vectors of different sizes apart: they have no angle
                keys.append(None if vector is None else hashlib.blake2b(
                    vectors[-1], digest_size=16, person=hashlib.blake2b(label.encode(), digest_size=16).digest()).digest())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary()),
                                              pa.array(keys, pa.binary())], schema=out)

    return rows.transform(map_batches, run, "vec_id bigint, label string, vector binary, key binary")


def _links(table: pa.Table, coder: Coder, number: str, min_cosine: float) -> pa.Table:
    """Links found in one bucket, or between two of its blocks, and in no table before.

    Returns for each linked row its key, how many vectors it links to, and a
    link of the spanning forest.
    """
    units = _vectors(table["vector"], number)
    codes = coder.codes(units)
    copies, firsts = table["copies"].to_numpy(), table["first"].to_numpy()
    block, place = table["block"].to_numpy(), table["table_number"][0].as_py()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    found, forest = np.zeros(len(units), dtype=np.int64), Forest(len(units))
    for at in range(0, len(one), 512):
        rows = one[at:at + 512]
        a, b = np.nonzero(units[rows] @ units[other].T >= min_cosine)
        a, b = rows[a], other[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        differing = codes[a] ^ codes[b]
        for earlier in coder.tables[:place]:
            new = differing & earlier != 0
            a, b, differing = a[new], b[new], differing[new]
        found += np.bincount(a, copies[b], len(units)).astype(np.int64)
        found += np.bincount(b, copies[a], len(units)).astype(np.int64)
        forest.link(a, b)
    linked = np.flatnonzero(found)
    return pa.table({"key": table["key"].take(pa.array(linked)), "links": found[linked],
                     "a": firsts[linked], "b": firsts[forest.root[linked]]})


def near_vectors(spark: SparkSession, rows: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows``.

    Only rows with equal labels link, if their cosine is at least
    ``min_cosine``.  Rows without id or label, and vectors that are missing,
    zero or hold nulls or non-finite numbers, link with nothing.  Repeated rows
    count as vectors of their own.
    """
    checkpoint_root(spark)
    named = F.when(F.col(id_col).isNotNull(), F.col(label_col).cast("string"))
    single = rows.select(vector_col).dtypes[0][1] == "array<float>"
    number = "<f4" if single else "<f8"
    vector = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")
    marked = _mark(rows.select(F.col(id_col).cast("bigint").alias("vec_id"), named.alias("label"),
                               vector.alias("vector")), number).checkpoint()
    distinct = (marked.filter("key is not null").groupBy("key")
                .agg(F.first("vector").alias("vector"), F.min("vec_id").alias("first"),
                     F.count(F.lit(1)).alias("copies"), F.first("label").alias("label")).checkpoint())
    groups = [r[0] for r in distinct.select(F.octet_length("vector").alias("size")).distinct().collect()]
    found = [_search(spark, distinct.filter(F.octet_length("vector") == size), number, min_cosine, recall) for size in groups]
    if not found:
        return marked.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = links.checkpoint()
    components = connected_components(spark, links.select("a", "b"))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    named = (distinct.select("key", "first", "copies").join(counted, "key", "left").checkpoint()
             .join(components, F.col("first") == F.col("id"), "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (marked.select("vec_id", "key").join(named, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))


def _search(spark: SparkSession, distinct: DataFrame, number: str, min_cosine: float, recall: float) -> DataFrame:
    """Links between distinct vectors of one length."""
    n = distinct.count()
    share = min(1.0, 1.2 * FIT_VECTORS / n)
    drawn = distinct.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) <= int(share * (1 << 20)))
    sample = drawn.select("key", "vector").limit(FIT_VECTORS).toArrow().sort_by([("key", "ascending")])
    if not len(sample):
        sample = distinct.select("key", "vector").limit(FIT_VECTORS).toArrow()
    coder = fit_coder(_vectors(sample["vector"], number), n, min_cosine, recall)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = coder.codes(_vectors(batch.column(1), number))
                buckets = (codes[:, None] & coder.tables[None, :]).view(np.int64)
                offsets = np.arange(0, buckets.size + 1, len(coder.tables), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    batch.columns + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.ravel()))],
                    [*batch.schema.names, "buckets"])

    columns = "key binary, vector binary, first bigint, copies bigint, label string"
    # Codes are worked out again for each use: that costs less than writing every vector once more.
    coded = distinct.select("key", "vector", "first", "copies", "label").transform(
        map_batches, tables, columns + ", buckets array<bigint>")
    bucket = ["label", "table_number", "bucket"]
    large = (coded.select("label", F.posexplode("buckets").alias("table_number", "bucket")).groupBy(*bucket)
             .agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > BLOCK_ROWS)
             .select(*bucket, F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks")))
    dealt = coded.select("*", F.posexplode("buckets").alias("table_number", "bucket")).drop("buckets")
    dealt = dealt.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(*bucket, "key", "vector", "first", "copies", "block",
                         F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    return dealt.groupBy(*bucket, "low", "high").applyInArrow(
        lambda table: _links(table, coder, number, min_cosine), "key binary, links bigint, a bigint, b bigint")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the table ``embeddings``."""
    return near_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
