"""Shards of bounded size by extendible hashing.

A shard is named by leading bits of its rows' key hashes.  Starting from one
shard for everything, only shards over the byte limit split on another bit.
Whether they do is decided on sums over hash cells that are much finer than a
shard, so only those small sums are shuffled, never the rows.

Rows that share a key share all bits of its hash.  If they are too many for one
shard, they go on splitting by the hash of a row number; a single row over the
limit is a shard of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from shelfspark.session import checkpoint_root

SHARD_BYTES = 128 << 20

# Bits by which hash cells are finer than a shard of the full size.
FINER_BITS = 6


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, StructType):
        size = sum([_value_bytes(value[field.name], field.dataType) for field in kind], F.lit(0))
    elif isinstance(kind, MapType):
        return (_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
                + _value_bytes(F.map_values(value), ArrayType(kind.valueType)))
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, BinaryType, StructType, MapType, ArrayType)):
        size = F.aggregate(value, F.lit(0).cast("bigint"), lambda total, item: total + _value_bytes(item, kind.elementType))
    elif isinstance(kind, ArrayType):
        size = 8 * F.size(value)
    else:
        return F.lit(8).cast("bigint")
    return F.when(value.isNull(), F.lit(0)).otherwise(size).cast("bigint")


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: the encoded length of texts, eight for other values; nested ones are added up."""
    return sum([_value_bytes(F.col(f"`{field.name}`"), field.dataType) for field in df.schema], F.lit(0)).cast("bigint")


def _split(rows: DataFrame, limit: int) -> DataFrame:
    """Adds ``shard`` to ``rows(base, hash, bytes, ...)``: ``base`` and the bits that make it fit.

    The shard is null where even the finest cell holds too much.
    """
    largest = rows.groupBy("base").agg(F.sum("bytes").alias("b")).agg(F.max("b")).first()[0] or 0
    bits = min(62, max(0, math.ceil(math.log2(max(1, largest / limit)))) + FINER_BITS)
    rows = rows.withColumn("cell", F.substring(F.lpad(F.bin("hash"), 64, "0"), 1, bits))
    cells = rows.groupBy("base", "cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    levels = levels.withColumn("prefix", F.substring("cell", F.lit(1), F.col("depth")))
    fitting = (levels.groupBy("base", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
               .filter((F.col("bytes") <= limit) | (F.col("n") == 1)).select("base", "prefix"))
    directory = (levels.select("base", "cell", "depth", "prefix").join(fitting, ["base", "prefix"])
                 .groupBy("base", "cell").agg(F.min("depth").alias("depth")))
    return (rows.join(directory, ["base", "cell"], "left")
            .withColumn("shard", F.concat("base", F.substring("cell", F.lit(1), F.col("depth")))))


def assign_shards(spark: SparkSession, docs: DataFrame, keys: list[str], limit: int = SHARD_BYTES) -> DataFrame:
    """``(keys..., bytes, shard)`` for every row of ``docs``.

    ``shard`` is the text of the hash bits that name the shard, empty if
    everything fits in one.  Bits after a dot come from row numbers and split
    rows with one key.  Null keys hash like a value of their own.  Where a key has
    the name of an added column, that column gets an underscore at its end.
    """
    checkpoint_root(spark)
    narrow = docs.select(F.struct(*keys).alias("key"), F.xxhash64(*keys).alias("hash"), row_bytes(docs).alias("bytes"))
    done, rest = [], narrow.withColumn("base", F.lit("")).checkpoint()
    while True:
        dealt = _split(rest, limit)
        done.append(dealt.filter("shard is not null").select("key", "bytes", "shard"))
        left = dealt.filter("shard is null").select(
            "key", "bytes", F.concat("base", "cell", F.lit(".")).alias("base"),
            F.xxhash64(F.monotonically_increasing_id(), F.lit(len(done))).alias("hash")).checkpoint()
        if left.isEmpty():
            break
        rest = left
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("key.*", *[F.col(name).alias(name + "_" * (name in keys)) for name in ("bytes", "shard")])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of ``documents``, dealt by doc_id."""
    return assign_shards(spark, spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
