"""Relational operators shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..n.

    The limit runs before the ranking window, so each partition keeps only
    its own top ``k`` (TakeOrderedAndProject) and the single-partition
    window sees at most ``k`` rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_column: str | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..n per group.

    ``order`` must be a total order within a group.  A group can hold a
    third of all rows, so ranking runs in two steps: first within
    ``(group, hash(salt_column) mod salt_buckets)``, keeping ``k`` rows per
    bucket, then within the group over at most ``k * salt_buckets`` rows.
    The group's top ``k`` is always among the buckets' top ``k``.
    """
    group_cols = [F.col(g) for g in group]
    if salt_column is not None:
        bucket = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(salt_buckets))
        salted = df.withColumn("_bucket", bucket)
        first = Window.partitionBy(*group_cols, F.col("_bucket")).orderBy(*order)
        df = (salted.withColumn("_r", F.row_number().over(first))
              .filter(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(final).cast("bigint"))
            .filter(F.col(rank_name) <= k))


def numbered_in_groups(df: DataFrame, group: str, order: Sequence[str], number: str = "number",
                       size: str = "size") -> DataFrame:
    """``df`` with each row's place 1..n in its group by ``order``, and the group's size n.

    ``order`` must be a total order within a group, and ``group`` not null.
    A group can hold a third of all rows, so rows are dealt out by range: a
    large group spans several parts, each part numbers its own rows, and the
    counts of the parts before it are added.
    """
    checkpoint_root(df.sparkSession)
    # Kept as written, so that every later read sees a row in the same part.
    dealt = df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(whole).alias(size))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (dealt.withColumn("_within", within).join(parts, [group, "_part"])
            .select(*df.columns, (F.col("_before") + F.col("_within")).alias(number), size))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of one or more DataFrames."""
    result = frames[0]
    for other in frames[1:]:
        result = result.unionByName(other)
    return result


def broadcast_if_few(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``keys``, marked to be sent to every task if there are at most ``rows`` of them.

    For narrow rows of a few numbers, so that the limit keeps them within some tens of
    megabytes.  More rows are joined by a shuffle.
    """
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys
