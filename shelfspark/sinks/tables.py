"""Idempotent table writers for logs, outboxes, action tables and results.

Plain Parquet has no transactions, so idempotence comes from the layout:

* ``overwrite_partitions`` replaces the partitions present in the data, and
  those the caller says the run covers even if it found no rows for them.  A
  job that writes one partition per run key (run time, run date, batch id) can
  be rerun or restarted and leaves exactly one copy of that run.
* ``upsert`` merges rows by key into the partitions they touch: existing
  rows with other keys stay, rows with the same key are replaced.
* ``append_new_keys`` appends only rows whose key is not yet present.

Keys compare null-safely: two null values are the same value.  Tables are read
with the schema of the rows to write, so a table that has no rows yet is an
empty table.  Spark commits a write job's files only when the whole job
succeeds, so a failed attempt leaves no partial rows behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.session import checkpoint_root, path_exists


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         covers: Sequence[Mapping[str, str]] = ()) -> None:
    """Replace the partitions of ``path`` that ``df`` holds rows for, and all that it ``covers``.

    ``covers`` lists partitions by column and value; one without rows becomes
    an empty partition.  They must be few, as each is looked up on its own.
    """
    df = staged(df) if covers else df
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    for partition in covers:
        rows = df
        for column, value in partition.items():
            rows = rows.filter(F.col(column).cast("string") == value)
        if rows.isEmpty():
            folder = "/".join([path, *(f"{column}={partition[column]}" for column in partition_by)])
            rows.drop(*partition_by).coalesce(1).write.mode("overwrite").parquet(folder)


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder while it is in use."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are not in ``other``; null equals null."""
    taken = other.select([F.col(key).alias(f"_taken_{key}") for key in keys]).distinct()
    same = [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys]
    return df.join(taken, same, "left_anti")


def upsert(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]) -> None:
    """Merge ``df`` into the table at ``path`` by ``keys`` (partition columns included)."""
    existing = read_table(df.sparkSession, path, df.schema)
    merged = df
    if existing is not None:
        touched = df.select(*partition_by).distinct()
        kept = without_keys(existing.join(touched, list(partition_by), "left_semi"), df, keys)
        merged = df.unionByName(kept.select(*df.columns))
    overwrite_partitions(staged(merged), path, partition_by)


def append_new_keys(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the rows of ``df`` whose keys are not in the table yet; returns them."""
    existing = read_table(df.sparkSession, path, df.schema)
    fresh = staged(df if existing is None else without_keys(df, existing, keys))
    fresh.write.mode("append").parquet(path)
    return fresh
