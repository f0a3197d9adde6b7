"""A versioned table that successive snapshots are loaded into.

Each load adds two small partitions named by the snapshot's date: the versions that
begin with it, and the ends of versions that no longer hold.  Unchanged rows are never
written again.  A load counts only once its date is listed in ``loads``, which is
written last, so a broken-off load is invisible and can simply be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelfspark.sinks.tables import overwrite_partitions, read_table, staged


def history(spark: SparkSession, path: str, columns: StructType, key: str) -> DataFrame:
    """Every version: its columns, ``valid_from`` and ``valid_to`` (null while it holds)."""
    schema = StructType([*columns.fields]).add("valid_from", DateType())
    loads = read_table(spark, f"{path}/loads", "loaded date")
    if loads is None:
        return spark.createDataFrame([], StructType([*schema.fields]).add("valid_to", DateType()))
    last = F.lit(loads.agg(F.max("loaded")).first()[0])
    begun = spark.read.schema(schema).parquet(f"{path}/versions").filter(F.col("valid_from") <= last)
    ends = StructType([columns[key]]).add("valid_from", DateType()).add("valid_to", DateType())
    ended = spark.read.schema(ends).parquet(f"{path}/ends").filter(F.col("valid_to") <= last)
    return begun.join(ended, [key, "valid_from"], "left").select(*columns.names, "valid_from", "valid_to")


def load_snapshot(spark: SparkSession, snapshot: DataFrame, day: dt.date, path: str, key: str) -> None:
    """Loads the whole table as it was on ``day``; one that was loaded before changes nothing.

    Snapshots come in order of date.  Rows are told apart by ``key``; any other difference
    makes a new version, with null equal to null.  Of rows that repeat a key, one counts.
    """
    loads = read_table(spark, f"{path}/loads", "loaded date")
    loaded = [] if loads is None else [r[0] for r in loads.distinct().collect()]
    if day in loaded:
        return
    if loaded and day < max(loaded):
        raise ValueError(f"the snapshot of {day} comes after that of {max(loaded)}")
    held = history(spark, path, snapshot.schema, key).filter("valid_to is null").select(
        F.col(key).alias("held_key"), "valid_from", F.struct(*snapshot.columns).alias("held"))
    new = snapshot.dropDuplicates([key]).select(F.col(key).alias("new_key"), F.struct(*snapshot.columns).alias("new"))
    changes = staged(new.join(held, F.col("new_key") == F.col("held_key"), "full_outer")
                     .filter(~F.col("new").eqNullSafe(F.col("held"))))
    date = F.lit(day)
    overwrite_partitions(changes.filter("new_key is not null").select("new.*", date.alias("valid_from")), f"{path}/versions",
                         ["valid_from"], covers=[{"valid_from": day.isoformat()}])
    overwrite_partitions(changes.filter("held_key is not null").select(F.col("held_key").alias(key), "valid_from", date.alias("valid_to")),
                         f"{path}/ends", ["valid_to"], covers=[{"valid_to": day.isoformat()}])
    spark.createDataFrame([(day,)], "loaded date").write.mode("append").parquet(f"{path}/loads")
