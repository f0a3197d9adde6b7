"""Numbering rows in groups, one of which holds most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.operators.relational import numbered_in_groups


def test_a_large_group_is_numbered_in_several_parts(spark):
    rows = [(1 if i % 10 else i, (i * 7919) % 1000 // 2, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "title int, day int, id int")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered_in_groups(df, "title", ["day", "id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    expected = []
    for title in {r[0] for r in rows}:
        group = sorted(r for r in rows if r[0] == title)
        expected += [(*r, n, len(group)) for n, r in enumerate(group, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_no_rows_give_no_numbers(spark):
    empty = spark.createDataFrame([], "title int, id int")
    assert numbered_in_groups(empty, "title", ["id"]).filter(F.col("number") > 0).count() == 0
