"""What is asked of the database reader, without a database."""

from __future__ import annotations

from pyspark.sql import DataFrameReader

from shelfspark.plans import holds, new_items
from shelfspark.sources import tables
from shelfspark.sources.tables import jdbc_tables, parquet_tables


def test_database_tables_are_read_in_ranges_and_only_when_used(spark, sf0001, monkeypatch):
    asked, stored = {}, parquet_tables(spark, sf0001)

    def jdbc(self, url, table, **options):
        asked[table] = url, options
        return stored.raw(table.removeprefix("ils."))

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    url, login = "jdbc:postgresql://db.example.org/ils", {"user": "reports", "fetchsize": "10000"}
    tables = jdbc_tables(spark, url, login, {"holds": ("id", 1, 5_000_000, 16)}, "ils")
    assert holds.bib_hold_counts(spark, tables).count() == holds.bib_hold_counts(spark, sf0001).count()
    assert asked["ils.holds"] == (url, {"column": "id", "lowerBound": 1, "upperBound": 5_000_000, "numPartitions": 16, "properties": login})
    assert asked["ils.bib_record_property"] == (url, {"properties": login})
    assert "ils.patron_record" not in asked


def test_weekly_report_does_not_shuffle_all_holds(spark, sf0001):
    report = new_items.weekly_new_items(spark, sf0001, as_of="2026-01-14 12:00:00")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    scans = [i for i, line in enumerate(plan.splitlines()) if "pickup_location_code" in line and "Relation" in line]
    above = ["\n".join(plan.splitlines()[i - 4:i]) for i in scans]
    assert scans and all("Join LeftSemi" in lines and "strategy=broadcast" in lines for lines in above)


def test_rows_that_differ_in_nulls_only_are_no_repeats(spark):
    # made-up rows
    rows = [("a", None, ["x", None]), (None, "a", ["x", None]), ("a", None, [None, "x"]), ("a", None, None),
            ("a", "", []), ("a", None, ["x", None])]
    df = spark.createDataFrame(rows, "one string, two string, more array<string>")
    assert df.select(tables.row_digest(df)).distinct().count() == 5
