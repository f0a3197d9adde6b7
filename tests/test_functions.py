"""Column expressions: labels, dates, lists, CSV, HTML, URLs, transit messages, ISBNs, MARC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfspark.functions import dates, isbn, marc, text, transit


def one(spark, expr, schema="v string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_week_anchored_cutoff():
    for day in (28, 31):
        assert dates.week_anchored_cutoff(dt.datetime(2024, 1, day, 12)) == dt.date(2024, 1, 18)
    assert dates.week_anchored_cutoff(dt.datetime(2024, 2, 3, 12)) == dt.date(2024, 1, 18)
    assert dates.week_anchored_cutoff(dt.datetime(2024, 2, 4, 12)) == dt.date(2024, 1, 25)
    assert dates.week_anchored_cutoff(dt.datetime(2026, 1, 14, 12)) == dt.date(2026, 1, 1)
    assert dates.week_anchored_cutoff(dt.datetime(2026, 1, 18, 0)) == dt.date(2026, 1, 8)


def test_day_bounds_are_utc(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 1, 17, 23, 59, 59),), (dt.datetime(2024, 1, 18),), (dt.datetime(2024, 2, 5),)],
        "ts timestamp")
    kept = rows.filter(dates.on_or_after_day(F.col("ts"), dt.date(2024, 1, 18))).count()
    assert kept == 2


def test_record_label(spark):
    df = spark.createDataFrame([("b", 1000123), (None, 5), ("i", None)], "t string, n int")
    labels = [r[0] for r in df.select(text.record_label(F.col("t"), F.col("n"))).collect()]
    assert labels == ["b1000123a", None, None]


def test_joined_distinct_null_when_empty(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k int, v string")
    out = dict(df.groupBy("k").agg(text.joined_distinct(F.col("v"), " | ").alias("s")).collect())
    assert out == {1: "a | b", 2: None}


def test_tokens_until_empty(spark):
    cases = {"0306406152||9780306406157": ["0306406152"], "": [], "a|b": ["a", "b"]}
    for value, expected in cases.items():
        assert one(spark, text.tokens_until_empty(F.col("v")), value=value) == expected


def test_csv_field_dialect(spark):
    # Made-up values exercising quoting, nulls and kept spaces.
    assert one(spark, text.csv_field(F.col("v")), value='say "hi", x') == '"say ""hi"", x"'
    assert one(spark, text.csv_field(F.col("v")), value=None) == ""
    assert one(spark, text.csv_field(F.col("v")), value="  padded ") == "  padded "
    assert one(spark, text.csv_field(F.col("v")), value="two\nlines") == '"two\r\nlines"'


def test_html_escape(spark):
    assert one(spark, text.html_escape(F.col("v")), value="<A&B>") == "&lt;A&amp;B&gt;"
    assert one(spark, text.html_escape(F.col("v")), value="\"'") == "&quot;&#x27;"


def test_percent_encode(spark):
    assert one(spark, text.percent_encode(F.col("v")), value="a b~*+é") == "a%20b~%2A%2B%C3%A9"


def test_transit_parts(spark):
    df = spark.createDataFrame([
        ("Wed Jan 14 2026 11:57AM: IN TRANSIT from main to east",),
        ("Wed Jan 14 2026  11:57AM: IN TRANSIT from canto to east",),
        ("nope: IN TRANSIT from main to east",),
        ("Check for missing pieces",),
    ], "content string")
    rows = df.select(transit.message_time(transit.time_text(F.col("content"))).alias("t"),
                     transit.origin_login(F.col("content")).alias("o"),
                     transit.destination(F.col("content")).alias("d")).collect()
    assert rows[0] == (dt.datetime(2026, 1, 14, 11, 57), "main", "east")
    assert rows[1] == (dt.datetime(2026, 1, 14, 11, 57), "canto", "")
    assert rows[2]["t"] is None
    assert (rows[3]["o"], rows[3]["d"]) == ("", "")


def test_isbn_rules(spark):
    expected = {"9780306406157 (pbk.)": "9780306406157", "080442957X": "080442957X",
                "97803064061579": "9780306406157", "080442957x": None, "0-306-40615-2": None,
                "12345": None, "0306406152|c": "0306406152|", " 9780306406157": None}
    for value, want in expected.items():
        assert one(spark, isbn.leading_isbn(F.col("v")), value=value) == want


def test_control_number(spark):
    for value, want in {"ocm00012345": "00012345", "(x)123-2": "123", "none": "", None: ""}.items():
        assert one(spark, isbn.control_number(F.col("v")), value=value) == want


def test_marc_worked_record(spark):
    fields = marc.holdings_fields(F.lit("12345"), F.array(F.lit("9780306406157")))
    record = one(spark, marc.encode_record(fields))
    assert len(record.encode("utf-8")) == 74
    assert record[:24] == "00074    a2200049   4500"
    assert record[24:48] == "001000600000" + "020001800006"
    assert record[48:] == "\x1e12345\x1e  \x1fa9780306406157\x1e\x1d"


def test_marc_lengths_count_bytes(spark):
    fields = marc.holdings_fields(F.lit("é1"), F.array())
    record = one(spark, marc.encode_record(fields))
    assert int(record[:5]) == len(record.encode("utf-8"))
    assert one(spark, marc.oversized(marc.holdings_fields(F.lit("9" * 10_000), F.array()))) is True
