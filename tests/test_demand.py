"""Title matching by brute force, and stored patron summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import numpy as np
from pyspark.sql import functions as F

from shelfspark.plans import demand, matching
from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.sources.tables import LibraryTables


def test_title_matches_equal_a_comparison_of_all(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["The", "river", "of", "éclairs", "Haus", "night", "2nd", "sea", "Old", "wind"]
    # made-up titles and authors, with repeated words, punctuation and missing parts
    text = lambda least: ", ".join(rng.choice(vocabulary, rng.integers(least, 7)))
    held = [(i, text(0), text(0) if i % 9 else None) for i in range(300)]
    lines = [(i, text(0).upper() if i % 11 else None, text(0)) for i in range(80)] + [(90, " -- ", "x"), (91, *held[5][1:])]

    def words(value):
        return set(re.findall(r"\w+", (value or "").lower()))

    def similarity(a, b):
        return len(words(a) & words(b)) / max(1, len(words(a) | words(b)))

    frames = (spark.createDataFrame(lines, "line_id bigint, title string, author string"),
              spark.createDataFrame(held, "bib_record_id bigint, best_title string, best_author string"))
    for least in (0.5, 0.8, 1.0):
        expected = []
        for line, title, author in lines:
            found = [(line, bib, similarity(title, t), similarity(author, a)) for bib, t, a in held
                     if min(similarity(title, t), similarity(author, a)) >= least]
            expected += found or [(line, None, None, None)]
        key = lambda row: (row[0], row[1] or -1)
        assert sorted(map(tuple, matching.match_titles(*frames, least).collect()), key=key) == sorted(expected, key=key)
    assert matching.match_titles(frames[0].limit(0), frames[1]).count() == 0
    assert matching.match_titles(frames[0], frames[1].limit(0)).count() == len(lines)


def test_patron_reach_comes_from_stored_summaries(spark, sf001):
    path = tempfile.mkdtemp(prefix="reach-") + "/daily"
    holds = spark.read.parquet(f"{sf001}/holds.parquet")
    late = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    demand.add_to_daily_reach(spark, holds.filter(~late), path)
    demand.add_to_daily_reach(spark, holds.filter(late), path)  # late holds join their day's summary
    demand.add_to_daily_reach(spark, holds.filter(late), path)  # and count once
    found = {tuple(r)[:3]: r["est_patrons"] for r in demand.patron_reach(spark, path).collect()}
    expected = {}
    for start, end in demand.DEFAULT_RANGES:
        exact = (holds.filter(F.to_date("placed_gmt").between(start, end)).groupBy("pickup_location_code")
                 .agg(F.count_distinct("patron_record_id")))
        expected |= {(dt.date.fromisoformat(start), dt.date.fromisoformat(end), r[0]): r[1] for r in exact.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in expected.items())


def library_of_requests(spark, requests):
    """A made-up library in which each (patron, title) of ``requests`` is a hold."""
    sides = requests.toDF("patron", "title")
    filled = {"holds": sides.select(F.col("patron").alias("patron_record_id"), F.col("title").alias("record_id")),
              "record_metadata": sides.select(F.col("title").alias("id")).distinct().withColumn("record_type_code", F.lit("b"))}

    def read(name):
        rows, schema = filled.get(name, spark.range(0).select()), TABLE_SCHEMAS[name]
        return rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])

    return LibraryTables(spark, read, "made-up library")


def test_titles_on_long_lists_are_paired_like_all_others(spark, monkeypatch):
    monkeypatch.setattr(demand, "LONG_LIST", 4)
    rng = np.random.default_rng(4)
    lists = {p: set(rng.choice(40, min(40, 1 + int(rng.pareto(0.7) * 2)), replace=False).tolist()) for p in range(60)}
    lists |= {100: set(range(40)), 101: set(range(0, 40, 2)), 102: {*range(0, 40, 3), 77, 78}, 103: {77, 78, 79}, 104: {77, 78, 79}}
    tables = library_of_requests(spark, spark.createDataFrame([(p, t) for p, titles in lists.items() for t in titles]))
    holders = {t: {p for p, titles in lists.items() if t in titles} for t in set().union(*lists.values())}
    for least in (1, 2, 3, 5):
        expected = {(a, b): (len(holders[a] & holders[b]), len(holders[a]), len(holders[b])) for a in holders for b in holders
                    if a < b and len(holders[a] & holders[b]) >= least}
        rows = [tuple(r) for r in demand.titles_requested_together(spark, tables, least).collect()]
        assert len(rows) == len(expected) and {r[:2]: r[2:5] for r in rows} == expected


def test_a_very_long_list_adds_no_square_number_of_pairs(spark):
    titles = spark.range(3000).withColumnRenamed("id", "bib_record_id")
    short = titles.select((F.expr("bib_record_id div 5") + 1).alias("patron_record_id"), "bib_record_id")
    requests = short.union(titles.select(F.lit(0).cast("bigint"), "bib_record_id"))
    _, longest = demand._longest_lists(requests, 3)
    assert demand._pairs_on_lists(requests, longest).count() == 600 * 10
