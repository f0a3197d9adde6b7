"""Demand for titles: titles requested together, surges, overdue orders, patrons reached.

Holds count for titles as in ``shelfspark.plans.holds``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import day_start, in_days, resolve_as_of, resolve_date, utc_date
from shelfspark.operators.relational import top_k_per_group
from shelfspark.plans.holds import bib_counts, holds_per_record, resolve_to_bib
from shelfspark.session import work_dir
from shelfspark.sinks.tables import overwrite_partitions, read_table, staged
from shelfspark.sources.tables import library_tables

WAITING_STATUS, OPEN_ORDER = "0", "o"

# Days watched for a surge and days before them that give the usual demand.
WATCH_DAYS, BASELINE_DAYS, LEAST_BASELINE = 70, 28, 4

# A day's holds weigh as much as the usual demand of two days' share of the baseline; a surge is this score.
HOLD_WEIGHT, SURGE_SCORE = 14, 70


# Titles on a patron's list beyond which it is a long one, whose pairs are built only where needed.
LONG_LIST = 200


def _longest_lists(requests: DataFrame, min_patrons: int) -> tuple[DataFrame, DataFrame]:
    """Requests of patrons with long lists, and per title the ``min_patrons`` - 1 longest of these lists."""
    long = requests.groupBy("patron_record_id").agg(F.count(F.lit(1)).alias("titles")).filter(F.col("titles") > LONG_LIST)
    listed = staged(requests.join(long, "patron_record_id"))
    longest = top_k_per_group(listed, ["bib_record_id"], [F.desc("titles"), F.col("patron_record_id")], min_patrons - 1,
                              salt_column="patron_record_id")
    # at most min_patrons - 1 entries a title
    return listed.drop("titles"), staged(longest.groupBy("bib_record_id").agg(F.collect_list("patron_record_id").alias("longest")))


def _pairs_on_lists(requests: DataFrame, longest: DataFrame) -> DataFrame:
    """A row for each patron and pair of titles on their list, without titles that have this list among their ``longest``.

    ``left_out`` is the number of lists left out for one of the titles or both.
    """
    kept = (requests.join(longest, "bib_record_id", "left")
            .filter(~F.coalesce(F.array_contains("longest", F.col("patron_record_id")), F.lit(False))))
    other = kept.select("patron_record_id", F.col("bib_record_id").alias("other_bib_record_id"), F.col("longest").alias("other_longest"))
    return (kept.join(other, "patron_record_id").filter(F.col("bib_record_id") < F.col("other_bib_record_id"))
            .select("bib_record_id", "other_bib_record_id", F.size(_either("longest", "other_longest")).alias("left_out")))


def _either(one: str, other: str) -> Column:
    """The entries of two arrays, each of which may be null."""
    return F.coalesce(F.array_union(one, other), F.col(one), F.col(other), F.array().cast("array<bigint>"))


def titles_requested_together(spark: SparkSession, source, min_patrons: int = 3) -> DataFrame:
    """Pairs of titles that at least ``min_patrons`` patrons have both requested, with their similarity.

    A list of titles has a square number of pairs, most of which no other patron shares.
    So each title is first left out of the longest lists that it is on, one fewer than
    ``min_patrons``: of the patrons who share a pair, the one with the shortest list still
    yields it.  The lists left out are then looked up for the pairs that they can decide.
    """
    tables = library_tables(spark, source)
    holds = tables.holds.select("patron_record_id", "record_id").distinct()
    requests = staged(resolve_to_bib(holds, tables).filter(F.col("bib_record_id").isNotNull())
                      .select("patron_record_id", "bib_record_id").distinct())
    patrons = staged(requests.groupBy("bib_record_id").agg(F.count(F.lit(1)).alias("patrons")).filter(F.col("patrons") >= min_patrons))
    requests = requests.join(patrons.select("bib_record_id"), "bib_record_id")
    listed, longest = _longest_lists(requests, min_patrons)
    pair = ["bib_record_id", "other_bib_record_id"]
    found = staged(_pairs_on_lists(requests, longest).groupBy(pair)
                   .agg(F.count(F.lit(1)).alias("n"), F.max("left_out").alias("left_out"))
                   .filter(F.col("n") + F.col("left_out") >= min_patrons))
    other_longest = longest.select(F.col("bib_record_id").alias("other_bib_record_id"), F.col("longest").alias("other_longest"))
    other_listed = listed.withColumnRenamed("bib_record_id", "other_bib_record_id")
    more = (found.filter(F.col("left_out") > 0).join(longest, "bib_record_id", "left").join(other_longest, "other_bib_record_id", "left")
            .select(*pair, F.explode(_either("longest", "other_longest")).alias("patron_record_id"))
            .join(listed, ["patron_record_id", "bib_record_id"], "left_semi")
            .join(other_listed, ["patron_record_id", "other_bib_record_id"], "left_semi")
            .groupBy(pair).agg(F.count(F.lit(1)).alias("more")))
    together = (found.join(more, pair, "left").select(*pair, (F.col("n") + F.coalesce("more", F.lit(0))).alias("patrons"))
                .filter(F.col("patrons") >= min_patrons))
    either = F.col("bib_patrons") + F.col("other_patrons") - F.col("patrons")
    return (together.join(patrons.withColumnRenamed("patrons", "bib_patrons"), "bib_record_id")
            .join(patrons.select(F.col("bib_record_id").alias("other_bib_record_id"), F.col("patrons").alias("other_patrons")),
                  "other_bib_record_id")
            .select("bib_record_id", "other_bib_record_id", "patrons", "bib_patrons", "other_patrons",
                    (F.col("patrons") / either).alias("similarity")))


def title_demand_surges(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The first day on which demand for a title had clearly risen, and the day on which it began to.

    A score adds up each day's holds and takes off the usual demand, but never
    falls below 0 (a CUSUM test), so steady demand never adds up, however high it is.
    """
    tables = library_tables(spark, source)
    last = resolve_as_of(as_of).date()
    watched = last - dt.timedelta(days=WATCH_DAYS - 1)
    first = watched - dt.timedelta(days=BASELINE_DAYS)
    day = F.date_diff(utc_date(F.col("placed_gmt")), F.lit(watched))
    records = (tables.holds.filter(in_days(F.col("placed_gmt"), first, last)).select("id", "record_id", "placed_gmt")
               .dropDuplicates(["id"]).groupBy("record_id", F.greatest(day, F.lit(-1)).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    daily = (resolve_to_bib(records, tables).filter(F.col("bib_record_id").isNotNull())
             .groupBy("bib_record_id", "day").agg(F.sum("n").alias("n")))
    titles = daily.groupBy("bib_record_id").agg(
        F.greatest(F.coalesce(F.sum(F.when(F.col("day") < 0, F.col("n"))), F.lit(0)), F.lit(LEAST_BASELINE)).alias("baseline"),
        F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("holds_of"),  # at most one entry a day
        F.sum(F.when(F.col("day") >= 0, F.col("n"))).alias("watched"))
    titles = titles.filter(HOLD_WEIGHT * F.col("watched") >= SURGE_SCORE + F.col("baseline"))

    def follow(state, at):
        n, begins = F.coalesce(F.col("holds_of")[at], F.lit(0)), state["score"] == 0
        score = F.greatest(state["score"] + HOLD_WEIGHT * n - F.col("baseline"), F.lit(0))
        fresh = F.struct(score.alias("score"), F.when(begins, at).otherwise(state["rise"]).alias("rise"),
                         F.when(score >= SURGE_SCORE, at).alias("surge"),
                         (F.when(begins, F.lit(0)).otherwise(state["holds"]) + n).alias("holds"))
        return F.when(state["surge"].isNotNull(), state).otherwise(fresh)

    start = F.struct(F.lit(0).cast("bigint").alias("score"), F.lit(0).alias("rise"), F.lit(None).cast("int").alias("surge"),
                     F.lit(0).cast("bigint").alias("holds"))
    found = titles.withColumn("s", F.aggregate(F.sequence(F.lit(0), F.lit(WATCH_DAYS - 1)), start, follow))
    return (found.filter(F.col("s.surge").isNotNull())
            .select("bib_record_id", F.col("baseline").cast("bigint").alias("baseline"),
                    F.date_add(F.lit(watched), F.col("s.rise")).alias("rise_date"),
                    F.date_add(F.lit(watched), F.col("s.surge")).alias("surge_date"), F.col("s.holds").alias("holds")))


def order_claims(spark: SparkSession, source, as_of=None, days: int = 90) -> DataFrame:
    """Open orders older than ``days`` days that have brought no copy since, with the waiting holds on their title."""
    tables = library_tables(spark, source)
    today = resolve_as_of(as_of).date()
    orders = (tables.order_record.filter((F.col("order_status_code") == OPEN_ORDER)
                                         & (F.col("order_date_gmt") < day_start(today - dt.timedelta(days=days))))
              .select(F.col("id").alias("order_record_id"), "bib_record_id", "location_code", "copies", "order_date_gmt"))
    ordered = orders.select("bib_record_id").distinct()
    links = tables.bib_record_item_record_link.join(ordered, "bib_record_id", "left_semi").select("bib_record_id", "item_record_id")
    received = (tables.item_record.select(F.col("id").alias("item_record_id"), "record_creation_date_gmt").join(links, "item_record_id")
                .groupBy("bib_record_id").agg(F.max("record_creation_date_gmt").alias("received")))
    waiting = bib_counts(holds_per_record(tables, F.col("status") == WAITING_STATUS), tables)
    titles = tables.bib_record_property.select("bib_record_id", F.col("best_title").alias("title"))
    return (orders.join(received, "bib_record_id", "left")
            .filter(F.col("received").isNull() | (F.col("received") < F.col("order_date_gmt")))
            .join(titles, "bib_record_id", "left").join(waiting, "bib_record_id", "left")
            .select("order_record_id", "bib_record_id", "title", "location_code", "copies",
                    F.date_diff(F.lit(today), utc_date(F.col("order_date_gmt"))).alias("days_open"),
                    F.coalesce("hold_count", F.lit(0)).cast("bigint").alias("holds")))


# Entries of a sketch: estimates then lie within 5% of the exact number by six standard errors.
SKETCH_ENTRIES_LOG2 = 14

SUMMARY = "placed_date date, pickup_location_code string, patrons binary"

# Months and a season of hold activity, both ends included.
DEFAULT_RANGES = (("2025-10-01", "2025-10-31"), ("2025-11-01", "2025-11-30"), ("2025-12-01", "2025-12-31"),
                  ("2025-10-01", "2026-01-14"))


def add_to_daily_reach(spark: SparkSession, holds: DataFrame, summaries: str) -> None:
    """Adds the patrons of ``holds`` to the stored summary of each day and pickup location.

    A summary is a sketch of patron ids.  Adding a hold again changes nothing, so late
    holds, repeated rows and restarted runs are all safe.
    """
    fresh = (holds.groupBy(utc_date(F.col("placed_gmt")).alias("placed_date"), "pickup_location_code")
             .agg(F.theta_sketch_agg("patron_record_id", SKETCH_ENTRIES_LOG2).alias("patrons")))
    stored = read_table(spark, summaries, SUMMARY)
    if stored is not None:
        fresh = staged(fresh)
        touched = stored.join(fresh.select("placed_date").distinct(), "placed_date", "left_semi").select(fresh.columns)
        fresh = staged(fresh.unionByName(touched).groupBy("placed_date", "pickup_location_code")
                       .agg(F.theta_union_agg("patrons", SKETCH_ENTRIES_LOG2).alias("patrons")))
    overwrite_partitions(fresh, summaries, ["placed_date"])


def patron_reach(spark: SparkSession, summaries: str, ranges=DEFAULT_RANGES) -> DataFrame:
    """Estimated patrons per date range and pickup location, from the stored summaries alone."""
    asked = spark.createDataFrame([tuple(map(resolve_date, r)) for r in ranges], "range_start date, range_end date")
    stored = spark.read.schema(SUMMARY).parquet(summaries)
    return (stored.join(F.broadcast(asked), F.col("placed_date").between(F.col("range_start"), F.col("range_end")))
            .groupBy("range_start", "range_end", "pickup_location_code")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("patrons", SKETCH_ENTRIES_LOG2)).cast("double").alias("est_patrons")))


def location_patron_reach(spark: SparkSession, source, ranges=DEFAULT_RANGES, summaries: str | None = None) -> DataFrame:
    """Brings the daily summaries up to date with all holds, then answers ``ranges`` from them."""
    summaries = summaries or work_dir(spark, source, "daily_patron_reach")
    add_to_daily_reach(spark, library_tables(spark, source).holds, summaries)
    return patron_reach(spark, summaries, ranges)
