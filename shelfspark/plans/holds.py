"""Hold-based reports: resolution to titles, trending lists, demand figures.

A hold is placed on a bib (the title), on an item (one copy) or on
something else (a volume).  Holds on items count for the smallest bib the
item is linked to.  Repeated hold rows (same id) are one hold.

Scale notes: one title draws about a tenth of all holds, so every count is
pre-aggregated per record id (map-side partial aggregation) before any
join on that id; the joins then see one row per record, not per hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import after_day, day_start, resolve_as_of, resolve_date
from shelfspark.functions.text import record_label
from shelfspark.operators.heavy_hitters import misra_gries
from shelfspark.operators.relational import top_k, top_k_per_group
from shelfspark.sources.tables import LibraryTables, library_tables


def item_first_bib(tables: LibraryTables) -> DataFrame:
    """``(item_record_id, bib_record_id)``: the smallest bib linked to each item."""
    return (tables.bib_record_item_record_link
            .groupBy("item_record_id").agg(F.min("bib_record_id").alias("item_bib_id")))


def resolve_to_bib(df: DataFrame, tables: LibraryTables, record_col: str = "record_id") -> DataFrame:
    """Adds ``record_type_code`` and ``bib_record_id`` for the record in ``record_col``.

    Each record is resolved once; its rows, which for one title may be a tenth
    of all, then take part in a single join, whose large partitions adaptive
    execution can split.

    Type b is the bib itself, type i the smallest linked bib; anything else,
    unknown records and unlinked items give null.
    """
    types = tables.record_metadata.select(F.col("id").alias("_rid"), "record_type_code")
    firsts = item_first_bib(tables).withColumnRenamed("item_record_id", "_iid")
    bib = (F.when(F.col("record_type_code") == "b", F.col("_rid"))
           .when(F.col("record_type_code") == "i", F.col("item_bib_id")))
    records = (df.select(F.col(record_col).alias("_rid")).distinct().join(types, "_rid")
               .join(firsts, F.col("_rid") == F.col("_iid"), "left")
               .select("_rid", "record_type_code", bib.alias("bib_record_id")))
    return df.join(records, F.col(record_col) == F.col("_rid"), "left").drop("_rid")


def holds_per_record(tables: LibraryTables, window: Column | None = None,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct hold ids per ``record_id`` (and ``by`` columns), optionally windowed."""
    holds = tables.holds
    if window is not None:
        holds = holds.filter(window)
    return (holds.select("id", "record_id", *by).dropDuplicates(["id"])
            .groupBy("record_id", *by).agg(F.count(F.lit(1)).alias("n")))


def bib_counts(record_counts: DataFrame, tables: LibraryTables, by: tuple[str, ...] = ()) -> DataFrame:
    """Roll per-record hold counts up to bibs; holds that map to no bib are dropped."""
    return (resolve_to_bib(record_counts, tables)
            .filter(F.col("bib_record_id").isNotNull())
            .groupBy(*by, "bib_record_id").agg(F.sum("n").cast("bigint").alias("hold_count")))


def trending_window(as_of: dt.datetime, days: int) -> Column:
    """Holds whose UTC placed date is after as_of's date minus ``days``."""
    return after_day(F.col("placed_gmt"), as_of.date() - dt.timedelta(days=days))


def titled_bibs(tables: LibraryTables) -> DataFrame:
    """Bibs with both a property row and a metadata row: number, label, title, author."""
    meta = tables.record_metadata.select(F.col("id").alias("bib_record_id"), "record_num")
    props = tables.bib_record_property.select("bib_record_id", "best_title", "best_author")
    return (props.join(meta, "bib_record_id")
            .withColumn("bib_number", record_label(F.lit("b"), F.col("record_num"))))


def hold_bib_resolution(spark: SparkSession, source) -> DataFrame:
    """Every distinct hold with the title it counts for."""
    tables = library_tables(spark, source)
    holds = tables.holds.select(F.col("id").alias("hold_id"), "record_id", "placed_gmt").dropDuplicates(["hold_id"])
    return resolve_to_bib(holds, tables).select("hold_id", "record_id", "placed_gmt", "record_type_code",
                                                "bib_record_id")


def recent_hold_counts(spark: SparkSession, source, as_of=None, days: int = 7,
                       min_holds: int = 2) -> DataFrame:
    """Holds per title over the trending window, for titles with at least ``min_holds``."""
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    counts = bib_counts(holds_per_record(tables, trending_window(as_of, days)), tables)
    return counts.filter(F.col("hold_count") >= min_holds).select("bib_record_id", "hold_count")


def trending_titles(spark: SparkSession, source, as_of=None, days: int = 7, k: int = 50,
                    min_holds: int = 2) -> DataFrame:
    """Weekly trending report: the ``k`` titles with the most holds in the last ``days`` days.

    Ties break by record number.  Rows come ordered by rank.
    """
    tables = library_tables(spark, source)
    counts = recent_hold_counts(spark, tables, as_of, days, min_holds)
    ranked = top_k(counts.join(titled_bibs(tables), "bib_record_id"),
                   [F.desc("hold_count"), F.asc("record_num")], k)
    return ranked.select("rank", "bib_number", F.col("best_title").alias("title"),
                         F.col("best_author").alias("author"),
                         F.col("hold_count").alias("holds_on_title")).orderBy("rank")


def trending_titles_by_location(spark: SparkSession, source, as_of=None, days: int = 7, k: int = 10,
                                min_holds: int = 2) -> DataFrame:
    """Each pickup location's ``k`` most-requested titles of the last ``days`` days."""
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    per_record = holds_per_record(tables, trending_window(as_of, days), by=("pickup_location_code",))
    counts = (bib_counts(per_record, tables, by=("pickup_location_code",))
              .filter(F.col("hold_count") >= min_holds)
              .join(titled_bibs(tables), "bib_record_id"))
    ranked = top_k_per_group(counts, ["pickup_location_code"],
                             [F.desc("hold_count"), F.asc("record_num")], k,
                             salt_column="bib_record_id")
    return ranked.select("pickup_location_code", "rank", "bib_number", F.col("best_title").alias("title"),
                         F.col("hold_count").alias("holds_on_title"))


def weekly_run_dates(first: dt.date, last: dt.date, step_days: int = 7) -> list[dt.date]:
    """Run dates every ``step_days`` from ``first`` through ``last``."""
    dates, day = [], first
    while day <= last:
        dates.append(day)
        day += dt.timedelta(days=step_days)
    return dates


DEFAULT_HISTORY_DATES = weekly_run_dates(dt.date(2025, 10, 8), dt.date(2026, 1, 14))


def trending_titles_weekly_history(spark: SparkSession, source, run_dates=None, days: int = 7,
                                   k: int = 50, min_holds: int = 2) -> DataFrame:
    """The trending list of each run date, over holds placed in the ``days`` days ending on it.

    Holds are counted per (record, placed date) once; each such row is
    matched to the run dates whose window holds it by an equi-join on the
    ``days`` candidate run dates it can belong to, so no range join is needed.
    """
    tables = library_tables(spark, source)
    dates = [resolve_date(d) for d in (run_dates or DEFAULT_HISTORY_DATES)]
    runs = spark.createDataFrame([(d,) for d in dates], "run_date date")
    first, last = min(dates), max(dates)
    window = ((F.col("placed_gmt") >= F.lit(day_start(first - dt.timedelta(days=days - 1))))
              & (F.col("placed_gmt") < F.lit(day_start(last + dt.timedelta(days=1)))))
    per_day = (tables.holds.filter(window).select("id", "record_id", "placed_gmt").dropDuplicates(["id"])
               .groupBy("record_id", F.to_date("placed_gmt").alias("placed_date"))
               .agg(F.count(F.lit(1)).alias("n")))
    candidates = per_day.withColumn(
        "run_date", F.explode(F.sequence(F.col("placed_date"),
                                         F.date_add(F.col("placed_date"), days - 1))))
    per_run = (candidates.join(F.broadcast(runs), "run_date")
               .groupBy("run_date", "record_id").agg(F.sum("n").alias("n")))
    counts = (bib_counts(per_run, tables, by=("run_date",))
              .filter(F.col("hold_count") >= min_holds)
              .join(titled_bibs(tables), "bib_record_id"))
    ranked = top_k_per_group(counts, ["run_date"], [F.desc("hold_count"), F.asc("record_num")], k,
                             salt_column="bib_record_id")
    return ranked.select("run_date", "rank", "bib_number", F.col("best_title").alias("title"),
                         F.col("best_author").alias("author"),
                         F.col("hold_count").alias("holds_on_title"))


def bib_hold_counts(spark: SparkSession, source) -> DataFrame:
    """Per bib: distinct holds on the title, on its linked copies, and in either set."""
    tables = library_tables(spark, source)
    per_record = holds_per_record(tables)
    bibs = tables.bib_record_property.select("bib_record_id")
    direct = per_record.select(F.col("record_id").alias("bib_record_id"), F.col("n").alias("bib_holds"))
    links = tables.bib_record_item_record_link.select("bib_record_id", "item_record_id").distinct()
    via_items = (links.join(per_record.withColumnRenamed("record_id", "item_record_id"), "item_record_id")
                 .groupBy("bib_record_id")
                 .agg(F.sum("n").alias("item_holds"),
                      F.sum(F.when(F.col("item_record_id") == F.col("bib_record_id"), F.col("n")))
                      .alias("_self")))
    return (bibs.join(direct, "bib_record_id", "left").join(via_items, "bib_record_id", "left")
            .select("bib_record_id",
                    F.coalesce("bib_holds", F.lit(0)).cast("bigint").alias("bib_holds"),
                    F.coalesce("item_holds", F.lit(0)).cast("bigint").alias("item_holds"),
                    (F.coalesce("bib_holds", F.lit(0)) + F.coalesce("item_holds", F.lit(0))
                     - F.coalesce("_self", F.lit(0))).cast("bigint").alias("total_holds")))


def bib_record_labels(spark: SparkSession, source) -> DataFrame:
    """Every record with its display label and deletion flag."""
    tables = library_tables(spark, source)
    meta = tables.record_metadata
    return meta.select("id", "record_type_code",
                       record_label(F.col("record_type_code"), F.col("record_num")).alias("record_label"),
                       F.col("deletion_date_gmt").isNotNull().alias("deleted"))


def approx_trending_titles(spark: SparkSession, source, as_of=None, days: int = 7, k: int = 50,
                           counters: int = 400) -> DataFrame:
    """Heaviest-demand titles of the trending window from a bounded-memory summary.

    Each recent hold maps to its bib; a Misra-Gries summary of
    ``counters`` entries per partition estimates the counts, each low by
    at most N / (counters + 1) for N mapped holds (0.25% with 400).
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    holds = tables.holds.filter(trending_window(as_of, days)).select("id", "record_id").dropDuplicates(["id"])
    mapped = resolve_to_bib(holds, tables).filter(F.col("bib_record_id").isNotNull())
    estimates = misra_gries(mapped, "bib_record_id", counters)
    ranked = top_k(estimates, [F.desc("estimate"), F.asc("bib_record_id")], k)
    return ranked.select("rank", "bib_record_id", F.col("estimate").alias("est_holds")).orderBy("rank")


def approx_bib_distinct_patrons(spark: SparkSession, source, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patrons per title, all time, from HLL sketches.

    Sketches are built per held record (repeated holds add nothing to a
    distinct count) and unioned per bib, so a popular title costs one
    sketch per partition, never a list of its patrons.  ``lg_config_k`` 14
    gives a relative standard error near 0.8%; small counts are exact.
    """
    tables = library_tables(spark, source)
    sketches = (tables.holds.groupBy("record_id")
                .agg(F.hll_sketch_agg("patron_record_id", lg_config_k).alias("sketch")))
    mapped = resolve_to_bib(sketches, tables).filter(F.col("bib_record_id").isNotNull())
    return (mapped.groupBy("bib_record_id").agg(F.hll_union_agg("sketch", True).alias("sketch"))
            .select("bib_record_id", F.hll_sketch_estimate("sketch").cast("double").alias("est_patrons")))
