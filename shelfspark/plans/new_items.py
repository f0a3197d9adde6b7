"""The weekly new-items report and its building blocks.

New items are those created on or after the week-anchored cutoff (the
Sunday on or before the run date, minus 10 days), with no upper bound.
The report has one row per bib, location and call number of new items.

Plan: joined naively, each item would multiply by its call numbers, the
bib's series, holds and orders.  Instead the rows are built from distinct
(bib, item, location, call number) tuples, grouped once, and the per-bib
figures (series, open orders, holds) are computed on their own and joined
as one row per bib.  Hold counts are pre-aggregated per record before any
join, so a heavily requested title costs one row per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import on_or_after_day, resolve_as_of, week_anchored_cutoff
from shelfspark.functions.text import joined_distinct, record_label
from shelfspark.operators.relational import broadcast_if_few
from shelfspark.plans.holds import holds_per_record
from shelfspark.sinks.tables import staged
from shelfspark.sources.tables import LibraryTables, library_tables

# Item statuses left out of the item count (they keep their rows and barcodes).
UNCOUNTED_STATUSES = ["m", "n", "z", "t", "s", "$", "d", "8", "w", "y"]

DEFAULT_LOCATIONS = ("adfic", "jfic")

REPORT_COLUMNS = ["bib_number", "location_code", "call_number", "author", "title", "barcodes",
                  "series", "item_count", "order_count", "hold_count"]

# Column labels of the report's CSV header, in column order.
REPORT_LABELS = ["Bib Record Num", "location_code", "Call#", "Author", "Title", "Barcode",
                 "Series Info", "Item Count", "Order Count", "Hold Count"]

def report_order() -> list:
    """Report order; the bib number only breaks ties so that row numbers are stable."""
    return [F.asc_nulls_last(c) for c in ("location_code", "call_number", "author", "title", "bib_number")]


def countable(status_col: str = "item_status_code"):
    """Items the report counts: status present and not an excluded code."""
    return F.col(status_col).isNotNull() & ~F.col(status_col).isin(UNCOUNTED_STATUSES)


def new_item_rows(tables: LibraryTables, as_of: dt.datetime) -> DataFrame:
    """Items created on or after the anchored cutoff, with the cutoff date."""
    cutoff = week_anchored_cutoff(as_of)
    return (tables.item_record
            .filter(on_or_after_day(F.col("record_creation_date_gmt"), cutoff))
            .withColumn("cutoff_date", F.lit(cutoff)))


def new_items(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Every item added on or after the weekly report's anchored cutoff date."""
    tables = library_tables(spark, source)
    rows = new_item_rows(tables, resolve_as_of(as_of))
    return rows.select(F.col("id").alias("item_record_id"), "barcode", "location_code",
                       F.col("record_creation_date_gmt").alias("created"), "cutoff_date")


def call_numbers(tables: LibraryTables, items: DataFrame | None = None) -> DataFrame:
    """``(item_record_id, call_number, entries)``: distinct upper-cased call numbers per item.

    Only entries on the item itself count; ``items`` restricts the result
    (default: every item_record row).
    """
    items = items if items is not None else tables.item_record
    entries = (tables.phrase_entry.filter(F.col("index_tag") == "c")
               .select(F.col("record_id").alias("item_record_id"),
                       F.upper("index_entry").alias("call_number")))
    entries = entries.join(items.select(F.col("id").alias("item_record_id")), "item_record_id", "left_semi")
    return entries.groupBy("item_record_id", "call_number").agg(F.count(F.lit(1)).alias("entries"))


def item_call_numbers(spark: SparkSession, source) -> DataFrame:
    """Each item's distinct upper-cased call numbers, with the entries behind them."""
    return call_numbers(library_tables(spark, source))


def items_with_several_call_numbers(spark: SparkSession, source) -> DataFrame:
    """Items whose call-number entries disagree (a null entry counts as a value)."""
    tables = library_tables(spark, source)
    per_item = (call_numbers(tables).groupBy("item_record_id")
                .agg(F.count(F.lit(1)).alias("_values"),
                     F.array_sort(F.collect_list("call_number")).alias("call_numbers"),
                     F.max(F.col("call_number").isNull()).alias("has_null"))
                .filter(F.col("_values") > 1))
    locations = tables.item_record.select(F.col("id").alias("item_record_id"), "location_code")
    return per_item.join(locations, "item_record_id").select(
        "item_record_id", "location_code", "call_numbers", "has_null")


def series_per_bib(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, series, series_count)`` for bibs with series statements."""
    entries = (tables.phrase_entry
               .filter((F.col("index_tag") == "t") & (F.col("varfield_type_code") == "s")
                       & F.col("index_entry").isNotNull())
               .select(F.col("record_id").alias("bib_record_id"), "index_entry"))
    return entries.groupBy("bib_record_id").agg(
        joined_distinct(F.col("index_entry"), " | ").alias("series"),
        F.count_distinct("index_entry").alias("series_count"))


def bib_series(spark: SparkSession, source) -> DataFrame:
    """Each bib's distinct series statements joined into one text."""
    tables = library_tables(spark, source)
    return (tables.bib_record_property.select("bib_record_id")
            .join(series_per_bib(tables), "bib_record_id", "left")
            .select("bib_record_id", "series",
                    F.coalesce("series_count", F.lit(0)).cast("bigint").alias("series_count")))


def order_counts_per_bib(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, open_orders, all_orders)`` for bibs with orders."""
    orders = tables.order_record.filter(F.col("bib_record_id").isNotNull())
    return orders.groupBy("bib_record_id").agg(
        F.count_distinct(F.when(F.col("order_status_code") == "o", F.col("id"))).alias("open_orders"),
        F.count_distinct("id").alias("all_orders"))


def bib_order_counts(spark: SparkSession, source) -> DataFrame:
    """Each bib's open orders beside its orders of any status."""
    tables = library_tables(spark, source)
    return (tables.bib_record_property.select("bib_record_id")
            .join(order_counts_per_bib(tables), "bib_record_id", "left")
            .select("bib_record_id",
                    F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
                    F.coalesce("all_orders", F.lit(0)).cast("bigint").alias("all_orders")))


def report_rows(tables: LibraryTables, new: DataFrame) -> DataFrame:
    """The weekly report for the new items in ``new`` (item_record rows).

    ``new`` may carry extra grouping columns listed in ``run``; see
    ``weekly_new_items_backfill``.
    """
    return _report(tables, new, ())


def _report(tables: LibraryTables, new: DataFrame, run: tuple[str, ...]) -> DataFrame:
    items = new.select(*run, F.col("id").alias("item_record_id"), "barcode", "location_code",
                       "item_status_code")
    links = tables.bib_record_item_record_link.select("bib_record_id", "item_record_id").distinct()
    # New items are a few percent of all items: the records the report needs
    # (new items and the bibs they link to) are found first from the item and
    # link scans, and every per-record input is reduced to them before its
    # shuffle.  They are worked out once, and sent to every task if they are few.
    new_ids = new.select(F.col("id").alias("item_record_id")).distinct()
    pairs = staged(links.join(new_ids, "item_record_id", "left_semi"))
    needed_bibs = broadcast_if_few(pairs.select("bib_record_id").distinct())
    needed = broadcast_if_few(pairs.select(F.explode(F.array("bib_record_id", "item_record_id")).alias("record_id")).distinct())
    # Holds are then counted before they are joined: one title may have a tenth of them.
    hold_counts = holds_per_record(tables.restricted("holds", "record_id", needed))

    bibs = (tables.record_metadata.filter(F.col("record_type_code") == "b")
            .select(F.col("id").alias("bib_record_id"), "record_num")
            .join(tables.bib_record_property.select("bib_record_id", "best_title", "best_author"),
                  "bib_record_id"))
    numbers = call_numbers(tables, new.select("id").distinct()).drop("entries")
    item_holds = hold_counts.withColumnRenamed("record_id", "item_record_id")

    tuples = (items.join(pairs, "item_record_id")
              .join(numbers, "item_record_id")
              .join(item_holds, "item_record_id", "left"))
    grouped = tuples.groupBy(*run, "bib_record_id", "location_code", "call_number").agg(
        joined_distinct(F.col("barcode"), " ").alias("barcodes"),
        F.count_distinct(F.when(countable(), F.col("item_record_id"))).alias("item_count"),
        F.sum(F.coalesce("n", F.lit(0))).alias("item_holds"))

    series = series_per_bib(tables.restricted("phrase_entry", "record_id", needed_bibs))
    orders = order_counts_per_bib(tables.restricted("order_record", "bib_record_id", needed_bibs))
    bib_holds = hold_counts.withColumnRenamed("record_id", "bib_record_id")

    report = (grouped.join(bibs, "bib_record_id")
              .join(series, "bib_record_id", "left")
              .join(orders, "bib_record_id", "left")
              .join(bib_holds, "bib_record_id", "left"))
    return report.select(
        *run,
        record_label(F.lit("b"), F.col("record_num")).alias("bib_number"),
        "location_code", "call_number",
        F.col("best_author").alias("author"), F.col("best_title").alias("title"),
        "barcodes", "series",
        F.col("item_count").cast("bigint").alias("item_count"),
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("order_count"),
        (F.coalesce("n", F.lit(0)) + F.col("item_holds")).cast("bigint").alias("hold_count"))


def weekly_new_items(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Weekly new-items report, ordered by location, call number, author, title."""
    tables = library_tables(spark, source)
    new = new_item_rows(tables, resolve_as_of(as_of))
    return report_rows(tables, new).orderBy(*report_order())


def weekly_new_items_by_location(spark: SparkSession, source, as_of=None,
                                 locations=DEFAULT_LOCATIONS) -> DataFrame:
    """The weekly report restricted to the listed shelf locations, in one pass.

    The location filter reaches the item scan, so only the listed
    locations' new items are read and joined.
    """
    tables = library_tables(spark, source)
    new = (new_item_rows(tables, resolve_as_of(as_of))
           .filter(F.col("location_code").isin(list(locations))))
    return report_rows(tables, new).orderBy(*report_order())


DEFAULT_BACKFILL_RUNS = [dt.datetime(2025, 11, 5, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=7 * i)
                         for i in range(11)]


def weekly_new_items_backfill_rows(tables: LibraryTables, runs) -> DataFrame:
    """The weekly report of every run instant in ``runs``, computed in one job.

    The runs are a short literal list: each new item is paired with the runs
    whose cutoff its creation date meets by filtering that list in the row
    itself, so all runs share one scan of every table and no join is needed.
    """
    instants = sorted(resolve_as_of(r) for r in runs)
    earliest = min(week_anchored_cutoff(r) for r in instants)
    run_list = F.array(*[F.struct(F.lit(r).alias("run_as_of"), F.lit(week_anchored_cutoff(r)).alias("cutoff"))
                         for r in instants])
    created = F.to_date("record_creation_date_gmt")
    new = (tables.item_record
           .filter(on_or_after_day(F.col("record_creation_date_gmt"), earliest))
           .withColumn("_run", F.explode(F.filter(run_list, lambda r: r["cutoff"] <= created)))
           .withColumn("run_as_of", F.col("_run")["run_as_of"]).drop("_run"))
    return _report(tables, new, ("run_as_of",))


def weekly_new_items_backfill(spark: SparkSession, source, runs=None) -> DataFrame:
    """Weekly reports of past run instants, tagged with ``run_as_of``."""
    tables = library_tables(spark, source)
    rows = weekly_new_items_backfill_rows(tables, runs or DEFAULT_BACKFILL_RUNS)
    return rows.orderBy("run_as_of", *report_order())


def new_item_location_counts(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Per shelf location of the week's new items: copies, titles, countable copies."""
    tables = library_tables(spark, source)
    new = new_item_rows(tables, resolve_as_of(as_of))
    links = tables.bib_record_item_record_link.select(F.col("item_record_id").alias("id"), "bib_record_id")
    per_item = (new.select("id", "location_code", countable().alias("_countable"))
                .join(links, "id", "left"))
    return per_item.groupBy("location_code").agg(
        F.count_distinct("id").alias("new_items"),
        F.count_distinct("bib_record_id").alias("titles"),
        F.count_distinct(F.when(F.col("_countable"), F.col("id"))).alias("countable"))
