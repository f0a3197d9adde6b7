"""Catalogue quality and circulation overviews.

These reports find the data faults that silently change the other reports
(shared barcodes, references to missing records, titles without copies)
and summarise circulation per shelf location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import resolve_as_of
from shelfspark.operators.relational import union_all
from shelfspark.plans.new_items import order_counts_per_bib
from shelfspark.sources.tables import library_tables

# (source table, column, target table, target column) of every checked reference.
REFERENCES = [
    ("holds", "record_id", "record_metadata", "id"),
    ("phrase_entry", "record_id", "record_metadata", "id"),
    ("varfield", "record_id", "record_metadata", "id"),
    ("holds", "patron_record_id", "patron_record", "id"),
    ("checkouts", "patron_record_id", "patron_record", "id"),
    ("checkouts", "item_record_id", "item_record", "id"),
    ("bib_record_item_record_link", "item_record_id", "item_record", "id"),
    ("bib_record_item_record_link", "bib_record_id", "bib_record_property", "bib_record_id"),
    ("order_record", "bib_record_id", "bib_record_property", "bib_record_id"),
]


def duplicate_barcodes(spark: SparkSession, source) -> DataFrame:
    """Barcodes (exactly as stored) carried by more than one item."""
    items = library_tables(spark, source).item_record.filter(F.col("barcode").isNotNull())
    return (items.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_list("id")).alias("item_ids"))
            .filter(F.col("items") > 1))


def dangling_references(spark: SparkSession, source) -> DataFrame:
    """References to records that do not exist, counted per source column and id.

    Source rows are counted per referenced id first (partial aggregation),
    so a heavily referenced id is one row before the anti join.
    """
    tables = library_tables(spark, source)
    frames = []
    for table, column, target, target_column in REFERENCES:
        counts = (tables.table(table).filter(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("record_id")).agg(F.count(F.lit(1)).alias("rows")))
        existing = tables.table(target).select(F.col(target_column).alias("record_id"))
        frames.append(counts.join(existing, "record_id", "left_anti")
                      .select(F.lit(f"{table}.{column}").alias("source"), "record_id", "rows"))
    return union_all(frames)


def bibs_without_items(spark: SparkSession, source) -> DataFrame:
    """Titles without any copy, with their orders of any status and their open orders."""
    tables = library_tables(spark, source)
    linked = tables.bib_record_item_record_link.select("bib_record_id")
    bibs = tables.bib_record_property.select("bib_record_id").join(linked, "bib_record_id", "left_anti")
    return (bibs.join(order_counts_per_bib(tables), "bib_record_id", "left")
            .select("bib_record_id",
                    F.coalesce("all_orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders")))


def circulation_status_snapshot(spark: SparkSession, source) -> DataFrame:
    """Items per shelf location and status, with those on loan and those wanted by holds."""
    tables = library_tables(spark, source)
    on_loan = tables.checkouts.select(F.col("item_record_id").alias("id")).distinct() \
        .withColumn("_on_loan", F.lit(True))
    wanted = tables.holds.select(F.col("record_id").alias("id")).distinct().withColumn("_wanted", F.lit(True))
    items = (tables.item_record.select("id", "location_code", "item_status_code")
             .join(on_loan, "id", "left").join(wanted, "id", "left"))
    return items.groupBy("location_code", "item_status_code").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("_on_loan").isNotNull()).alias("checked_out"),
        F.count_if(F.col("_wanted").isNotNull()).alias("with_holds"))


def approx_checkout_age_quantiles(spark: SparkSession, source, as_of=None,
                                  accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile age in days of current loans per shelf location.

    ``percentile_approx`` merges per-partition sketches, so a location with
    a third of all loans costs no more than any other; with ``accuracy``
    10,000 the rank error is at most 0.01% of the group's loans.
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    age_days = (F.lit(as_of_micros) - F.unix_micros("checkout_gmt")) / F.lit(86_400_000_000.0)
    loans = (tables.checkouts.select("item_record_id", age_days.alias("age_days"))
             .join(tables.item_record.select(F.col("id").alias("item_record_id"), "location_code"),
                   "item_record_id"))
    quantiles = loans.groupBy("location_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.percentile_approx("age_days", [0.5, 0.9], accuracy).alias("q"))
    return quantiles.select("location_code", "loans", F.col("q")[0].alias("p50_days"),
                            F.col("q")[1].alias("p90_days"))
