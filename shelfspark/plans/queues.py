"""Hold queues: copies to fetch for waiting holds, queue positions, titles to buy.

A hold waits while its status is '0'.  Holds are served in the order in which
they were placed, then by id.  One title can draw a large share of all holds,
so queues are numbered by ``numbered_in_groups``, which splits long ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.relational import numbered_in_groups
from shelfspark.plans.holds import bib_counts, holds_per_record, item_first_bib, resolve_to_bib
from shelfspark.plans.new_items import countable
from shelfspark.sources.tables import LibraryTables, library_tables

WAITING_STATUS = "0"
AVAILABLE_STATUS = "-"
ON_ORDER_STATUS = "o"

SERVED_BY = ["placed_gmt", "hold_id"]


def waiting_holds(tables: LibraryTables) -> DataFrame:
    """Each waiting hold once, frozen ones included."""
    return (tables.holds.filter(F.col("status") == WAITING_STATUS)
            .select(F.col("id").alias("hold_id"), "record_id", "patron_record_id", "placed_gmt", "is_frozen",
                    "pickup_location_code")
            .dropDuplicates(["hold_id"]))


def copies_per_bib(tables: LibraryTables) -> DataFrame:
    """``(bib_record_id, copies)``: items that can serve holds; one on several bibs counts for each."""
    usable = tables.item_record.filter(countable()).select(F.col("id").alias("item_record_id"))
    return (tables.bib_record_item_record_link.select("bib_record_id", "item_record_id").distinct()
            .join(usable, "item_record_id", "left_semi")
            .groupBy("bib_record_id").agg(F.count(F.lit(1)).alias("copies")))


def hold_queue_positions(spark: SparkSession, source) -> DataFrame:
    """Each waiting hold's place in its title's queue, with the queue's length and the title's copies."""
    tables = library_tables(spark, source)
    holds = waiting_holds(tables).select("hold_id", "record_id", "patron_record_id", "placed_gmt")
    queued = resolve_to_bib(holds, tables).filter(F.col("bib_record_id").isNotNull())
    placed = numbered_in_groups(queued, "bib_record_id", SERVED_BY, "position", "queue_length")
    return (placed.join(copies_per_bib(tables), "bib_record_id", "left")
            .select("hold_id", "patron_record_id", "bib_record_id", "position", "queue_length",
                    F.coalesce("copies", F.lit(0)).alias("copies")))


def available_copies(tables: LibraryTables) -> DataFrame:
    """``(item_record_id, barcode, location_code)`` of the copies on the shelf."""
    on_loan = tables.checkouts.select(F.col("item_record_id").alias("id"))
    return (tables.item_record.filter(F.col("item_status_code") == AVAILABLE_STATUS).join(on_loan, "id", "left_anti")
            .select(F.col("id").alias("item_record_id"), "barcode", "location_code"))


def copies_given_out(tables: LibraryTables) -> DataFrame:
    """Each copy on the pull list with its title's ``item_bib_id``, and the id, place and record of its hold."""
    copies = available_copies(tables).join(item_first_bib(tables), "item_record_id", "left")
    holds = waiting_holds(tables).filter(~F.col("is_frozen"))

    served_first = (holds.groupBy(F.col("record_id").alias("item_record_id"))
                    .agg(F.min(F.struct(*SERVED_BY, "pickup_location_code")).alias("hold")))
    asked_for = copies.join(served_first, "item_record_id").select(
        *copies.columns, "hold.hold_id", "hold.pickup_location_code", F.col("item_record_id").alias("record_id"))

    free = copies.join(served_first, "item_record_id", "left_anti").filter(F.col("item_bib_id").isNotNull())
    on_titles = (holds.select(F.col("record_id").alias("item_bib_id"), *SERVED_BY, "pickup_location_code")
                 .join(free.select("item_bib_id"), "item_bib_id", "left_semi"))
    wanted = free.join(on_titles.select("item_bib_id"), "item_bib_id", "left_semi")
    any_copy = (numbered_in_groups(wanted, "item_bib_id", ["item_record_id"]).drop("size")
                .join(numbered_in_groups(on_titles, "item_bib_id", SERVED_BY).drop("size"), ["item_bib_id", "number"])
                .withColumn("record_id", F.col("item_bib_id")).select(*asked_for.columns))
    return asked_for.unionByName(any_copy)


def hold_pull_list(spark: SparkSession, source) -> DataFrame:
    """Available copies to fetch from the shelf, each with the longest-waiting hold it can fill.

    A hold on one copy comes first for that copy.  The other copies of a title,
    by item id, go to the holds on the title.  A copy linked to several titles
    belongs to the smallest.
    """
    tables = library_tables(spark, source)
    titles = tables.bib_record_property.select(F.col("bib_record_id").alias("item_bib_id"), "best_title")
    return (copies_given_out(tables).join(titles, "item_bib_id", "left")
            .select("item_record_id", "barcode", "location_code", F.col("best_title").alias("title"), "hold_id",
                    "pickup_location_code"))


def purchase_alerts(spark: SparkSession, source, holds_per_copy: int = 4) -> DataFrame:
    """Titles with more than ``holds_per_copy`` holds for each copy owned or on order, and how many to buy."""
    tables = library_tables(spark, source)
    ordered = (tables.order_record.filter(F.col("order_status_code") == ON_ORDER_STATUS)
               .groupBy("bib_record_id").agg(F.sum("copies").alias("on_order")))
    # A title without copies needs one only from its first hold on, so titles without holds never appear.
    counts = (tables.bib_record_property.select("bib_record_id", F.col("best_title").alias("title"))
              .join(bib_counts(holds_per_record(tables), tables), "bib_record_id")
              .join(copies_per_bib(tables), "bib_record_id", "left").join(ordered, "bib_record_id", "left")
              .select("bib_record_id", "title", F.col("hold_count").alias("holds"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("copies", "on_order")]))
    needed = F.ceil(F.col("holds") / holds_per_copy).cast("bigint")
    return (counts.withColumn("copies_to_buy", needed - F.col("copies") - F.col("on_order"))
            .filter(F.col("copies_to_buy") > 0))
