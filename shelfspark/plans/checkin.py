"""Failed check-in detection.

An item whose status is 'in transit' but which still has a checkout was
checked in wrongly.  Its transit message names the sending staff login and
the destination; the login identifies the check-in statistic group needed
to correct the record.  Messages whose time cannot be read are set aside
as rejects instead of failing the job.

Scale notes: staff logins and statistic groups are small, fixed-size
tables, which adaptive execution broadcasts, so the login that sends a
third of all messages causes no skewed join.  Holds are reduced to the
stuck items before they are de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import resolve_as_of, utc_text
from shelfspark.functions.text import percent_encode
from shelfspark.functions.transit import (TRANSIT_MARKER, destination, message_time, origin_login,
                                          time_text)
from shelfspark.sources.tables import LibraryTables, library_tables

# Messages younger than this may still be followed by the check-in.
GRACE_SECONDS = 120

ERROR_COLUMNS = ["barcode", "username", "checkin_stat_group_code", "checkin_time",
                 "checkout_stat_group_name", "checkout_stat_group_code", "checkout_time", "message",
                 "origin_loc", "destination_loc", "fulfilling_hold"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Adds the parsed parts to varfield rows: time text and time, origin, destination."""
    text = time_text(F.col("content"))
    return (messages
            .withColumn("time_text", text)
            .withColumn("message_time", message_time(text))
            .withColumn("origin_loc", origin_login(F.col("content")))
            .withColumn("destination_loc", destination(F.col("content"))))


def item_messages(tables: LibraryTables) -> DataFrame:
    """Message fields (type m) of all records, parsed."""
    return parse_messages(tables.varfield.filter(F.col("varfield_type_code") == "m")
                          .select("varfield_id", "record_id", "content"))


def transit_rows(tables: LibraryTables) -> DataFrame:
    """Parsed in-transit messages (case-sensitive marker)."""
    return parse_messages(tables.varfield
                          .filter((F.col("varfield_type_code") == "m")
                                  & F.col("content").contains(TRANSIT_MARKER))
                          .select("varfield_id", "record_id", "content"))


def age_seconds(as_of: dt.datetime):
    """Whole seconds from the message time to ``as_of``."""
    as_of_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.floor((F.lit(as_of_micros) - F.unix_micros("message_time")) / F.lit(1_000_000)).cast("bigint")


def transit_messages(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Every item message parsed into time, sending login, destination and age."""
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    return item_messages(tables).select(
        "varfield_id", F.col("record_id").alias("item_record_id"), F.col("content").alias("message"),
        "time_text", "message_time", "origin_loc", "destination_loc",
        age_seconds(as_of).alias("age_seconds"))


def stuck_items(tables: LibraryTables) -> DataFrame:
    """Items in transit that still have a checkout."""
    items = (tables.item_record.filter(F.col("item_status_code") == "t")
             .select(F.col("id").alias("item_record_id"), "barcode", "checkout_statistic_group_code_num"))
    checkouts = tables.checkouts.select("item_record_id", "checkout_gmt")
    return items.join(checkouts, "item_record_id")


def stuck_messages(tables: LibraryTables, messages: DataFrame | None = None) -> DataFrame:
    """In-transit messages of stuck items, joined with the item and its checkout."""
    messages = messages if messages is not None else transit_rows(tables)
    return messages.withColumnRenamed("record_id", "item_record_id").join(stuck_items(tables), "item_record_id")


def detections(tables: LibraryTables, as_of: dt.datetime, messages: DataFrame | None = None) -> DataFrame:
    """Check-in errors with their ids: one row per message, partner rows and item hold.

    ``messages`` defaults to every in-transit message; the streaming job
    passes each batch of parsed messages instead.
    """
    cutoff_micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond - GRACE_SECONDS * 1_000_000
    rows = (stuck_messages(tables, messages)
            .filter(F.col("message_time").isNotNull()
                    & (F.unix_micros("message_time") < F.lit(cutoff_micros))))
    groups = tables.statistic_group.select(
        F.col("code").alias("checkout_statistic_group_code_num"), F.col("name").alias("checkout_stat_group_name"))
    users = tables.iii_user.select(
        F.col("name").alias("origin_loc"), F.col("statistic_group_code_num").alias("checkin_stat_group_code"))
    rows = rows.join(groups, "checkout_statistic_group_code_num").join(users, "origin_loc")
    # Holds are first reduced to stuck items (a small set found from the item
    # and checkout scans alone), then de-duplicated.
    item_holds = (tables.holds.select(F.col("id").alias("hold_id"), F.col("record_id").alias("item_record_id"))
                  .join(stuck_items(tables).select("item_record_id"), "item_record_id", "left_semi")
                  .dropDuplicates(["hold_id"]))
    return rows.join(item_holds, "item_record_id", "left")


def error_columns(rows: DataFrame) -> list:
    """The report columns of detection rows."""
    return [
        "barcode",
        F.col("origin_loc").alias("username"),
        F.col("checkin_stat_group_code").cast("int").alias("checkin_stat_group_code"),
        utc_text(F.col("message_time")).alias("checkin_time"),
        "checkout_stat_group_name",
        F.col("checkout_statistic_group_code_num").cast("int").alias("checkout_stat_group_code"),
        utc_text(F.col("checkout_gmt")).alias("checkout_time"),
        F.col("content").alias("message"),
        "origin_loc", "destination_loc",
        F.col("hold_id").isNotNull().alias("fulfilling_hold"),
    ]


def checkin_errors(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Items in transit yet still checked out, with the parsed transit message.

    An item with several holds gives one row per hold.  Rows are ordered by
    message time.
    """
    tables = library_tables(spark, source)
    rows = detections(tables, resolve_as_of(as_of))
    return (rows.orderBy("message_time", "varfield_id", "hold_id")
            .select(*error_columns(rows)))


def checkin_error_rejects(spark: SparkSession, source) -> DataFrame:
    """In-transit messages of stuck items whose time cannot be read."""
    tables = library_tables(spark, source)
    return (stuck_messages(tables).filter(F.col("message_time").isNull())
            .select("item_record_id", "varfield_id", F.col("content").alias("message")))


def action_rows(errors: DataFrame) -> DataFrame:
    """One corrective check-in request per distinct (barcode, username, group)."""
    keys = (errors.filter(F.col("barcode").isNotNull())
            .select("barcode", "username", "checkin_stat_group_code").distinct())
    request = F.concat(
        F.lit("DELETE items/checkouts/"), percent_encode(F.col("barcode")),
        F.lit("?username="), percent_encode(F.coalesce(F.col("username"), F.lit(""))),
        F.lit("&statgroup="),
        percent_encode(F.coalesce(F.col("checkin_stat_group_code").cast("string"), F.lit(""))))
    return keys.withColumn("request", request)


def checkin_actions(spark: SparkSession, source, as_of=None) -> DataFrame:
    """The corrective check-in requests for the detected errors (not yet recorded)."""
    tables = library_tables(spark, source)
    rows = detections(tables, resolve_as_of(as_of))
    return action_rows(rows.select(*error_columns(rows)))


def unknown_transit_logins(spark: SparkSession, source) -> DataFrame:
    """Sending logins of in-transit messages that match no staff login."""
    tables = library_tables(spark, source)
    names = tables.iii_user.select("name")
    exact = names.select(F.col("name").alias("origin_loc"))
    lowered = names.select(F.lower("name").alias("_lower")).distinct().withColumn("case_only", F.lit(True))
    unknown = (transit_rows(tables).select("origin_loc", "record_id")
               .join(exact, "origin_loc", "left_anti"))
    counts = unknown.groupBy("origin_loc").agg(F.count(F.lit(1)).alias("messages"),
                                               F.count_distinct("record_id").alias("items"))
    return (counts.join(lowered, F.lower("origin_loc") == F.col("_lower"), "left")
            .select("origin_loc", "messages", "items",
                    F.coalesce("case_only", F.lit(False)).alias("case_only")))


def without_letters(text: Column, most: int) -> Column:
    """``text`` and all that is left of it after deleting up to ``most`` characters."""
    def one_less(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))

    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
    return found


def nearest_logins(unknown: DataFrame, known: DataFrame, most_edits: int = 2) -> DataFrame:
    """``(origin_loc, suggested_login, edits, equally_near)``: the nearest ``known(name)`` for ``unknown(origin_loc)``.

    Upper and lower case are alike.  Texts within ``most_edits`` insertions,
    deletions or replacements are equal once each loses as many characters, so
    they meet in a plain join.  Of several nearest logins the first by name is
    given, with the number of others.
    """
    longest = known.select(F.max(F.length("name")) + most_edits).scalar()
    pairs = (unknown.filter(F.length("origin_loc") <= longest)
             .select("origin_loc", F.explode(without_letters(F.lower("origin_loc"), most_edits)).alias("rest"))
             .join(known.select("name", F.explode(without_letters(F.lower("name"), most_edits)).alias("rest")), "rest")
             .select("origin_loc", "name").distinct()
             .withColumn("edits", F.levenshtein(F.lower("origin_loc"), F.lower("name"), most_edits))
             .filter(F.col("edits") >= 0))
    per_distance = pairs.groupBy("origin_loc", "edits").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n"))
    return (per_distance.groupBy("origin_loc").agg(F.min(F.struct("edits", "name", "n")).alias("best"))
            .select("origin_loc", F.col("best.name").alias("suggested_login"), "best.edits",
                    (F.col("best.n") - 1).alias("equally_near")))


def login_suggestions(spark: SparkSession, source, most_edits: int = 2) -> DataFrame:
    """For each unknown sending login, the staff login that was probably meant; null if none is near."""
    tables = library_tables(spark, source)
    unknown = unknown_transit_logins(spark, tables).select("origin_loc", "messages", "items")
    nearest = nearest_logins(unknown.select("origin_loc"), tables.iii_user.select("name").distinct(), most_edits)
    return unknown.join(nearest, "origin_loc", "left")


def transit_errors_by_route(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Detected check-in errors per sending login and destination."""
    tables = library_tables(spark, source)
    rows = detections(tables, resolve_as_of(as_of))
    return rows.groupBy("origin_loc", "destination_loc").agg(
        F.count_distinct("item_record_id").alias("stuck_items"),
        F.count(F.lit(1)).alias("error_rows"))
