"""Patron card-expiry reports and renewal notices.

A patron is notified when the card's UTC expiry date is exactly ``days``
days after the run date, the patron type is one of the notified types, and
the patron has an e-mail field and a name.  First name, last name and
e-mail are each the smallest non-null value, chosen independently.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import in_days, long_date, on_day, resolve_as_of, resolve_date
from shelfspark.functions.text import html_escape, joined_distinct
from shelfspark.plans.holds import item_first_bib
from shelfspark.sources.tables import LibraryTables, library_tables

# Patron types that receive expiry notices.
NOTIFIED_PTYPES = [*range(1, 9), 10, 11, 12, 110, *range(301, 309), 310, 311, 312]

NOTICE_SUBJECT = "It's time to renew your library card"

# Default wording of the notice; {first_name}, {last_name} and {expires_on}
# are filled per patron (HTML-escaped in the HTML body).
TEXT_TEMPLATE = (
    "Dear {first_name} {last_name},\n\n"
    "Your library card expires on {expires_on}. Renew it at any branch or online "
    "to keep borrowing without interruption.\n\nThank you for using your library.")
HTML_TEMPLATE = (
    "<html><body><p>Dear {first_name} {last_name},</p>"
    "<p>Your library card expires on <strong>{expires_on}</strong>. Renew it at any branch "
    "or online to keep borrowing without interruption.</p>"
    "<p>Thank you for using your library.</p></body></html>")

OVERDUE_TEXT_TEMPLATE = (
    "Items on loan to you that are past their due date: {overdue_items}. "
    "Please return or renew them.\n\n{titles}\n\nThank you for using your library.")
OVERDUE_HTML_TEMPLATE = (
    "<html><body><p>Items on loan to you that are past their due date: {overdue_items}. "
    "Please return or renew them.</p><ul>{titles}</ul>"
    "<p>Thank you for using your library.</p></body></html>")


def emails_per_patron(tables: LibraryTables, patrons: DataFrame) -> DataFrame:
    """``(patron_id, email, email_count)`` for those of ``patrons`` (by patron_id) with an e-mail field."""
    return (tables.varfield.filter(F.col("varfield_type_code") == "z")
            .withColumnRenamed("record_id", "patron_id").join(patrons.select("patron_id"), "patron_id", "left_semi")
            .groupBy("patron_id")
            .agg(F.min("content").alias("email"), F.count(F.lit(1)).alias("email_count")))


def patron_emails(spark: SparkSession, source) -> DataFrame:
    """Each patron's notice address (smallest non-null e-mail) and e-mail field count."""
    tables = library_tables(spark, source)
    patrons = tables.patron_record.select(F.col("id").alias("patron_id"))
    return emails_per_patron(tables, patrons).select(
        "patron_id", "email", F.col("email_count").cast("bigint"))


def smallest_name_part(part: str) -> Column:
    """Smallest non-null value of one name part across a patron's names."""
    return F.array_min(F.transform("names", lambda n: n[part]))


def notice_candidates(tables: LibraryTables, expiring: Column) -> DataFrame:
    """Patrons of notified types selected by ``expiring``, with e-mail and name facts."""
    patrons = (tables.patron_record
               .filter(expiring & F.col("ptype_code").isin(NOTIFIED_PTYPES))
               .select(F.col("id").alias("patron_id"), "ptype_code", "expiration_date_gmt", "names"))
    return patrons.join(emails_per_patron(tables, patrons), "patron_id", "left")


def notice_rows(candidates: DataFrame, keep_date: bool = False) -> DataFrame:
    """Patrons who get a notice: an e-mail field and at least one name.

    ``keep_date`` adds the UTC ``expiry_date``, the outbox's partition key.
    """
    extra = [F.to_date("expiration_date_gmt").alias("expiry_date")] if keep_date else []
    return (candidates.filter(F.col("email_count").isNotNull() & (F.size("names") > 0))
            .select(smallest_name_part("first_name").alias("first_name"),
                    smallest_name_part("last_name").alias("last_name"),
                    "email",
                    long_date(F.col("expiration_date_gmt")).alias("expires_on"),
                    "patron_id", *extra))


def expiring_patrons(spark: SparkSession, source, as_of=None, days: int = 30) -> DataFrame:
    """Notified patrons whose card expires exactly ``days`` days after the run date."""
    tables = library_tables(spark, source)
    target = resolve_as_of(as_of).date() + dt.timedelta(days=days)
    return notice_rows(notice_candidates(tables, on_day(F.col("expiration_date_gmt"), target)))


def catchup_window(as_of: dt.datetime, last_run: dt.date, days: int = 30) -> tuple[dt.date, dt.date]:
    """Expiry dates whose notice day fell after ``last_run`` up to as_of's date."""
    return last_run + dt.timedelta(days=days + 1), as_of.date() + dt.timedelta(days=days)


def expiry_notice_catchup(spark: SparkSession, source, as_of=None, last_run=None,
                          days: int = 30) -> DataFrame:
    """Patrons whose notice day fell between the last run and this one.

    Expiry dates after ``last_run`` + ``days`` up to and including
    as_of + ``days`` are in scope.  ``last_run`` defaults to a week before
    as_of; ``deliveries.run_expiry_notice_catchup`` reads it from the job state.
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    last = resolve_date(last_run) if last_run is not None else as_of.date() - dt.timedelta(days=7)
    first_day, last_day = catchup_window(as_of, last, days)
    return notice_rows(notice_candidates(tables, in_days(F.col("expiration_date_gmt"), first_day, last_day)))


def patron_expiry_calendar(spark: SparkSession, source, as_of=None, horizon: int = 60) -> DataFrame:
    """Per day of the next ``horizon`` days: cards expiring, eligible and reachable patrons.

    Patrons are counted per expiry date in one grouped pass; the calendar
    of ``horizon`` dates is generated by Spark and left-joined, so days
    without expiries show zeros.
    """
    tables = library_tables(spark, source)
    today = resolve_as_of(as_of).date()
    first, last = today + dt.timedelta(days=1), today + dt.timedelta(days=horizon)
    expiring = tables.patron_record.filter(in_days(F.col("expiration_date_gmt"), first, last))
    emails = (emails_per_patron(tables, expiring.select(F.col("id").alias("patron_id")))
              .withColumnRenamed("patron_id", "id"))
    facts = expiring.join(emails, "id", "left").select(
        F.to_date("expiration_date_gmt").alias("expiry_date"),
        (F.col("ptype_code").isin(NOTIFIED_PTYPES) & F.col("email_count").isNotNull()
         & (F.size("names") > 0)).alias("eligible"),
        F.col("email").isNotNull().alias("has_email"))
    counts = facts.groupBy("expiry_date").agg(
        F.count(F.lit(1)).alias("expiring"),
        F.count_if("eligible").alias("eligible"),
        F.count_if(F.col("eligible") & F.col("has_email")).alias("reachable"))
    calendar = spark.range(1, horizon + 1).select(
        F.date_add(F.lit(today), F.col("id").cast("int")).alias("expiry_date"))
    return (calendar.join(counts, "expiry_date", "left")
            .select("expiry_date",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("expiring", "eligible", "reachable")])
            .orderBy("expiry_date"))


def unreachable_expiring_patrons(spark: SparkSession, source, as_of=None, days: int = 30) -> DataFrame:
    """Patrons due a notice who cannot get one: no usable e-mail, or no name."""
    tables = library_tables(spark, source)
    target = resolve_as_of(as_of).date() + dt.timedelta(days=days)
    candidates = notice_candidates(tables, on_day(F.col("expiration_date_gmt"), target))
    reason = (F.when(F.col("email").isNull(), F.lit("no_email"))
              .when(F.size("names") == 0, F.lit("no_name")))
    return (candidates.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("patron_id", "ptype_code", "reason"))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Fill every ``{name}`` that ``values`` knows; all other braces are ordinary text."""
    pieces = re.split(r"\{(" + "|".join(map(re.escape, values)) + r")\}", template)
    return F.concat(*[F.coalesce(values[piece], F.lit("")) if i % 2 else F.lit(piece)
                      for i, piece in enumerate(pieces)])


def notice_messages(rows: DataFrame, subject: str = NOTICE_SUBJECT, text_template: str = TEXT_TEMPLATE,
                    html_template: str = HTML_TEMPLATE) -> DataFrame:
    """One addressed message per notice row (with ``expiry_date``) that has an address."""
    fields = ("first_name", "last_name", "expires_on")
    plain = {f: F.col(f) for f in fields}
    escaped = {f: html_escape(F.col(f)) for f in fields}
    return (rows.filter(F.col("email").isNotNull())
            .select("patron_id", "expires_on", F.col("email").alias("to_address"),
                    F.lit(subject).alias("subject"),
                    fill_template(text_template, plain).alias("text_body"),
                    fill_template(html_template, escaped).alias("html_body"),
                    "expiry_date"))


def overdue_notices(spark: SparkSession, source, as_of=None, text_template: str = OVERDUE_TEXT_TEMPLATE,
                    html_template: str = OVERDUE_HTML_TEMPLATE) -> DataFrame:
    """One reminder per patron with loans due before ``as_of``, to all e-mail addresses of the patron.

    It lists the title of each overdue loan; a loan without a title is only
    counted.  Patrons without an address get none, and their loans are left
    out before any are grouped.
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    overdue = (tables.checkouts.filter(F.col("due_gmt") < F.lit(as_of))
               .select(F.col("patron_record_id").alias("patron_id"), "item_record_id", "due_gmt"))
    addresses = (tables.varfield.filter((F.col("varfield_type_code") == "z") & F.col("content").isNotNull())
                 .withColumnRenamed("record_id", "patron_id").join(overdue, "patron_id", "left_semi")
                 .groupBy("patron_id").agg(joined_distinct(F.col("content"), ", ").alias("to_address")))
    titles = tables.bib_record_property.select(F.col("bib_record_id").alias("item_bib_id"), "best_title")
    loans = (overdue.join(addresses, "patron_id", "left_semi")
             .join(item_first_bib(tables), "item_record_id", "left").join(titles, "item_bib_id", "left")
             .groupBy("patron_id").agg(F.count(F.lit(1)).alias("overdue_items"), F.min("due_gmt").alias("oldest_due"),
                                       F.array_sort(F.collect_list("best_title")).alias("titles")))
    items = F.col("overdue_items").cast("string")
    as_text = F.array_join(F.transform("titles", lambda t: F.concat(F.lit("* "), t)), "\n")
    as_html = F.array_join(F.transform("titles", lambda t: F.concat(F.lit("<li>"), html_escape(t), F.lit("</li>"))), "")
    return loans.join(addresses, "patron_id").select(
        "patron_id", F.lit(as_of.date()).alias("run_date"), "to_address", "overdue_items", "oldest_due",
        fill_template(text_template, {"overdue_items": items, "titles": as_text}).alias("text_body"),
        fill_template(html_template, {"overdue_items": items, "titles": as_html}).alias("html_body"))
