"""Report jobs that deliver: CSV and MARC files, outboxes, logs and action tables.

Each job computes its report with the plans of this package, writes it
idempotently (see ``shelfspark.sinks``) and returns what it wrote.  Output
locations are arguments; by default they lie under the job's folder in the
shared checkpoint folder (``shelfspark.session.work_dir``).  Nothing here
sends mail or calls a service: outbox and action tables are read by
delivery clients outside Spark, so a retried task can never send twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import in_days, on_day, resolve_as_of, resolve_date
from shelfspark.plans import checkin, holdings, holds, new_items, patrons
from shelfspark.session import work_dir
from shelfspark.sinks.files import numbered_csv_records, write_line_files, write_marc_files
from shelfspark.sinks.tables import (append_new_keys, overwrite_partitions, read_table, staged, upsert,
                                     without_keys)
from shelfspark.sources.tables import library_tables

TRENDING_COLUMNS = ["rank", "bib_number", "title", "author", "holds_on_title"]


def _output(spark: SparkSession, source, job: str, path: str | None) -> str:
    return path or work_dir(spark, source, job)


def weekly_new_items_by_location(spark: SparkSession, source, as_of=None, locations=new_items.DEFAULT_LOCATIONS,
                                 output: str | None = None) -> DataFrame:
    """Write the weekly report of each listed location on its own; returns all their rows in report order.

    Reports lie in ``<output>/location=<code>/`` as Parquet.  A location
    without new items gets an empty report.
    """
    report = staged(new_items.weekly_new_items_by_location(spark, source, as_of, locations))
    overwrite_partitions(report.withColumn("location", F.col("location_code")),
                         _output(spark, source, "weekly_new_items_by_location", output), ["location"],
                         covers=[{"location": code} for code in locations])
    return report.orderBy(*new_items.report_order())


def weekly_new_items_backfill(spark: SparkSession, source, runs=None, output: str | None = None) -> DataFrame:
    """Write the weekly reports of past run instants, one partition a run; returns all their rows.

    All runs that are still missing are computed in one job.  A run counts as
    finished once its reports are committed, and is not computed again after
    a restart.
    """
    instants = {f"{resolve_as_of(r):%Y%m%dT%H%M%S.%f}": resolve_as_of(r)
                for r in runs or new_items.DEFAULT_BACKFILL_RUNS}
    base = _output(spark, source, "weekly_new_items_backfill", output)
    finished = read_table(spark, f"{base}/finished", "run string")
    done = set() if finished is None else {r["run"] for r in finished.distinct().collect()}
    missing = [key for key in instants if key not in done]
    run_key = F.date_format("run_as_of", "yyyyMMdd'T'HHmmss.SSSSSS")
    rows = new_items.weekly_new_items_backfill_rows(library_tables(spark, source), list(instants.values()))
    if missing:
        fresh = new_items.weekly_new_items_backfill_rows(library_tables(spark, source), [instants[k] for k in missing])
        overwrite_partitions(fresh.withColumn("run", run_key), f"{base}/reports", ["run"],
                             covers=[{"run": key} for key in missing])
        spark.createDataFrame([(key,) for key in missing], "run string").write.mode("append").parquet(f"{base}/finished")
    stored = read_table(spark, f"{base}/reports", rows.withColumn("run", run_key).schema)
    return (stored.filter(F.col("run").isin(list(instants))).drop("run")
            .orderBy("run_as_of", *new_items.report_order()))


def weekly_new_items_csv_records(spark: SparkSession, source, as_of=None,
                                 locations=new_items.DEFAULT_LOCATIONS, header: bool = False) -> DataFrame:
    """The per-location CSV lines of the weekly report (not written)."""
    report = new_items.weekly_new_items_by_location(spark, source, as_of, locations)
    return numbered_csv_records(
        report.withColumn("location", F.col("location_code")), "location", new_items.REPORT_COLUMNS,
        new_items.report_order(), header=new_items.REPORT_LABELS if header else None, parts=list(locations))


def weekly_new_items_csv(spark: SparkSession, source, as_of=None, locations=new_items.DEFAULT_LOCATIONS,
                         output: str | None = None, header: bool = False) -> DataFrame:
    """Write one headerless UTF-8 CSV file per listed location; returns the lines written.

    Files go to ``<output>/location=<code>/``; a location without new items
    gets an empty file.
    """
    records = staged(weekly_new_items_csv_records(spark, source, as_of, locations, header))
    job = "weekly_new_items_labeled_csv" if header else "weekly_new_items_csv"
    write_line_files(records, _output(spark, source, job, output), "location", parts=list(locations))
    return records.orderBy("location", "row_number")


def weekly_new_items_labeled_csv(spark: SparkSession, source, as_of=None,
                                 locations=new_items.DEFAULT_LOCATIONS, output: str | None = None) -> DataFrame:
    """As ``weekly_new_items_csv``, with a header row of the report's column labels."""
    return weekly_new_items_csv(spark, source, as_of, locations, output, header=True)


def trending_titles_csv(spark: SparkSession, source, as_of=None, days: int = 7, k: int = 50,
                        output: str | None = None) -> DataFrame:
    """Write the trending report as one UTF-8 CSV file with a header; returns its lines."""
    report = holds.trending_titles(spark, source, as_of, days, k).withColumn("report", F.lit("trending"))
    records = staged(numbered_csv_records(report, "report", TRENDING_COLUMNS, [F.col("rank")],
                                          header=TRENDING_COLUMNS, parts=["trending"]))
    write_line_files(records, _output(spark, source, "trending_titles_csv", output), "report",
                     parts=["trending"])
    return records.select("row_number", "record").orderBy("row_number")


def expiry_notice_outbox(spark: SparkSession, source, as_of=None, days: int = 30,
                         outbox: str | None = None, subject: str = patrons.NOTICE_SUBJECT,
                         text_template: str = patrons.TEXT_TEMPLATE,
                         html_template: str = patrons.HTML_TEMPLATE) -> DataFrame:
    """Upsert one renewal reminder per expiring patron into the outbox; returns this run's rows.

    The outbox is keyed by (patron_id, expires_on) and partitioned by
    expiry date, so reruns and restarts replace rather than add.
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    expiring = on_day(F.col("expiration_date_gmt"), as_of.date() + dt.timedelta(days=days))
    notices = patrons.notice_rows(patrons.notice_candidates(tables, expiring), keep_date=True)
    return _queue_notices(notices, _output(spark, source, "expiry_notice_outbox", outbox), f"daily {as_of.date()}",
                          subject, text_template, html_template)


NOTICE_KEYS = ["patron_id", "expires_on", "expiry_date"]


def _queue_notices(notices: DataFrame, path: str, queued_by: str, subject: str, text_template: str,
                   html_template: str) -> DataFrame:
    """Upsert the messages of ``notices`` into the outbox, marked with the run that queued them."""
    messages = staged(patrons.notice_messages(notices, subject, text_template, html_template))
    upsert(messages.withColumn("queued_by", F.lit(queued_by)), path, NOTICE_KEYS, ["expiry_date"])
    return messages.drop("expiry_date")


def run_expiry_notice_catchup(spark: SparkSession, source, as_of=None, last_run=None, days: int = 30,
                              outbox: str | None = None, state: str | None = None) -> DataFrame:
    """Catch up on missed daily notice runs, then record this run in the job state.

    The last successful run date comes from ``last_run`` or else from the
    latest earlier run in the state table (a week before as_of when there is
    none).  Returns every patron whose notice fell on one of those days.  Their
    messages go to the outbox of the daily job, but for those that it holds
    already, so nobody gets two; running again for the same as_of adds nothing.
    """
    tables = library_tables(spark, source)
    as_of = resolve_as_of(as_of)
    state_path = _output(spark, source, "expiry_notice_catchup/state", state)
    outbox_path = _output(spark, source, "expiry_notice_outbox", outbox)
    if last_run is None:
        recorded = read_table(spark, state_path, "completed_for timestamp, run_date date")
        last = (recorded.filter(F.col("run_date") < F.lit(as_of.date())).agg(F.max("run_date")).first()[0]
                if recorded is not None else None)
        last_run = last or as_of.date() - dt.timedelta(days=7)
    first_day, last_day = patrons.catchup_window(as_of, resolve_date(last_run), days)
    expiring = in_days(F.col("expiration_date_gmt"), first_day, last_day)
    notices = staged(patrons.notice_rows(patrons.notice_candidates(tables, expiring), keep_date=True))
    queued = read_table(spark, outbox_path, "patron_id bigint, expires_on string, expiry_date date")
    _queue_notices(notices if queued is None else without_keys(notices, queued, NOTICE_KEYS), outbox_path,
                   f"catch-up {as_of.isoformat()}", patrons.NOTICE_SUBJECT, patrons.TEXT_TEMPLATE, patrons.HTML_TEMPLATE)
    state_row = spark.createDataFrame([(as_of, as_of.date())], "completed_for timestamp, run_date date")
    overwrite_partitions(state_row, state_path, ["run_date"])
    return notices.drop("expiry_date")


def overdue_notice_outbox(spark: SparkSession, source, as_of=None, outbox: str | None = None) -> DataFrame:
    """Put one overdue reminder per patron into the outbox; returns this run's rows.

    The outbox has one partition per run date, which a rerun replaces.
    """
    as_of = resolve_as_of(as_of)
    notices = staged(patrons.overdue_notices(spark, source, as_of))
    overwrite_partitions(notices, _output(spark, source, "overdue_notice_outbox", outbox), ["run_date"],
                         covers=[{"run_date": as_of.date().isoformat()}])
    return notices


def checkin_error_audit_log(spark: SparkSession, source, run_ts=None, log: str | None = None) -> DataFrame:
    """Append this run's detected check-in errors to the audit log; returns the whole log.

    The log is partitioned by run time: rerunning or restarting a run
    replaces that run's partition only, so the log holds each run once.
    """
    tables = library_tables(spark, source)
    run_ts = resolve_as_of(run_ts)
    rows = checkin.detections(tables, run_ts)
    errors = rows.select(F.lit(run_ts).alias("run_ts"), *checkin.error_columns(rows))
    path = _output(spark, source, "checkin_error_audit_log", log)
    errors = errors.withColumn("run_key", F.date_format("run_ts", "yyyyMMdd'T'HHmmss.SSSSSS"))
    overwrite_partitions(errors, path, ["run_key"], covers=[{"run_key": f"{run_ts:%Y%m%dT%H%M%S.%f}"}])
    return read_table(spark, path, errors.schema).drop("run_key")


def checkin_error_rejects(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Replace the table of unreadable messages, kept beside the audit log; returns its rows."""
    rejects = staged(checkin.checkin_error_rejects(spark, source))
    rejects.write.mode("overwrite").parquet(_output(spark, source, "checkin_error_rejects", output))
    return rejects


def issue_checkin_actions(spark: SparkSession, source, as_of=None, actions: str | None = None,
                          log: str | None = None) -> DataFrame:
    """Log the detected errors, then record one corrective request per barcode, login and check-in group.

    The action table has one partition per run, which a rerun replaces, so replays
    issue no duplicates, while an item that still or again fails at a later run gets
    a new request.  The log is written before any action.  Returns this run's requests.
    """
    as_of = resolve_as_of(as_of)
    checkin_error_audit_log(spark, source, as_of, log)
    requests = staged(checkin.checkin_actions(spark, source, as_of))
    run_key = f"{as_of:%Y%m%dT%H%M%S.%f}"
    overwrite_partitions(requests.withColumn("issued_at", F.lit(as_of)).withColumn("run_key", F.lit(run_key)),
                         _output(spark, source, "checkin_actions", actions), ["run_key"], covers=[{"run_key": run_key}])
    return requests


def vendor_holdings_by_library(spark: SparkSession, source, as_of=None, libraries=("blm", "con"),
                               output: str | None = None) -> DataFrame:
    """Both libraries' extracts, written partitioned by library and run date.

    A rerun for the same run date replaces its partitions; a library
    without rows still gets an (empty) partition.  Returns the rows written.
    """
    run_date = resolve_as_of(as_of).date()
    rows = staged(holdings.vendor_holdings_rows(spark, source, as_of, libraries))
    path = _output(spark, source, "vendor_holdings_by_library", output)
    overwrite_partitions(rows, path, ["library", "run_date"], covers=[
        {"library": holdings.profile_of(library).library, "run_date": run_date.isoformat()} for library in libraries])
    return rows


def vendor_holdings_marc(spark: SparkSession, source, library: str = "blm", as_of=None,
                         output: str | None = None) -> DataFrame:
    """Write ``library``'s extract as one ISO 2709 file for the run date; returns the records.

    Oversized records are set aside in ``<output>/rejects``, never truncated.
    """
    tables = library_tables(spark, source)
    profile = holdings.profile_of(library)
    run_date = resolve_as_of(as_of).date()
    records = staged(holdings.marc_records(holdings.extract_rows(tables, profile), profile.library))
    base = f"{_output(spark, source, 'vendor_holdings_marc', output)}/run_date={run_date.isoformat()}"
    write_marc_files(records.filter(~F.col("oversized")), f"{base}/files", [profile.library])
    overwrite_partitions(records.filter(F.col("oversized")), f"{base}/rejects", ["library"],
                         covers=[{"library": profile.library}])
    return (records.filter(~F.col("oversized"))
            .select("library", "record_id", "record", "record_length"))


def vendor_holdings_delta(spark: SparkSession, source, as_of=None, previous: DataFrame | None = None,
                          libraries=("blm", "con")) -> DataFrame:
    """Holdings added, changed or withdrawn since the previous extract.

    The current extract (both libraries) is compared by (library,
    record_id, control_number) with ``previous`` or, by default, with each
    library's latest extract before as_of's date in the table
    ``vendor_extract``.  Rows: library, record_id, control_number, isbns (the
    new value; the old one for withdrawals) and change: 'added', 'changed' or
    'withdrawn'.  Without a previous extract everything is 'added'.
    """
    run_date = resolve_as_of(as_of).date()
    current = holdings.vendor_holdings_rows(spark, source, as_of, libraries)
    if previous is None:
        sent = library_tables(spark, source).raw("vendor_extract").filter(F.col("run_date") < F.lit(run_date))
        latest = sent.groupBy("library").agg(F.max("run_date").alias("run_date"))
        previous = sent.join(latest, ["library", "run_date"], "left_semi")
    keys = ["library", "record_id", "control_number"]
    new, old = [rows.groupBy(*keys).agg(F.min("isbns").alias(name))  # equal numbers of a record are one holding
                for rows, name in ((current, "new_isbns"), (previous, "old_isbns"))]
    change = (F.when(F.col("old_isbns").isNull(), F.lit("added"))
              .when(F.col("new_isbns").isNull(), F.lit("withdrawn"))
              .when(F.col("old_isbns") != F.col("new_isbns"), F.lit("changed")))
    return (new.join(old, keys, "full_outer")
            .withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, F.coalesce("new_isbns", "old_isbns").alias("isbns"), "change"))


# A report over the loaded tables used when no SQL text is given: holds
# placed since a date, per pickup location and hold status.
DEFAULT_REPORT_SQL = """
SELECT pickup_location_code, status, COUNT(DISTINCT id) AS holds
FROM holds
WHERE placed_gmt >= :since
GROUP BY pickup_location_code, status
ORDER BY pickup_location_code, status
"""


def sql_report(spark: SparkSession, source, query: str = DEFAULT_REPORT_SQL, args: dict | None = None,
               as_of=None) -> DataFrame:
    """Run SQL text with named parameters over the loaded tables (as views).

    The default report's ``since`` is two weeks before ``as_of``.
    """
    tables = library_tables(spark, source)
    tables.register()
    if args is None and ":since" in query:
        args = {"since": resolve_as_of(as_of) - dt.timedelta(days=14)}
    return spark.sql(query, args=args or {})


def weekly_run_manifest(spark: SparkSession, source, as_of=None, locations=new_items.DEFAULT_LOCATIONS,
                        output: str | None = None) -> DataFrame:
    """Entry point of the weekly run: write every weekly output, then its manifest row.

    Outputs: the labelled new-items CSV of each location, the trending CSV
    and both vendor holdings extracts.  Each output is written before its
    manifest row.  If the manifest of the run date is incomplete (a restart
    after a failure), outputs already recorded are skipped; a complete
    manifest means a rerun, which rewrites every output.  Returns the
    manifest rows of the run date.
    """
    as_of = resolve_as_of(as_of)
    run_date = as_of.date()
    root = _output(spark, source, "weekly_run", output)
    manifest_path = f"{root}/manifest"
    expected = ([("weekly_new_items_by_location", loc) for loc in locations]
                + [("trending_titles", ""), ("vendor_holdings", "blm"), ("vendor_holdings", "con")])

    recorded = read_table(spark, manifest_path, "report string, part string, rows bigint, run_date date")
    done: set[tuple[str, str]] = set()
    if recorded is not None:
        rows = recorded.filter(F.col("run_date") == F.lit(run_date)).select("report", "part").collect()
        done = {(r["report"], r["part"]) for r in rows}
    if done >= set(expected):
        done = set()

    def record(report: str, part: str, count: int) -> None:
        row = spark.createDataFrame([(run_date, report, part, count)],
                                    "run_date date, report string, part string, rows bigint")
        upsert(row, manifest_path, ["run_date", "report", "part"], ["run_date"])

    todo_locations = [loc for loc in locations if ("weekly_new_items_by_location", loc) not in done]
    if todo_locations:
        lines = weekly_new_items_labeled_csv(spark, source, as_of, todo_locations, f"{root}/weekly_new_items")
        counts = dict(lines.filter("row_number > 0").groupBy("location").count().collect())
        for loc in todo_locations:
            record("weekly_new_items_by_location", loc, counts.get(loc, 0))
    if ("trending_titles", "") not in done:
        lines = trending_titles_csv(spark, source, as_of, output=f"{root}/trending_titles")
        record("trending_titles", "", lines.filter("row_number > 0").count())
    todo_libraries = [lib for lib in ("blm", "con") if ("vendor_holdings", lib) not in done]
    if todo_libraries:
        rows = vendor_holdings_by_library(spark, source, as_of, todo_libraries, f"{root}/vendor_holdings")
        counts = dict(rows.groupBy("library").count().collect())
        for lib in todo_libraries:
            record("vendor_holdings", lib, counts.get(lib, 0))
    return spark.read.parquet(manifest_path).filter(F.col("run_date") == F.lit(run_date)).select(
        "run_date", "report", "part", F.col("rows").cast("bigint"))
