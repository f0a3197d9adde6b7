"""Delivering jobs and streams: files, idempotent reruns, restarts, multi-batch streams."""

from __future__ import annotations

import datetime as dt
import glob
import html
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.plans import checkin, deliveries, forecast, holds, new_items, patrons
from shelfspark.session import work_dir
from shelfspark.sinks import tables
from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.streaming import jobs

AS_OF = "2026-01-14 12:00:00"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="shelfspark-job-")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weekly_csv_files_per_location(spark, sf001):
    out = fresh_dir()
    lines = deliveries.weekly_new_items_labeled_csv(spark, sf001, AS_OF, ["adfic", "jfic", "nowhere"], out)
    for location in ("adfic", "jfic", "nowhere"):
        files = glob.glob(f"{out}/location={location}/part-*")
        assert len(files) == 1, location
        data = open(files[0], "rb").read().decode("utf-8")
        expected = [r["record"] for r in lines.filter(F.col("location") == location).orderBy("row_number").collect()]
        assert data.split("\r\n")[:-1] == expected
        assert expected[0].startswith("Bib Record Num,location_code,Call#")
    report = new_items.weekly_new_items_by_location(spark, sf001, AS_OF, ["adfic", "jfic"])
    assert lines.filter("row_number > 0").count() == report.count()


def test_trending_csv_header_and_order(spark, sf001):
    out = fresh_dir()
    lines = deliveries.trending_titles_csv(spark, sf001, AS_OF, output=out).collect()
    assert lines[0]["record"] == "rank,bib_number,title,author,holds_on_title"
    assert [r["row_number"] for r in lines] == list(range(len(lines)))
    data = open(glob.glob(f"{out}/report=trending/part-*")[0], "rb").read().decode("utf-8")
    assert data == "".join(r["record"] + "\r\n" for r in lines)


def test_audit_log_rerun_adds_nothing(spark, sf001):
    log = fresh_dir() + "/log"
    first = rows(deliveries.checkin_error_audit_log(spark, sf001, AS_OF, log))
    expected = checkin.checkin_errors(spark, sf001, AS_OF)
    assert len(first) == expected.count()
    again = deliveries.checkin_error_audit_log(spark, sf001, AS_OF, log)
    assert rows(again) == first
    later = deliveries.checkin_error_audit_log(spark, sf001, "2026-01-15 12:00:00", log)
    assert rows(later.filter(F.col("run_ts") == F.lit(dt.datetime(2026, 1, 14, 12)))) == first


def test_actions_are_idempotent(spark, sf001):
    base = fresh_dir()
    first = deliveries.issue_checkin_actions(spark, sf001, AS_OF, f"{base}/actions", f"{base}/log")
    deliveries.issue_checkin_actions(spark, sf001, AS_OF, f"{base}/actions", f"{base}/log")
    table = spark.read.parquet(f"{base}/actions")
    assert table.count() == first.count()
    assert table.select("barcode", "username", "checkin_stat_group_code").distinct().count() == table.count()
    later = deliveries.issue_checkin_actions(spark, sf001, "2026-01-28 12:00:00", f"{base}/actions", f"{base}/log")
    deliveries.issue_checkin_actions(spark, sf001, "2026-01-28 12:00:00", f"{base}/actions", f"{base}/log")
    table = spark.read.parquet(f"{base}/actions")
    assert table.count() == first.count() + later.count()
    assert rows(table.filter("issued_at > '2026-01-20'").select(*later.columns)) == rows(later)
    assert later.join(first, first.columns, "left_semi").count() > 0  # these items fail again and are requested again


def test_overdue_outbox_keeps_one_reminder_per_patron_and_day(spark, sf001):
    outbox = fresh_dir() + "/outbox"
    first = deliveries.overdue_notice_outbox(spark, sf001, AS_OF, outbox)
    deliveries.overdue_notice_outbox(spark, sf001, AS_OF, outbox)
    table = spark.read.parquet(outbox)
    assert table.count() == first.count() > 0
    addresses, bib_of, loans = {}, {}, {}
    for r in spark.read.parquet(f"{sf001}/varfield.parquet").filter("varfield_type_code = 'z'").collect():
        if r["content"] is not None:
            addresses.setdefault(r["record_id"], set()).add(r["content"])
    for r in spark.read.parquet(f"{sf001}/bib_record_item_record_link.parquet").collect():
        bib_of[r["item_record_id"]] = min(r["bib_record_id"], bib_of.get(r["item_record_id"], r["bib_record_id"]))
    title_of = {r["bib_record_id"]: r["best_title"]
                for r in spark.read.parquet(f"{sf001}/bib_record_property.parquet").collect()}
    for r in spark.read.parquet(f"{sf001}/checkouts.parquet").filter(f"due_gmt < timestamp '{AS_OF}'").collect():
        if r["patron_record_id"] in addresses:
            loans.setdefault(r["patron_record_id"], []).append((r["due_gmt"], title_of.get(bib_of.get(r["item_record_id"]))))

    found = {r["patron_id"]: r for r in first.collect()}
    assert found.keys() == loans.keys()
    for patron, row in found.items():
        titles = [title for _, title in loans[patron] if title is not None]
        assert row["to_address"] == ", ".join(sorted(addresses[patron]))
        assert (row["overdue_items"], row["oldest_due"]) == (len(loans[patron]), min(due for due, _ in loans[patron]))
        assert all(title in row["text_body"] and html.escape(title) in row["html_body"] for title in titles)
        assert row["html_body"].count("<li>") == len(titles)


def test_outbox_upsert(spark, sf001):
    outbox = fresh_dir() + "/outbox"
    first = deliveries.expiry_notice_outbox(spark, sf001, AS_OF, outbox=outbox)
    deliveries.expiry_notice_outbox(spark, sf001, AS_OF, outbox=outbox)
    table = spark.read.parquet(outbox)
    assert table.count() == first.count() > 0
    bodies = [r["html_body"] for r in table.collect()]
    assert not any("None" in b or "null" in b for b in bodies)


def test_catchup_queues_only_notices_missing_in_the_outbox(spark, sf001):
    base = fresh_dir()

    def catch_up(as_of):
        return deliveries.run_expiry_notice_catchup(spark, sf001, as_of, outbox=f"{base}/outbox", state=f"{base}/state")

    daily = deliveries.expiry_notice_outbox(spark, sf001, AS_OF, outbox=f"{base}/outbox")
    served = catch_up(AS_OF)
    outbox = spark.read.parquet(f"{base}/outbox")
    assert served.filter(F.col("expires_on") == "Feb 13, 2026").filter("email is not null").count() == daily.count() > 0
    assert outbox.filter(F.col("queued_by") == "daily 2026-01-14").count() == daily.count()
    assert outbox.count() == served.filter("email is not null").count() > daily.count()
    assert outbox.select("patron_id", "expires_on").distinct().count() == outbox.count()
    before = rows(outbox)
    assert rows(catch_up(AS_OF)) == rows(served) and rows(spark.read.parquet(f"{base}/outbox")) == before
    assert {r["expires_on"] for r in catch_up("2026-01-15 12:00:00").collect()} == {"Feb 14, 2026"}


def test_catchup_uses_the_outbox_of_the_daily_job_by_default(spark, sf001):
    daily = deliveries.expiry_notice_outbox(spark, sf001, AS_OF)
    served = deliveries.run_expiry_notice_catchup(spark, sf001, AS_OF)
    outbox = spark.read.parquet(f"{work_dir(spark, sf001, 'expiry_notice_outbox')}")
    assert served.count() > daily.count()
    assert outbox.select("patron_id", "expires_on").distinct().count() == outbox.count()


def test_marc_file_matches_records(spark, sf001):
    out = fresh_dir()
    records = deliveries.vendor_holdings_marc(spark, sf001, "blm", AS_OF, out)
    data = open(glob.glob(f"{out}/run_date=2026-01-14/files/library=blm/blm.mrc")[0], "rb").read()
    ordered = [r["record"] for r in records.orderBy("record_id").collect()]
    assert data == "".join(ordered).encode("utf-8")
    for record in ordered:
        assert int(record[:5]) == len(record.encode("utf-8"))


def test_manifest_restart_and_rerun(spark, sf001):
    out = fresh_dir()
    first = rows(deliveries.weekly_run_manifest(spark, sf001, AS_OF, output=out))
    assert len(first) == 5
    again = deliveries.weekly_run_manifest(spark, sf001, AS_OF, output=out)
    assert rows(again) == first


def test_jobs_survive_a_day_without_rows(spark, sf001):
    base, quiet = fresh_dir(), "2020-01-01 12:00:00"
    assert deliveries.checkin_error_audit_log(spark, sf001, quiet, f"{base}/log").count() == 0
    assert deliveries.issue_checkin_actions(spark, sf001, quiet, f"{base}/actions", f"{base}/log").count() == 0
    assert deliveries.issue_checkin_actions(spark, sf001, AS_OF, f"{base}/actions", f"{base}/log").count() > 0
    assert deliveries.expiry_notice_outbox(spark, sf001, "1990-01-01 12:00:00", outbox=f"{base}/outbox").count() == 0
    assert deliveries.expiry_notice_outbox(spark, sf001, AS_OF, outbox=f"{base}/outbox").count() > 0
    stream = jobs.checkin_errors_stream(spark, sf001, quiet, output=f"{base}/stream")
    assert stream.count() == 0 and stream.columns == checkin.ERROR_COLUMNS


def test_empty_rerun_replaces_files_of_a_full_run(spark, sf001):
    out, later = fresh_dir(), "2030-01-02 12:00:00"
    assert deliveries.weekly_new_items_csv(spark, sf001, AS_OF, output=out).count() > 0
    assert deliveries.weekly_new_items_csv(spark, sf001, later, output=out).count() == 0
    assert sum(os.path.getsize(f) for f in glob.glob(f"{out}/location=*/part-*")) == 0
    assert len(glob.glob(f"{out}/location=*/part-*")) == len(new_items.DEFAULT_LOCATIONS)
    full = deliveries.weekly_new_items_by_location(spark, sf001, AS_OF, output=f"{out}/reports")
    assert rows(full) == rows(new_items.weekly_new_items_by_location(spark, sf001, AS_OF))
    assert deliveries.weekly_new_items_by_location(spark, sf001, later, output=f"{out}/reports").count() == 0
    for location in new_items.DEFAULT_LOCATIONS:
        assert spark.read.parquet(f"{out}/reports/location={location}").count() == 0


def test_covered_partition_without_rows_is_emptied(spark):
    path = fresh_dir() + "/table"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, part string")
    covers = [{"part": "x"}, {"part": "y"}]
    tables.overwrite_partitions(df, path, ["part"], covers)
    tables.overwrite_partitions(df.filter("part = 'x'"), path, ["part"], covers)
    assert rows(spark.read.schema(df.schema).parquet(path)) == [(1, "x")]


def test_null_keys_are_recorded_once(spark):
    path = fresh_dir() + "/table"
    df = spark.createDataFrame([("a", None), ("b", 1)], "name string, number int")
    assert tables.append_new_keys(df, path, ["name", "number"]).count() == 2
    assert tables.append_new_keys(df, path, ["name", "number"]).count() == 0


def test_backfill_resumes_with_the_missing_runs(spark, sf001):
    out = fresh_dir()
    runs = [dt.datetime(2026, 1, 7, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 14, 12, tzinfo=dt.timezone.utc)]
    deliveries.weekly_new_items_backfill(spark, sf001, runs[:1], out)
    first = {f: os.path.getmtime(f) for f in glob.glob(f"{out}/reports/run=*/part-*")}
    both = deliveries.weekly_new_items_backfill(spark, sf001, runs, out)
    assert all(os.path.getmtime(f) == t for f, t in first.items())
    assert rows(both) == rows(new_items.weekly_new_items_backfill(spark, sf001, runs))


def test_template_keeps_braces_of_a_style_block():
    template = "<style>p {color: red}</style>{first_name} {unknown} {last_name}"
    pieces = str(patrons.fill_template(template, {"first_name": F.lit("Ann"), "last_name": F.lit("Lee")}))
    assert "Ann" in pieces and "Lee" in pieces and "{color: red}" in pieces and "{last_name}" not in pieces


def test_session_gap_is_thirty_minutes(spark):
    folder, start = fresh_dir(), dt.datetime(2026, 1, 5, 9)
    half_hour, moment = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    placed = [(1, 7, start), (2, 7, start + half_hour), (3, 8, start), (4, 8, start + half_hour + moment)]
    schema = TABLE_SCHEMAS["holds"]
    made = [{"id": i, "patron_record_id": patron, "record_id": i, "placed_gmt": at} for i, patron, at in placed]
    spark.createDataFrame([tuple(m.get(f.name) for f in schema.fields) for m in made], schema) \
        .write.parquet(f"{folder}/holds.parquet")
    sessions = jobs.patron_hold_sessions(spark, folder, output=fresh_dir())
    assert sorted((r["patron_record_id"], r["holds"]) for r in sessions.collect()) == [(7, 2), (8, 1), (8, 1)]


def test_a_batch_of_holds_rewrites_only_its_own_patrons(spark):
    folder, out, start = fresh_dir(), fresh_dir(), dt.datetime(2026, 1, 5, 9)
    schema = TABLE_SCHEMAS["holds"]

    def arrive(*placed):
        made = [{"id": i, "patron_record_id": patron, "record_id": i, "placed_gmt": start + dt.timedelta(minutes=at)}
                for i, patron, at in placed]
        (spark.createDataFrame([tuple(m.get(f.name) for f in schema.fields) for m in made], schema).coalesce(1)
         .write.mode("append").parquet(f"{folder}/holds.parquet"))
        found = jobs.patron_hold_sessions(spark, folder, output=out)
        return sorted((r["patron_record_id"], r["holds"]) for r in found.collect())

    assert arrive((1, 7, 0), (2, 7, 50), (3, 8, 0)) == [(7, 1), (7, 1), (8, 1)]
    assert arrive((4, 7, 25)) == [(7, 3), (8, 1)]  # late, and within reach of both sessions
    written = spark.read.parquet(f"{out}/sessions")
    last = written.agg(F.max("batch_id")).first()[0]
    assert [r[0] for r in written.filter(F.col("batch_id") == last).select("patron_record_id").collect()] == [7]


def test_forecast_uses_the_latest_complete_week(spark):
    counts = spark.createDataFrame([(9.0, 1.0, 1.0, 1.0)], "w1 double, w2 double, w3 double, w4 double")
    assert counts.select(forecast.candidates(0, 4, np.zeros(5))["last_week"]).first()[0] == 9.0


def split_table(spark, source: str, table: str, parts: int) -> str:
    """Copy of ``table`` as a folder of ``parts`` files, for multi-batch streams."""
    folder = fresh_dir()
    df = spark.read.parquet(f"{source}/{table}.parquet")
    df.repartition(parts).write.parquet(f"{folder}/{table}.parquet")
    for name in ("record_metadata", "bib_record_item_record_link", "bib_record_property", "item_record",
                 "checkouts", "statistic_group", "iii_user", "holds", "varfield"):
        if name != table:
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, batch", [
    (jobs.daily_hold_counts_stream, None),
    (jobs.holds_dedup_ingest, None),
    (jobs.patron_hold_sessions, None),
])
def test_hold_streams_in_several_batches(spark, sf001, job, batch):
    folder = split_table(spark, sf001, "holds", 4)
    out = fresh_dir()
    streamed = rows(job(spark, folder, output=out, max_files_per_trigger=1))
    single = rows(job(spark, sf001, output=fresh_dir()))
    assert streamed == single
    assert rows(job(spark, folder, output=out, max_files_per_trigger=1)) == streamed


def test_trending_stream_equals_report(spark, sf001):
    folder = split_table(spark, sf001, "holds", 3)
    streamed = jobs.trending_titles_stream(spark, folder, AS_OF, output=fresh_dir(), max_files_per_trigger=1)
    assert [tuple(r) for r in streamed.collect()] == [tuple(r) for r in holds.trending_titles(spark, sf001, AS_OF).collect()]


def test_checkin_stream_equals_report(spark, sf001):
    folder = split_table(spark, sf001, "varfield", 3)
    streamed = jobs.checkin_errors_stream(spark, folder, AS_OF, output=fresh_dir(), max_files_per_trigger=1)
    assert rows(streamed) == rows(checkin.checkin_errors(spark, sf001, AS_OF))
