"""Versioned tables, MARC files read back, and daily runs with failing jobs.  The damaged records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfspark.plans import daily
from shelfspark.sinks.history import history, load_snapshot
from shelfspark.sources.marc import load_marc_files


def test_history_keeps_every_version(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/t"
    days = [dt.date(2026, 1, d) for d in (1, 2, 5)]
    tables = [[(1, "a"), (2, "b"), (3, None)], [(1, "a"), (2, "B"), (4, "d")], [(1, "a"), (2, "b"), (3, None), (4, None)]]
    frames = [spark.createDataFrame(rows, "id bigint, valid string") for rows in tables]

    def versions():
        return [tuple(r) for r in history(spark, path, frames[0].schema, "id").collect()]

    for day, frame, rows in zip(days, frames, tables):
        for _ in range(2):  # loading a snapshot again changes nothing
            load_snapshot(spark, frame, day, path, "id")
        assert sorted(r[:2] for r in versions() if r[3] is None) == sorted(rows)
    for day, rows in zip(days, tables):
        assert sorted(r[:2] for r in versions() if r[2] <= day and (r[3] is None or day < r[3])) == sorted(rows)
    assert len(versions()) == 8
    with pytest.raises(ValueError):
        load_snapshot(spark, frames[0], dt.date(2026, 1, 3), path, "id")
    load_snapshot(spark, frames[0].limit(0), dt.date(2026, 1, 6), path, "id")
    assert all(r[3] for r in versions())


def marc(fields: list[tuple[str, str]]) -> bytes:
    bodies = [data.encode() + b"\x1e" for _, data in fields]
    directory = b"".join(b"%s%04d%05d" % (tag.encode(), len(b), sum(map(len, bodies[:i]))) for i, ((tag, _), b) in enumerate(zip(fields, bodies)))
    base = 25 + len(directory)
    rest = directory + b"\x1e" + b"".join(bodies) + b"\x1d"
    return b"%05d    a22%05d   4500" % (24 + len(rest), base) + rest


def test_marc_files_are_read_back_and_damaged_records_set_aside(spark):
    sound = [[("001", "12"), ("020", "  \x1fa978\x1fc 5 €"), ("245", "10\x1faÉtudes \x1fb\x1fc")], [("001", "")], [], [("500", "no code")]]
    good = [marc(fields) for fields in sound]
    entry = good[0].index(b"020")
    bad = [b"?" + good[0][1:], good[0][:-3] + b"\x1d", good[0][:entry + 3] + b"0099" + good[0][entry + 7:], b"x\x1d",
           good[0][:12] + b"00026" + good[0][17:], good[0][:entry + 7] + b"0000x" + good[0][entry + 12:]]
    path = tempfile.mkdtemp(prefix="marc-")
    for library, records in (("blm", [good[0], bad[0], good[1], *bad[1:], *good[2:]]), ("con", [good[0], good[0]])):
        os.makedirs(f"{path}/in/library={library}")
        with open(f"{path}/in/library={library}/{library}.mrc", "wb") as file:
            file.write(b"".join(records))
    found = [tuple(r) for r in load_marc_files(spark, f"{path}/in", f"{path}/rejects").collect()]
    first = [("12", 0, "001", None, None, "12"), ("12", 1, "020", "  ", "a", "978"), ("12", 1, "020", "  ", "c", " 5 €"),
             ("12", 2, "245", "10", "a", "Études "), ("12", 2, "245", "10", "b", ""), ("12", 2, "245", "10", "c", "")]
    expected = [("blm", *r) for r in [*first, ("", 0, "001", None, None, ""), (None, 0, "500", None, None, "no code")]]
    assert sorted(found, key=repr) == sorted(expected + [("con", *r) for r in first * 2], key=repr)
    assert sorted(bytes(r["record"]) for r in spark.read.parquet(f"{path}/rejects").collect()) == sorted(bad)


def test_daily_run_logs_failures_and_ends_in_an_error(spark, sf0001):
    output, as_of = tempfile.mkdtemp(prefix="daily-"), "2026-01-14 12:00:00"

    def broken(spark, source, as_of):
        raise OSError("disk full")

    known = daily.JOBS | {"checkin_error_audit_log": broken}
    jobs = ["checkin_error_audit_log", "checkin_actions", "nonsense", "hold_pull_list"]
    with pytest.raises(daily.DailyRunFailed):
        daily.daily_run_log(spark, sf0001, as_of, jobs, output, known)
    log = {r["job"]: r for r in spark.read.parquet(f"{output}/log").collect()}
    assert [log[job]["status"] for job in jobs] == ["failed", "failed", "failed", "ok"]
    assert log["checkin_error_audit_log"]["error"] == "disk full" and log["hold_pull_list"]["rows"] >= 0
    assert spark.read.parquet(f"{output}/notices").count() == 3
    assert daily.daily_run_log(spark, sf0001, as_of, output=output).filter("status = 'ok'").count() == 5
    assert spark.read.parquet(f"{output}/log").count() == 5 and spark.read.parquet(f"{output}/notices").count() == 0
