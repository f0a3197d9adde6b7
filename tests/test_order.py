"""Row order of the ordered reports (set comparisons ignore it)."""

from __future__ import annotations

from shelfspark.plans import checkin, holds, new_items

AS_OF = "2026-01-14 12:00:00"


def nulls_last_key(values):
    return tuple((v is None, v if v is not None else "") for v in values)


def test_trending_ranks_in_order(spark, sf001):
    rows = holds.trending_titles(spark, sf001, AS_OF).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    counts = [r["holds_on_title"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert len(rows) == 50


def test_weekly_report_order(spark, sf001):
    rows = new_items.weekly_new_items(spark, sf001, AS_OF).collect()
    keys = [nulls_last_key((r["location_code"], r["call_number"], r["author"], r["title"])) for r in rows]
    assert keys == sorted(keys)


def test_checkin_errors_by_message_time(spark, sf001):
    rows = checkin.checkin_errors(spark, sf001, AS_OF).collect()
    times = [r["checkin_time"] for r in rows]
    assert times == sorted(times)
