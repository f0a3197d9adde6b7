"""Physical plans of the main reports: no pair enumeration, no per-row Python, pushed-down scans."""

from __future__ import annotations

from functools import partial

import pytest

from shelfspark.plans import checkin, holdings, holds, new_items, patrons, quality

AS_OF = "2026-01-14 12:00:00"

REPORTS = {
    "trending_titles": partial(holds.trending_titles, as_of=AS_OF),
    "trending_titles_by_location": partial(holds.trending_titles_by_location, as_of=AS_OF),
    "trending_titles_weekly_history": holds.trending_titles_weekly_history,
    "weekly_new_items": partial(new_items.weekly_new_items, as_of=AS_OF),
    "weekly_new_items_backfill": new_items.weekly_new_items_backfill,
    "expiring_patrons": partial(patrons.expiring_patrons, as_of=AS_OF),
    "patron_expiry_calendar": partial(patrons.patron_expiry_calendar, as_of=AS_OF),
    "checkin_errors": partial(checkin.checkin_errors, as_of=AS_OF),
    "login_suggestions": checkin.login_suggestions,
    "vendor_holdings_blm": holdings.vendor_holdings_blm,
    "dangling_references": quality.dangling_references,
    "bib_hold_counts": holds.bib_hold_counts,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_pairs_and_no_row_udfs(spark, sf001, name):
    text = plan_text(REPORTS[name](spark, sf001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in text, (name, forbidden)


def test_date_window_reaches_the_scan(spark, sf001):
    text = plan_text(holds.trending_titles(spark, sf001, AS_OF))
    assert "PushedFilters: [IsNotNull(placed_gmt), GreaterThanOrEqual(placed_gmt," in text


def test_new_item_cutoff_and_location_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = plan_text(new_items.weekly_new_items_by_location(spark, sf001, AS_OF))
    assert "GreaterThanOrEqual(record_creation_date_gmt," in text
    assert "In(location_code, [adfic,jfic])" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(patrons.expiring_patrons(spark, sf001, AS_OF))
    assert "home_library_code" not in text


def test_both_vendor_extracts_share_their_scans_of_fields(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        extracts = holdings.vendor_holdings_rows(spark, sf001, AS_OF)
        extracts.collect()
        final = plan_text(extracts).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert 1 <= sum("FileScan" in line and "varfield.parquet" in line for line in final.splitlines()) <= 3
