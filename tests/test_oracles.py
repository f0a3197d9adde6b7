"""Each report against the DuckDB statement of what it returns, at sf0.01."""

from __future__ import annotations

import os
from functools import partial

import pytest

from oracle import SQL_DIR, assert_matches
from shelfspark.plans import checkin, demand, holdings, holds, new_items, patrons, quality, queues
from shelfspark.sources import tables
from shelfspark.streaming import jobs

AS_OF = "2026-01-14 12:00:00"

REPORTS = {
    "hold_bib_resolution": holds.hold_bib_resolution,
    "recent_hold_counts": partial(holds.recent_hold_counts, as_of=AS_OF),
    "trending_titles": partial(holds.trending_titles, as_of=AS_OF),
    "trending_titles_by_location": partial(holds.trending_titles_by_location, as_of=AS_OF),
    "bib_record_labels": holds.bib_record_labels,
    "bib_hold_counts": holds.bib_hold_counts,
    "hold_pull_list": queues.hold_pull_list,
    "hold_queue_positions": queues.hold_queue_positions,
    "purchase_alerts": queues.purchase_alerts,
    "new_items": partial(new_items.new_items, as_of=AS_OF),
    "item_call_numbers": new_items.item_call_numbers,
    "bib_series": new_items.bib_series,
    "bib_order_counts": new_items.bib_order_counts,
    "weekly_new_items": partial(new_items.weekly_new_items, as_of=AS_OF),
    "weekly_new_items_by_location": partial(new_items.weekly_new_items_by_location, as_of=AS_OF),
    "new_item_location_counts": partial(new_items.new_item_location_counts, as_of=AS_OF),
    "items_with_several_call_numbers": new_items.items_with_several_call_numbers,
    "patron_emails": patrons.patron_emails,
    "expiring_patrons": partial(patrons.expiring_patrons, as_of=AS_OF),
    "expiry_notice_catchup": partial(patrons.expiry_notice_catchup, as_of=AS_OF),
    "unreachable_expiring_patrons": partial(patrons.unreachable_expiring_patrons, as_of=AS_OF),
    "patron_expiry_calendar": partial(patrons.patron_expiry_calendar, as_of=AS_OF),
    "transit_messages": partial(checkin.transit_messages, as_of=AS_OF),
    "checkin_errors": partial(checkin.checkin_errors, as_of=AS_OF),
    "checkin_error_rejects": checkin.checkin_error_rejects,
    "unknown_transit_logins": checkin.unknown_transit_logins,
    "login_suggestions": checkin.login_suggestions,
    "transit_errors_by_route": partial(checkin.transit_errors_by_route, as_of=AS_OF),
    "single_volume_bibs": holdings.single_volume_bibs,
    "vendor_scope_bibs": holdings.vendor_scope_bibs,
    "bib_isbns": holdings.bib_isbns,
    "control_numbers": holdings.control_numbers,
    "invalid_isbns": holdings.invalid_isbns,
    "vendor_holdings_blm": holdings.vendor_holdings_blm,
    "vendor_holdings_con": holdings.vendor_holdings_con,
    "marc_fields": holdings.marc_fields,
    "duplicate_barcodes": quality.duplicate_barcodes,
    "dangling_references": quality.dangling_references,
    "bibs_without_items": quality.bibs_without_items,
    "circulation_status_snapshot": quality.circulation_status_snapshot,
    "library_table_load": tables.library_table_load,
    "new_items_stream": jobs.new_items_stream,
    "checkout_activity_stream": jobs.checkout_activity_stream,
    "daily_hold_counts_stream": jobs.daily_hold_counts_stream,
    "holds_dedup_ingest": jobs.holds_dedup_ingest,
    "patron_hold_sessions": jobs.patron_hold_sessions,
    "trending_titles_stream": partial(jobs.trending_titles_stream, as_of=AS_OF),
    "checkin_errors_stream": partial(jobs.checkin_errors_stream, as_of=AS_OF),
    "trending_titles_weekly_history": holds.trending_titles_weekly_history,
    "titles_requested_together": demand.titles_requested_together,
    "title_demand_surges": partial(demand.title_demand_surges, as_of=AS_OF),
    "order_claims": partial(demand.order_claims, as_of=AS_OF),
    "bound_with_components": None,
}

WITH_SQL = sorted(name for name in REPORTS if (SQL_DIR / f"{name}.sql").exists() and REPORTS[name])


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, sf001, name):
    assert_matches(REPORTS[name](spark, sf001), sf001, name)


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_on_odd_rows(spark, name):
    # Small tables with nulls, repeated rows and repeated keys, beside the scale folders.
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_matches(REPORTS[name](spark, odd), odd, name)
