"""shelfspark: catalogue and circulation reports for public libraries, on Spark.

The package reads the integrated library system's tables (Parquet or JDBC),
computes the weekly new-items and trending reports, card-expiry notices,
failed check-in detection and vendor holdings extracts, and writes them as
CSV files, MARC records and idempotent outbox, action and audit tables.

Layout:
    sources    table schemas, loading, schema checks, SQL reports
    functions  column expressions (labels, dates, parsing, ISBNs, CSV, MARC)
    operators  reusable DataFrame operators (top-k, sized broadcast,
               connected components, heavy hitters)
    plans      the report jobs themselves, one module per subject
    sinks      idempotent writers (CSV files, MARC files, logs, outboxes)
    streaming  Structured Streaming versions of the incremental jobs
"""

from shelfspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
