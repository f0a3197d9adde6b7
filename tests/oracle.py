"""Compare a Spark result with the DuckDB answer of a query's SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

import shelfspark

SQL_DIR = Path(shelfspark.__file__).parent / "plans" / "sql"

TABLES = ["record_metadata", "bib_record_property", "item_record", "bib_record_item_record_link",
          "order_record", "holds", "checkouts", "phrase_entry", "varfield", "patron_record", "iii_user",
          "statistic_group"]


def duckdb_rows(folder: str, name: str, sql: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    result = con.execute(sql or (SQL_DIR / f"{name}.sql").read_text())
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def canonical(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def assert_matches(df, folder: str, name: str, sql: str | None = None) -> None:
    """Same columns and the same multiset of rows as those of ``sql``, by default the statement called ``name``."""
    columns, expected = duckdb_rows(folder, name, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (name, len(actual), len(expected))
    got, want = canonical(actual), canonical(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{name}: rows differ; missing {missing}; extra {extra}")
