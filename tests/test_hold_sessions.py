"""Hold sessions over many small batches against a plain grouping of all holds."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np

from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.streaming import jobs

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def plain_sessions(holds: list[tuple]) -> set[tuple]:
    found, last = [], None
    for patron, minute, record, _ in sorted({(p, m, r, i) for i, p, r, m in holds}):
        if last is None or last[0] != patron or minute - last[1] > 30:
            found.append([patron, minute, minute, 0, set()])
        last = (patron, minute)
        found[-1][2] = minute
        found[-1][3] += 1
        found[-1][4].add(record)
    return {(p, a, b, n, len(records)) for p, a, b, n, records in found}


def test_late_holds_join_sessions_of_any_length(spark):
    rng = np.random.default_rng(8)
    # Made-up holds: (id, patron, record, minute).  Patron 1 asks for something every 29 minutes for five days.
    holds = [(i, 1, i % 7, 29 * i) for i in range(250)]
    holds += [(1000 + i, int(rng.integers(2, 6)), int(rng.integers(0, 9)), int(rng.integers(0, 4000))) for i in range(300)]
    order = rng.permutation(len(holds))
    late = [0, 124, 249]  # both ends and the middle of the long session come last
    batches = [[holds[i] for i in order[at::3] if i not in late] for at in range(3)] + [[holds[i]] for i in late]
    base = tempfile.mkdtemp(prefix="sessions-")
    fields = TABLE_SCHEMAS["holds"].fieldNames()
    seen = []
    for batch in batches:
        seen += batch
        rows = [{"id": i, "patron_record_id": p, "record_id": r, "placed_gmt": START + dt.timedelta(minutes=m)}
                for i, p, r, m in batch + batch[:5] + seen[:5]]  # some holds arrive again
        frame = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS["holds"])
        frame.coalesce(1).write.mode("append").parquet(f"{base}/library/holds.parquet")
        minute = lambda name: f"cast((unix_seconds({name}) - {int(START.timestamp())}) / 60 as int)"
        found = jobs.patron_hold_sessions(spark, f"{base}/library", output=f"{base}/out").selectExpr(
            "patron_record_id", minute("session_start"), minute("session_end"), "holds", "records").collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_sessions(seen)
    assert (1, 0, 29 * 249, 250, 7) in plain_sessions(seen)
