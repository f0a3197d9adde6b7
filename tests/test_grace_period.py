"""Failed check-ins judged by timers, over message files whose times the test sets."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from glob import glob

from shelfspark.plans import checkin
from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.streaming import jobs


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 14, hour, minute, tzinfo=dt.timezone.utc)


def test_messages_wait_for_their_checkin(spark):
    base = tempfile.mkdtemp(prefix="grace-")
    library = f"{base}/library"
    os.makedirs(f"{library}/varfield.parquet")

    def write(name: str, rows: list[dict], path: str | None = None) -> None:
        fields = TABLE_SCHEMAS[name].fieldNames()
        frame = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS[name])
        frame.coalesce(1).write.mode("overwrite").parquet(path or f"{library}/{name}.parquet")

    def lend(items) -> None:
        write("checkouts", [{"item_record_id": i, "checkout_gmt": at(8, 0)} for i in items])

    def arrive(number: int, arrived: dt.datetime, sent: list[tuple[int, dt.datetime | None]]) -> set[str]:
        """Adds a file of made-up messages written at ``arrived``; returns the barcodes reported so far."""
        write("varfield", [{"varfield_id": item * 10, "record_id": item, "varfield_type_code": "m", "content":
                            f"{time:%a %b %d %Y %I:%M%p}: IN TRANSIT from desk to east" if time else "IN TRANSIT from desk"}
                           for item, time in sent], f"{base}/{number}")
        path = f"{library}/varfield.parquet/{number}.parquet"
        shutil.copy(glob(f"{base}/{number}/part-*")[0], path)
        os.utime(path, (arrived.timestamp(),) * 2)
        found = jobs.checkin_errors_after_grace(spark, library, output=f"{base}/out").collect()
        assert len({r["barcode"] for r in found}) == len(found)
        return {r["barcode"] for r in found}

    write("item_record", [{"id": i, "barcode": f"b{i}", "item_status_code": "t", "checkout_statistic_group_code_num": 1}
                          for i in range(1, 8)])
    write("holds", [{"id": 1, "record_id": 2}] * 2)
    write("iii_user", [{"name": "desk", "statistic_group_code_num": 1}])
    write("statistic_group", [{"code": 1, "name": "Main"}])
    lend(range(1, 8))

    # An old message is judged at once; those of items 2 and 3 are a minute old and wait.
    assert arrive(1, at(12, 0), [(1, at(11, 0)), (2, at(11, 59)), (3, at(11, 59)), (7, None)]) == {"b1"}
    lend([1, 2, 4, 5, 6, 7])  # item 3 is checked in within its time
    # Message 2 arrives again, twice; message 6 comes hours late; message 4 is new.
    assert arrive(2, at(12, 5), [(2, at(11, 59)), (2, at(11, 59)), (6, at(9, 0)), (4, at(12, 4))]) == {"b1", "b2", "b6"}
    assert arrive(3, at(12, 6), [(4, at(12, 4)), (5, at(12, 6))]) == {"b1", "b2", "b6"}
    assert arrive(4, at(12, 10), [(1, at(11, 0))]) == {"b1", "b2", "b4", "b5", "b6"}
    report = checkin.checkin_errors(spark, library, at(12, 10)).distinct().collect()
    assert {r["barcode"] for r in report} == {"b1", "b2", "b4", "b5", "b6"}
    assert [r[0] for r in spark.read.parquet(f"{base}/out/rejects").select("item_record_id").collect()] == [7]
