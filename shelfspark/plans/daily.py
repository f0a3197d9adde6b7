"""Entry point of the daily run: all daily jobs, a log of how they ended, and notices of failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import resolve_as_of
from shelfspark.plans import deliveries, queues
from shelfspark.session import work_dir
from shelfspark.sinks.tables import overwrite_partitions, staged

Job = Callable[[SparkSession, object, object], DataFrame]


def _audit_log(spark: SparkSession, source, as_of) -> DataFrame:
    return deliveries.checkin_error_audit_log(spark, source, as_of).filter(F.col("run_ts") == F.lit(as_of))


def _pull_list(spark: SparkSession, source, as_of) -> DataFrame:
    rows = staged(queues.hold_pull_list(spark, source))
    day = as_of.date().isoformat()
    overwrite_partitions(rows.withColumn("run_date", F.lit(as_of.date())), work_dir(spark, source, "hold_pull_list"), ["run_date"],
                         covers=[{"run_date": day}])
    return rows


# Each job writes its output and returns the rows of its run.
JOBS: dict[str, Job] = {
    "checkin_error_audit_log": _audit_log,
    "checkin_actions": deliveries.issue_checkin_actions,
    "expiry_notice_outbox": deliveries.expiry_notice_outbox,
    "overdue_notice_outbox": deliveries.overdue_notice_outbox,
    "hold_pull_list": _pull_list,
}

# A job that is not tried if another one, listed before it, failed.
NEEDS = {"checkin_actions": "checkin_error_audit_log"}


class DailyRunFailed(RuntimeError):
    """Some jobs of a daily run failed; the run log has their errors."""


def daily_run_log(spark: SparkSession, source, as_of=None, jobs: Sequence[str] = tuple(JOBS), output: str | None = None,
                  known: dict[str, Job] = JOBS) -> DataFrame:
    """Runs the listed daily jobs; returns their log rows: run_date, job, status, rows and error.

    A failed job does not keep the others from running, but for those that need it.
    Each failure leaves a notice for the administrator in the table ``notices`` beside
    the log, and the run raises ``DailyRunFailed`` once everything is written.  A rerun
    of a day replaces its rows and notices.
    """
    as_of = resolve_as_of(as_of)
    output, day = output or work_dir(spark, source, "daily_run"), as_of.date()
    ended: dict[str, tuple[int | None, str | None]] = {}
    for job in dict.fromkeys(jobs):
        needed = NEEDS.get(job)
        try:
            if job not in known:
                raise LookupError(f"there is no daily job {job!r}")
            if ended.get(needed, (0, None))[1] is not None:
                raise RuntimeError(f"not tried, as {needed} failed")
            ended[job] = known[job](spark, source, as_of).count(), None
        except Exception as error:  # whatever it was, it is logged and the other jobs go on
            ended[job] = None, str(error) or type(error).__name__
    log = spark.createDataFrame([(day, job, "failed" if error else "ok", rows, error) for job, (rows, error) in ended.items()],
                                "run_date date, job string, status string, rows bigint, error string")
    covers = [{"run_date": day.isoformat()}]
    overwrite_partitions(log, f"{output}/log", ["run_date"], covers=covers)
    notices = log.filter("status = 'failed'").select(
        "run_date", "job", F.concat(F.lit("Daily job failed: "), "job").alias("subject"), F.col("error").alias("text_body"))
    overwrite_partitions(notices, f"{output}/notices", ["run_date"], covers=covers)
    failed = [job for job, (_, error) in ended.items() if error]
    if failed:
        raise DailyRunFailed(f"{day}: {', '.join(failed)} failed; see {output}/log")
    return log
