"""Next-week hold demand per title, learned from past weeks.

Weeks are 7-day spans of UTC dates ending on the target week's last day.
For every title with holds before the target week, the weekly counts of the
previous weeks are laid out as columns in one grouped pass.  Candidate
forecasts are the last week's count, the mean and median of recent weeks,
and a linear autoregression on the last ``lags`` weeks fitted by least
squares: its normal equations are sums over all titles and training weeks,
computed as one Spark aggregation, so only a (lags+1)-square matrix reaches
the driver.  The candidate with the lowest mean absolute error on the last
complete week (held out from fitting) forecasts the target week.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import day_start, resolve_as_of
from shelfspark.plans.holds import bib_counts
from shelfspark.sinks.tables import staged
from shelfspark.sources.tables import library_tables


def weekly_counts(spark: SparkSession, source, target_end: dt.date, weeks: int) -> DataFrame:
    """Per bib, columns ``w0 .. w<weeks+1>``: mapped distinct holds of each week.

    Week 0 is the target week (for evaluation only), week 1 ends the day
    before it starts, and ``w<weeks+1>`` collects every older hold.
    """
    tables = library_tables(spark, source)
    holds = tables.holds.filter(F.col("placed_gmt") < F.lit(day_start(target_end + dt.timedelta(days=1))))
    week = F.least(F.floor(F.datediff(F.lit(target_end), F.to_date("placed_gmt")) / F.lit(7)),
                   F.lit(weeks + 1)).cast("int")
    per_record = (holds.select("id", "record_id", week.alias("week")).dropDuplicates(["id"])
                  .groupBy("record_id", "week").agg(F.count(F.lit(1)).alias("n")))
    per_bib = bib_counts(per_record, tables, by=("week",))
    return per_bib.groupBy("bib_record_id").agg(
        *[F.sum(F.when(F.col("week") == w, F.col("hold_count")).otherwise(0)).cast("double").alias(f"w{w}")
          for w in range(weeks + 2)])


def _features(anchor: int, lags: int) -> list[Column]:
    return [F.col(f"w{anchor + j}") for j in range(1, lags + 1)]


def fit_autoregression(counts: DataFrame, anchors: range, lags: int, ridge: float = 1e-6) -> np.ndarray:
    """Least-squares coefficients (intercept first) predicting week t from weeks t+1..t+lags."""
    rows = None
    for t in anchors:
        frame = counts.select(F.lit(1.0).alias("x0"),
                              *[c.alias(f"x{j + 1}") for j, c in enumerate(_features(t, lags))],
                              F.col(f"w{t}").alias("y"))
        rows = frame if rows is None else rows.unionByName(frame)
    names = [f"x{j}" for j in range(lags + 1)]
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in names for b in names],
                    *[F.sum(F.col(a) * F.col("y")).alias(f"{a}_y") for a in names]).first()
    size = lags + 1
    xtx = np.array([[sums[f"{a}_{b}"] or 0.0 for b in names] for a in names]).reshape(size, size)
    xty = np.array([sums[f"{a}_y"] or 0.0 for a in names])
    return np.linalg.solve(xtx + ridge * np.eye(size), xty)


def candidates(anchor: int, lags: int, coefficients: np.ndarray) -> dict[str, Column]:
    """Forecast expressions of week ``anchor`` from the weeks after it."""
    recent = _features(anchor, lags)
    linear = F.lit(float(coefficients[0]))
    for c, x in zip(coefficients[1:], recent):
        linear = linear + F.lit(float(c)) * x
    linear = F.greatest(linear, F.lit(0.0))
    last3 = F.array_sort(F.array(*recent[:3]))
    return {
        "last_week": recent[0],
        "mean": sum(recent[1:], recent[0]) / F.lit(float(len(recent))),
        "median3": last3[1],
        "linear": linear,
        "linear_rounded": F.round(linear),
    }


def hold_demand_forecast(spark: SparkSession, source, as_of=None, lags: int = 4,
                         training_weeks: int = 8) -> DataFrame:
    """Forecast holds per title for the week ending on as_of's UTC date.

    Only holds placed before the target week are used.  Titles qualify with
    at least one mapped hold before it.
    """
    end = resolve_as_of(as_of).date()
    weeks = 1 + training_weeks + lags
    counts = weekly_counts(spark, source, end, weeks).drop("w0")
    counts = staged(counts.filter(sum((F.col(f"w{w}") for w in range(2, weeks + 2)), F.col("w1")) > 0))
    coefficients = fit_autoregression(counts, range(2, 2 + training_weeks), lags)
    validation = candidates(1, lags, coefficients)
    errors = counts.agg(*[F.avg(F.abs(expr - F.col("w1"))).alias(name)
                          for name, expr in validation.items()]).first().asDict()
    best = min(errors, key=lambda name: (errors[name], name != "last_week"))
    forecast = candidates(0, lags, coefficients)[best]
    return counts.select("bib_record_id", F.greatest(forecast, F.lit(0.0)).cast("double").alias("predicted_holds"))
