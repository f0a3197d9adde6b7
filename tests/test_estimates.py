"""Queries without a SQL statement: graphs against brute force, estimates against their bounds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.graph import bipartite_components, connected_components
from shelfspark.operators.heavy_hitters import misra_gries
from shelfspark.plans import clusters, forecast, holds, quality
from shelfspark.sources import tables
from shelfspark.sources.schema import TABLE_NAMES

AS_OF = "2026-01-14 12:00:00"


def brute_components(edges):
    """Union-find over (left, right) pairs; smallest left id per component."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("l", left)), find(("r", right))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for left, _ in edges:
        members[find(("l", left))].append(left)
    return {left: min(group) for group in members.values() for left in group}


def test_components_match_union_find(spark):
    # A chain, a star, and isolated pairs, with repeated edges.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (9, "c"), (4, "d"), (5, "e"), (5, "e"),
             (6, "f"), (7, "f"), (8, "f")]
    df = spark.createDataFrame(edges, "left bigint, right string")
    got = dict(bipartite_components(spark, df).collect())
    assert got == brute_components(edges)


def test_long_chain_is_one_component(spark):
    edges = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(spark, edges).agg(F.count("id"), F.max("component"), F.min("component")).first()
    assert tuple(found) == (3001, 0, 0)


def test_bound_with_components_brute_force(spark, sf001):
    links = tables.library_tables(spark, sf001).bib_record_item_record_link
    edges = [(r[0], r[1]) for r in links.select("bib_record_id", "item_record_id").collect()]
    components = brute_components(edges)
    bibs_in = defaultdict(set)
    items_in = defaultdict(set)
    for left, right in edges:
        bibs_in[components[left]].add(left)
        items_in[components[left]].add(right)
    expected = sorted((b, c, len(bibs_in[c]), len(items_in[c])) for b, c in components.items() if len(bibs_in[c]) >= 2)
    got = sorted(tuple(r) for r in clusters.bound_with_components(spark, sf001).collect())
    assert got == expected


def test_duplicate_clusters_brute_force(spark, sf001):
    from shelfspark.plans.holdings import bib_isbns, control_numbers
    bibs = {r[0] for r in tables.library_tables(spark, sf001).bib_record_property.select("bib_record_id").collect()}
    edges = []
    for bib, isbn_list in bib_isbns(spark, sf001).select("bib_record_id", "isbn_list").collect():
        edges += [(bib, "isbn:" + i) for i in isbn_list if bib in bibs]
    for bib, number in control_numbers(spark, sf001).select("bib_record_id", "control_number").collect():
        key = number.lstrip("0")
        if key and bib in bibs:
            edges.append((bib, "ocn:" + key))
    components = brute_components(edges)
    size = defaultdict(int)
    for comp in components.values():
        size[comp] += 1
    expected = sorted((b, c, size[c]) for b, c in components.items() if size[c] >= 2)
    got = sorted(tuple(r) for r in clusters.bib_duplicate_clusters(spark, sf001).collect())
    assert got == expected


def test_misra_gries_bound(spark):
    values = [1] * 500 + [2] * 300 + list(range(100, 1300))
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(4)
    est = dict(misra_gries(df, "k", 20).collect())
    n = len(values)
    for key, count in ((1, 500), (2, 300)):
        assert count - n / 21 <= est[key] <= count


def test_approx_trending_within_bounds(spark, sf001):
    exact = holds.recent_hold_counts(spark, sf001, AS_OF, min_holds=1).collect()
    counts = {r[0]: r[1] for r in exact}
    total = sum(counts.values())
    approx = holds.approx_trending_titles(spark, sf001, AS_OF).collect()
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    fiftieth = sorted(counts.values(), reverse=True)[49]
    listed = {r["bib_record_id"] for r in approx}
    for r in approx:
        assert abs(r["est_holds"] - counts[r["bib_record_id"]]) <= 0.005 * total
        assert counts[r["bib_record_id"]] >= fiftieth - 0.01 * total
    for bib, c in counts.items():
        if c > fiftieth + 0.01 * total:
            assert bib in listed


def test_approx_distinct_patrons_within_5_percent(spark, sf001):
    resolved = holds.hold_bib_resolution(spark, sf001).filter(F.col("bib_record_id").isNotNull())
    patrons = tables.library_tables(spark, sf001).holds.select(F.col("id").alias("hold_id"), "patron_record_id")
    exact = dict(resolved.join(patrons, "hold_id").groupBy("bib_record_id")
                 .agg(F.count_distinct("patron_record_id")).collect())
    est = dict(holds.approx_bib_distinct_patrons(spark, sf001).collect())
    assert set(est) == set(exact)
    for bib, n in exact.items():
        assert abs(est[bib] - n) <= 0.05 * n


def test_checkout_age_quantiles_rank_error(spark, sf001):
    t = tables.library_tables(spark, sf001)
    as_of = dt.datetime(2026, 1, 14, 12, tzinfo=dt.timezone.utc)
    ages = defaultdict(list)
    items = dict(t.item_record.select("id", "location_code").collect())
    for item, out in t.checkouts.select("item_record_id", "checkout_gmt").collect():
        if item in items:
            ages[items[item]].append((as_of - out.replace(tzinfo=dt.timezone.utc)).total_seconds() / 86400)
    for row in quality.approx_checkout_age_quantiles(spark, sf001, AS_OF).collect():
        values = sorted(ages[row["location_code"]])
        assert row["loans"] == len(values)
        for q, got in ((0.5, row["p50_days"]), (0.9, row["p90_days"])):
            rank = min(range(len(values)), key=lambda i: abs(values[i] - got))
            assert abs(values[rank] - got) < 1e-6
            assert abs(rank - q * (len(values) - 1)) <= 0.01 * len(values) + 1


def test_forecast_beats_last_week(spark, sf001):
    predicted = forecast.hold_demand_forecast(spark, sf001, AS_OF)
    actual = forecast.weekly_counts(spark, sf001, dt.date(2026, 1, 14), 1).select("bib_record_id", "w0", "w1")
    joined = predicted.join(actual, "bib_record_id", "left").fillna(0)
    errors = joined.agg(F.avg(F.abs(F.col("predicted_holds") - F.col("w0"))).alias("model"),
                        F.avg(F.abs(F.col("w1") - F.col("w0"))).alias("naive")).first()
    assert errors["model"] <= errors["naive"]
    assert joined.filter(F.col("predicted_holds") < 0).count() == 0


def test_table_load_report(spark, sf001):
    report = {r["table_name"]: r for r in tables.library_table_load(spark, sf001).collect()}
    assert len(report) == 12 and all(r["schema_ok"] for r in report.values())
    holds_table = spark.read.parquet(f"{sf001}/holds.parquet")
    assert report["holds"]["rows"] == holds_table.count()
    assert report["holds"]["repeated_rows"] == holds_table.count() - holds_table.distinct().count()
    assert report["record_metadata"]["repeated_keys"] == 0


def test_table_load_flags_schema_mismatch(spark, sf001, tmp_path):
    bad = tmp_path / "tables"
    bad.mkdir()
    import os
    for name in TABLE_NAMES:
        os.symlink(f"{sf001}/{name}.parquet", bad / f"{name}.parquet")
    os.remove(bad / "iii_user.parquet")
    spark.createDataFrame([("x", 1)], "name string, other int").write.parquet(str(bad / "iii_user.parquet"))
    report = {r["table_name"]: r for r in tables.table_load_report(spark, str(bad)).collect()}
    assert report["iii_user"]["schema_ok"] is False and report["iii_user"]["rows"] is None
