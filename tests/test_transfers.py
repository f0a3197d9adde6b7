"""The delivery plan against the least number of journeys found by trying all choices."""

from __future__ import annotations

import datetime as dt
from functools import cache

import numpy as np

from shelfspark.plans import queues, transfers
from shelfspark.sources.schema import TABLE_SCHEMAS
from shelfspark.sources.tables import LibraryTables, library_tables


def small_library(spark, groups: int, seed: int) -> LibraryTables:
    """Made-up titles in groups of up to four that share some of their copies."""
    rng = np.random.default_rng(seed)
    rows = {name: [] for name in ("item_record", "holds", "bib_record_item_record_link", "checkouts",
                                  "bib_record_property")}
    for group in range(groups):
        bibs = [group * 100 + b for b in range(rng.integers(1, 5))]
        items = [group * 100 + 50 + i for i in range(rng.integers(1, 9))]
        for item in items:
            rows["item_record"].append({"id": item, "item_status_code": "-" if rng.random() < 0.9 else "m",
                                        "location_code": rng.choice(["east", "west", "mill", None])})
            for bib in rng.choice(bibs, rng.integers(0, min(3, len(bibs)) + 1), replace=False):
                rows["bib_record_item_record_link"] += [{"bib_record_id": int(bib), "item_record_id": item}] * 2
        for hold in range(rng.integers(0, 8)):
            record = int(rng.choice(bibs if rng.random() < 0.9 else items))
            rows["holds"] += [{"id": group * 100 + hold, "record_id": record, "status": "0", "is_frozen": False,
                               "placed_gmt": dt.datetime(2026, 1, int(rng.integers(1, 9))),
                               "pickup_location_code": str(rng.choice(["east", "west", "mill"]))}] * 2

    def read(name):
        fields = TABLE_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows[name]], TABLE_SCHEMAS[name])

    return LibraryTables(spark, read, "made-up library")


def least_journeys(holds: list, copies: dict, bibs_of: dict) -> int:
    """Tries every copy for every hold."""
    @cache
    def rest(at: int, used: frozenset) -> float:
        if at == len(holds):
            return 0
        _, record, pickup = holds[at]
        return min((rest(at + 1, used | {c}) + (place != pickup) for c, place in copies.items()
                    if c not in used and (c == record or record in bibs_of.get(c, ()))), default=float("inf"))
    return rest(0, frozenset())


def check_plan(spark, tables) -> tuple[int, int]:
    """Checks that the plan is allowed; returns its journeys and those of the pull list."""
    pulled = {r["hold_id"]: r for r in queues.hold_pull_list(spark, tables).collect()}
    plan = transfers.hold_delivery_plan(spark, tables).collect()
    records = {r["id"]: r["record_id"] for r in tables.holds.collect()}
    places = {r["item_record_id"]: r["location_code"] for r in queues.available_copies(tables).collect()}
    links = {tuple(r) for r in tables.bib_record_item_record_link.select("bib_record_id", "item_record_id").collect()}
    assert sorted(r["hold_id"] for r in plan) == sorted(pulled)
    assert len({r["item_record_id"] for r in plan}) == len(plan)
    for r in plan:
        record, copy = records[r["hold_id"]], r["item_record_id"]
        assert record == copy or (record, copy) in links
        assert r["location_code"] == places[copy]
        assert r["travels"] == (places[copy] != r["pickup_location_code"])
    return sum(r["travels"] for r in plan), sum(r["location_code"] != r["pickup_location_code"] for r in pulled.values())


def test_plan_has_the_fewest_journeys(spark):
    tables = small_library(spark, groups=150, seed=4)
    found, listed = check_plan(spark, tables)
    bibs_of, copies, holds = {}, {}, {}
    for r in tables.bib_record_item_record_link.collect():
        bibs_of.setdefault(r["item_record_id"], set()).add(r["bib_record_id"])
    for r in queues.available_copies(tables).collect():
        copies.setdefault(r["item_record_id"] // 100, {})[r["item_record_id"]] = r["location_code"]
    records = {r["id"]: r["record_id"] for r in tables.holds.collect()}
    for r in queues.hold_pull_list(spark, tables).collect():
        holds.setdefault(r["hold_id"] // 100, []).append((r["hold_id"], records[r["hold_id"]], r["pickup_location_code"]))
    assert found == sum(least_journeys(h, copies[group], bibs_of) for group, h in holds.items()) < listed


def test_plan_of_the_library_is_allowed(spark, sf001):
    found, listed = check_plan(spark, library_tables(spark, sf001))
    assert found < listed
