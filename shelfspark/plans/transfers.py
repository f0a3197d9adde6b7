"""Copies for the holds on the pull list, chosen so that as few as possible travel.

Each copy serves one of the records it can fill holds on, and within a record
copies go to holds at their own location first.  So only copies linked to several
wanted titles leave a choice.  From the choices of the pull list, copies are moved
to other titles along chains that save a journey, until no such chain is left; the
number of journeys is then the least possible, as in any flow of least cost.

Chains are found for all titles at once by relaxing shortest paths, one join a step,
over counts per record and location.  So a title with very many holds is a few rows,
and titles tied together through any number of copies never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.relational import numbered_in_groups, union_all
from shelfspark.plans.queues import available_copies, copies_given_out
from shelfspark.session import checkpoint_root
from shelfspark.sources.tables import library_tables

# Cost of a chain whose first record has no copy to spare: only a ring back to it can help.
NO_SPARE = 1 << 30

# Steps of the search between two looks at what it found.
STEPS = 3


def _place(record: str, location: str, none: str = "nowhere") -> Column:
    """Names a record's copies or holds at one location."""
    return F.concat(F.col(record).cast("string"), F.coalesce(F.concat(F.lit(" at "), location), F.lit(f" {none}")))


def _arcs(movable: DataFrame, options: DataFrame, stock: DataFrame) -> DataFrame:
    """``(source, target, journeys, item_record_id, moves_to)``: where a copy too many can go, and journeys that adds.

    At a place it joins the copies of the record, which saves a journey if a
    hold there lacks a copy, or a copy goes on to another record.  A record
    with one too many gives up a copy that can move.
    """
    still = [F.lit(None).cast("bigint").alias(c) for c in ("item_record_id", "moves_to")]
    record = F.col("record_id").cast("string")
    joins = stock.select(F.col("place").alias("source"), record.alias("target"),
                         F.when(F.col("copies") < F.col("holds"), -1).otherwise(0).alias("journeys"), *still)
    gives = stock.join(movable, "place", "left_semi").select(
        record.alias("source"), F.col("place").alias("target"),
        F.when(F.col("copies") <= F.col("holds"), 1).otherwise(0).alias("journeys"), *still)
    moves = (movable.join(options.select("item_record_id", F.col("record_id").alias("moves_to")), "item_record_id")
             .filter(F.col("moves_to") != F.col("record_id"))
             .groupBy(F.col("place").alias("source"), _place("moves_to", "location_code").alias("target"), "moves_to")
             .agg(F.min("item_record_id").alias("item_record_id")).withColumn("journeys", F.lit(0)))
    return union_all([joins, gives, moves])


def _step(chains: DataFrame, arcs: DataFrame) -> DataFrame:
    """The cheapest chain to each node, by one arc more; a chain that meets itself is a ring and ends there."""
    further = chains.filter(~F.col("ring")).join(arcs, F.col("node") == F.col("source")).select(
        F.col("target").alias("node"), (F.col("cost") + F.col("journeys")).alias("cost"),
        F.array_contains("path.node", F.col("target")).alias("ring"),
        F.concat("path", F.array(F.struct(F.col("target").alias("node"), "item_record_id", "moves_to"))).alias("path"))
    best = F.min(F.struct("cost", F.size("path").alias("length"), "ring", "path")).alias("best")
    return (chains.unionByName(further).groupBy("node").agg(best)
            .select("node", "best.cost", "best.ring", "best.path"))


def _apart(found: DataFrame) -> DataFrame:
    """``(item_record_id, moves_to)`` of chains that share no node, so that all can be carried out at once."""
    start = F.when(F.col("ring"), F.array_position("path.node", F.col("node"))).otherwise(1).cast("int")
    chains = found.select("node", F.slice("path", start, F.size("path")).alias("path"),
                          F.struct(F.xxhash64("node"), "node").alias("turn"))
    visits = chains.select("node", "turn", F.explode("path.node").alias("visited"))
    first = visits.groupBy("visited").agg(F.min("turn").alias("first"))
    later = visits.join(first, "visited").filter(F.col("turn") != F.col("first"))
    # The first node of a ring was reached from outside it.
    return (chains.join(later, "node", "left_anti").select(F.explode(F.slice("path", 2, F.size("path"))).alias("step"))
            .select("step.item_record_id", "step.moves_to").filter(F.col("moves_to").isNotNull()))


def _improved(copies: DataFrame, options: DataFrame, base: DataFrame) -> DataFrame | None:
    """``copies`` after moves that save journeys; None if there are none to save."""
    movable = copies.withColumn("place", _place("record_id", "location_code"))
    now = movable.groupBy("record_id", "place").agg(F.count(F.lit(1)).alias("copies")).withColumn("holds", F.lit(0))
    stock = (base.unionByName(now).groupBy("record_id", "place")
             .agg(F.sum("copies").alias("copies"), F.sum("holds").alias("holds"))).checkpoint()
    arcs = _arcs(movable, options, stock).checkpoint()
    spare = F.sum("copies") > F.sum("holds")
    records = stock.groupBy(F.col("record_id").cast("string").alias("node")).agg(
        F.when(spare, 0).otherwise(NO_SPARE).cast("bigint").alias("cost"))
    nodes = records.unionByName(stock.select(F.col("place").alias("node"), F.lit(NO_SPARE).cast("bigint").alias("cost")))
    none = F.lit(None).cast("bigint")
    chains = nodes.select("node", "cost", F.lit(False).alias("ring"), F.array(F.struct(
        "node", none.alias("item_record_id"), none.alias("moves_to"))).alias("path"))
    # Costs below zero are reached at a record only by chains that start at a spare copy.
    saves = F.col("ring") | ((F.col("cost") < 0) & ~F.contains("node", F.lit(" ")))
    total = None
    while True:
        for _ in range(STEPS):
            chains = _step(chains, arcs)
        chains = chains.checkpoint()
        found, cost = chains.agg(F.max(saves), F.sum("cost")).first()
        if found:
            moves = _apart(chains.filter(saves))
            return (copies.join(moves, "item_record_id", "left")
                    .select("item_record_id", "location_code", F.coalesce("moves_to", "record_id").alias("record_id"))
                    .checkpoint())
        if cost == total:  # no chain became cheaper: these are the shortest
            return None
        total = cost


def choose_records(holds: DataFrame, copies: DataFrame, options: DataFrame) -> DataFrame:
    """``copies`` with the ``record_id`` each serves changed so that the fewest must travel.

    ``holds(record_id, pickup_location_code)`` must all be served by
    ``copies(item_record_id, location_code, record_id)`` as given;
    ``options(item_record_id, record_id)`` are the records each copy can serve.
    """
    several = options.groupBy("item_record_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    options = options.join(several, "item_record_id", "left_semi").select("item_record_id", "record_id").checkpoint()
    fixed = copies.join(options, "item_record_id", "left_anti")
    shared = copies.join(options, "item_record_id", "left_semi").checkpoint()
    # Every place that a copy can move to, with the copies that stay and the holds of the same records.
    targets = options.join(shared.select("item_record_id", "location_code"), "item_record_id")
    count = F.count(F.lit(1))
    base = union_all([
        targets.select("record_id", _place("record_id", "location_code").alias("place")).distinct()
        .select("*", F.lit(0).alias("copies"), F.lit(0).alias("holds")),
        fixed.join(options, "record_id", "left_semi")
        .groupBy("record_id", _place("record_id", "location_code").alias("place"))
        .agg(count.alias("copies"), F.lit(0).alias("holds")),
        holds.join(options, "record_id", "left_semi")
        .groupBy("record_id", _place("record_id", "pickup_location_code", "anywhere").alias("place"))
        .agg(F.lit(0).alias("copies"), count.alias("holds")),
    ]).checkpoint()
    better = shared
    while better is not None:
        shared, better = better, _improved(better, options, base)
    return fixed.unionByName(shared)


def _served(holds: DataFrame, copies: DataFrame, group: str) -> DataFrame:
    """Holds and copies of the same ``group``, one to one until either runs out."""
    copies = numbered_in_groups(copies.select("item_record_id", "location_code", group), group, ["item_record_id"])
    holds = numbered_in_groups(holds.select("hold_id", "pickup_location_code", group), group, ["hold_id"])
    return (holds.drop("size").join(copies.drop("size"), [group, "number"])
            .select("hold_id", "pickup_location_code", "item_record_id", "location_code"))


def hold_delivery_plan(spark: SparkSession, source) -> DataFrame:
    """One copy for each hold on the pull list, so that the fewest copies travel to another location.

    Any available copy of a wanted title can be chosen, also one that the pull
    list leaves on the shelf.  A copy without a location always travels.
    """
    checkpoint_root(spark)
    tables = library_tables(spark, source)
    given = copies_given_out(tables).select("item_record_id", "location_code", "hold_id", "pickup_location_code",
                                            "record_id").checkpoint()
    asked_for = F.col("record_id") == F.col("item_record_id")
    own = given.filter(asked_for)  # a hold on one copy takes that copy
    holds = given.filter(~asked_for)
    links = tables.bib_record_item_record_link.select("item_record_id", F.col("bib_record_id").alias("record_id"))
    options = (links.join(holds, "record_id", "left_semi").distinct().join(own, "item_record_id", "left_anti")
               .join(available_copies(tables).drop("barcode"), "item_record_id").checkpoint())
    copies = (options.groupBy("item_record_id", "location_code").agg(F.min("record_id").alias("smallest"))
              .join(holds.select("item_record_id", F.col("record_id").alias("listed")), "item_record_id", "left")
              .select("item_record_id", "location_code", F.coalesce("listed", "smallest").alias("record_id")))
    copies = choose_records(holds, copies, options).checkpoint()

    at_home = _served(holds.withColumn("place", _place("record_id", "pickup_location_code", "anywhere")),
                      copies.withColumn("place", _place("record_id", "location_code")), "place").checkpoint()
    others = _served(holds.join(at_home, "hold_id", "left_anti"), copies.join(at_home, "item_record_id", "left_anti"),
                     "record_id")
    local = F.coalesce(F.col("location_code") == F.col("pickup_location_code"), F.lit(False))
    return (union_all([own.select(*at_home.columns), at_home, others])
            .select("hold_id", "pickup_location_code", "item_record_id", "location_code", (~local).alias("travels")))
