"""Groups of related titles found as connected components.

Duplicate bibs are linked through shared ISBNs or control numbers; bound-
with titles through copies they share.  Both are bipartite graphs (titles
on one side, shared keys or items on the other), so no pairs of titles are
ever enumerated: labels flow through the shared keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.isbn import control_number_key
from shelfspark.operators.graph import bipartite_components, component_sizes
from shelfspark.plans.holdings import control_number_rows, isbns_per_bib
from shelfspark.sources.tables import library_tables


def bib_duplicate_clusters(spark: SparkSession, source) -> DataFrame:
    """Bibs sharing an ISBN or a control number (leading zeros dropped), transitively."""
    tables = library_tables(spark, source)
    bibs = tables.bib_record_property.select("bib_record_id")
    isbn_keys = (isbns_per_bib(tables)
                 .select("bib_record_id", F.explode("isbn_list").alias("key"))
                 .select(F.col("bib_record_id").alias("left"), F.concat(F.lit("isbn:"), "key").alias("right")))
    number_keys = (control_number_rows(tables)
                   .select("bib_record_id", control_number_key(F.col("control_number")).alias("key"))
                   .filter(F.col("key").isNotNull())
                   .select(F.col("bib_record_id").alias("left"), F.concat(F.lit("ocn:"), "key").alias("right")))
    edges = (isbn_keys.unionByName(number_keys)
             .join(bibs.withColumnRenamed("bib_record_id", "left"), "left", "left_semi"))
    # Keys held by a single bib join nothing; dropping them first shrinks every round.
    shared = edges.groupBy("right").agg(F.count_distinct("left").alias("_bibs")).filter("_bibs > 1")
    edges = edges.join(shared.select("right"), "right", "left_semi")
    labels = component_sizes(bipartite_components(spark, edges), "cluster_size")
    return labels.filter(F.col("cluster_size") >= 2).select(
        F.col("left").alias("bib_record_id"), F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"))


def bound_with_components(spark: SparkSession, source) -> DataFrame:
    """Titles tied together through shared copies, traced through any number of links."""
    tables = library_tables(spark, source)
    links = (tables.bib_record_item_record_link
             .select(F.col("bib_record_id").alias("left"), F.col("item_record_id").alias("right")).distinct())
    # Only items on two or more bibs tie titles together; the others are leaves.
    shared = links.groupBy("right").agg(F.count(F.lit(1)).alias("_bibs")).filter("_bibs > 1")
    edges = links.join(shared.select("right"), "right", "left_semi")
    labels = component_sizes(bipartite_components(spark, edges), "bibs")
    items = (links.join(labels.select("left", "component"), "left")
             .groupBy("component").agg(F.count_distinct("right").alias("items")))
    return (labels.filter(F.col("bibs") >= 2).join(items, "component")
            .select(F.col("left").alias("bib_record_id"), F.col("component").alias("component_id"),
                    F.col("bibs").cast("bigint"), F.col("items").cast("bigint")))
