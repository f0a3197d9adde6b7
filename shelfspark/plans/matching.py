"""Matching title lists to the catalogue by the words of title and author.

Two texts are similar if they share enough of their distinct words.  Texts that
reach a similarity must share one of their few rarest words, so candidates meet by
a rare title word together with a rare author word, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.5


def words(text: Column) -> Column:
    """The distinct runs of letters, marks and digits of a text, in lower case; none for a null text."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def similarity(one: Column, other: Column) -> Column:
    """Words in both divided by the words in at least one; 0 without any."""
    shared = F.size(F.array_intersect(one, other))
    return F.when(shared > 0, shared / (F.size(one) + F.size(other) - shared)).otherwise(F.lit(0.0))


def _keyed(rows: DataFrame, rare: dict[str, DataFrame], min_similarity: float) -> DataFrame:
    """``(id, title, author, title_key, author_key)``: each text under its rarest words.

    Of n words, a similar text must share one of the rarest n - ceil(s n) + 1.
    """
    keyed = rows
    for name in ("title", "author"):
        ranked = (rows.select("id", F.explode(name).alias("word")).join(rare[name], "word", "left")
                  .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))["word"]
                                     .alias("ranked")))
        size = F.size("ranked")
        prefix = F.slice("ranked", F.lit(1), (size - F.ceil(min_similarity * size - 1e-9) + 1).cast("int"))
        keyed = keyed.join(ranked.select("id", prefix.alias(f"{name}_keys")), "id")
    return (keyed.withColumn("title_key", F.explode("title_keys")).withColumn("author_key", F.explode("author_keys"))
            .drop("title_keys", "author_keys"))


def match_titles(lines: DataFrame, catalogue: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Each line of a title list with the catalogue titles it matches.

    ``lines`` has a unique line_id, title and author; ``catalogue`` a unique
    bib_record_id, best_title and best_author.  A match needs both similarities
    to reach ``min_similarity``, which is above 0.  A line without a match comes
    back once, with nulls.
    """
    texts = [lines.select(F.col("line_id").alias("id"), words(F.col("title")).alias("title"), words(F.col("author")).alias("author")),
             catalogue.select(F.col("bib_record_id").alias("id"), words(F.col("best_title")).alias("title"),
                              words(F.col("best_author")).alias("author"))]
    rare = {name: texts[1].select(F.explode(name).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            for name in ("title", "author")}
    wanted, held = (_keyed(rows, rare, min_similarity) for rows in texts)
    held = held.select(F.col("id").alias("bib_record_id"), F.col("title").alias("held_title"), F.col("author").alias("held_author"),
                       "title_key", "author_key")
    matches = (wanted.join(held, ["title_key", "author_key"])
               .select(F.col("id").alias("line_id"), "bib_record_id",
                       similarity(F.col("title"), F.col("held_title")).alias("title_similarity"),
                       similarity(F.col("author"), F.col("held_author")).alias("author_similarity"))
               .filter(F.least("title_similarity", "author_similarity") >= min_similarity).distinct())
    return lines.select("line_id").join(matches, "line_id", "left")
