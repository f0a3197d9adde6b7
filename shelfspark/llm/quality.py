"""Quality rules: a table of thresholds compiled into one Spark projection.

All measures of a text come from one expression over its words and lines, so
Spark reads and cuts each text once, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish prose.
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with "
    "au aux avec dans de des du elle en est et la le les ne par pas pour que qui sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "como con del el es las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between the limits; a missing limit is open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("mean_word_length", at_least=2, at_most=12),
    Rule("symbols_per_word", at_most=0.1),
    Rule("stop_word_share", at_least=0.05),
    Rule("repeated_line_share", at_most=0.5),
    Rule("closed_line_share", at_least=0.1),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    Windows are compared by 64-bit hash.  Sorting them puts equal ones side by
    side, so the cost grows little faster than the text.
    """

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(
            F.transform(s, lambda x, j: F.when(x["h"].eqNullSafe(F.get(s, j - 1)["h"]) |
                                               x["h"].eqNullSafe(F.get(s, j + 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(repeated), start, lambda a, i: F.struct(
            (a["n"] + i + width - F.greatest(i, a["end"])).alias("n"), (i + width).alias("end")), lambda a: a["n"])

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(width)])

    windows = F.when(F.size(words) >= width, F.transform(F.sequence(F.lit(0), F.size(words) - width), window_hash))
    return F.coalesce(let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of all counts and ratios of ``text``; null counts as empty.

    Ratios of a text without words are zero.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def of(t: Column, words: Column, lines: Column) -> Column:
        n = F.size(words)
        word_chars = F.length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", ""))
        symbols = F.length(t) - F.length(F.translate(t, SYMBOLS, ""))
        stops = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        closed = F.size(F.filter(lines, lambda x: x.rlike(r"[.!?:;…\"”»)][\x20\x09-\x0D]*$")))
        return let(F.struct(
            n.cast("bigint").alias("n_words"), word_chars.cast("bigint").alias("word_chars"),
            symbols.cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated_window_words(words).cast("bigint").alias("n_repeat_words"),
            stops.alias("stops"), closed.alias("closed"), F.size(lines).alias("lines")), lambda m: F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            ratio(m["word_chars"], m["n_words"]).alias("mean_word_length"),
            ratio(m["n_symbols"], m["n_words"]).alias("symbols_per_word"),
            ratio(m["stops"], m["n_words"]).alias("stop_word_share"),
            ratio(m["n_dup_lines"], m["lines"]).alias("repeated_line_share"),
            ratio(m["closed"], m["lines"]).alias("closed_line_share")))

    def of_words(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
        return let(F.struct(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("w"), lines.alias("l")),
                   lambda cut: of(t, cut["w"], cut["l"]))

    return let(text, of_words)


def base_failed(m: Column) -> Column:
    """Too short, or over half of the words lie in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def passes(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True if the measures ``m`` keep to the base limits and to all ``rules``."""
    verdict = ~base_failed(m)
    for rule in rules:
        if rule.at_least is not None:
            verdict = verdict & (m[rule.measure] >= rule.at_least)
        if rule.at_most is not None:
            verdict = verdict & (m[rule.measure] <= rule.at_most)
    return verdict


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes; columns stay as they are."""
    return docs.filter(let(measures(F.col(text_col)), lambda m: passes(m, rules)))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: its id, all measures, ``base_failed`` and ``kept``."""
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m"))
    m = F.col("m")
    return measured.select("doc_id", "m.*", base_failed(m).alias("base_failed"), passes(m, rules).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of the table ``documents``."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
