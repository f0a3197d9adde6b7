"""Spelling variants: words one edit apart, each pointed to its more usual form.

Two words that differ by one edit agree in their first or in their last half.
So all words are sorted twice, as they are and reversed, into ranges that share
half a word, and every range is searched on its own.

Within a range, a word runs down the sorted list with a banded edit matrix.  The
rows for what a word of the list shares with the one before are kept, and where
a shared beginning already costs more than one edit, all words with it are
skipped at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches
from shelfspark.session import checkpoint_root

MIN_LENGTH, MIN_COUNT = 6, 5

# A form must be so many times as frequent as the word it stands for.
FORM_RATIO = 5

# Words counted in a task before it hands them on.
COUNTED_AT_ONCE = 1_000_000

# Words of ranges that a task searches, about.
TASK_WORDS = 60_000

# Words of a range that are searched together; larger ranges are cut into blocks that meet pairwise.
RANGE_WORDS = 4000

# Letters of words: A-Z in lower case and Latin-1 from U+00C0 on; all else separates words.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` letters occurs in whole texts; null texts have none."""

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        long = [word for word in counts if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in long], pa.string()),
                                           pa.array([counts[word] for word in long], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    counted = docs.select(F.col(text_col).cast("string")).transform(map_batches, run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_pairs(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Places of all pairs of ``words`` that are one edit apart.

    ``words`` are sorted, distinct and agree in their first ``shared`` characters.
    """
    same = [shared, *[shared + len(commonprefix((a[shared:], b[shared:]))) for a, b in zip(words, words[1:])]]
    for i, word in enumerate(words[:-1]):
        letters, size, j = word + "\0\0", len(word), i + 1
        # rows[r] holds the edits from the first r characters of a listed word to the first r - 1, r and r + 1 of this one
        rows = [(1, 0, 1)] * (same[j] + 1)
        while j < len(words):
            other = words[j]
            del rows[same[j] + 1:]
            before, here, after = rows[-1]
            for r in range(len(rows), len(other) + 1):
                letter = other[r - 1]
                before, here, after = (
                    min(before + (r < 2 or letter != letters[r - 2]), here + 1),
                    here + (letter != letters[r - 1]) if r <= size else 2, after)
                here = min(here, after + 1, before + 1)
                after = min(after + (letter != letters[r]), here + 1) if r < size else 2
                if before > 1 and here > 1 and after > 1:
                    j = bisect_left(words, other[:r] + "\U0010ffff", j + 1)
                    break
                rows.append((before, here, after))
            else:
                if abs(size - len(other)) < 2 and rows[-1][size - len(other) + 1] == 1:
                    yield i, j
                j += 1


def _ranges(words: DataFrame, min_length: int) -> DataFrame:
    """``(half, shared, shorter, text, n)``: every word in the ranges where it can meet a neighbour.

    A word of n characters is the shorter one (or as long) in ranges of length n
    and the longer one in those of length n - 1.
    """

    def range_of(side: str, text: Column, shorter: Column) -> Column:
        shared = F.floor(shorter / 2) if side == "first" else shorter - F.floor(shorter / 2)
        return F.struct(F.concat(F.lit(side), shorter.cast("string"), F.lit(" "), F.substring(text, F.lit(1), shared.cast("int")))
                        .alias("half"), shared.cast("int").alias("shared"), shorter.alias("shorter"), text.alias("text"))

    length = F.length("word")
    places = [range_of(side, text, shorter) for side, text in (("first", F.col("word")), ("last", F.reverse("word")))
              for shorter in (length, length - 1)]
    return words.select("n", F.explode(F.array(*places)).alias("r")).select("r.*", "n").filter(F.col("shorter") >= min_length)


def neighbours(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n_near, near_n, near)`` for the words of ``words(word, n)`` that have neighbours one edit away.

    ``near`` is the most frequent neighbour, of equally frequent ones the first in
    code-point order, and ``near_n`` its count.  Words are distinct and not shorter than ``min_length``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for (half, low, high), part in groupby(rows, key=lambda row: row[:3]):
            _, _, _, shared, shorter, texts, counts, blocks = (list(c) for c in zip(*part))
            backward, found = half.startswith("last"), defaultdict(list)
            for i, j in one_edit_pairs(texts, shared[0]):
                a, b = texts[i], texts[j]
                if min(len(a), len(b)) != shorter[0] or low != high and blocks[i] == blocks[j]:
                    continue  # found in another range or block
                half_size = shorter[0] // 2
                if backward and half_size and a[-half_size:] == b[-half_size:]:
                    continue  # they share their first halves too
                found[i].append((-counts[j], b[::-1] if backward else b))
                found[j].append((-counts[i], a[::-1] if backward else a))
            if found:
                best = [min(near) for near in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([texts[i][::-1] if backward else texts[i] for i in found]),
                     pa.array(map(len, found.values()), pa.int64()), pa.array([-n for n, _ in best], pa.int64()),
                     pa.array([word for _, word in best])], ["word", "n_near", "near_n", "near"])

    tasks = 1 + 4 * words.count() // TASK_WORDS  # the work grows with the words, not with their few bytes
    ranges = _ranges(words, min_length)
    large = (ranges.groupBy("half").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > RANGE_WORDS)
             .select("half", F.ceil(F.col("size") / RANGE_WORDS).cast("int").alias("blocks")))
    dealt = ranges.join(large, "half", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = (dealt.withColumn("block", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("half", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                     "shared", "shorter", "text", "n", "block"))
    found = (dealt.repartition(tasks, "half", "low", "high").sortWithinPartitions("half", "low", "high", "text")
             .transform(map_batches, run, "word string, n_near bigint, near_n bigint, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``forms(word, form)``: where following the forms ends.  Forms make no circles."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # each round doubles the steps that are followed at once
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                         F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(spark: SparkSession, words: DataFrame, min_length: int = MIN_LENGTH,
                   ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``.

    ``form`` is the most frequent word one edit away, if it occurs at least ``ratio``
    times as often; ``root`` is where following the forms ends, the word itself
    without one.  ``n_near`` counts all words one edit away.
    """
    checkpoint_root(spark)
    words = words.select("word", "n").checkpoint()
    form = F.col("near_n") >= ratio * F.col("n")
    near = (words.join(neighbours(words, min_length), "word", "left")
            .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                    F.when(form, F.col("near")).alias("form"), F.when(form, F.col("near_n")).alias("form_n")).checkpoint())
    roots = last_forms(near.filter("form is not null").select("word", "form"))
    return (near.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_variants(spark: SparkSession, docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      text_col: str = "text") -> DataFrame:
    """Spelling variants among the words of ``docs`` that are long and frequent enough, as ``group_variants`` gives them.

    Words are runs of Latin letters, A-Z in lower case.  Repeated rows count each time.
    """
    words = count_words(docs, min_length, text_col).filter(F.col("n") >= min_count)
    return group_variants(spark, words, min_length)
