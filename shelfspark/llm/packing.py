"""Packing documents into training sequences by the best-two-fit rule.

Documents become token ids with a separator after each; only documents longer
than a sequence are cut, into full sequences and one shorter piece at the start.
Full pieces need no partner.  The others are dealt into groups of some ten
thousand, which lose at most one partly filled sequence each and are packed in
parallel.

A sequence is filled greedily with the longest pieces that fit.  If room is
left, its smallest piece gives way to the two waiting pieces that fill the
wider gap best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches
from shelfspark.llm.tokens import part_encoder, tokenizer_file
from shelfspark.session import checkpoint_root

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

# Pieces packed together by one task.
GROUP_PIECES = 16_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(ids: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of each piece of four-byte ids; all but the first are full."""
    n = len(ids) // 4
    end = n % size or min(n, size)
    start = 0
    while start < n:
        yield start, end
        start, end = end, end + size


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document, with their ids if asked for (four bytes each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = part_encoder(vocabulary)
        separator = SEPARATOR_ID.to_bytes(4, "little")
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in out.names}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + separator
                for piece, (start, end) in enumerate(cut(ids, size)):
                    part = ids[4 * start:4 * end]
                    values = (doc_id, piece, start, end - start, zlib.crc32(part), part)
                    for column, value in zip(rows.values(), values):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(rows, schema=out)

    out = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())] + ([("ids", pa.binary())] if with_ids else []))
    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .transform(map_batches, run, PIECES + (", ids binary" if with_ids else "")))


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; every length is 1 to ``size``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=size + 1)
    first = np.concatenate(([0], np.cumsum(counts)))  # where each length begins in order
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    waiting = len(lengths)
    number = 0
    while waiting:
        present = np.flatnonzero(counts)
        taken, gap = [], size
        while len(fit := present[:np.searchsorted(present, gap, side="right")]):
            longest = int(fit[-1])
            taken.append(longest)
            counts[longest] -= 1
            gap -= longest
            present = fit if counts[longest] else fit[:-1]
        if gap and len(present := np.flatnonzero(counts)):
            room = gap + taken[-1]
            small = present[:np.searchsorted(present, room // 2, side="right")]
            if len(small):
                partner = present[np.searchsorted(present, room - small, side="right") - 1]
                sums = small + partner
                sums[(partner == small) & (counts[small] < 2)] = 0
                best = int(sums.argmax())
                if sums[best] > taken[-1]:
                    counts[taken.pop()] += 1
                    pair = [int(partner[best]), int(small[best])]
                    for length in pair:
                        counts[length] -= 1
                    taken += pair
        at = 0
        for length in taken:
            piece = order[first[length]]
            first[length] += 1
            sequence[piece], offset[piece] = number, at
            at += length
        waiting -= len(taken)
        number += 1
    return sequence, offset


def pack(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``size``.

    Repeated rows are packed like any others.
    """
    checkpoint_root(spark)
    pieces = pieces.withColumn("row_number", F.monotonically_increasing_id()).checkpoint()
    full = F.col("length") == size
    groups = max(1, round(pieces.filter(~full).count() / GROUP_PIECES))
    alone = pieces.filter(full).select("*", (-1 - F.col("row_number")).alias("sequence_id"),
                                       F.lit(0).cast("bigint").alias("offset"))
    group = F.pmod(F.xxhash64("row_number"), F.lit(groups)).alias("group")
    shared = pieces.filter(~full)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_number")
        sequence, offset = best_two_fit(table["length"].to_numpy(), size)
        sequence += table["group"][0].as_py() << 32
        return (table.drop_columns("group").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    packed = shared.select("*", group).groupBy("group").applyInArrow(run, alone.schema)
    return alone.unionByName(packed).drop("row_number")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the ids of each sequence, from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda a, part: F.concat(a, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies; a null text is an empty document."""
    return pack(spark, token_pieces(docs, vocabulary or tokenizer_file()))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of the table ``documents``."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
