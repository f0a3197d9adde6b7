"""Aligning two tokenizers: which ids of one stand for which ids of the other.

A byte-level vocabulary (A) and a SentencePiece model (B) cut the same bytes
differently.  Tokens link where their bytes overlap, and places where tokens of
both end cut a text into groups.  How many documents hold a pair of ids linked
tells which links are typical.

Distinct pairs get numbers from a minimal perfect hash function, so counts are
plain arrays without gaps.  Every task counts its documents, the arrays are summed
in a tree, and the keys are kept beside them to verify each look-up.  A second
pass aligns the documents again and looks their pairs up.  Everything is kept in
segments by the A id, and no segment can hold more pairs than the vocabularies allow.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm.pieces import SPACE, model_file
from shelfspark.llm.secrets import WORD_PATTERN
from shelfspark.llm.tasks import map_batches
from shelfspark.llm.tokens import byte_letters, tokenizer_file
from shelfspark.session import checkpoint_root

SEGMENTS = 64

# Tables that are summed together at each level of the tree.
FAN_IN = 64

# Bounds of what a worker keeps: characters of known parts, and pairs counted before they are handed on.
KNOWN_CHARACTERS, COUNTED_PAIRS = 6_000_000, 2_000_000

# Neither tokenizer merges across a single space between two words, so texts are cut there.
_BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1``.

    Each level is an array of twice as many bits as keys are left.  A key alone at
    its bit is placed there, the others go on to the next level.  The number of a
    key is the number of set bits before its own.
    """

    def __init__(self, levels: Sequence[bytes]):
        self._levels, before = [], 0
        for level in levels:
            bits = np.frombuffer(level, "<u8")
            ranks = before + np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self._levels.append((bits, ranks[:-1].astype(np.uint32)))
            before = int(ranks[-1])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level << 40 | 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed >> np.uint64(32)) % np.uint64(bits)

    @classmethod
    def build(cls, keys: np.ndarray) -> list[bytes]:
        """The levels for distinct ``keys``."""
        levels = []
        while len(keys):
            size = 64 * -(-2 * len(keys) // 64)
            slots = cls._slots(keys, len(levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            keys = keys[~alone[slots]]
        return levels

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; any number for a key that was not there, -1 if none is left."""
        numbers, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(self._levels):
            slots = self._slots(keys[left], level, 64 * len(bits))
            word, bit = bits[slots >> np.uint64(6)], slots & np.uint64(63)
            placed = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[placed]] = (ranks[slots >> np.uint64(6)] + below)[placed]
            left = left[~placed]
        return numbers


class PairCounts:
    """How many documents hold each pair linked, and whether no pair of the same A id has more."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self._segments = {r["segment"]: (PerfectHash(r["levels"]), np.frombuffer(r["keys"], "<u4"),
                                         np.frombuffer(r["counts"], "<i8"), np.frombuffer(r["best"], bool))
                          for r in parquet.read_table(place, filesystem=system).to_pylist()}

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(count, best)`` of each pair; zero for pairs that were not counted, as the kept keys tell."""
        counts, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        segments = _segment(pairs)
        order = np.argsort(segments, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(segments[order])) + 1) if len(order) else ():
            if segment := self._segments.get(int(segments[at[0]])):
                number_of, keys, held, highest = segment
                numbers = number_of(pairs[at])
                known = keys[numbers] == pairs[at]
                counts[at], best[at] = np.where(known, held[numbers], 0), known & highest[numbers]
        return counts, best


def _segment(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint32(16)) % np.uint32(SEGMENTS)


class Parts(dict):
    """Alignments of text parts by number: sums of tokens, groups and links, the groups as text, and the linked pairs."""

    def __init__(self, vocabulary: str, model: str, counts: PairCounts | None):
        super().__init__()
        a, self._b, self._counts = Tokenizer.from_file(vocabulary), sentencepiece.SentencePieceProcessor(model_file=model), counts
        if a.get_vocab_size() > 1 << 16 or self._b.get_piece_size() > 1 << 16:
            raise ValueError("ids of both vocabularies must fit two bytes")
        letters = {letter: byte for byte, letter in byte_letters().items()}
        special = {token.content for token in a.get_added_tokens_decoder().values()}
        a_bytes = {bytes(map(letters.__getitem__, token)): i for token, i in a.get_vocab().items() if token not in special}
        # The ids of a byte-level vocabulary are in the order of its merges, which is all that this faster encoder needs.
        self._a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=a_bytes, special_tokens={})
        self._a_sizes = np.zeros(1 << 16, dtype=np.int64)
        self._a_sizes[list(a_bytes.values())] = list(map(len, a_bytes))
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
                         for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        self._written = [f"{i}{end}" for end in ",|,;" for i in range(1 << 16)] if counts else []
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.pairs: list[tuple[int, ...]] = []
        self.groups: list[str] = []
        self._sums = [array("q") for _ in range(7)]  # whether it differs from the text, then what ``sums`` returns
        self._new: list[str] = []
        self._held = 0

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self._new.append(part)
        self._held += len(part)
        return number

    def numbers(self, texts: Sequence[str | None]) -> list[list[int]]:
        """The part numbers of each text."""
        if self._held > KNOWN_CHARACTERS:
            self.forget()
        found = [list(map(self.__getitem__, _BETWEEN_WORDS.split(text))) if text else [] for text in texts]
        if self._new:
            self._learn(self._new)
            self._new = []
        return found

    def _learn(self, parts: list[str]) -> None:
        """Aligns new parts, all at once: their bytes lie in a row, and every end of a token ends a link."""
        a, b = [self._a.encode_ordinary(" " + part) for part in parts], self._b.encode(parts, num_threads=1)
        spelled = [b" " + part.encode() for part in parts]
        differs = [b"".join(map(self._b_bytes.__getitem__, ids)) != part for ids, part in zip(b, spelled)]
        if any(differs):
            a, b, spelled = [[x if not d else x[:0] for d, x in zip(differs, side)] for side in (a, b, spelled)]
        a_count, b_count = (np.fromiter(map(len, side), np.int64, len(parts)) for side in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a, a_count), (b, b_count)))
        a_ends, b_ends = np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids])
        part_ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(parts)))
        ends = np.zeros((2, part_ends[-1] + 1), dtype=bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        link_ends, group_ends = np.flatnonzero(ends.any(axis=0)), np.flatnonzero(ends.all(axis=0))
        pairs = a_ids[np.searchsorted(a_ends, link_ends)] << 16 | b_ids[np.searchsorted(b_ends, link_ends)]
        last_links, last_groups = (np.searchsorted(e, part_ends, side="right") for e in (link_ends, group_ends))
        first_links, links = np.concatenate(([0], last_links[:-1])), pairs.tolist()
        self.pairs += [tuple(links[i:j]) for i, j in zip(first_links.tolist(), last_links.tolist())]
        columns = [np.array(differs, dtype=np.int64), a_count, b_count, np.diff(last_groups, prepend=0), last_links - first_links]
        if self._counts:
            for values in reversed(self._counts(pairs.astype(np.uint32))):
                before = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
                columns.append(before[last_links] - before[first_links])
            # each group holds its A tokens, then its B tokens; the last of either is followed by another sign
            a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
            signs = np.concatenate((a_ids | ends[1, a_ends] << np.int64(16), b_ids | (2 | ends[0, b_ends]) << np.int64(16)))
            order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
            written = list(map(self._written.__getitem__, signs[order].tolist()))
            cuts = [0, *np.cumsum(a_count + b_count).tolist()]
            self.groups += ["".join(written[i:j]) for i, j in zip(cuts, cuts[1:])]
        for column, values in zip(self._sums, columns):
            column.frombytes(values.astype(np.int64).tobytes())

    def sums(self, numbers: list[list[int]]) -> np.ndarray:
        """For each text: A tokens, B tokens, groups, links, links with the best count, and the sum of counts.

        All are zero where B does not give the text back.
        """
        sizes = np.array([len(n) for n in numbers])
        flat = np.fromiter((n for text in numbers for n in text), np.int64, sizes.sum())
        ends = np.cumsum(sizes)
        columns = []
        for column in self._sums:
            values = np.concatenate(([0], np.cumsum(np.array(column, dtype=np.int64)[flat]))) if column else np.zeros(len(flat) + 1)
            columns.append(values[ends] - values[ends - sizes])
        found = np.array(columns[1:], dtype=np.int64)
        found[:, columns[0] > 0] = 0
        return found


@lru_cache(maxsize=1)
def aligned_parts(vocabulary: str, model: str, counts: str | None) -> Parts:
    """The parts of this Python worker, which later tasks use again."""
    return Parts(vocabulary, model, counts and PairCounts(counts))


def _in_tree(tables: DataFrame, branches: int, join: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """One row for each segment of ``tables(segment, branch, ...)``, joining FAN_IN branches at a time."""
    while True:
        tables = tables.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int"))
        tables = tables.groupBy("segment", "branch").applyInArrow(join, tables.schema)
        branches = -(-branches // FAN_IN)
        if branches <= 1:
            return tables


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _with(table: pa.Table, **columns) -> pa.Table:
    """One row: the segment and branch of ``table``, then ``columns``."""
    return pa.table({"segment": table["segment"][:1], "branch": table["branch"][:1]} | {
        name: pa.array([value], pa.binary() if isinstance(value, bytes) else pa.list_(pa.binary()))
        for name, value in columns.items()})


def count_pairs(spark: SparkSession, texts: DataFrame, vocabulary: str, model: str) -> str:
    """Counts in how many rows of ``texts(doc_id, text)`` each pair is linked; returns the folder of the counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counts = aligned_parts(vocabulary, model, None), Counter()

        def table() -> pa.RecordBatch:
            pairs, held = np.fromiter(counts, np.uint32, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
            order = np.argsort(_segment(pairs), kind="stable")
            ends = np.searchsorted(_segment(pairs)[order], np.arange(SEGMENTS + 1))
            cut = [(s, order[i:j]) for s, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
            return pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in cut], pa.int32()), pa.array([TaskContext.get().partitionId()] * len(cut), pa.int32()),
                 pa.array([pairs[at].tobytes() for _, at in cut], pa.binary()),
                 pa.array([held[at].tobytes() for _, at in cut], pa.binary())], ["segment", "branch", "keys", "counts"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                numbers = parts.numbers(batch.column(1)[at:at + 500].to_pylist())
                for text, tokens in zip(numbers, parts.sums(numbers)[0]):
                    if tokens:
                        counts.update(set().union(*map(parts.pairs.__getitem__, set(text))))
                if len(counts) > COUNTED_PAIRS:
                    yield table()
                    counts.clear()
        yield table()

    def distinct(table: pa.Table) -> pa.Table:
        return _with(table, keys=np.unique(_joined(table["keys"], "<u4")).tobytes())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, ordered = [], []
            for binary in batch["keys"].to_pylist():
                keys = np.frombuffer(binary, "<u4")
                levels.append(PerfectHash.build(keys))
                ordered.append(np.empty_like(keys))
                ordered[-1][PerfectHash(levels[-1])(keys)] = keys
            yield pa.RecordBatch.from_arrays([batch["segment"], pa.array(levels, pa.list_(pa.binary())),
                                              pa.array([k.tobytes() for k in ordered], pa.binary())], ["segment", "levels", "keys"])

    def dense(table: pa.Table, numbered: pa.Table) -> pa.Table:
        keys, counts = _joined(table["keys"], "<u4"), _joined(table["counts"], "<i8")
        numbers = PerfectHash(numbered["levels"][0].as_py())(keys)
        summed = np.bincount(numbers, counts, len(numbered["keys"][0].as_py()) // 4)
        return _with(table, counts=summed.astype(np.int64).tobytes())

    def add(table: pa.Table) -> pa.Table:
        vectors = table["counts"].to_pylist()
        return _with(table, counts=sum(np.frombuffer(v, "<i8") for v in vectors).tobytes())

    def mark_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                of, counts = np.frombuffer(keys, "<u4") >> np.uint32(16), np.frombuffer(counts, "<i8")
                highest = np.zeros(1 << 16, dtype=np.int64)
                np.maximum.at(highest, of, counts)
                best.append((counts == highest[of]).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.binary())], [*batch.schema.names, "best"])

    counted = texts.transform(map_batches, count, "segment int, branch int, keys binary, counts binary").checkpoint()
    branches = (counted.agg(F.max("branch")).first()[0] or 0) + 1
    numbered = _in_tree(counted.drop("counts"), branches, distinct).transform(
        map_batches, number, "segment int, levels array<binary>, keys binary").checkpoint()
    groups = -(-branches // FAN_IN)
    grouped = counted.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("int"))
    functions = numbered.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    functions = functions.join(grouped.select("segment", "branch").distinct(), ["segment", "branch"], "left_semi")
    vectors = grouped.groupBy("segment", "branch").cogroup(functions.groupBy("segment", "branch")).applyInArrow(
        dense, "segment int, branch int, counts binary")
    totals = _in_tree(vectors, groups, add).select("segment", "counts")
    path = f"{checkpoint_root(spark)}/pair-counts-{uuid.uuid4().hex}"
    (numbered.join(totals, "segment").transform(
        map_batches, mark_best, "segment int, levels array<binary>, keys binary, counts binary, best binary").write.parquet(path))
    return path


def align_tokenizers(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, model: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: tokens of both tokenizers, groups, links, and how usual the links are.

    ``n_best`` counts the links whose pair is in as many documents as any pair of
    its A id, ``count_sum`` adds up the documents of all links' pairs, and
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2``.
    Null and empty texts, and texts that B does not give back unchanged, have no
    tokens: zeros and an empty digest.  Repeated rows count as documents of their own.
    """
    vocabulary, model = vocabulary or tokenizer_file(), model or model_file()
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = count_pairs(spark, texts, vocabulary, model)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = aligned_parts(vocabulary, model, counts)
        for batch in batches:
            for at in range(0, len(batch), 500):
                numbers = parts.numbers(batch.column(1)[at:at + 500].to_pylist())
                sums = parts.sums(numbers)
                digests = [hashlib.sha256("".join(map(parts.groups.__getitem__, text))[:-1].encode()).hexdigest() if n else ""
                           for text, n in zip(numbers, sums[0])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:at + 500], *map(pa.array, sums), pa.array(digests, pa.string())],
                                                 ["doc_id", *names, "groups_sha256"])

    return texts.transform(map_batches, run, "doc_id bigint, " + ", ".join(f"{n} bigint" for n in names) + ", groups_sha256 string")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two tokenizers over the table ``documents``."""
    return align_tokenizers(spark, spark.read.parquet(f"{folder}/documents.parquet"))
