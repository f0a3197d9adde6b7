"""Token-id files with Elias-Fano coded document boundaries.

A file holds the ids of consecutive documents, in ascending doc_id order, as one
array of two- or four-byte numbers.  Where each document ends, and which doc_id
it has, are rising sequences: Elias-Fano coding keeps them in about two bits and
the logarithm of the mean gap per document, and its select structure gives any
single boundary without decoding the others.

Tasks write files of their own under names that no other attempt uses, straight
to the shared folder.  Only files named in the returned table count, so what a
lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches
from shelfspark.llm.tokens import part_encoder, tokenizer_file
from shelfspark.session import checkpoint_root

END_ID = 2

# A task starts a new file after so many ids.
FILE_IDS = 16 << 20

# Every so manieth set bit has its position stored, as the start of a short search.
SELECT_STEP = 256

HEADER = struct.Struct("<4sBxxxQQQqQQ")
MAGIC = b"TKEF"


class RisingNumbers:
    """A non-decreasing sequence of unsigned numbers in Elias-Fano coding.

    The low bits of each number are stored as they are; the high bits as a bit
    array in which number ``i`` with high part ``h`` sets bit ``h + i``.
    """

    PREFIX = struct.Struct("<QBxxxxxxxQ")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> RisingNumbers:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SELECT_STEP].astype("<u4"))

    def to_bytes(self) -> bytes:
        head = self.PREFIX.pack(self.count, self.low_bits, len(self.high))
        return head + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> RisingNumbers:
        count, low_bits, high_size = cls.PREFIX.unpack_from(data)
        at = cls.PREFIX.size
        samples = np.frombuffer(data, "<u4", -(-count // SELECT_STEP), at)
        at += samples.nbytes
        low = np.frombuffer(data, np.uint8, -(-count * low_bits // 8), at)
        return cls(count, low_bits, low, np.frombuffer(data, np.uint8, high_size, at + low.nbytes), samples)

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """The numbers at positions ``first`` to ``first + count``."""
        if not count:
            return np.empty(0, dtype=np.uint64)
        near, last = first // SELECT_STEP, (first + count - 1) // SELECT_STEP + 1
        start = int(self.samples[near]) // 8
        stop = int(self.samples[last]) // 8 + 1 if last < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + 8 * start
        ones = ones[ones >= self.samples[near]][first - near * SELECT_STEP:][:count]
        high = (ones - np.arange(first, first + count)).astype(np.uint64) << np.uint64(self.low_bits)
        if not self.low_bits:
            return high
        bit = first * self.low_bits
        raw = np.unpackbits(self.low[bit // 8:-(-(bit + count * self.low_bits) // 8)], bitorder="little")
        low = raw[bit % 8:][:count * self.low_bits].reshape(count, self.low_bits).astype(np.uint64)
        return high | (low << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def write_file(path: str, doc_ids: list[int | None], ids: list[bytes]) -> None:
    """One token file.  ``ids`` has four bytes an id; documents without a doc_id come first."""
    flat = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(flat) or flat.max() < 1 << 16 else 4
    known = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    ends = RisingNumbers.encode(np.cumsum([len(i) // 4 for i in ids])).to_bytes()
    names = RisingNumbers.encode(known.view(np.uint64) - np.int64(first).view(np.uint64)).to_bytes()
    head = HEADER.pack(MAGIC, width, len(ids), len(flat), len(ids) - len(known), first, len(ends), len(names))
    system, place = fs.FileSystem.from_uri(path)
    with system.open_output_stream(place) as out:
        for part in (head, ends, names, flat.astype(f"<u{width}").tobytes()):
            out.write(part)


class TokenFile:
    """Reads documents of one token file by position, without loading the rest."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(place)
        magic, self.width, self.documents, self.ids, self.unnamed, self.first, ends, names = HEADER.unpack(
            self._file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self._ends = RisingNumbers.from_bytes(self._file.read_at(ends, HEADER.size))
        self._names = RisingNumbers.from_bytes(self._file.read_at(names, HEADER.size + ends))
        self._start = HEADER.size + ends + names

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def boundaries(self, first: int, count: int) -> np.ndarray:
        """Where documents ``first`` to ``first + count`` begin, and where the last of them ends."""
        ends = self._ends.select(max(0, first - 1), count + (first > 0)).astype(np.int64)
        return ends if first else np.concatenate(([0], ends))

    def doc_ids(self, first: int, count: int) -> list[int | None]:
        unnamed = min(count, max(0, self.unnamed - first))
        named = self._names.select(first + unnamed - self.unnamed, count - unnamed)
        return [None] * unnamed + (named + np.int64(self.first).view(np.uint64)).view(np.int64).tolist()

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end``, counted over the whole file."""
        data = self._file.read_at((end - start) * self.width, self._start + start * self.width)
        return np.frombuffer(data, f"<u{self.width}")


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, vocabulary: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes all documents in ascending doc_id order; returns one row per file, in order.

    The rows are ``(path, documents, ids, start)``, with ``start`` the number of
    ids in all files before.  Null texts are empty documents.  Rows with one
    doc_id are ordered by text; rows without one come first.
    """
    checkpoint_root(spark)
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = part_encoder(vocabulary), END_ID.to_bytes(4, "little")
        part, number = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            write_file(path, names, ids)
            row = {"part": [part], "number": [number], "path": [path], "documents": [len(ids)], "ids": [held // 4]}
            return pa.RecordBatch.from_pydict(row, schema=out)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(doc_id)
                ids.append(encode(text.as_py()) + end)
                held += len(ids[-1])
                if held >= 4 * FILE_IDS:
                    yield flush()
                    names, ids, held, number = [], [], 0, number + 1
        if ids:
            yield flush()

    out = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()),
                     ("ids", pa.int64())])
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = ordered.transform(map_batches, run, "part int, number int, path string, documents bigint, ids bigint").checkpoint()
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, documents_at_once: int = 500) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` counts the ids of all documents before; the checksum covers the
    ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with TokenFile(path) as file:
                    for first in range(0, file.documents, documents_at_once):
                        count = min(documents_at_once, file.documents - first)
                        at = file.boundaries(first, count)
                        ids = file.read(int(at[0]), int(at[-1])).astype("<u4")
                        spans = (at - at[0]).tolist()
                        sums = [zlib.crc32(ids[i:j]) for i, j in zip(spans, spans[1:])]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(file.doc_ids(first, count), pa.int64()), pa.array(at[:-1] + before),
                             pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.select("path", "start").repartition("path")
            .transform(map_batches, run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Writes the table ``documents`` as token files and lists their documents as read back.

    Files go to ``out``, by default a new folder in the shared checkpoint folder.
    """
    out = out or f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(spark, docs, out, vocabulary or tokenizer_file()))
