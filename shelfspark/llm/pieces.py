"""SentencePiece encoding with seeded merge-dropout, and its exact decoding.

BPE encoding keeps an agenda of neighbouring symbols that could merge, best
first.  With dropout, each merge that comes up may be skipped; the text then
falls into other, shorter pieces that decode to the same text.  A keyed hash of
the seed, the document, the word's place in it and the number of the merge
decides, so every occurrence of a word is cut anew, and the same seed always
gives the same pieces.

Merges never cross words.  So the words of a block of texts are merged side by
side: each step takes the best merge of every word at once, as array operations.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches

MODEL = "piece_bpe_32k.model"

SPACE = "▁"  # stands for a space within a piece

GOLDEN = 0x9E3779B97F4A7C15  # spreads consecutive numbers over 64 bits

# Symbols without a piece, and symbols that have merged into the one before.
NO_PIECE, GONE = 65534, 65535
NO_MERGE = (1 << 31) - 1

# Words up to such lengths are merged side by side; longer ones have a heap of their own.
SIDE_BY_SIDE = (8, 14, 30, 120)

# Characters of the texts that are encoded together.
BLOCK_CHARACTERS = 400_000


def model_file(folder: str | None = None) -> str:
    """Path of the model; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-mixed bits of 64-bit numbers (the finaliser of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class MergeTable:
    """Ranks of merges by the two pieces, as a hash table that answers for whole arrays.

    Few slots are taken, so a search seldom goes beyond its first slot.
    """

    BITS = 21
    EMPTY = np.uint32(0xFFFFFFFF)

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self._pairs = np.full(1 << self.BITS, self.EMPTY)
        self._ranks = np.full(1 << self.BITS, NO_MERGE >> 7, dtype=np.int32)
        slots = self._slots(pairs)
        while len(pairs):
            free = self._pairs[slots] == self.EMPTY
            self._pairs[slots[free]] = pairs[free]
            placed = self._pairs[slots] == pairs
            self._ranks[slots[placed]] = ranks[placed]
            pairs, ranks, slots = pairs[~placed], ranks[~placed], self._next(slots[~placed])

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.BITS)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + np.uint32(1)) & np.uint32((1 << self.BITS) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merge; NO_MERGE >> 7 where the two pieces never merge."""
        pairs = ((left << np.uint32(16)) | right).ravel()
        slots = self._slots(pairs)
        found = self._pairs[slots]
        ranks = self._ranks[slots]
        other = np.flatnonzero((found != pairs) & (found != self.EMPTY))
        slots = slots[other]
        while len(other):
            slots = self._next(slots)
            found, ranks[other] = self._pairs[slots], self._ranks[slots]
            going_on = (found != pairs[other]) & (found != self.EMPTY)
            other, slots = other[going_on], slots[going_on]
        return ranks.reshape(left.shape)


class PieceVocabulary:
    """A SentencePiece BPE model with byte fallback.

    ``dropout`` is the share of merges skipped; at 0 the pieces are those of
    SentencePiece itself.
    """

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if len(pieces) > NO_PIECE:
            raise ValueError(f"{path}: {len(pieces)} pieces do not fit two bytes")
        known = {p: i for i, p in enumerate(pieces)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        byte_pieces = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        self._bytes = np.array([byte_pieces[b] for b in range(256)], dtype=np.uint16)
        self._letters = np.full(0x110000, NO_PIECE, dtype=np.uint32)
        for piece, i in known.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = i
        # A space sign that the text itself holds is no space: it has no piece and never merges.
        self._letters[0x20], self._letters[ord(SPACE)] = known[SPACE], NO_PIECE
        by_rank = sorted(known.values(), key=lambda i: -model.get_score(i))
        merges = [(known[p[:cut]] << 16 | known[p[cut:]], rank)
                  for rank, p in enumerate(map(pieces.__getitem__, by_rank))
                  for cut in range(1, len(p)) if p[:cut] in known and p[cut:] in known]
        pairs, ranks = np.array(merges, dtype=np.int64).reshape(-1, 2).T
        self._by_rank, self._merge_ranks = np.array(by_rank, dtype=np.uint32), dict(merges)
        self._rank = MergeTable(pairs.astype(np.uint32), ranks.astype(np.int32))
        self._spelled = [p.replace(SPACE, " ").encode() for p in pieces]
        for byte, i in byte_pieces.items():
            self._spelled[i] = bytes([byte])
        self._seed, self._never, self._always = seed, dropout <= 0, dropout >= 1
        self._limit = np.uint64(min(max(dropout, 0.0), 1.0) * 2.0**63) << np.uint64(1) if dropout < 1 else np.uint64(0)

    def _skipped(self, keys: np.ndarray, number: int | np.ndarray) -> np.ndarray:
        """Whether each word, by its key, skips the merge of that number."""
        if self._never or self._always:
            return np.full(np.broadcast(keys, number).shape, self._always)
        return _mixed(keys + np.uint64(GOLDEN) * np.asarray(number, dtype=np.uint64)) < self._limit

    def _merge_side_by_side(self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> None:
        """Merges within ``ids`` the words that start at ``starts``.

        Row ``k`` of the tables is the k-th symbol of every word.  The rows before the
        first and after the last symbol hold no piece, so they never merge.
        """
        n, longest = len(starts), int(sizes.max())
        rows = np.arange(1, longest + 1)[:, None]
        symbols = np.full((longest + 2, n), NO_PIECE, dtype=np.uint32)
        inside = rows <= sizes
        places = (starts + rows - 1)[inside]
        symbols[1:-1][inside] = ids[places]
        after = np.repeat(np.arange(1, longest + 3, dtype=np.int32), n)
        before = after - 2
        agenda = self._rank(symbols[:-1], symbols[1:]) << 7 | np.arange(longest + 1, dtype=np.int32)[:, None]
        flat, words, number = symbols.ravel(), np.arange(n), 0
        while True:
            best = agenda.min(axis=0)
            going_on = best < NO_MERGE >> 7 << 7
            if not going_on.all():
                if not going_on.any():
                    break
                words, keys, best = words[going_on], keys[going_on], best[going_on]
                agenda = np.ascontiguousarray(agenda[:, going_on])
            row = best & 127
            column = np.arange(len(words))
            agenda[row, column] = NO_MERGE
            merged = np.flatnonzero(~self._skipped(keys, number))
            number += 1
            row, column, word = row[merged], column[merged], words[merged]
            left = row * n + word
            gone = after[left]
            following, previous = after[gone * n + word], before[left]
            piece = self._by_rank[best[merged] >> 7]
            flat[left], flat[gone * n + word] = piece, GONE
            after[left], before[following * n + word] = following, row
            agenda[gone, column] = NO_MERGE
            agenda[row, column] = self._rank(piece, flat[following * n + word]) << 7 | row
            agenda[previous, column] = self._rank(flat[previous * n + word], piece) << 7 | previous
        ids[places] = symbols[1:-1][inside]

    def _merge_long(self, ids: np.ndarray, key: np.uint64) -> None:
        """The same for one long word, with a heap as agenda."""
        symbols, size = ids.tolist(), len(ids)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self._merge_ranks
        agenda = [(ranks[pair], left, pair) for left, pair in
                  enumerate(a << 16 | b for a, b in zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(agenda)
        number, skipped = 0, []
        while agenda:
            rank, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= size or symbols[left] << 16 | symbols[right] != pair:
                continue  # one of the two has merged otherwise
            if number % 1024 == 0:
                skipped = self._skipped(key, np.arange(number, number + 1024)).tolist()
            number += 1
            if skipped[(number - 1) % 1024]:
                continue
            symbols[left], symbols[right], after[left] = int(self._by_rank[rank]), GONE, after[right]
            if after[left] < size:
                before[after[left]] = left
            for one in (left, before[left]):
                if one >= 0 and after[one] < size:
                    pair = symbols[one] << 16 | symbols[after[one]]
                    if pair in ranks:
                        heapq.heappush(agenda, (ranks[pair], one, pair))
        ids[:] = symbols

    def encode_all(self, texts: Sequence[str | None], documents: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has.

        ``documents`` are the texts' ids, from which the merges to skip are drawn.
        Null and empty texts have no pieces.
        """
        counts = np.zeros(len(texts), dtype=np.int64)
        filled = [i for i, text in enumerate(texts) if text]
        if not filled:
            return np.empty(0, dtype=np.uint16), counts
        codes = np.frombuffer("".join([f" {texts[i]}" for i in filled]).encode("utf-32-le"), dtype="<u4")
        firsts = np.cumsum([0] + [len(texts[i]) + 1 for i in filled])[:-1]
        begins = codes == 0x20
        begins[1:] &= codes[:-1] != 0x20  # spaces in a row begin one word
        begins[firsts] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(codes))
        first_words = np.searchsorted(starts, firsts)
        in_text = np.diff(first_words, append=len(starts))
        keys = np.array([xxhash.xxh64_intdigest(struct.pack("<qq", self._seed, documents[i])) for i in filled], np.uint64)
        places = (np.arange(len(starts)) - np.repeat(first_words, in_text)).astype(np.uint64)
        keys = _mixed(np.repeat(keys, in_text) ^ places)
        ids = self._letters[codes]
        shorter = 1
        for longest in SIDE_BY_SIDE:
            words = np.flatnonzero((sizes > shorter) & (sizes <= longest))
            if len(words):
                self._merge_side_by_side(ids, starts[words], sizes[words], keys[words])
            shorter = longest
        for word in np.flatnonzero(sizes > shorter):
            self._merge_long(ids[starts[word]:starts[word] + sizes[word]], keys[word])
        pieces = (ids != GONE).astype(np.int64)
        unknown = np.flatnonzero(ids == NO_PIECE)
        spelled = codes[unknown]
        pieces[unknown] += (spelled >= 0x80).astype(np.int64) + (spelled >= 0x800) + (spelled >= 0x10000)
        counts[filled] = np.add.reduceat(pieces, firsts)
        ids = np.repeat(ids.astype(np.uint16), pieces)
        if len(unknown):  # these are written as their bytes
            ids[ids == NO_PIECE] = self._bytes[np.frombuffer(spelled.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, counts

    def encode(self, text: str | None, document: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were made from."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist()))[1:].decode()


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of up to BLOCK_CHARACTERS together; a longer text is a block of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > BLOCK_CHARACTERS and i > first:
            yield slice(first, i)
            first, size = i, len(text or "")
    yield slice(first, len(texts))


@lru_cache(maxsize=2)
def piece_vocabulary(path: str, dropout: float, seed: int) -> PieceVocabulary:
    """The vocabulary of this Python worker, which later tasks use again."""
    return PieceVocabulary(path, dropout, seed)


def encode_pieces(docs: DataFrame, path: str | None = None, dropout: float = 0.1, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_pieces, ids, lossless)`` for every row of ``docs``.

    Each text is decoded again at once; ``lossless`` says whether it came back
    unchanged.  Null and empty texts have no pieces.
    """
    path = path or model_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(path, dropout, seed)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts, documents = part.column(1).to_pylist(), [i or 0 for i in part.column(0).to_pylist()]
                for block in _blocks(texts):
                    ids, counts = vocabulary.encode_all(texts[block], documents[block])
                    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                    same = [vocabulary.decode(ids[i:j]) == (text or "")
                            for text, i, j in zip(texts[block], offsets, offsets[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0)[block], pa.array(counts.astype(np.int32)),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))), pa.array(same, pa.bool_())],
                        ["doc_id", "n_pieces", "ids", "lossless"])

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .transform(map_batches, run, "doc_id bigint, n_pieces int, ids array<int>, lossless boolean"))


def decode_pieces(encoded: DataFrame, path: str | None = None, id_col: str = "doc_id",
                  ids_col: str = "ids") -> DataFrame:
    """``(doc_id, text)`` from rows of piece ids; null ids give a null text."""
    path = path or model_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(path, 0.0, 0)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(np.array(ids, dtype=np.int64))
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return (encoded.select(F.col(id_col).cast("bigint"), F.col(ids_col).cast("array<int>"))
            .transform(map_batches, run, "doc_id bigint, text string"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the table ``documents`` under merge-dropout."""
    return encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
