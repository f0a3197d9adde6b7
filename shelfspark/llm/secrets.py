"""Secret scans: named patterns, and random strings found by token efficiency.

A vocabulary trained on text needs few tokens for words, but about one token for
every one or two characters of a random string.  Long strings with fewer
characters per token than that limit are reported, after digests and
identifiers, which only look random, have been set aside.  Of a path or link,
only the stretch that looks random is reported, not the words beside it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches

RANKS = "byte_bpe_50k.tiktoken"

# How the vocabulary cuts a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

# Every access key, long hex number and random string lies within such a run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

SHORTEST = {"assign": 6, "access": 20, "hex": 24, "random": 20}
KINDS = ("assign", "access", "hex", "random")

CHARACTERS_PER_TOKEN = 1.9

# Parts of a run that look random but are no secrets: digests in hex (MD5 and the SHA family), UUIDs, digests in base64
# that name their kind, as pages and lock files hold them, and sequences of nucleotides.
KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:sha(?:1-[A-Za-z0-9+/]{27}=|256-[A-Za-z0-9+/]{43}=|384-[A-Za-z0-9+/]{64}|512-[A-Za-z0-9+/]{86}==)"
    r"|(?:[ACGTN]{20,}+|[ACGUN]{20,}+|[acgtn]{20,}+|[acgun]{20,}+)(?![A-Za-z0-9]))|"
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])")

# What lies between the separators of a run.
PART = re.compile(r"[A-Za-z0-9]+")

# Parts up to so long, or with fewer characters per token, may as well be the edge of a random string as a word.
SHORT_PART, WORD_CHARACTERS_PER_TOKEN = 3, 2.4


class Span(NamedTuple):
    """A secret from code point ``start`` up to ``end``; ``order`` is its kind's place in KINDS."""

    start: int
    order: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


@lru_cache(maxsize=2)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_stretches(run: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where the vocabulary is as inefficient on ``run`` as on random characters.

    Each part between separators scores by how many characters it falls short of
    the limit for its tokens; numbers never speak for a secret.  The stretches are
    those of maximal sum, found in one pass: parts join if that raises the sum of both.
    They take in neighbours that are no clear words, if the sum stays above zero.
    """
    parts = [(m.start(), m.end()) for m in PART.finditer(run)]
    stretches: list[tuple[int, int, float, float, int]] = []  # first and last part, sums before and after, see below
    sums, vague = [0.0], []
    for last, (start, end) in enumerate(parts):
        size, tokens = end - start, len(encoding.encode_ordinary(run[start:end]))
        score = CHARACTERS_PER_TOKEN * tokens - size
        number = run[start:end].isdigit()
        vague.append(size <= SHORT_PART or not number and size < WORD_CHARACTERS_PER_TOKEN * tokens)
        before, total = sums[-1], sums[-1] + (min(0.0, score) if number else score)
        sums.append(total)
        if total <= before:
            continue
        first, at = last, len(stretches) - 1
        while at >= 0:
            earlier_first, _, earlier_before, earlier_total, lower = stretches[at]
            if earlier_before < before:
                if earlier_total >= total:
                    break
                first, before = earlier_first, earlier_before
                del stretches[at:]
            at = lower  # the last stretch before that one with a lower sum before it
        stretches.append((first, last, before, total, at))
    found, done = [], 0
    for first, last, *_ in stretches:
        if last < done:
            continue
        low, high = max(first, done), last + 1
        while low > done and vague[low - 1] and sums[high] > sums[low - 1]:
            low -= 1
        while high < len(parts) and vague[high] and sums[high + 1] > sums[low]:
            high += 1
        done = high
        start, end = parts[low][0] if low else 0, parts[high - 1][1] if high < len(parts) else len(run)
        if end - start >= SHORTEST["random"]:
            found.append((start, end))
    return found


def find_secrets(text: str | None, encoding: tiktoken.Encoding) -> list[Span]:
    """All secrets of a text by start, then kind; a null text has none."""
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found = [Span(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= SHORTEST["assign"]]
    runs = [(m.start(), m[0]) for m in LONG_RUN.finditer(text)]
    for at, run in runs:
        for order, pattern in ((1, ACCESS_KEY), (2, HEX)):
            found += [Span(at + m.start(), order, at + m.end()) for m in pattern.finditer(run)
                      if len(m[0]) >= SHORTEST[KINDS[order]]]
    known = [(at + m.start(), at + m.end()) for at, run in runs for m in KNOWN.finditer(run)]
    aside = deque(sorted([(s.start, s.end) for s in found] + known))
    reach = 0  # where the spans set aside so far end at last
    for at, run in runs:
        end = at + len(run)
        while reach < end:
            start = max(at, reach)
            stop, reach = aside.popleft() if aside and aside[0][0] < end else (end, end)
            reach = max(start, reach)
            if stop - start >= SHORTEST["random"]:
                found += [Span(start + a, 3, start + b) for a, b in random_stretches(text[start:stop], encoding)]
    return sorted(found)


def redact(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """``text`` with every span, or group of overlapping spans, replaced by ``mask``."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def scan_secrets(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts by kind, and spans as ``kind:start:end`` joined by commas.

    ``base_sha256`` is the SHA-256 of the spans of the named patterns, written
    likewise.  ``ranks`` is a rank file, by default the one in TOKENIZER_DIR.
    """
    ranks = _ranks(ranks)
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_secrets(text.as_py(), encoding)
                named = ",".join(str(s) for s in spans if s.order < 3)
                rows.append([sum(s.order == k for s in spans) for k in range(4)]
                            + [hashlib.sha256(named.encode()).hexdigest(), ",".join(map(str, spans))])
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .transform(map_batches, run, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, "
                             "base_sha256 string, spans string"))


def redact_secrets(docs: DataFrame, ranks: str | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in ``text_col`` masked; null texts stay null."""
    ranks = _ranks(ranks)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            clean = [t and redact(t, find_secrets(t, encoding)) for t in texts]
            columns = batch.columns
            columns[place] = pa.array(clean, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.transform(map_batches, run, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the table ``documents``."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
