"""Personal data: fixed patterns, and what boosted trees find to look like them.

Four patterns that can be checked (e-mail and network addresses, card and phone
numbers) always count.  People write such data in other ways too.  So generators
propose every stretch that might be some, overlapping ones included, and gradient
boosted trees score each by its format and by the words around it.

The trees learn from the whole corpus: proposals that a pattern confirms against
all others, counted by their features.  The marks that only the patterns insist on, such as the plus sign of a
phone number, are no features, so the same data written without them scores alike.
Limits are set on held-out proposals: above a limit nearly all must be confirmed ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.secrets import redact
from shelfspark.llm.tasks import map_batches
from shelfspark.sinks.tables import staged

KINDS = ("email", "ip", "card", "phone", "like_email", "like_number")

# Distinct rows of features that one process adds up; when there are more, Spark's tasks share them.
ROWS_AT_ONCE = 100_000

# Slopes are added up in whole steps of this size, so that their order, and thus the partitioning, hardly ever matters.
SLOPE_STEP = 2.0**-20

# Limits are multiples of this.
LIMIT_STEP = 2.0**-14

# Share of proposals above a limit that the patterns must confirm, and how many there must be to tell.
PRECISION, LEAST_CONFIRMED = 0.97, 30

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Proposals: numbers in up to MOST_GROUPS neighbouring groups, and names tied to a host by "@" or words for it.
GROUP = re.compile(r"[0-9]++")
MOST_GROUPS, LEAST_DIGITS, MOST_DIGITS = 6, 7, 19
NUMBER_GAP = re.compile(r"[\x20().\-/]{1,3}")
LIKE_EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]{1,64}+\x20?(?:@|[\[({](?:at|arroba|chez)[\])}])\x20?[\w-]{1,64}+"
                        r"(?:(?:\.|\x20?[\[({](?:dot|punkt|punto|point)[\])}]\x20?)[\w-]{1,64}+){1,6}+")

# Words that often stand before each kind of data, and before numbers that are none.
CUES = [re.compile(rf"(?i)\b(?:{words})\b") for words in (
    "phone|tel|call|fax|mobile|cell|telefon|anrufen|téléphone|appeler|teléfono|llamar|whatsapp",
    "e-?mail|mail|write|contact|kontakt|courriel|correo|contacto|address|adresse",
    "card|visa|mastercard|amex|iban|account|karte|konto|carte|compte|tarjeta|cuenta",
    "ip|host|server|serveur|servidor|login|from",
    "order|isbn|issn|version|page|seite|id|no|nr|ref|item|build|serial|commit|commande|pedido")]
CUE_CHARACTERS = 40


class Span(NamedTuple):
    """Personal data from code point ``start`` up to ``end``; ``order`` is its kind's place in KINDS."""

    order: int
    start: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.order]}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(GROUP.findall(text))


def pattern_spans(text: str) -> list[Span]:
    """What the four patterns find, by kind, then start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # a name cannot reach over another "@", nor into the address before
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(Span(0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    found += [Span(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    found += [Span(2, *m.span()) for m in CARD.finditer(text)
              if m.end() - m.start() < 40 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
    if "+" in text:
        found += [Span(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposals(text: str) -> list[Span]:
    """Every stretch that might be personal data; many overlap."""
    found = [Span(4, *m.span()) for m in LIKE_EMAIL.finditer(text)] if "@" in text or "(" in text or "[" in text or "{" in text else []
    groups: list[tuple[int, int]] = []
    for m in GROUP.finditer(text):
        start, end = m.span()
        if groups and not NUMBER_GAP.fullmatch(text, groups[-1][1], start):
            groups.clear()
        groups = [*groups[1 - MOST_GROUPS:], (start, end)]
        digits = 0
        for first, last in reversed(groups):
            digits += last - first
            if digits > MOST_DIGITS:
                break
            if digits >= LEAST_DIGITS:
                found.append(Span(5, first, end))
    return found


def _side(character: str) -> int:
    return 0 if not character or character.isspace() else 1 if character.isalpha() else 2 if character.isdigit() else 3


def features(text: str, span: Span) -> list[int]:
    """Small numbers that describe the format of a proposal and what stands around it."""
    part, before = text[span.start:span.end], text[max(0, span.start - CUE_CHARACTERS):span.start]
    groups = GROUP.findall(part)
    digits, sizes = "".join(groups), [len(g) for g in groups] or [0]
    letters = sum(map(str.isalpha, part))
    open_before = span.start - 1 if text[span.start - 1:span.start] in ("+", "(") else span.start  # marks of the number itself
    return [span.order, min(len(part), 60), len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes), letters,
            len(set(digits)), part.count("."), part.count("-"), part.count(" "), part.count(")"), len(set(part) - set(digits)) if groups else 0,
            int(luhn(digits)), int(all(int(g) < 256 for g in groups)), _side(text[open_before - 1:open_before] if open_before else ""),
            _side(text[span.end:span.end + 1]), *[int(bool(cue.search(before))) for cue in CUES]]


N_FEATURES = 19 + len(CUES)


class BoostedTrees(NamedTuple):
    """Trees of equal depth; node ``i`` goes on to ``2 i + 1``, or ``2 i + 2`` if its feature is above its cut."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    prior: float

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds for each row of features."""
        odds = np.full(len(rows), self.prior)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            odds += leaf[descend(rows, feature, cut)]
        return odds

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The probability for each row of features."""
        return 1 / (1 + np.exp(-self.odds(rows)))


def descend(rows: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node of each row, from 0, on the level below the given nodes of a tree."""
    node, every = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for _ in range(len(feature).bit_length()):
        node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
    return node - len(feature)


def slope_sums(rows: np.ndarray, count: np.ndarray, confirmed: np.ndarray, odds: np.ndarray, feature: np.ndarray,
               cut: np.ndarray) -> np.ndarray:
    """Slopes and weights of the loss, added up by node of a tree begun, feature and value."""
    width, chance = rows.shape[1], 1 / (1 + np.exp(-odds))
    places = (64 * (width * descend(rows, feature, cut)[:, None] + np.arange(width)) + rows).ravel()
    return np.array([np.bincount(places, np.repeat(np.rint(values / SLOPE_STEP), width), 64 * width * (len(feature) + 1))
                     for values in (count * chance - confirmed, count * chance * (1 - chance))]).reshape(2, -1, width, 64)


def grow(sums: Callable[[BoostedTrees, np.ndarray, np.ndarray], np.ndarray], count: float, confirmed: float, trees: int = 60,
         depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Fits boosted trees to ``confirmed`` of ``count`` rows.

    ``sums`` gives the ``slope_sums`` of all rows for the finished trees and the nodes of the next one.
    """
    prior = float(np.log((confirmed + 0.5) / (count - confirmed + 0.5)))
    feature, cut = np.zeros((2, trees, (1 << depth) - 1), dtype=np.int64)
    leaf = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        done = BoostedTrees(feature[:tree], cut[:tree], leaf[:tree], prior)
        for level in range(depth):
            nodes = (1 << level) - 1
            below = SLOPE_STEP * sums(done, feature[tree, :nodes], cut[tree, :nodes]).cumsum(axis=3)
            above = below[..., -1:] - below
            best = sum(s**2 / (w + penalty) for s, w in (below, above)).reshape(nodes + 1, -1).argmax(axis=1)
            feature[tree, nodes:2 * nodes + 1], cut[tree, nodes:2 * nodes + 1] = best // 64, best % 64
        at = np.arange(nodes + 1), best // 64, best % 64
        slope, weight = np.stack([below[:, *at], above[:, *at]], axis=2).reshape(2, -1)
        leaf[tree] = -rate * slope / (weight + penalty)
    return BoostedTrees(feature, cut, leaf, prior)


def boost(rows: np.ndarray, confirmed: np.ndarray, count: np.ndarray | None = None, **shape) -> BoostedTrees:
    """Fits boosted trees; each row stands for ``count`` equal ones (1 by default), so many of them ``confirmed``.

    Features are whole numbers from 0 to 63.
    """
    count = np.ones(len(rows)) if count is None else count
    odds = np.zeros(len(rows))

    def sums(done: BoostedTrees, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        if not len(feature):  # a new tree: the one before it counts from now on
            odds[:] = odds + done.leaf[-1][descend(rows, done.feature[-1], done.cut[-1])] if len(done.leaf) else done.prior
        return slope_sums(rows, count, confirmed, odds, feature, cut)

    return grow(sums, count.sum(), confirmed.sum(), **shape)


def _columns(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, counts and confirmed counts."""
    rows = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    return rows, batch.column("n").to_numpy(), batch.column("confirmed").to_numpy()


def boost_shared(groups: DataFrame, distinct: int, count: int, confirmed: int, **shape) -> BoostedTrees:
    """``boost`` for any number of ``distinct`` rows (features, n, confirmed): tasks add up their shares for each level."""
    groups = groups.coalesce(-(-distinct // ROWS_AT_ONCE))

    def sums(done: BoostedTrees, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(slope_sums(*columns, done.odds(columns[0]), feature, cut) for columns in map(_columns, batches) if len(columns[0]))
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        parts = groups.transform(map_batches, run, "sums binary").toArrow()["sums"].to_pylist()
        return sum(np.frombuffer(part) for part in parts).reshape(2, len(feature) + 1, -1, 64)

    return grow(sums, count, confirmed, **shape)


class Detector(NamedTuple):
    """Trees and the least score that counts, by kind of proposal; without trees only the patterns count."""

    trees: BoostedTrees | None
    limits: dict[int, float]


def calibrate(scores: np.ndarray, confirmed: np.ndarray, count: np.ndarray | None = None) -> float:
    """The lowest score, 0.5 at least, from which on PRECISION of the proposals are confirmed; above 1 if there is none.

    A score may stand for ``count`` proposals, so many of them ``confirmed``.
    """
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(confirmed[order])
    proposed = np.cumsum(np.ones(len(order)) if count is None else count[order])
    last = np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores count together
    fine = np.flatnonzero(last & (right >= PRECISION * proposed) & (right >= LEAST_CONFIRMED))
    return max(0.5, float(scores[order][fine[-1]])) if len(fine) else 2.0


def held_out_limits(groups: DataFrame, trees: BoostedTrees) -> dict[int, float]:
    """The limit of each kind of proposal, from the scores of ``groups`` (features, n, confirmed)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, count, confirmed = _columns(batch)
            if len(rows):
                steps = np.floor(trees(rows) / LIMIT_STEP).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"kind": rows[:, 0].astype(np.int64), "step": steps, "n": count, "confirmed": confirmed})

    scored = (groups.transform(map_batches, run, "kind bigint, step bigint, n bigint, confirmed bigint")
              .groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum("confirmed").alias("confirmed")).toArrow())
    kind, step, count, confirmed = (scored[name].to_numpy() for name in ("kind", "step", "n", "confirmed"))
    return {k: calibrate(step[kind == k] * LIMIT_STEP, confirmed[kind == k], count[kind == k]) for k in (4, 5)}


def _covered(text: str, spans: list[Span]) -> bytearray:
    """A one for each character of ``text`` that lies in a span."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def labelled_proposals(text: str) -> Iterator[tuple[list[int], bool]]:
    """Features of the proposals of a text, and whether a pattern confirms each; mere parts of confirmed ones are left out."""
    if proposed := proposals(text):
        known = pattern_spans(text)
        covered = _covered(text, known)
        confirmed = {(s.start + (s.order == 3), s.end) for s in known}  # without the plus sign
        for span in proposed:
            same = (span.start, span.end) in confirmed
            if same or covered.find(1, span.start, span.end) < 0:
                yield features(text, span), same


def learn_detector(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Detector:
    """Fits the detector on the proposals of all documents; a fifth of these, by a hash of their ids, sets the limits."""
    out = pa.schema([("held_out", pa.bool_()), ("features", pa.binary()), ("confirmed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(held_out, bytes(min(v, 63) for v in values), confirmed)
                    for held_out, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for values, confirmed in labelled_proposals(text.as_py() or "")]
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row)) for row in rows], schema=out)

    key = F.xxhash64(F.col(id_col).cast("string"), F.lit("personal"))
    held_out = F.pmod(F.shiftright(key, 20), F.lit(5)) == 0
    groups = staged(docs.select(held_out.alias("held_out"), F.col(text_col).cast("string").alias("text"))
                    .transform(map_batches, run, "held_out boolean, features binary, confirmed boolean")
                    .groupBy("held_out", "features").agg(F.count(F.lit(1)).alias("n"), F.count_if("confirmed").alias("confirmed")))
    learned = groups.filter(~F.col("held_out"))
    distinct, count, confirmed = learned.agg(F.count(F.lit(1)), F.sum("n"), F.sum("confirmed")).first()
    if not count or confirmed in (0, count):
        return Detector(None, {})
    if distinct > ROWS_AT_ONCE:
        trees = boost_shared(learned, distinct, count, confirmed)
    else:
        rows, counts, right = _columns(learned.toArrow())
        trees = boost(rows, right, counts)
    return Detector(trees, held_out_limits(groups.filter("held_out"), trees))


def find_personal_data(texts: list[str | None], detector: Detector) -> list[list[Span]]:
    """All spans of each text by kind, then start.

    Of proposals that overlap, the one with the highest score stays, and none of them
    overlaps what a pattern found.  A null text has none.
    """
    texts = [text or "" for text in texts]
    found = [pattern_spans(text) for text in texts]
    if not detector.trees or min(detector.limits.values()) > 1:
        return found
    asked = [(i, span) for i, text in enumerate(texts) for span in proposals(text)]
    if not asked:
        return found
    scores = detector.trees(np.minimum([features(texts[i], span) for i, span in asked], 63))
    covered: dict[int, bytearray] = {}
    for at in np.lexsort(([span.start - span.end for _, span in asked], -scores)).tolist():
        i, span = asked[at]
        if scores[at] < detector.limits[span.order]:
            continue
        if i not in covered:
            covered[i] = _covered(texts[i], found[i])
        if covered[i].find(1, span.start, span.end) < 0:
            covered[i][span.start:span.end] = b"\1" * (span.end - span.start)
            found[i].append(span)
    for i in covered:
        found[i].sort()
    return found


def scan_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts by pattern, and spans as ``kind:start:end`` joined by commas.

    ``base_sha256`` is the SHA-256 of the patterns' spans, written likewise;
    ``n_like`` counts what only the trees found.
    """
    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "n_like", "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in find_personal_data(batch.column(1).to_pylist(), detector):
                base = ",".join(str(s) for s in spans if s.order < 4)
                rows.append([sum(s.order == k for s in spans) for k in range(4)] + [sum(s.order > 3 for s in spans)]
                            + [hashlib.sha256(base.encode()).hexdigest(), ",".join(map(str, spans))])
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .transform(map_batches, run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, n_like bigint, "
                                         "base_sha256 string, spans string"))


def redact_personal_data(docs: DataFrame, detector: Detector, text_col: str = "text", mask: str = "[personal]") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked; null texts stay null."""
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(place).to_pylist(), batch.columns
            clean = [t and redact(t, sorted((s.start, s.order, s.end) for s in spans), mask)
                     for t, spans in zip(texts, find_personal_data(texts, detector))]
            columns[place] = pa.array(clean, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.transform(map_batches, run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_personal_data(docs, learn_detector(docs))
