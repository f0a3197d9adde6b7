"""Toxicity scores by weak supervision.

Many weak voters look at a text: words and word beginnings that labelled toxic
texts use far more often than others, known insults, patterns such as shouting,
and the annotators' labels themselves.  A generative label model estimates how
accurate each voter is, and how far voters only repeat each other, from their
agreement.  Its posterior labels then train a linear classifier, which scores
every text from the text alone.

The models are fitted on a bounded sample of labelled rows (SAMPLE_ROWS); texts
are scored in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches

# Labelled rows that the models are fitted on, at most.
SAMPLE_ROWS = 12_000

MAX_FEATURES = 4000
MAX_VOTERS = 300

# Share of toxic rows, and of clean rows, that annotators call toxic.
LABELLER = (0.95, 0.01)

# Mild insults in English, French, German and Spanish; one voter for each language.
INSULTS = {
    "en": "idiot idiots moron morons stupid dumb loser losers trash scum pathetic worthless disgusting clown imbecile",
    "fr": "idiote imbécile crétin abruti débile ordure minable nul pathétique",
    "de": "idiotisch trottel dumm dummkopf abschaum wertlos erbärmlich widerlich versager",
    "es": "idiota imbécil estúpido basura escoria inútil patético asqueroso payaso",
}

PATTERNS = {
    "shouting": re.compile(r"(?:\b[A-ZÀ-Þ]{3,}\b[^\w\n]*){5}"),
    "exclaiming": re.compile(r"[!?]{3}"),
    "addressing": re.compile(r"(?i)\byou(?:'re| are)? (?:an? |such an? )?(?:" + "|".join(INSULTS["en"].split()) + r")\b"),
}

_WORD = re.compile(r"[^\W\d_]+")


def _number(name: str) -> int:
    return zlib.crc32(name.encode())


class WordFeatures(dict):
    """Numbers of a word's features: the word, its beginnings, and the insult lists that hold it.

    ``wanted`` maps the numbers to keep to their places; without it all are kept.
    """

    def __init__(self, wanted: dict[int, int] | None = None, limit: int = 500_000):
        super().__init__()
        self._wanted, self._limit = wanted, limit
        self._lists = {word: f"list {name}" for name, words in INSULTS.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, ...]:
        names = [f"word {word}", *(f"start {word[:n]}" for n in (4, 5, 6) if len(word) >= n)]
        if word in self._lists:
            names.append(self._lists[word])
        found = tuple(map(_number, names))
        if self._wanted is not None:
            found = tuple(self._wanted[i] for i in found if i in self._wanted)
        if len(self) < self._limit:
            self[word] = found
        return found

    def of(self, text: str | None) -> set[int]:
        """The features of a text, without repeats; a null text has none."""
        text = text or ""
        found = set(chain.from_iterable(map(self.__getitem__, set(_WORD.findall(text.lower())))))
        for name, pattern in PATTERNS.items():
            number = _number(f"pattern {name}")
            place = number if self._wanted is None else self._wanted.get(number)
            if place is not None and pattern.search(text):
                found.add(place)
        return found


class Classifier(NamedTuple):
    """Weights by feature number, and the score of a text without features, both as log-odds."""

    weights: dict[int, float]
    bias: float


def estimate_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability that each row is toxic, from 0/1 ``votes`` in columns and given ``labels``.

    Expectation maximisation over a prior and the firing rates of each voter on
    toxic and on clean rows.  The labels are a voter too, but one that is known
    to be mostly right (LABELLER), which keeps the hidden label from becoming
    some other split of the texts.  Voters that agree beyond what the labels
    explain share their weight: each counts by the inverse of its summed
    correlations.
    """
    votes = np.column_stack((votes, labels))
    rest = votes - np.where(labels[:, None] > 0, votes[labels > 0].mean(axis=0) if labels.any() else 0.0,
                            votes[labels == 0].mean(axis=0) if not labels.all() else 0.0)
    spread = np.sqrt((rest**2).mean(axis=0)) + 1e-6
    correlation = (rest / spread).T @ (rest / spread) / len(votes)
    share = 1 / np.maximum(1.0, np.where(correlation > 0.1, correlation, 0).sum(axis=0))
    posterior = np.where(labels > 0, *LABELLER)
    for _ in range(rounds):
        fires_on = [np.clip((side @ votes + 0.5 * votes.mean(axis=0)) / (side.sum() + 0.5), 1e-4, 1 - 1e-4)
                    for side in (posterior, 1 - posterior)]
        for rates, known in zip(fires_on, LABELLER):
            rates[-1] = known
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        fires, silent = np.log(fires_on[0] / fires_on[1]), np.log((1 - fires_on[0]) / (1 - fires_on[1]))
        odds = np.log(prior / (1 - prior)) + votes @ (share * fires) + (1 - votes) @ (share * silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int], target: np.ndarray,
               penalty: float = 0.3, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features given by their places; ``target`` may be soft."""
    weights, momentum = np.zeros(shape[1] + 1), np.zeros(shape[1] + 1)
    weights[-1] = np.log((target.sum() + 0.5) / (len(target) - target.sum() + 0.5))
    scale = np.concatenate((np.bincount(columns, minlength=shape[1]) * 0.25 + penalty, [shape[0] * 0.25 + 1]))
    for _ in range(rounds):
        odds = np.bincount(rows, weights[columns], shape[0]) + weights[-1]
        wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.concatenate((np.bincount(columns, wrong[rows], shape[1]) + penalty * weights[:-1], [wrong.sum()]))
        momentum = 0.8 * momentum - 0.1 * slope / scale
        weights += momentum
    return weights[:-1], float(weights[-1])


def fit(features: list[np.ndarray], toxic: np.ndarray) -> Classifier:
    """Learns voters, label model and classifier from texts' feature numbers and their labels."""
    toxic = np.asarray(toxic, dtype=np.float64)
    if not len(toxic):
        return Classifier({}, -5.0)
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    numbers, columns = np.unique(np.concatenate(features), return_inverse=True)
    hits, positive = np.bincount(columns, minlength=len(numbers)), np.bincount(columns, toxic[rows], len(numbers))
    negative = hits - positive
    lift = (np.log((positive + 0.5) / (toxic.sum() + 1)) - np.log((negative + 0.5) / (len(toxic) - toxic.sum() + 1)))
    strength = lift / np.sqrt(1 / (positive + 0.5) + 1 / (negative + 0.5))
    telling = np.flatnonzero((positive >= 3) & (strength >= 2.5))
    telling = telling[np.argsort(-strength[telling], kind="stable")][:MAX_FEATURES]
    place = np.full(len(numbers), -1)
    place[telling] = np.arange(len(telling))
    kept = place[columns] >= 0
    rows, columns = rows[kept], place[columns[kept]]
    voters = min(MAX_VOTERS, len(telling))
    votes = np.zeros((len(toxic), voters))
    votes[rows[columns < voters], columns[columns < voters]] = 1
    posterior = estimate_labels(votes, toxic)
    weights, bias = fit_linear(rows, columns, (len(toxic), len(telling)), posterior)
    return Classifier(dict(zip(numbers[telling].tolist(), weights.tolist())), bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> Classifier:
    """Fits the classifier on at most SAMPLE_ROWS labelled rows, chosen by a hash of their ids.

    Rows with a null id or label are left out; of repeated labels, the higher counts.
    """
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    # at most SAMPLE_ROWS small rows, so they may be sent to every task
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            found = [np.array(sorted(words.of(t.as_py())), dtype="<u4").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                             ["id", "features", "toxic"])

    rows = (texts.join(sample, "id").select("id", "text", "toxic")
            .transform(map_batches, run, "id bigint, features binary, toxic int")
            .orderBy(F.xxhash64("id"), "features").limit(SAMPLE_ROWS).toArrow())  # repeated documents can be more rows
    rows = rows.sort_by([("id", "ascending"), ("features", "ascending")])
    return fit([np.frombuffer(f, "<u4") for f in rows["features"].to_pylist()], rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, the score from 0 to 1.

    Null and empty texts score like a text without telling words.
    """
    score = text_scores(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)), pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .transform(map_batches, run, "doc_id bigint, score double"))


def text_scores(classifier: Classifier):
    """A function from a column of texts to their scores, for use within tasks."""
    weights = np.array([*classifier.weights.values(), 0.0])
    places = {number: place for place, number in enumerate(classifier.weights)}
    known: list[WordFeatures] = []

    def score(texts: pa.Array) -> np.ndarray:
        if not known:
            known.append(WordFeatures(places))
        odds = [classifier.bias + weights[list(known[0].of(t.as_py()))].sum() for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(odds, dtype=np.float64), -30, 30)))

    return score


def drop_toxic(docs: DataFrame, classifier: Classifier, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``; columns stay as they are."""
    score, place = text_scores(classifier), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(place)) < limit, pa.bool_()))

    return docs.transform(map_batches, run, docs.schema)


def training_labels(labels: DataFrame, id_col: str = "doc_id", folds: int = 5) -> DataFrame:
    """The labels that may be learned from; one fold, by checksum of the id, is held out."""
    return labels.filter(~held_out(F.col(id_col), folds))


def held_out(doc_id, folds: int = 5):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    classifier = learn_toxicity(docs, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
