"""Spelling variants against a plain edit distance."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from shelfspark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def made_up_words(seed: int, count: int) -> list[str]:
    """Words over few letters, so that many are one edit apart."""
    rng = np.random.default_rng(seed)
    return sorted({"".join(rng.choice(list("abé\xff"), rng.integers(1, 9))) for _ in range(count)})


def plain_variants(counts: dict[str, int], min_length: int, ratio: int) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= min_length}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= ratio * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_pairs_match_a_plain_comparison():
    for seed in range(30):
        words = [w for w in made_up_words(seed, 150) if w[:1] == "a"]
        expected = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])}
        found = list(spelling.one_edit_pairs(words, 1))
        assert set(found) == expected and len(found) == len(expected)


def test_variants_match_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(1)
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in made_up_words(7, 1500)}
    expected = plain_variants(counts, 3, 5)
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items() if len(w) >= 3], "word string, n bigint, near string")
    for range_words in (spelling.RANGE_WORDS, 10):  # the second cuts ranges into blocks
        monkeypatch.setattr(spelling, "RANGE_WORDS", range_words)
        found = spelling.group_variants(spark, words, 3).collect()
        assert len(found) == len(expected)
        assert {r["word"]: tuple(r)[1:] for r in found} == expected
    assert any(root != form for form, root, *_ in expected.values() if form)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 3)
    texts = [None, "", "Straßen STRAßEN straßen-Äpfelchen äpfelchen", "naïveté日naïveté1naïveté\x85ab", "w" * 90_000,
             "colour color colour colours " * 50, "colour color colour colours " * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    expected = Counter(w for t in texts for w in re.findall("[a-z\xc0-\xff]+", "".join(
        c.lower() if c.isascii() else c for c in t or "")) if len(w) >= 5)
    assert dict(map(tuple, spelling.count_words(docs, 5).collect())) == expected
    found = {r["word"]: r["root"] for r in spelling.document_variants(spark, docs, min_length=5).collect()}
    assert found == {w: w for w in expected if expected[w] >= 5}
    assert spelling.document_variants(spark, docs.limit(0)).count() == 0
