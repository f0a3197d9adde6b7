"""Personal data against the plain patterns, and what the trees add.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest

from shelfspark.llm import personal

TEXTS = [None, "", "no data here, just 12 words", "ann.lee+x@mail.example.com, bob@host a@b.c_x@y.z @a.b a@@b.c é@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.0004 9.9.9",
         "4111 1111 1111 1111 4111-1111-1111-1112 4111  111111111111 411111111111111111111", "+1 (212) 555-0101. +49-30 123456x +12 + 34",
         "tel:+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "10.0.0.1 a%b@c-d.e-f.g " * 3000, "日本 ann@example.org 日本"]


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, fine in kinds for m in re.finditer(pattern, text or "") if fine(m[0])]


def random_texts(count):
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(list("0123456789.. -+@@ab_()"), 60)) for _ in range(count)]


def test_patterns_match_their_plain_form():
    for text in TEXTS + random_texts(4000):
        assert [str(s) for s in personal.pattern_spans(text or "")] == plain_spans(text)


def people(count, seed=0):
    """Texts with phone numbers and addresses, and with order numbers that are none."""
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(rng.choice(list("0123456789"), n))
    texts = []
    for _ in range(count):
        texts += [f"You can call +1 ({digits(3)}) 555-{digits(4)} before noon", f"Write to ann.{digits(2)}@mail.example.com today",
                  f"Your order {digits(8)}-{digits(2)} has left", f"It was {digits(4)}/{digits(4)} then"]
    return texts


def test_trees_find_the_same_data_written_otherwise(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(people(400))], "doc_id bigint, text string, features int")
    detector = personal.learn_detector(docs)
    asked = ["You can call 1 (212) 555-0123 before noon", "Write to ann.12 (at) mail.example.com today", "Your order 12345678-90 has left"]
    found = [[str(s) for s in spans] for spans in personal.find_personal_data(asked, detector)]
    assert found == [["like_number:13:29"], ["like_email:9:37"], []]
    fresh = people(100, 1)
    assert [[str(s) for s in spans] for spans in personal.find_personal_data(fresh, detector)] == list(map(plain_spans, fresh))
    rows = personal.scan_personal_data(docs, detector).collect()
    assert len(rows) == 1600 and sum(r["n_phone"] for r in rows) == sum(r["n_email"] for r in rows) == 400
    clean = [r["text"] for r in personal.redact_personal_data(spark.createDataFrame([(t,) for t in asked + [None]], "text string"), detector).collect()]
    assert clean == ["You can call [personal] before noon", "Write to [personal] today", asked[2], None]


def test_odd_rows_have_defined_results(spark):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, key string")
    found = personal.scan_personal_data(docs, personal.learn_detector(docs)).collect()
    assert sorted(r["base_sha256"] for r in found) == sorted(hashlib.sha256(",".join(plain_spans(t)).encode()).hexdigest() for t in TEXTS)
    nothing = docs.limit(0)
    assert personal.scan_personal_data(nothing, personal.learn_detector(nothing)).count() == 0


def test_boosted_trees_learn_features_that_count_together_only():
    rows = np.random.default_rng(0).integers(0, 64, (4000, 5)).astype(np.uint8)
    truth = (rows[:, 1] > 20) ^ (rows[:, 3] > 40)
    trees = personal.boost(rows[:3000], truth[:3000].astype(float))
    assert ((trees(rows[3000:]) > 0.5) == truth[3000:]).mean() > 0.95


def test_every_document_counts_for_the_detector(spark):
    """Few addresses among very many other numbers suffice, wherever they are."""
    numbers = " ".join(f"x {n}" for n in range(10_000_000, 10_000_150))
    docs = spark.createDataFrame([(i, numbers if i % 3 else f"Write to ann.{i}@mail.example.com today") for i in range(600)],
                                 "doc_id bigint, text string")
    found = personal.find_personal_data(["Write to ann.12 (at) mail.example.com today"], personal.learn_detector(docs))
    assert [str(s) for s in found[0]] == ["like_email:9:37"]


def test_tasks_fit_the_same_trees_together(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = np.unique(rng.integers(0, 64, (3000, 4)).astype(np.uint8), axis=0)
    count = rng.integers(1, 9, len(rows))
    confirmed = np.where((rows[:, 1] > 20) ^ (rows[:, 3] > 40), count, rng.integers(0, 2, len(rows)))
    repeated = np.repeat(np.arange(len(rows)), count)
    single = np.concatenate([np.arange(n) < c for n, c in zip(count, confirmed)])
    groups = spark.createDataFrame([(bytes(r), int(n), int(c)) for r, n, c in zip(rows, count, confirmed)],
                                   "features binary, n bigint, confirmed bigint").repartition(7)
    monkeypatch.setattr(personal, "ROWS_AT_ONCE", 900)
    shared = personal.boost_shared(groups, len(rows), int(count.sum()), int(confirmed.sum()), trees=4)
    for trees in (personal.boost(rows, confirmed, count, trees=4), personal.boost(rows[repeated], single, trees=4)):
        assert np.array_equal(trees.feature, shared.feature) and np.array_equal(trees.cut, shared.cut)
        assert np.allclose(trees.leaf, shared.leaf, atol=1e-4)


def test_limits_keep_their_precision():
    rng = np.random.default_rng(1)
    scores = rng.random(5000)
    confirmed = rng.random(5000) < scores**0.1
    limit = personal.calibrate(scores, confirmed)
    assert limit < 0.9 and confirmed[scores >= limit].mean() >= personal.PRECISION
    assert personal.calibrate(scores, scores < 0) > 1


@pytest.mark.parametrize("part", ["1", "a", "1 ", "+1", "a@", "a@b.c ", "1.", "+1 (212) 555-0101 ", "(at) "])
def test_long_texts_take_time_in_proportion(part):
    detector = personal.Detector(personal.boost(np.zeros((2, personal.N_FEATURES), np.uint8), np.array([0.0, 1.0])), {4: 0.4, 5: 0.4})

    def seconds(n):
        begin = time.process_time()
        personal.find_personal_data([part * n], detector)
        return time.process_time() - begin

    assert seconds(40_000) < 1 + 25 * min(seconds(4000) for _ in range(3))
