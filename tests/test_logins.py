"""Suggested staff logins against plain edit distances."""

from __future__ import annotations

import numpy as np

from shelfspark.plans import checkin


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_logins_equal_a_comparison_of_all(spark):
    rng = np.random.default_rng(5)
    text = lambda: "".join(rng.choice(list("abAé7"), rng.integers(0, 7)))  # made-up logins with many near ones
    known = sorted({text() for _ in range(60)})
    unknown = sorted({text() for _ in range(120)} | {"", "a" * 3000})
    for most in (1, 2):
        expected = {}
        for login in unknown:
            near = sorted((distance(login.lower(), name.lower()), name) for name in known
                          if len(login) < 100 and distance(login.lower(), name.lower()) <= most)
            if near:
                expected[login] = (near[0][1], near[0][0], sum(d == near[0][0] for d, _ in near) - 1)
        found = checkin.nearest_logins(spark.createDataFrame([(x,) for x in unknown], "origin_loc string"),
                                       spark.createDataFrame([(x,) for x in known], "name string"), most)
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    nobody = spark.createDataFrame([], "name string")
    assert checkin.nearest_logins(spark.createDataFrame([("ab",)], "origin_loc string"), nobody).count() == 0
