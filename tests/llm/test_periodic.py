"""Periodic runs against a search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

from permway.llm import periodic


def _runs_by_all_periods(words):
    found, n = [], len(words)
    for period in range(1, n // periodic.MIN_COPIES + 1):
        k = 0
        while k + period < n:
            end = k
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - k
            stretch = words[k : k + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > k and length >= max(periodic.MIN_LENGTH, periodic.MIN_COPIES * period) and not smaller:
                found.append((k, length, period))
            k = end + 1
    return sorted(found)


def _made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 8)):
        words += [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(1, 6))] * rng.choice([1, 2, 4, 5, 9])
        words += [b"only%d" % len(words)] * rng.randint(0, 1)
    return words


def test_runs_equal_a_search_over_all_periods():
    rng, total = random.Random(1), 0
    for _ in range(1500):
        words = _made_up_words(rng)
        expected = _runs_by_all_periods(words)
        total += len(expected)
        assert periodic.text_runs(words) == expected
        # Cutting the text at rare words first changes nothing.
        assert periodic.runs_of([*map(hash, words)]) == expected
    assert total > 1000


def test_long_texts_take_time_in_proportion(spark):
    block = [b"w%d" % k for k in range(7000)]
    assert periodic.text_runs(block * 5) == [(0, 35_000, 7000)]
    assert periodic.text_runs([b"a"] * 50_000) == [(0, 50_000, 1)]


def test_runs_and_the_words_that_stay(spark):
    texts = ["x " + "a b " * 4 + "a y", None, "", " \t\n", "a " * 5, "é é " * 6, "one two three four five six seven"]
    docs = spark.createDataFrame(
        [(k, t, 1, "r") for k, t in enumerate(texts)] + [(None, "a " * 6, 1, "r"), (0, texts[0], 1, "r")],
        "doc_id long, text string, length int, runs string",
    )
    rows = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.find_periodic_runs(docs).collect()]
    first = (0, [(1, 9, 2)], "x a b y")
    assert sorted(rows, key=str) == sorted([
        first, (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a a a a a"), (5, [(0, 6, 1)], "é é"),
        (6, [], texts[6]), (None, [(0, 6, 1)], "a"), first,
    ], key=str)
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0
