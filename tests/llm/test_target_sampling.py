"""Importance resampling against a plain sort of all documents. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from permway.llm import target_sampling


def _drawn_by_sorting(docs, target, buckets, longest, percent, min_words):
    """``(n_features, weight, score, rank)`` of each ``(doc_id, text)``."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return words, [zlib.crc32(f.encode()) % buckets for f in runs]

    own, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    n_own, n_wanted = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * n_own / ((own[b] + 1) * n_wanted)))
    out = []
    for doc_id, text in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, score, None, len(words)])
    able = sorted((r for r in out if r[5] >= min_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 37)])
def test_draw_equals_a_sort_of_all_documents(spark, longest, percent):
    rng = random.Random(longest)
    words = ["Rail", "way", "tie", "Édit", "x9", "a-b", "the", "世界"]
    docs = [(k, " ".join(rng.choice(words[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 60)))) for k in range(500)]
    docs += [(500, None), (501, ""), (None, "the " * 30), (7, docs[7][1]), (7, docs[7][1])]
    target = ["the rail way " * 9, None, "世界"]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, rank int").repartition(5)
    model = target_sampling.learn_target(table, spark.createDataFrame([(t,) for t in target], "text string"), 50, longest)
    rows = target_sampling.resample(table, model, percent).collect()
    assert sorted(map(tuple, rows), key=str) == _drawn_by_sorting(docs, target, 50, longest, percent, 20)


def test_ties_at_the_limit_go_to_the_smallest_ids(spark, tmp_path):
    rows = [(score, doc_id, row) for row, (score, doc_id) in enumerate([(5, 1)] * 3 + [(9, 4)] + [(5, k) for k in range(2, 40)] + [(-7, 0)])]
    spark.createDataFrame(rows, "score long, doc_id long, row long").write.parquet(f"{tmp_path}/scores")
    table = spark.read.parquet(f"{tmp_path}/scores")
    order = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    for wanted in (0, 1, 2, 3, 4, 5, 20, len(rows) - 1, len(rows)):
        drawn = table.where(target_sampling.highest_rows(table, wanted)).collect()
        assert sorted(map(tuple, drawn)) == sorted(order[:wanted])


def test_nothing_to_draw_from(spark):
    docs = spark.createDataFrame([(1, "few words"), (2, None)], "doc_id long, text string")
    for table in (docs, docs.limit(0)):
        model = target_sampling.learn_target(table, docs.limit(0))
        rows = target_sampling.resample(table, model).collect()
        assert [r["rank"] for r in rows] == [None] * table.count()
