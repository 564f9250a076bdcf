"""The line field of the quality score. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np

from permway.llm import line_quality
from permway.llm.text import read_table


def test_line_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    texts = [b"a b\n!!\nC | D\n\nwords and words", b"", b"One line.", b"x\ny\nx\nx"]
    lines = line_quality.Lines.of([line_quality.line_features(t) for t in texts])
    field = line_quality.QualityField(rng.normal(size=(3, line_quality.N_FEATURES)), rng.normal(size=(2, 2)))
    evidence, got = lines.evidence(field.weights), field.line_chances(lines)
    for first, count in zip(lines.firsts, lines.counts):
        total, good = 0.0, np.zeros(count)
        for labels in itertools.product((0, 1), repeat=int(count)):
            score = sum(evidence[first + k] for k in range(count) if labels[k]) + sum(field.move[a, b] for a, b in itertools.pairwise(labels))
            total += np.exp(score)
            good += np.exp(score) * np.array(labels)
        np.testing.assert_allclose(got[first : first + count], good / total, rtol=1e-9)


def test_neighbouring_lines_count():
    lines = [line_quality.line_features(t) for t in (b"a b c d\nE | F", b"a b c d\na b c e")]
    weights = np.zeros((3, line_quality.N_FEATURES))
    weights[2] = 1.0  # only the features of the line after
    evidence = line_quality.Lines.of(lines).evidence(weights)
    assert evidence[0] != evidence[2] and evidence[1] == evidence[3] == 0


def test_footers_after_many_lines_reach_the_field(spark):
    rng = random.Random(2)
    words = [a + b for a in ("lo", "mi", "rane", "so", "tu") for b in ("ba", "dek", "fi", "gos", "hu")]
    prose = lambda: " ".join(rng.sample(words, 9)) + "."
    good = ["\n".join(prose() for _ in range(50)) for _ in range(60)]
    bad = ["\n".join([prose() for _ in range(40)] + ["HOME | NEWS | %%%"] * 40) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 0.1) for k, t in enumerate(good + bad)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    field = line_quality.train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in line_quality.score_documents(docs, field).collect()}
    assert min(scores[k] for k in range(60)) > 0.5 > max(scores[k] for k in range(60, 120))


def test_odd_texts_have_scores(spark):
    texts = [None, "", "\n\n", "a", "x" * 100_000, " ", "| " * 3000, "l\n" * 5000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (6, 0)], "doc_id long, quality int")
    for field in (line_quality.train_quality(docs, labels), line_quality.train_quality(docs, labels.limit(0))):
        rows = line_quality.score_documents(docs, field).collect()
        assert len(rows) == len(texts) + 2 and all(0 <= r.score <= 1 for r in rows)
        assert line_quality.score_documents(docs.limit(0), field).count() == 0


def test_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    field = line_quality.train_quality(docs, labels.where("doc_id % 3 > 0"))
    rows = line_quality.score_documents(docs, field).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    right = {q: np.mean([(r.score >= 0.5) == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[1] > 0.95 and right[0] > 0.85
