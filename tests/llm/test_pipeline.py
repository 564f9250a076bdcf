"""The corpus pipeline over a table with odd rows and columns. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("lo", "mi", "ra", "so", "tu") for b in ("ba", "dek", "fi", "gos", "hu")]
    prose = lambda: " ".join(" ".join(rng.sample(words, 10)) + "." for _ in range(6))
    texts = [prose() for _ in range(60)]
    menus = ["\n".join("HOME | NEWS | %%%" for _ in range(30)) for _ in range(20)]
    odd = [None, "", "x" * 200_000, texts[0], texts[0] + " mail ann@example.com"]
    rows = [(k, t, 0.5, "en", k, None) for k, t in enumerate(texts + menus + odd)] + [(None, prose(), None, None, None, None)]
    columns = "doc_id long, text string, score double, capitals string, row long, features array<int>"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(k, int(k < 60), 0) for k in range(0, 80, 3)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) <= set(kept) and not set(kept) & set(range(60, 80))
    assert kept[0] == texts[0] and 83 not in kept
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
