"""Row numbers over a whole table, against a sort."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from permway.operators.numbering import number_rows, running_offsets


def test_numbers_equal_the_places_in_a_sorted_table(spark, tmp_path):
    steps = itertools.count()

    def materialize(name, rows):
        path = f"{tmp_path}/{next(steps)}_{name}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    rows = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 13).alias("k"))
    numbered = number_rows(rows, [F.desc_nulls_last("k"), "id"], "place", materialize, first=10)
    assert numbered.columns == ["id", "k", "place"]
    got = [(r.id, r.place) for r in numbered.orderBy("place").collect()]
    expected = sorted(rows.collect(), key=lambda r: (r.k is None, -(r.k or 0), r.id))
    assert got == [(r.id, place) for place, r in enumerate(expected, 10)]
    assert number_rows(rows.limit(0), ["id"], "place", materialize).count() == 0


def test_offsets_add_up_the_sizes_before(spark):
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("id"), (F.col("id") % 5).alias("n"))
    got = [(r.id, r.n, r.off) for r in running_offsets(rows, ["id"], F.col("n"), "off").orderBy("id").collect()]
    total = 0
    for _, n, off in got:
        assert off == total
        total += n
    assert len(got) == 3000
