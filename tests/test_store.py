"""Stored tables: what a write touches, and what a stopped write leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from permway.session import new_work_root
from permway.store import MOST_PARTS, TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, new_work_root(spark, "store-tests"), buckets=8)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(spark, ids, value):
    return spark.createDataFrame([(k, value) for k in ids], "id long, value string")


def _files(store, name):
    return set(store.read(name).inputFiles())


def test_replacing_a_key_writes_its_bucket_only(spark, store):
    store.write("t", _table(spark, range(200), "old"), ["id"])
    before = _files(store, "t")
    changed = _table(spark, [7], "")
    out = store.replace_keys("t", _table(spark, [7, 7], "new"), ["id"], changed)
    assert _rows(out) == sorted([(k, "old") for k in range(200) if k != 7] + [(7, "new")] * 2, key=str)
    after = _files(store, "t")
    replaced = before - after
    assert 0 < len(replaced) < len(before) / 4 and len(after - before) == 1
    # A key that yields nothing loses its rows; keys may come in another integer type.
    out = store.replace_keys("t", _table(spark, [], ""), ["id"], changed.select(F.col("id").cast("int").alias("id")))
    assert _rows(out) == sorted([(k, "old") for k in range(200) if k != 7], key=str)


def test_stored_keys_win_and_buckets_stay_few(spark, store):
    store.append_new("t", _table(spark, range(20), 0), ["id"])
    for turn in range(1, MOST_PARTS + 3):
        store.append_new("t", _table(spark, range(10 * turn, 10 * turn + 20), turn), ["id"])
    rows = {r.id: r.value for r in store.read("t").collect()}
    assert len(rows) == store.read("t").count() == 10 * (MOST_PARTS + 2) + 20
    assert all(int(value) == max(0, k // 10 - 1) for k, value in rows.items())
    assert max(map(len, store._current("t").folders.values())) <= MOST_PARTS


def test_a_table_dealt_out_otherwise_is_dealt_out_anew(spark, store):
    store.write("t", _table(spark, range(50), "old"))
    out = store.replace_keys("t", _table(spark, [3], "new"), ["id"], _table(spark, [3], ""))
    assert _rows(out) == sorted([(k, "new" if k == 3 else "old") for k in range(50)], key=str)
    near = store.read_near("t", _table(spark, [3], ""))
    assert (3, "new") in _rows(near) and near.count() < 25


@pytest.mark.parametrize("stop", ["rows", "record"])
def test_a_stopped_write_is_never_seen_and_can_be_repeated(spark, store, monkeypatch, stop):
    store.write("t", _table(spark, range(50), "old"), ["id"])
    new = _table(spark, range(40, 60), "new")
    with monkeypatch.context() as m:
        if stop == "rows":
            write = DataFrameWriter.parquet

            def write_half(self, path, *args, **kwargs):
                write(self, path, *args, **kwargs)
                raise InterruptedError

            m.setattr(DataFrameWriter, "parquet", write_half)
        else:
            m.setattr(TableStore, "_commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            store.append_new("t", new, ["id"])
    again = TableStore(spark, store.root)
    assert _rows(again.read("t")) == sorted([(k, "old") for k in range(50)], key=str)
    again.append_new("t", new, ["id"])
    assert _rows(again.read("t")) == sorted([(k, "old" if k < 50 else "new") for k in range(60)], key=str)


def test_empty_tables_keep_their_columns(spark, store):
    out = store.write("t", _table(spark, [], ""), ["id"])
    assert out.columns == ["id", "value"] and out.count() == 0
    assert store.append_new("t", _table(spark, [1], "a"), ["id"]).count() == 1


def test_replaced_versions_go_but_the_rows_in_force_stay(spark, store):
    store.write("t", _table(spark, range(100), "kept"), ["id"])
    since = store.n_written()
    for turn in range(5):
        store.replace_keys("t", _table(spark, [turn % 2], f"{turn}"), ["id"], _table(spark, [turn % 2], ""))
        store.drop_replaced(since)
    assert store._versions("t") == [1, 5, 6]
    assert _rows(store.read("t")) == sorted([(0, "4"), (1, "3")] + [(k, "kept") for k in range(2, 100)], key=str)
