"""Streaming ingests equal the batch loads, whatever the arrival order, and survive a rerun."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from permway.plans.network import RailNetwork
from permway.session import new_work_root
from permway.sources import osm
from permway.store import TableStore
from permway.streaming import ingest
from tests.compare import normalise
from tests.conftest import data_dir


def _split(table: str, source: str, parts: int, reverse: bool) -> str:
    """Write the rows of a table as several files, later fetches first when ``reverse``."""
    t = pq.read_table(f"{source}/{table}.parquet")
    order = list(range(t.num_rows))
    if "fetched_at" in t.column_names:
        keys = t.column("fetched_at").to_pylist()
        order.sort(key=lambda i: keys[i], reverse=reverse)
    elif reverse:
        order.reverse()
    folder = tempfile.mkdtemp(prefix="run-")
    size = max(1, -(-len(order) // parts))
    for k in range(parts):
        chunk = order[k * size:(k + 1) * size]
        if chunk:
            pq.write_table(t.take(chunk), f"{folder}/{table}-{k:03d}.parquet")
    return folder


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((normalise(tuple(r)) for r in df.select(*cols).collect()), key=repr)


def _store(spark):
    return TableStore(spark, new_work_root(spark, "stream-tests"))


@pytest.mark.parametrize("reverse", [False, True])
def test_way_stream_equals_batch_load(spark, reverse):
    source = data_dir("odd")
    folder = _split("rail_ways", source, 4, reverse)
    store = _store(spark)
    got = ingest.ingest_ways(spark, folder, store)
    assert store._versions("stream_ways") == [3, 4]
    net = RailNetwork(spark, source, _store(spark))
    assert _rows(got, osm.WAY_COLUMNS) == _rows(net.ways(), osm.WAY_COLUMNS)
    again = ingest.ingest_ways(spark, folder, store)
    assert _rows(again, osm.WAY_COLUMNS) == _rows(got, osm.WAY_COLUMNS)


@pytest.mark.parametrize("reverse", [False, True])
def test_station_stream_equals_batch_load(spark, reverse):
    source = data_dir("odd")
    folder = _split("station_nodes", source, 3, reverse)
    got = ingest.ingest_stations(spark, folder, _store(spark))
    net = RailNetwork(spark, source, _store(spark))
    cols = ["station_id", "name", "lon", "lat"]
    assert _rows(got, cols) == _rows(net.stations(), cols)


@pytest.mark.parametrize("reverse", [False, True])
def test_relation_stream_equals_batch_load(spark, reverse):
    source = data_dir("sf0.01")
    folder = _split("rail_relations", source, 3, reverse)
    got = ingest.ingest_relations(spark, folder, _store(spark))
    net = RailNetwork(spark, source, _store(spark))
    cols = ["route_id", "ref", "name"]
    assert _rows(got, cols) == _rows(net.route_index(), cols)


def test_lidar_stream_equals_batch_tiles(spark):
    source = data_dir("sf0.01")
    folder = _split("lidar_points", source, 3, True)
    got = ingest.ingest_lidar(spark, folder, _store(spark))
    net = RailNetwork(spark, source, _store(spark))
    cols = ["sheet", "br", "bc", "ulx", "uly", "width", "height", "values"]
    assert _rows(got, cols) == _rows(net.terrain_tiles(), cols)


def test_route_delivery_stream_equals_full_build(spark):
    source = data_dir("odd")
    folder = _split("survey_routes", source, 2, True)
    net = RailNetwork(spark, source, _store(spark))
    got = ingest.ingest_route_deliveries(net, folder)
    full = RailNetwork(spark, source, _store(spark))
    cols = ["route_id", "n_vertices", "geom"]
    assert _rows(got, cols) == _rows(full.route_lines(), cols)
    segs = net.store.read("way_segments")
    assert _rows(segs, ["way_id", "route_id", "start_order", "end_order"]) == _rows(
        full.way_segments(), ["way_id", "route_id", "start_order", "end_order"])
    tags = net.store.read("route_tags")
    assert _rows(tags, ["route_id", "tag_value", "tag_portion"]) == _rows(
        full.route_tags(), ["route_id", "tag_value", "tag_portion"])


def test_refresh_twice_changes_nothing(spark):
    from permway.plans import refresh
    net = RailNetwork(spark, data_dir("sf0.01"), _store(spark))
    first = _rows(refresh.refresh_changed(net), ["route_id", "n_vertices", "geom"])
    second = _rows(refresh.refresh_changed(net), ["route_id", "n_vertices", "geom"])
    assert first == second
    assert first == _rows(net.route_lines(), ["route_id", "n_vertices", "geom"])
    assert net.store.read(refresh.SEGMENTS).filter(F.col("route_id").isNull()).count() == 0


def test_refresh_resumes_after_a_stop_at_any_write(spark, monkeypatch):
    from permway.plans import refresh
    source, store = data_dir("odd"), _store(spark)
    replace = TableStore.replace_keys
    for last in (refresh.LINES, refresh.SEGMENTS, refresh.TAGS):
        def stop_after(self, name, *args, last=last):
            out = replace(self, name, *args)
            if name == last:
                raise InterruptedError(name)
            return out

        monkeypatch.setattr(TableStore, "replace_keys", stop_after)
        with pytest.raises(InterruptedError):
            refresh.refresh_changed(RailNetwork(spark, source, store))
    monkeypatch.undo()
    net = RailNetwork(spark, source, store)
    refresh.refresh_changed(net)
    full = RailNetwork(spark, source, _store(spark))
    for table, want, cols in (
        (refresh.LINES, full.route_lines(), ["route_id", "n_vertices", "geom"]),
        (refresh.SEGMENTS, full.way_segments(), ["way_id", "route_id", "start_order", "end_order"]),
        (refresh.TAGS, full.route_tags(), ["route_id", "tag_value", "tag_portion"]),
    ):
        assert _rows(store.read(table), cols) == _rows(want, cols)
    assert refresh.changed_routes(net.processed_routes(), refresh.built_features(net)).count() == 0


def test_refresh_after_new_deliveries_equals_full_rebuild(spark):
    import os

    import pyarrow.compute as pc

    from permway.plans import refresh
    source = data_dir("sf0.1")
    early = tempfile.mkdtemp(prefix="run-")
    for name in ["rail_ways", "rail_relations", "station_nodes", "lidar_points", "dtm_tiles"]:
        os.symlink(f"{source}/{name}.parquet", f"{early}/{name}.parquet")
    routes = pq.read_table(f"{source}/survey_routes.parquet")
    cutoff = sorted(routes.column("loaded_at").to_pylist())[len(routes) // 2]
    pq.write_table(routes.filter(pc.less(routes.column("loaded_at"), cutoff)), f"{early}/survey_routes.parquet")

    store = _store(spark)
    refresh.refresh_changed(RailNetwork(spark, early, store))
    later = RailNetwork(spark, source, store)
    got = refresh.refresh_changed(later)
    full = RailNetwork(spark, source, _store(spark))
    cols = ["route_id", "n_vertices", "geom"]
    assert _rows(got, cols) == _rows(full.route_lines(), cols)
    seg_cols = ["way_id", "route_id", "start_order", "end_order"]
    assert _rows(store.read(refresh.SEGMENTS), seg_cols) == _rows(full.way_segments(), seg_cols)
    tag_cols = ["route_id", "tag_value", "tag_portion"]
    assert _rows(store.read(refresh.TAGS), tag_cols) == _rows(full.route_tags(), tag_cols)


def test_waiting_files_make_one_batch_up_to_a_size(spark):
    source = data_dir("odd")
    store = _store(spark)
    got = ingest.ingest_ways(spark, _split("rail_ways", source, 4, True), store, batch_bytes=1 << 30)
    assert store._versions("stream_ways") == [1]
    net = RailNetwork(spark, source, _store(spark))
    assert _rows(got, osm.WAY_COLUMNS) == _rows(net.ways(), osm.WAY_COLUMNS)
