"""DuckDB SQL that states what some jobs return, for testing them independently.

Each statement runs over the raw tables registered as views under their own
names (``rail_ways``, ``rail_relations``, ...). The SQL uses brute-force joins,
so it shares no grid or chunking logic with the Spark jobs it checks.
Statements live in ``.sql`` files beside the code they check; shared
sub-queries are written ``{name}`` and filled in here.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Shared sub-queries, substituted into the statements that name them.
_PARTS = {
    "catalogue_routes": "sources/catalogue_routes.sql",
    "station_candidates": "sources/station_candidates.sql",
    "lidar_cells": "operators/lidar_cells.sql",
    "filled_cells": "operators/filled_cells.sql",
}

ORACLE_FILES = {
    "load_route_catalogue": "sources/route_index.sql",
    "abandoned_and_rejected_routes": "sources/rejected_routes.sql",
    "route_ref_normalization_report": "sources/ref_normalization.sql",
    "route_member_lines": "sources/route_member_lines.sql",
    "load_rail_ways": "sources/typed_ways.sql",
    "way_tag_cast_failures": "sources/tag_cast_failures.sql",
    "load_stations": "sources/deduplicated_stations.sql",
    "station_duplicate_pairs": "sources/station_duplicate_pairs.sql",
    "load_survey_routes": "sources/processed_routes.sql",
    "way_version_history": "sources/way_version_history.sql",
    "rasterize_lidar_points": "operators/lidar_cells.sql",
    "fill_terrain_gaps": "operators/filled_cells.sql",
    "tile_terrain_grid": "operators/terrain_tiles.sql",
    "build_terrain_model": "operators/terrain_tiles.sql",
    "lidar_sheet_profile": "operators/lidar_sheet_profile.sql",
    "key_violation_report": "operators/key_violations.sql",
    "orphan_reference_report": "operators/orphan_references.sql",
}


def _read(rel: str) -> str:
    lines = (_ROOT / rel).read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip().rstrip(";")


def oracle_sql_for(name: str) -> str:
    sql = _read(ORACLE_FILES[name])
    while any("{" + part + "}" in sql for part in _PARTS):
        for part, rel in _PARTS.items():
            sql = sql.replace("{" + part + "}", _read(rel))
    return sql


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return {name: oracle_sql_for(name) for name in ORACLE_FILES}
