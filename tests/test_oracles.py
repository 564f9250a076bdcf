"""Jobs against brute-force DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from permway import jobs
from permway.oracles import ORACLE_FILES, oracle_sql_for
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, name, sf):
    source = data_dir(sf)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, oracle_sql_for(name))
