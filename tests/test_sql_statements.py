"""Each job with a SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from spokes import jobs
from spokes.plans import sql
from tests.compare import assert_same, duck

# Reports whose row order is part of the result.
ORDERED = {"report_station_demand", "report_usage_patterns", "report_bike_mix", "load_counts"}


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, name)
    df = job(spark, data_dir)
    assert_same(df, duck(data_dir), sql.statement(name), ordered=name in ORDERED)
