"""Jobs against DuckDB statements of the same results, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from feedtables.plans import  profiles, records
from feedtables.plans import reference_sql as sql
from tests.conftest import data_root, duck_for


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables beside the scale folders")
    con = duck_for(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize(
    "job",
    [
        records.project_service, records.explode_segments, records.split_parent_child, records.extract_required_strings,
        records.parse_dates, profiles.calls_per_tiploc, profiles.approx_top_tiplocs, profiles.approx_calls_quantiles,
    ],
)
def test_callers_may_filter_count_and_pick_columns(spark, small_dir, job):
    """The optimizer moves a caller's filters towards the scan, where lines without a schedule still are."""
    df = job(spark, small_dir)
    rows = df.collect()
    assert df.count() == len(rows)
    for column in df.columns:
        present = sum(r[column] is not None for r in rows)
        assert df.where(f"`{column}` is not null").count() == present
        assert df.select(column).where(f"`{column}` is not null").count() == present
