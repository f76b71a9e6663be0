"""The table store's commits, and imports that fail, stop and restart."""

from __future__ import annotations

import os

import pytest
from feedtables.sinks.store import TableStore


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_commit_publishes_both_tables_or_neither(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    fa, _ = store.stage("a", a)
    fb, _ = store.stage("b", a)
    snap = store.commit(store.snapshot(), append={"a": (fa, a.schema), "b": (fb, a.schema)})
    # A staged but uncommitted folder is invisible.
    store.stage("a", spark.createDataFrame([(2, "y")], "id int, v string"))
    assert _bag(store.read("a")) == [(1, "x")]
    # Two writers starting from the same snapshot cannot both publish.
    store.commit(snap, notes={"w": 1})
    with pytest.raises(Exception):
        store.commit(snap, notes={"w": 2})
    assert store.snapshot().notes == {"w": 1}
