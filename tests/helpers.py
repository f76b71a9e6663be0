"""Comparison of Spark results with DuckDB results as bags of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns] if columns else range(len(names))
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def bag_diff(left, right):
    """Rows only in left and only in right, counting repeats."""
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())


def assert_same_bag(spark_rows, duck_rows, allowed=0):
    only_spark, only_duck = bag_diff(spark_rows, duck_rows)
    assert len(only_spark) <= allowed and len(only_duck) <= allowed, (
        f"{len(only_spark)} rows only in Spark, e.g. {only_spark[:3]}; "
        f"{len(only_duck)} only in DuckDB, e.g. {only_duck[:3]}"
    )
