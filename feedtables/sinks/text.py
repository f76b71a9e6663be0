"""Strings written as lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(df: DataFrame, path: str, *, order_by: str | None = None, value: str = "value") -> None:
    """Write ``value`` of every row as one line under ``path`` (a new folder).

    With ``order_by``, rows are range-partitioned and sorted on that column,
    so reading the part files in name order, each top to bottom, lists the
    lines in that order; the sort is distributed, no task holds more than
    its range.
    """
    out = df
    if order_by is not None:
        out = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    out.select(value).write.mode("errorifexists").text(path)
