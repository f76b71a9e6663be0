"""Columns that an operator does not read, carried past it under one name.

Operators fix the names of the columns they work on.  A caller's other columns travel in a struct,
so none can clash with a working column, and return as they were.  Where one has the name of a
result column, the result takes its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REST = "rest"


def carry(documents: DataFrame, **columns: str | Column) -> DataFrame:
    """The named columns, and all columns of ``documents`` in a struct called ``rest``."""
    used = {c for c in columns.values() if isinstance(c, str)}
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in used]
    named = [(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return documents.select(*named, F.struct(F.lit(0).alias(" "), *rest).alias(REST))


def restore(rows: DataFrame, documents: DataFrame, names: dict[str, str], results: list[str]) -> DataFrame:
    """The columns of ``documents`` in their order, then ``results``.

    ``names`` maps a column of ``documents`` to that of ``rows`` which now holds it.
    """
    kept = [
        (F.col(names[c]) if c in names else F.col(f"{REST}.`{c}`")).alias(c) for c in documents.columns if c not in results
    ]
    return rows.select(*kept, *results)


def adding(rows: DataFrame, columns: str) -> StructType:
    """The schema of ``rows`` followed by ``columns``, written as in SQL."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(columns).fields])
