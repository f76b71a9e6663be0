"""Classifying raw feed lines by record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.functions import json


def with_kinds(lines: DataFrame) -> DataFrame:
    """``lines`` with ``kind``: 'blank', 'malformed', 'not_object', or the object's first key as written."""
    kind = (
        F.when(F.regexp_like("value", F.lit(r"^\s*$")), F.lit("blank"))
        .when(F.col("parsed").isNull(), F.lit("malformed"))
        .when(~json.is_object(F.col("record")), F.lit("not_object"))
        .otherwise(json.first_key(F.col("value")))
    )
    return json.parse_lines(lines).withColumn("kind", kind).drop("parsed", "record")
