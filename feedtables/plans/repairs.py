"""Suggestions for location codes that the location table lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.operators.schedules import points_as_children
from feedtables.plans.checks import fault_reason, lenient_schedules
from feedtables.plans.locations import import_tiplocs
from feedtables.session import reliable_checkpoint


def codes_in_use(t: FeedTables) -> DataFrame:
    """Every location code of accepted schedule lines, with the number of calling points that use it."""
    accepted = F.when(fault_reason().isNull(), points_as_children())
    calls = lenient_schedules(t.all_lines).select(F.explode(accepted).alias("call"))
    return calls.groupBy(F.col("call.tiploc").alias("code")).agg(F.count(F.lit(1)).alias("n_calls"))


def _pieces(known: DataFrame, edits: int) -> DataFrame:
    """Each known code cut into one piece more than ``edits``, of which that many edits leave one whole."""
    starts = F.sequence(F.lit(0), F.lit(edits))
    rows = known.withColumn("length", F.length("nearest_code")).withColumn("piece", F.explode(starts))
    first, after = f"length * piece div {edits + 1}", f"length * (piece + 1) div {edits + 1}"
    text = F.expr(f"substring(nearest_code, cast({first} as int) + 1, cast({after} - {first} as int))")
    return rows.select("nearest_code", "length", "piece", text.alias("text"))


def _places(codes: DataFrame, edits: int) -> DataFrame:
    """Every text of each code that a piece of a known one, moved by at most ``edits`` places, would have there."""
    size = F.length("code")
    rows = codes.withColumn("length", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)))
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(edits))))
    first, after = f"length * piece div {edits + 1}", f"length * (piece + 1) div {edits + 1}"
    rows = rows.withColumn("first", F.expr(f"cast({first} as int)")).withColumn("width", F.expr(f"cast({after} - {first} as int)"))
    low = F.greatest(F.col("first") - edits, F.lit(0))
    high = F.least(F.col("first") + edits, size - F.col("width"))
    rows = rows.withColumn("start", F.explode(F.when(low <= high, F.sequence(low, high))))
    return rows.select("code", "length", "piece", F.expr("substring(code, start + 1, width)").alias("text")).distinct()


def nearest_codes(codes: DataFrame, known: DataFrame) -> DataFrame:
    """For each ``code``, the ``nearest_code`` of ``known`` by edit distance, all of them if several are as near.

    Codes are looked for within one edit first, then two, four and so on, each time only those without
    a match so far.  Codes within that distance share a piece of text, on which they are joined;
    only codes that are like nothing known meet every short one.
    """
    longest = codes.select("code").union(known.select("nearest_code")).agg(F.max(F.length("code"))).first()[0] or 0
    open_codes, found, edits = codes.select("code"), [], 1
    while True:
        pairs = _places(open_codes, edits).join(_pieces(known, edits), ["length", "piece", "text"]).select("code", "nearest_code").distinct()
        near = pairs.withColumn("edits", F.levenshtein("code", "nearest_code")).where(F.col("edits") <= edits)
        least = near.groupBy("code").agg(F.min("edits").alias("edits"))
        found.append(reliable_checkpoint(near.join(least, ["code", "edits"]).select("code", "nearest_code", "edits")))
        open_codes = reliable_checkpoint(open_codes.join(found[-1], "code", "left_anti"))
        if edits >= longest or open_codes.isEmpty():
            return reduce(DataFrame.union, found)
        edits *= 2


def unknown_location_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known codes for every code that calling points use but the location table lacks."""
    known = reliable_checkpoint(import_tiplocs(spark, folder).select(F.col("tiploc_code").alias("nearest_code")))
    used = codes_in_use(FeedTables(spark, folder))
    unknown = reliable_checkpoint(used.join(known, F.col("code") == F.col("nearest_code"), "left_anti"))
    return nearest_codes(unknown, known).join(unknown, "code").select("code", "nearest_code", "edits", "n_calls")
