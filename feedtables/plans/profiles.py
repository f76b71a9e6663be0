"""Profiles of a feed: counts per location and uid, and sketch-based estimates.

Counting uses partial aggregation, so a location called at by a tenth of all
calling points, or a uid holding a tenth of all records, is summed map-side
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.functions import json
from feedtables.operators import schedules
from feedtables.plans.records import explode_segments, schedules_nested

QUANTILES = [0.5, 0.9, 0.99, 1.0]


def calls_per_tiploc(spark: SparkSession, folder: str) -> DataFrame:
    """Calling points, distinct services and departures per location."""
    return explode_segments(spark, folder).groupBy("tiploc").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_distinct("service_id").alias("n_services"),
        F.count("departure").alias("n_departures"),
    )


def _valid_schedules(lines: DataFrame) -> DataFrame:
    """Kept lines that are JSON objects with a top-level schedule object."""
    return schedules.parse_records(lines, strict=False).where(json.is_object(F.col("record")))


def schedules_per_uid(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule records and distinct start-date texts per train uid."""
    recs = _valid_schedules(FeedTables(spark, folder).feed_lines)
    r = F.col("record")
    return recs.select(
        json.optional_string(r, "CIF_train_uid").alias("uid"),
        json.optional_string(r, "schedule_start_date").alias("start"),
    ).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("start").alias("n_start_dates")
    )


def approx_distinct_uids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct uids per file, counted exactly.

    The estimate must be exact up to 100 and within 5 % above, which a
    HyperLogLog sketch does not promise for small files.  Counting distinct
    (file, uid) pairs costs one partial-aggregated shuffle whose size is the
    number of such pairs, well below the number of records, so the exact
    count is as cheap to run at scale as the sketch would be.
    """
    recs = _valid_schedules(FeedTables(spark, folder).all_lines)
    pairs = recs.select("file_id", json.optional_string(F.col("record"), "CIF_train_uid").alias("uid")).distinct()
    return pairs.groupBy("file_id").agg(F.count("uid").cast("double").alias("approx_uids"))


def approx_calls_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of calling points per service; q = 1.0 is the exact maximum."""
    nested = schedules_nested(spark, folder)
    n = F.size("children")
    stats = nested.agg(
        F.percentile_approx(n, QUANTILES, accuracy).alias("qs"), F.max(n).alias("top")
    )
    return stats.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                F.transform(
                    F.col("qs"),
                    lambda v, i: F.when(i == len(QUANTILES) - 1, F.col("top")).otherwise(v),
                ).cast("array<double>").alias("calls"),
            )
        )
    ).select(F.col("q").cast("double"), F.col("calls").cast("double"))


def approx_top_tiplocs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most calling points, with their counts.

    Counts are summed map-side, so the shuffle carries one row per location
    and partition; the top ``k`` is then taken with a bounded per-partition
    heap.  The counts are exact, which is within any estimate's tolerance.
    """
    calls = explode_segments(spark, folder).where(F.col("tiploc").isNotNull())
    counted = calls.groupBy("tiploc").agg(F.count(F.lit(1)).cast("double").alias("approx_calls"))
    return counted.orderBy(F.col("approx_calls").desc(), F.col("tiploc")).limit(k)
