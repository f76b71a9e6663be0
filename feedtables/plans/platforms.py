"""Trains booked into the same platform at the same time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.plans.trips import DAY_S, is_stop, timed_points, trips_and_days

PLACE = ["tiploc", "platform"]
# Days that are looked at together.
SPAN = 56


def visits(trips: DataFrame) -> DataFrame:
    """Every stop of a trip in a platform: from ``from_s`` to ``to_s``, in seconds after the midnight before the trip.

    ``n_own`` counts the other stops of the same trip there that overlap it.
    """
    stops = timed_points(trips.select("line_id", "points")).where(is_stop() & F.regexp_like("platform", F.lit(r"\S"))).select(
        "line_id", "stop_no", *PLACE, F.coalesce("arrival_s", "departure_s").alias("from_s"), F.coalesce("departure_s", "arrival_s").alias("to_s")
    )
    # A train calls at few platforms more than once, and its stops are at most those of one record.
    run = Window.partitionBy("line_id", *PLACE)
    stops = stops.withColumn("visits", F.collect_list(F.struct("from_s", "to_s")).over(run))
    overlap = F.filter("visits", lambda v: (v["from_s"] <= F.col("to_s")) & (v["to_s"] >= F.col("from_s")))
    return stops.withColumn("n_own", F.size(overlap) - 1).drop("visits")


def stays_by_span(visits: DataFrame, days: DataFrame) -> DataFrame:
    """``visits`` with the days on which they take place, as lists: a row for each span of days, not for each day.

    A span has the stays that begin in it and all that can overlap them.  As a stay is shorter than a day, those
    are the ones that reach into the span or begin on the day after it.
    """

    def span(day):
        return F.floor(day / SPAN)

    day = F.unix_date("run_date")
    runs = days.groupBy("line_id", "uid", span(day).alias("span")).agg(F.collect_list(day).alias("runs")).drop("span")
    first, last = F.floor(F.col("from_s") / DAY_S), F.floor(F.col("to_s") / DAY_S)
    spans = F.sequence(span(F.array_min("runs") + first - 1), span(F.array_max("runs") + last))
    rows = visits.join(runs, "line_id").drop("line_id").withColumn("span", F.explode(spans))
    there = F.filter("runs", lambda d: (span(d + first - 1) <= F.col("span")) & (span(d + last) >= F.col("span")))
    return rows.withColumn("runs", there).where(F.size("runs") > 0)


FOUND = "uid string, day int, stop_no int, tiploc string, platform string, starts bigint, ends bigint, n_conflicts bigint"


def conflicts_in_span(stays: pa.Table) -> pa.Table:
    """The stays that begin in one span of one platform and share a moment with stays of other runs.

    Of all stays, those overlap that begin before one ends, less those that end before it begins.
    """
    runs = pa.concat_arrays(stays["runs"].chunks)
    row = np.repeat(np.arange(len(stays)), pc.list_value_length(runs).to_numpy())
    day = runs.flatten().to_numpy()
    from_s, to_s, n_own = (stays[c].to_numpy()[row] for c in ("from_s", "to_s", "n_own"))
    starts, ends = day.astype("int64") * DAY_S + from_s, day.astype("int64") * DAY_S + to_s
    n = np.searchsorted(np.sort(starts), ends, "right") - np.searchsorted(np.sort(ends), starts, "left") - 1 - n_own
    found = np.flatnonzero((n > 0) & (starts // (DAY_S * SPAN) == stays["span"][0].as_py()))
    texts = stays.select(["uid", "stop_no", *PLACE]).take(pa.array(row[found]))
    return pa.table({
        "uid": texts["uid"], "day": day[found], "stop_no": texts["stop_no"], "tiploc": texts["tiploc"], "platform": texts["platform"],
        "starts": starts[found], "ends": ends[found], "n_conflicts": n[found].astype("int64"),
    })


def platform_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stay of a train that shares its platform with another train, on any day of the timetable."""
    trips, days = trips_and_days(FeedTables(spark, folder))
    found = stays_by_span(visits(trips), days).groupBy(*PLACE, "span").applyInArrow(conflicts_in_span, FOUND)

    def clock(seconds: str):
        return F.timestamp_add("SECOND", F.col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    return found.select(
        "uid", F.date_from_unix_date("day").alias("run_date"), "stop_no", *PLACE,
        clock("starts").alias("starts_at"), clock("ends").alias("ends_at"), "n_conflicts",
    )
