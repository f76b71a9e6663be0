"""What update extracts changed in the timetable, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.plans.timetable import latest_schedules, running_days, schedule_records
from feedtables.plans.trips import is_stop, timed_points
from feedtables.session import reliable_checkpoint


def changed_uids(before: DataFrame, after: DataFrame) -> DataFrame:
    """The uids whose schedules are not the same records in both timetables, by one digest for each uid."""
    sides = [s.groupBy("uid").agg(F.bit_xor(F.xxhash64("line_id")).alias(name)) for s, name in ((before, "a"), (after, "b"))]
    return sides[0].join(sides[1], "uid", "full").where("not a <=> b").select("uid")


def run_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Runs that only one of two timetables has, or whose stops differ: uid, run_date and change.

    Both hold schedules with their calling points.  Days are only resolved for uids of which any schedule
    differs, and stops are compared by a digest for each schedule.
    """
    uids = reliable_checkpoint(changed_uids(before, after))
    before, after = (reliable_checkpoint(side.join(uids, "uid", "left_semi")) for side in (before, after))
    both = before.select("line_id", "points").union(after.select("line_id", "points")).dropDuplicates(["line_id"])
    stop = F.struct("stop_no", "tiploc", "arrival_s", "departure_s")
    # Passing points take a number, so stops are compared by their order alone.
    stops = timed_points(both).where(is_stop()).groupBy("line_id").agg(F.sort_array(F.collect_list(stop)).alias("stops"))
    digest = F.sha2(F.to_json(F.transform("stops", lambda s: s.dropFields("stop_no"))), 256)
    digests = stops.select("line_id", digest.alias("digest"))

    def runs(side: DataFrame, name: str) -> DataFrame:
        found = running_days(side).join(digests, "line_id", "left")
        return found.select("uid", "run_date", F.struct(F.coalesce("digest", F.lit("")).alias("stops")).alias(name))

    joined = runs(before, "old").join(runs(after, "new"), ["uid", "run_date"], "full")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old.stops") != F.col("new.stops"), "changed")
    )
    return joined.select("uid", "run_date", change.alias("change")).where("change is not null")


def extract_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Which runs the update extracts added to the full extract's timetable, removed from it or changed."""
    records = reliable_checkpoint(schedule_records(FeedTables(spark, folder), points=True))
    return run_changes(latest_schedules(records.where("not is_update"), points=True), latest_schedules(records, points=True))
