"""Journeys over one day's trains: how early a passenger gets anywhere, and which units work which trains."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.plans.trips import DAY, stops_on
from feedtables.session import reliable_checkpoint


def reach(stops: DataFrame, start: str, start_s: int) -> DataFrame:
    """Every location that can be reached from ``start``, with the earliest arrival there in seconds.

    Each round rides one more train.  Only the locations reached earlier than before are looked at again,
    and a train only where it can be boarded at an earlier stop than before, so later rounds shrink; they
    end when no arrival gets earlier.  The locations are few beside the stops, whatever the number of trains.
    """
    session = stops.sparkSession
    known = session.createDataFrame([(start, start_s)], "tiploc string, arrival_s bigint")
    boarded = session.createDataFrame([], "uid string, boarded int")
    new = known
    while True:
        there = new.withColumnRenamed("arrival_s", "there_s")
        boards = stops.join(there, "tiploc").where("departure_s >= there_s").groupBy("uid").agg(F.min("stop_no").alias("boards"))
        earlier = boards.join(boarded, "uid", "left").where("boarded is null or boards < boarded")
        earlier = reliable_checkpoint(earlier)
        # Stops behind the one boarded before were reached then.
        ridden = stops.join(earlier, "uid").where("stop_no > boards and (boarded is null or stop_no <= boarded)")
        found = ridden.groupBy("tiploc").agg(F.min("arrival_s").alias("found_s")).where("found_s is not null")
        better = found.join(known, "tiploc", "left").where("arrival_s is null or found_s < arrival_s")
        new = reliable_checkpoint(better.select("tiploc", F.col("found_s").alias("arrival_s")))
        if new.isEmpty():
            return known
        least = [F.min(c).alias(c) for c in ("arrival_s", "boarded")]
        known = reliable_checkpoint(known.union(new).groupBy("tiploc").agg(least[0]))
        boarded = reliable_checkpoint(boarded.union(earlier.select("uid", "boards")).groupBy("uid").agg(least[1]))


def earliest_arrivals(
    spark: SparkSession, folder: str, start: str = "VGSAAA0", time: datetime.time = datetime.time(8), day: datetime.date = DAY
) -> DataFrame:
    """How early every location can be reached from ``start``, leaving at ``time``, with any number of changes."""
    stops = reliable_checkpoint(stops_on(FeedTables(spark, folder), day))
    return reach(stops, start, time.hour * 3600 + time.minute * 60 + time.second)


def journeys_of_trains(stops: DataFrame) -> DataFrame:
    """Each train from its first stop with a departure to its last stop with an arrival, if that comes later."""
    first = F.min(F.when(F.col("departure_s").isNotNull(), F.struct("stop_no", "tiploc", "departure_s")))
    last = F.max(F.when(F.col("arrival_s").isNotNull(), F.struct("stop_no", "tiploc", "arrival_s")))
    return stops.groupBy("uid").agg(first.alias("a"), last.alias("b")).where("a.stop_no < b.stop_no").select(
        "uid", F.col("a.tiploc").alias("from_tiploc"), F.col("a.departure_s").alias("departs_s"),
        F.col("b.tiploc").alias("to_tiploc"), F.col("b.arrival_s").alias("arrives_s"),
    )


def previous_trains(trains: DataFrame) -> DataFrame:
    """The train whose unit each train takes over: uid and previous, for those that need no new unit.

    The unit that waits longest goes first, so the units of a location leave in the order in which they
    came, and only their number counts.  Of the first j departures, min(A(i) + j - i) over i from 0 to j find a
    unit, where A(i) units arrived before the i-th: a running minimum, with no queue to play through.
    """
    arrivals = trains.select(F.col("to_tiploc").alias("tiploc"), F.col("arrives_s").alias("at"), F.lit(1).alias("came"), "uid")
    departures = trains.select(F.col("from_tiploc").alias("tiploc"), F.col("departs_s").alias("at"), F.lit(0).alias("came"), "uid")
    # At equal times departures come first, as a unit has to arrive strictly earlier.
    order = Window.partitionBy("tiploc").orderBy("at", "came", "uid")
    moves = arrivals.union(departures).withColumns({"n_came": F.sum("came").over(order), "n_left": F.sum(1 - F.col("came")).over(order)})
    spare = F.when(F.col("came") == 0, F.col("n_came") - F.col("n_left"))
    moves = moves.withColumn("taken", F.col("n_left") + F.least(F.lit(0), F.min(spare).over(order)))
    moves = moves.withColumn("before", F.coalesce(F.max(F.when(F.col("came") == 0, F.col("taken"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    came = moves.where("came = 1").select("tiploc", F.col("n_came").alias("taken"), F.col("uid").alias("previous"))
    return moves.where("came = 0 and taken > before").join(came, ["tiploc", "taken"]).select("uid", "previous")


def diagrams(trains: DataFrame) -> DataFrame:
    """The fewest units that can work all ``trains``: each train with its unit and its place in the unit's chain."""
    trains = reliable_checkpoint(trains)
    links = trains.select("uid").join(previous_trains(trains), "uid", "left")
    # Every step doubles how far back each train has looked along its chain.
    chains = reliable_checkpoint(links.select("uid", F.coalesce("previous", "uid").alias("unit"), F.col("previous").isNotNull().cast("int").alias("legs")))
    while True:
        back = chains.select(F.col("uid").alias("unit"), F.col("unit").alias("further"), F.col("legs").alias("more"))
        longer = reliable_checkpoint(chains.join(back, "unit").select("uid", F.col("further").alias("unit"), (F.col("legs") + F.col("more")).alias("legs"), "more"))
        chains = longer.drop("more")
        if longer.where("more > 0").isEmpty():
            break
    return trains.join(chains, "uid").select(
        "uid", "unit", (F.col("legs") + 1).cast("int").alias("leg_no"), "from_tiploc", "departs_s", "to_tiploc", "arrives_s"
    )


def train_unit_diagrams(spark: SparkSession, folder: str, day: datetime.date = DAY) -> DataFrame:
    """The chain of trains that each unit works on ``day``, with as few units as can work them all."""
    return diagrams(journeys_of_trains(stops_on(FeedTables(spark, folder), day)))
