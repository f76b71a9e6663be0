"""Alerts for feed files that are not there in time.

Announcements are read as a stream.  Each file has its own state and a timer at
its due time, so an alert is raised when that passes, whether or not anything more is
read about the file, and the open alerts outlast a restart.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from feedtables.session import staging_path

ANNOUNCEMENTS = "file_id bigint, file_name string, extracted_at timestamp_ntz, arrived_at timestamp_ntz"
EVENTS = "file_id bigint, file_name string, due_at timestamp_ntz, arrived_at timestamp_ntz"
STATE = "file_name string, due_at timestamp_ntz, alerted boolean, arrived boolean"
POLL_SECONDS = 0.2
GRACE = datetime.timedelta(hours=1)
STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _millis(time: datetime.datetime) -> int:
    """Milliseconds since 1970 of a feed time, which is in UTC."""
    return int(time.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)


class OverdueFiles(StatefulProcessor):
    """Gives a row when a file becomes overdue, and one with its arrival when it comes after that."""

    def __init__(self, grace: datetime.timedelta) -> None:
        self.grace = grace

    def init(self, handle) -> None:
        self.handle = handle
        self.file = handle.getValueState("file", STATE)

    def handleInputRows(self, key, rows, timerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        stored = self.file.get() if self.file.exists() else None
        name, due, alerted, arrived = stored or (None, None, False, False)
        for row in rows:
            if due is None:
                name, due = row.file_name, row.extracted_at + self.grace
                if now < _millis(due):
                    self.handle.registerTimer(_millis(due))
            late = row.arrived_at is not None and row.arrived_at > due
            if row.arrived_at is not None and not arrived:
                arrived = True
                if alerted or late:
                    alerted = True
                    yield Row(file_id=key[0], file_name=name, due_at=due, arrived_at=row.arrived_at)
        if not arrived and not alerted and now >= _millis(due):
            alerted = True
            yield Row(file_id=key[0], file_name=name, due_at=due, arrived_at=None)
        self.file.update((name, due, alerted, arrived))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        name, due, alerted, arrived = self.file.get()
        if not arrived and not alerted:
            self.file.update((name, due, True, arrived))
            yield Row(file_id=key[0], file_name=name, due_at=due, arrived_at=None)

    def close(self) -> None:
        pass


def overdue_files_stream(
    spark: SparkSession, announcements: str, target: str, checkpoint: str, *, grace: datetime.timedelta = GRACE, available_now: bool = True
):
    """Append alerts and withdrawals to ``target`` as announcements are read and due times pass.

    With ``available_now``, stop once all that is there has been read and every due time that has passed
    was looked at; else return the running query.
    """
    rows = spark.readStream.schema(ANNOUNCEMENTS).parquet(announcements)
    events = rows.where(F.col("extracted_at").isNotNull()).groupBy("file_id").transformWithState(
        OverdueFiles(grace), EVENTS, "append", "processingTime"
    )
    writer = events.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    # Timers need a store of their own kind.  A stream keeps the settings that it was started with.
    store = spark.conf.get(STORE_CONF)
    spark.conf.set(STORE_CONF, STORE)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STORE_CONF, store)
    if not available_now:
        return query
    # Timers keep such a query going without new rows, so it never ends by itself.  A batch without
    # rows comes after all that was there, and after the timers due by then; only the first one may be
    # what an earlier run left unfinished, from before it looked for new rows.
    while not query.awaitTermination(POLL_SECONDS):
        batches = query.recentProgress
        if batches and batches[-1].numInputRows == 0 and batches[-1].batchId > batches[0].batchId:
            break
    query.stop()
    return None


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert raised, with the time that withdrew it.

    A file whose arrival in time became known only after its alert has none.
    """
    alerts = spark.read.schema(EVENTS).parquet(target).groupBy("file_id").agg(
        F.max("file_name").alias("file_name"), F.max("due_at").alias("due_at"), F.max("arrived_at").alias("withdrawn_at")
    )
    return alerts.where(F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") > F.col("due_at")))


def stream_overdue_files(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for the announced files of a feed that were not there an hour after their extract was cut."""
    target = staging_path(spark, "overdue")
    # A pattern, as a stream can't start from the path of a single file.
    overdue_files_stream(spark, f"{folder}/feed_files*.parquet", target, staging_path(spark, "overdue-progress"))
    return read_alerts(spark, target)
