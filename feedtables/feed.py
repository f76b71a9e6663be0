"""Access to the feed's tables in one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.session import enable_json_settings

# Record-type markers and envelope keys used by the timetable feed.
SCHEDULE = "JsonScheduleV1"
ASSOCIATION = "JsonAssociationV1"
TIPLOC = "TiplocV1"
HEADER = "JsonTimetableV1"


@dataclass
class FeedTables:
    """The feed tables of one folder: ``<folder>/<name>.parquet``.

    ``feed_lines`` and ``update_lines`` hold one row per raw line (line_id,
    file_id, line_no, value); ``feed_files`` is the manifest of extract files;
    ``loaded_service`` and ``loaded_segment`` are the target tables as an
    earlier load left them.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        enable_json_settings(self.spark)
        self.folder = self.folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def feed_lines(self) -> DataFrame:
        return spread_lines(self.table("feed_lines"))

    @property
    def update_lines(self) -> DataFrame:
        return spread_lines(self.table("update_lines"))

    @property
    def all_lines(self) -> DataFrame:
        """Lines of full and update extracts together."""
        return self.feed_lines.unionByName(self.update_lines)

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def files(self) -> DataFrame:
        """The manifest with one row per file; repeated announcements collapse."""
        return manifest(self.feed_files)

    @property
    def loaded_service(self) -> DataFrame:
        return self.table("loaded_service")

    @property
    def loaded_segment(self) -> DataFrame:
        return self.table("loaded_segment")


def manifest(feed_files: DataFrame) -> DataFrame:
    """One row per file_id; a file announced twice has identical rows."""
    return feed_files.dropDuplicates(["file_id"])


def file_order(files: DataFrame, *columns: str) -> DataFrame:
    """file_id with the manifest columns that order files, for ordinals."""
    return files.select("file_id", *[F.col(c) for c in columns])


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines spread over at least as many partitions as the session has cores.

    Parsing JSON is the expensive step of every job, and it runs in the scan's
    tasks.  A line table stored as a few large row groups gives fewer scan
    tasks than cores, so the lines are then dealt round-robin to all cores
    first.  A large table already scans in many tasks and is left alone, so
    this adds no shuffle at scale.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)
