"""One new full extract in place of a full extract and all its updates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import ASSOCIATION, HEADER, FeedTables
from feedtables.functions import json
from feedtables.operators.ordinals import assign_ordinals
from feedtables.operators.schedules import keep_record_type
from feedtables.plans.locations import feed_headers, latest_locations_with_lines, location_records
from feedtables.plans.timetable import current_schedules
from feedtables.session import reliable_checkpoint, staging_path
from feedtables.sinks.text import write_text_lines

# Files that the manifest lacks come before all others, as in every job that goes by extract order.
BEFORE_ALL = datetime.datetime(1, 1, 1)
LAST = (1 << 63) - 1


def lines_to_keep(t: FeedTables) -> DataFrame:
    """The ids of all lines that still count: current schedules and locations, and each association once."""
    associations = json.parse_lines(keep_record_type(t.all_lines, ASSOCIATION), ASSOCIATION).where(json.is_object(F.col("record")))
    position = F.struct("extracted_at", "file_name", "line_no")
    files = t.files.select("file_id", "extracted_at", "file_name")
    once_each = associations.join(files, "file_id", "left").groupBy("value").agg(F.max_by("line_id", position).alias("line_id"))
    kept = [current_schedules(t), latest_locations_with_lines(location_records(t.all_lines, t.files)), once_each]
    ids = [rows.select("line_id") for rows in kept]
    return ids[0].union(ids[1]).union(ids[2]).distinct()


def header_line(spark: SparkSession, folder: str) -> DataFrame:
    """The header of a full extract, with the time and number of the latest extract."""
    seconds = F.unix_seconds(F.col("extract_ts").cast("timestamp_ltz"))
    latest = feed_headers(spark, folder).agg(F.max(F.struct(seconds.alias("timestamp"), "sequence")).alias("h"))
    kind = F.struct(F.lit("full").alias("type"), F.col("h.sequence").alias("sequence"))
    body = F.struct(F.col("h.timestamp").alias("timestamp"), kind.alias("Metadata"))
    return latest.select(F.to_json(F.struct(body.alias(HEADER))).alias("value"))


def compact_into(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the new extract as text lines to the new folder ``target``; return its record lines with their numbers.

    The text has a header first (line 0) and the end marker last.  Records are unchanged to the character.
    """
    t = FeedTables(spark, folder)
    lines = t.all_lines
    kept = lines.join(reliable_checkpoint(lines_to_keep(t)), "line_id", "left_semi")
    files = lines.select("file_id").distinct().join(t.files, "file_id", "left").select(
        "file_id", F.coalesce("extracted_at", F.lit(BEFORE_ALL).cast("timestamp_ntz")).alias("extracted_at"), F.coalesce("file_name", F.lit("")).alias("file_name")
    )
    numbered = assign_ordinals(kept, files, "_before", file_order=("extracted_at", "file_name"))
    records = reliable_checkpoint(numbered.select((F.col("_before") + 1).alias("line_no"), "line_id", "value"))
    header = header_line(spark, folder).select(F.lit(0).cast("bigint").alias("line_no"), "value")
    end = spark.range(1).select(F.lit(LAST).alias("line_no"), F.lit('{"EOF":true}').alias("value"))
    write_text_lines(header.unionByName(records.drop("line_id")).unionByName(end), target, order_by="line_no")
    return records


def compact_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The record lines of one full extract that stands for all extracts, written to a new folder."""
    return compact_into(spark, folder, staging_path(spark, "extract"))
