"""Per-record jobs over the full extract: field access, dates, JSON and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import SCHEDULE, FeedTables
from feedtables.functions import dates, json
from feedtables.operators import schedules
from feedtables.operators.ordinals import assign_ordinals


def _kept_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule lines of the full extract, parsed strictly: line_id and record."""
    return schedules.parse_records(FeedTables(spark, folder).feed_lines)


def filter_record_type(spark: SparkSession, folder: str, marker: str = SCHEDULE) -> DataFrame:
    """line_id of every full or update line whose raw text contains ``marker``."""
    return schedules.keep_record_type(FeedTables(spark, folder).all_lines, marker).select("line_id")


def assign_line_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and its gap-free position over all full-extract lines in feed order."""
    t = FeedTables(spark, folder)
    return assign_ordinals(t.feed_lines.select("line_id", "file_id", "line_no"), t.files).select(
        "line_id", "ordinal"
    )


def unwrap_json_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and the schedule record as JSON text (NULL without the envelope key)."""
    return _kept_parsed(spark, folder).select("line_id", json.compact(F.col("record")).alias("record"))


def extract_optional_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The four optional text fields of every schedule record."""
    r = F.col("record")
    return _kept_parsed(spark, folder).select(
        "line_id",
        json.optional_string(r, "CIF_train_uid").alias("uid"),
        json.optional_string(r, "schedule_days_runs").alias("schedule_days_runs"),
        json.optional_string(r, "schedule_segment.CIF_train_category").alias("train_category"),
        json.optional_string(r, "schedule_segment.CIF_train_service_code").alias("train_service_code"),
    )


def extract_required_strings(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, position and tiploc_code of every calling point; a non-string fails."""
    message = F.concat(F.lit("bad tiploc_code in schedule at line_id "), F.col("line_id").cast("string"))
    points = json.object_array(F.col("record"), schedules.LOCATIONS_PATH, "tiploc_code")
    return _kept_parsed(spark, folder).select(
        "line_id",
        F.posexplode(F.transform(points, lambda e: F.coalesce(e["tiploc_code"], F.raise_error(message)))),
    ).select("line_id", F.col("pos").cast("int").alias("position"), F.col("col").alias("tiploc_code"))


def extract_object_array(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and how many objects schedule_location holds (0 unless all are objects)."""
    return _kept_parsed(spark, folder).select(
        "line_id",
        F.size(json.object_array(F.col("record"), schedules.LOCATIONS_PATH, "tiploc_code")).cast("int").alias("n_objects"),
    )


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and both validity dates, parsed leniently; bad dates fail the job."""
    r = F.col("record")
    return _kept_parsed(spark, folder).select(
        "line_id",
        *[
            dates.required_date(
                json.optional_string(r, field),
                F.concat(F.lit(f"bad {field} at line_id "), F.col("line_id").cast("string")),
            ).alias(field)
            for field in ("schedule_start_date", "schedule_end_date")
        ],
    )


def serialize_json(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and the whole schedule record as compact JSON text."""
    return _kept_parsed(spark, folder).select("line_id", json.compact(F.col("record")).alias("json"))


def schedules_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule records of the full extract with children, numbered in feed order."""
    t = FeedTables(spark, folder)
    return schedules.nested_schedules(t.feed_lines, t.files)


def project_service(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-column parent rows of the full extract, ids in feed order."""
    t = FeedTables(spark, folder)
    return schedules.parents_of(schedules.numbered_parents(t.feed_lines, t.files))


def explode_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows (service_id, tiploc, departure, arrival) of the full extract."""
    return schedules.children_of(schedules_nested(spark, folder))


def split_parent_child(spark: SparkSession, folder: str) -> DataFrame:
    """Parents joined to their children from one parse; childless parents kept."""
    return schedules.parents_with_children(schedules_nested(spark, folder))
