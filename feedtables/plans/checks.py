"""Quality checks over raw feed lines and the manifest.

Each check is an aggregation or a filter that runs distributed: counts are
partial-aggregated before their shuffle, and no group is collected whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtables.feed import HEADER, SCHEDULE, FeedTables
from feedtables.functions import dates, json
from feedtables.operators import schedules
from feedtables.operators.kinds import with_kinds

# Target widths of the text columns: char(n) for the parent fields and the
# calling-point times, varchar(40) for the location code.
RECORD_WIDTHS = {
    "CIF_train_uid": 6,
    "schedule_segment.CIF_train_category": 10,
    "schedule_segment.CIF_train_service_code": 10,
    "schedule_days_runs": 7,
}
POINT_WIDTHS = {"tiploc_code": 40, "departure": 6, "arrival": 6}


def record_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and kind (record type, blank, malformed, not_object)."""
    lines = FeedTables(spark, folder).all_lines
    return (
        with_kinds(lines).groupBy("file_id", "kind")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def repeated_schedule_records(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule lines occurring two or more times, character for character, in one file."""
    lines = schedules.keep_record_type(FeedTables(spark, folder).all_lines)
    return (
        lines.groupBy("file_id", "value")
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("file_id", "first_line_no", "n_copies")
    )


def lenient_schedules(lines: DataFrame, *keys: str) -> DataFrame:
    """Kept lines with ``parsed`` (NULL when not JSON), ``record``, the schedule, and ``points``.

    ``points`` are its calling points, with the fields that have a width and those under ``keys``.
    """
    fields = dict.fromkeys([*POINT_WIDTHS, *keys])
    points = json.object_array(F.col("record"), schedules.LOCATIONS_PATH, *fields)
    kept = json.parse_lines(schedules.keep_record_type(lines), SCHEDULE)
    return kept.withColumn("points", json.once(points))


def lenient_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts that are not the plain yyyy-MM-dd form of their lenient parse."""
    recs = schedules.parse_records(FeedTables(spark, folder).feed_lines)
    rec = F.col("record")
    fields = ["schedule_start_date", "schedule_end_date"]
    texts = recs.select(
        "line_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(f).alias("field"), json.optional_string(rec, f).alias("raw_text"))
                for f in fields
            ])
        ).alias("t"),
    ).select("line_id", "t.field", "t.raw_text")
    message = F.format_string("bad %s at line_id %s", F.col("field"), F.col("line_id").cast("string"))
    parsed = texts.withColumn("parsed_date", dates.required_date(F.col("raw_text"), message))
    flagged = parsed.withColumn(
        "_not_plain", F.when(F.col("raw_text") != F.date_format("parsed_date", "yyyy-MM-dd"), F.lit(True))
    )
    return schedules.rows_where_present(flagged, "_not_plain").select(
        "line_id", "field", "raw_text", "parsed_date"
    )


def _too_long(value: Column, width: int) -> Column:
    return F.length(F.rtrim(value)) > F.lit(width)


def width_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every extracted text value longer than its target column's width."""
    recs = lenient_schedules(FeedTables(spark, folder).all_lines).where(
        F.col("record").isNotNull()
    )
    r = F.col("record")
    record_values = [
        F.struct(
            F.lit(path.split(".")[-1]).alias("field"),
            F.lit(-1).alias("position"),
            json.optional_string(r, path).alias("text"),
            F.lit(width).alias("width"),
        )
        for path, width in RECORD_WIDTHS.items()
    ]
    point_values = F.flatten(
        F.transform(
            "points",
            lambda e, i: F.array(*[
                F.struct(
                    F.lit(key).alias("field"),
                    i.alias("position"),
                    e[key].alias("text"),
                    F.lit(width).alias("width"),
                )
                for key, width in POINT_WIDTHS.items()
            ]),
        )
    )
    values = recs.select("line_id", F.inline(F.concat(F.array(*record_values), point_values)))
    return values.where(
        F.col("text").isNotNull() & (F.length(F.rtrim("text")) > F.col("width"))
    ).select(
        "line_id", "field", F.col("position").cast("int"),
        F.length(F.rtrim("text")).cast("int").alias("length"),
    )


def fault_reason(end_optional: Column | None = None) -> Column:
    """The first reason the parent/child import would reject a row of :func:`lenient_schedules`, or NULL.

    Where ``end_optional`` is true (a Delete in an update), a missing or bad
    end date is no fault.
    """
    parsed, record = F.col("parsed"), F.col("record")
    end_ok = end_optional if end_optional is not None else F.lit(False)
    start = dates.lenient_date(json.optional_string(record, "schedule_start_date"))
    end = dates.lenient_date(json.optional_string(record, "schedule_end_date"))
    bad_tiploc = F.exists("points", lambda e: e["tiploc_code"].isNull())
    wide_record = F.lit(False)
    for path, width in RECORD_WIDTHS.items():
        wide_record = wide_record | F.coalesce(_too_long(json.optional_string(record, path), width), F.lit(False))
    wide_point = F.exists(
        "points",
        lambda e: reduce(or_, [F.coalesce(_too_long(e[key], width), F.lit(False)) for key, width in POINT_WIDTHS.items()]),
    )
    return (
        F.when(parsed.isNull(), F.lit("malformed_json"))
        .when(~json.is_object(record), F.lit("not_a_schedule"))
        .when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull() & ~F.coalesce(end_ok, F.lit(False)), F.lit("bad_end_date"))
        .when(bad_tiploc, F.lit("bad_tiploc"))
        .when(wide_record | wide_point, F.lit("too_wide"))
    )


def flag_schedule_lines(lines: DataFrame) -> DataFrame:
    """Kept schedule lines (line_id, file_id, line_no, value) with ``reason``, NULL when accepted."""
    return lenient_schedules(lines).select("line_id", "file_id", "line_no", "value", fault_reason().alias("reason"))


def flagged_schedules(lines: DataFrame) -> DataFrame:
    """Kept schedule lines with ``reason`` and, from the same parse, the parent and child fields.

    Fields are read leniently (nothing raises); they are exact for the
    lines whose reason is NULL, which are the only ones an import loads.
    """
    recs = lenient_schedules(lines)
    r = F.col("record")
    texts = [json.optional_string(r, p).alias(n) for n, p in schedules.PARENT_TEXT_PATHS.items()]
    return recs.select(
        "line_id", "file_id", "line_no",
        fault_reason().alias("reason"),
        *texts,
        dates.lenient_date(json.optional_string(r, "schedule_start_date")).alias("schedule_start_date"),
        dates.lenient_date(json.optional_string(r, "schedule_end_date")).alias("schedule_end_date"),
        schedules.points_as_children().alias("children"),
    )


def quarantine_schedule_records(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule lines of both extracts that the import would reject, with one reason."""
    recs = lenient_schedules(FeedTables(spark, folder).all_lines)
    flagged = recs.select(
        "line_id", "file_id", "line_no", fault_reason().alias("reason")
    )
    return schedules.rows_where_present(flagged, "reason")


def out_of_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose arrival is unknown or came after a later extract of the same kind."""
    files = FeedTables(spark, folder).files
    # Earliest arrival among strictly later extracts of the same kind: one row
    # per (kind, extract time) first, then a running minimum over those rows.
    per_time = files.groupBy("feed_kind", "extracted_at").agg(F.min("arrived_at").alias("_first"))
    later = Window.partitionBy("feed_kind").orderBy(F.col("extracted_at").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earliest_later = per_time.select(
        "feed_kind", "extracted_at", F.min("_first").over(later).alias("_later_arrival")
    )
    marked = files.join(earliest_later, ["feed_kind", "extracted_at"], "left")
    status = (
        F.when(F.col("arrived_at").isNull(), F.lit("unknown"))
        .when(F.col("_later_arrival") < F.col("arrived_at"), F.lit("overtaken"))
    )
    lateness = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("arrived_at")) / F.lit(60_000_000)
    ).cast("bigint")
    return marked.select("file_id", "file_name", status.alias("status"), lateness.alias("lateness")).where(
        F.col("status").isNotNull()
    )


def feed_file_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of announced or delivered files: missing, misplaced, gapped, unframed."""
    t = FeedTables(spark, folder)
    lines = t.feed_lines.withColumn("_table", F.lit("full")).unionByName(
        t.update_lines.withColumn("_table", F.lit("update"))
    )
    first = F.when(F.col("line_no") == 0, F.col("value"))
    headed = json.parse_lines(lines.withColumn("text", F.col("value")).withColumn("value", first), HEADER)
    per_file = headed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").alias("lo"),
        F.max("line_no").alias("hi"),
        F.collect_set("_table").alias("tables"),
        F.max(F.when(F.col("line_no") == 0, json.is_object(F.col("record")))).alias("has_header"),
        F.max_by("text", "line_no").alias("value"),
    )
    # Positions are told apart by themselves; beside the last line they would drag every text along.
    positions = lines.select("file_id", "line_no").distinct().groupBy("file_id").agg(F.count("line_no").alias("n_distinct"))
    per_file = per_file.join(positions, "file_id", "left")
    files = t.files.select("file_id", "feed_kind")
    joined = json.parse_lines(per_file.join(files, "file_id", "full_outer"))
    last = F.col("record")
    eof = F.coalesce(json.is_object(last) & json.is_true(last, "EOF"), F.lit(False))
    # Other kinds have no line table of their own.
    wrong_table = F.col("feed_kind").isin("full", "update") & F.exists("tables", lambda x: x != F.col("feed_kind"))
    has_lines = F.col("n").isNotNull()
    faults = F.array(
        F.when(~has_lines, F.lit("no_lines")),
        F.when(has_lines & F.col("feed_kind").isNull(), F.lit("not_in_manifest")),
        F.when(has_lines & F.col("feed_kind").isNotNull() & wrong_table, F.lit("wrong_table")),
        F.when(
            has_lines
            & ~((F.col("lo") == 0) & (F.col("hi") == F.col("n") - 1) & (F.col("n_distinct") == F.col("n"))),
            F.lit("line_gap"),
        ),
        F.when(has_lines & ~F.coalesce(F.col("has_header"), F.lit(False)), F.lit("no_header")),
        F.when(has_lines & ~eof, F.lit("no_eof")),
    )
    return joined.select("file_id", F.explode(faults).alias("fault")).where(F.col("fault").isNotNull())
