"""Schedule records: the feed lines an import keeps, and the rows made from them.

Parents (``service``): id, uid, train_category, train_service_code,
scheduleDayRuns and the two validity dates.  Children (``service_segment``):
one row per calling point, carrying the parent id.  Both come from one parse
of each kept line, held as a nested frame with a ``children`` array, so the
two relations always agree on ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtables.feed import SCHEDULE
from feedtables.functions import dates, json
from feedtables.operators.ordinals import assign_ordinals

PARENT_COLUMNS = [
    "id",
    "uid",
    "train_category",
    "train_service_code",
    "scheduleDayRuns",
    "schedule_start_date",
    "schedule_end_date",
]
CHILD_COLUMNS = ["service_id", "tiploc", "departure", "arrival"]
JOINED_COLUMNS = PARENT_COLUMNS + ["tiploc", "departure", "arrival"]

# JSON paths of the parent's text fields, under the record envelope.
PARENT_TEXT_PATHS = {
    "uid": "CIF_train_uid",
    "train_category": "schedule_segment.CIF_train_category",
    "train_service_code": "schedule_segment.CIF_train_service_code",
    "scheduleDayRuns": "schedule_days_runs",
}
LOCATIONS_PATH = "schedule_segment.schedule_location"


def keep_record_type(lines: DataFrame, marker: str = SCHEDULE) -> DataFrame:
    """Lines whose raw text contains ``marker``, case-sensitively, unparsed."""
    return lines.where(F.col("value").contains(marker))


def record_label() -> Column:
    """Text naming a record in error messages: its file and line position."""
    return F.format_string(
        "record at file_id %s, line_no %s (line_id %s)",
        F.col("file_id").cast("string"),
        F.col("line_no").cast("string"),
        F.col("line_id").cast("string"),
    )


def fault(what: str) -> Column:
    return F.concat(F.lit(f"bad {what} in schedule "), record_label())


def parse_records(lines: DataFrame, *, marker: str = SCHEDULE, strict: bool = True) -> DataFrame:
    """Kept lines parsed: line_id, file_id, line_no and ``record``.

    ``record`` is the value under the top-level ``marker`` key (NULL when
    absent).  With ``strict``, a kept line that is not JSON fails the job.
    """
    kept = json.parse_lines(keep_record_type(lines, marker), marker, strict=strict)
    return kept.select("line_id", "file_id", "line_no", "record")


def parent_fields(record: Column) -> list[Column]:
    """The six non-id parent columns; bad or missing dates raise."""
    texts = [json.optional_string(record, p).alias(n) for n, p in PARENT_TEXT_PATHS.items()]
    start = dates.required_date(
        json.optional_string(record, "schedule_start_date"), fault("schedule_start_date")
    )
    end = dates.required_date(
        json.optional_string(record, "schedule_end_date"), fault("schedule_end_date")
    )
    return texts + [start.alias("schedule_start_date"), end.alias("schedule_end_date")]


def points_as_children(points: Column | str = "points", message: Column | None = None) -> Column:
    """array<struct<tiploc, departure, arrival>> of calling points with the feed's own field names.

    A calling point whose tiploc_code is not a JSON string raises ``message``;
    without one its tiploc is NULL.
    """

    def child(e: Column) -> Column:
        tiploc = e["tiploc_code"]
        if message is not None:
            tiploc = F.coalesce(tiploc, F.raise_error(message))
        return F.struct(
            tiploc.alias("tiploc"), e["departure"].alias("departure"), e["arrival"].alias("arrival")
        )

    return F.transform(points, child)


def calling_points(record: Column) -> Column:
    """The record's calling points as child rows; a bad tiploc_code raises.

    Empty unless schedule_location is an array of objects only.
    """
    points = json.object_array(record, LOCATIONS_PATH, "tiploc_code", "departure", "arrival")
    return points_as_children(points, fault("tiploc_code"))


def _numbered(extracted: DataFrame, files: DataFrame | None, file_order: tuple[str, ...]) -> DataFrame:
    return assign_ordinals(extracted, files, "id", file_order=file_order)


def numbered_parents(
    lines: DataFrame, files: DataFrame | None, *, file_order: tuple[str, ...] = ("file_name",)
) -> DataFrame:
    """Parent rows of every kept line, ids in feed order; calling points are never read.

    Every field is extracted map-side, so the ordinal shuffle carries typed
    columns, not JSON, and nothing downstream re-reads the record.
    """
    extracted = parse_records(lines).select(
        "line_id", "file_id", "line_no", *parent_fields(F.col("record"))
    )
    return _numbered(extracted, files, file_order)


def nested_schedules(
    lines: DataFrame, files: DataFrame | None, *, file_order: tuple[str, ...] = ("file_name",)
) -> DataFrame:
    """Parent columns plus ``children`` from one parse per kept line, ids in feed order.

    Also keeps line_id, file_id and line_no to locate each record.  Parents
    and children come from the same row, so the two relations always agree
    on ids, and a parent without calling points keeps an empty array.  The
    children are read through the dates, so a bad date fails a job that uses
    the children only.
    """
    parent = parent_fields(F.col("record"))
    dated = parent[-2].isNotNull() & parent[-1].isNotNull()
    extracted = parse_records(lines).select(
        "line_id",
        "file_id",
        "line_no",
        *parent,
        F.when(dated, calling_points(F.col("record"))).alias("children"),
    )
    return _numbered(extracted, files, file_order)


def parents_of(nested: DataFrame) -> DataFrame:
    return nested.select(*PARENT_COLUMNS)


def children_of(nested: DataFrame) -> DataFrame:
    return nested.select(F.col("id").alias("service_id"), F.inline("children"))


def parents_with_children(nested: DataFrame) -> DataFrame:
    """Each parent joined to each of its children, or once with NULL child columns."""
    return nested.select(*PARENT_COLUMNS, F.inline_outer("children")).select(*JOINED_COLUMNS)


def rows_where_present(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not NULL, the value computed once per row.

    A plain filter on a column derived from parsed JSON is pushed below the
    projection that derives it, with the derivation inlined into the
    predicate, which then re-parses each line many times.  Emitting each row
    zero or one times from a generator keeps the projection below it intact.
    """
    others = [c for c in df.columns if c != column]
    row = F.struct(*[F.col(c) for c in df.columns])
    kept = F.filter(F.array(F.when(F.col(column).isNotNull(), row)), lambda r: r.isNotNull())
    return df.select(F.inline(kept)).select(*others, column).select(*df.columns)
