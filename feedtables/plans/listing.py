"""Numbered listings of feed lines and document lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.feed import FeedTables
from feedtables.functions.text import numbered_line
from feedtables.operators.ordinals import assign_ordinals
from feedtables.session import staging_path
from feedtables.sinks.text import write_text_lines


def number_lines(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    """id (gap-free position in feed order) and the formatted line, for every input line."""
    numbered = assign_ordinals(lines.select("file_id", "line_no", "value"), files, "id")
    return numbered.select("id", numbered_line(F.col("id"), F.col("value")).alias("line"))


def numbered_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every full-extract line numbered in feed order, formatted as '%2d %s'."""
    t = FeedTables(spark, folder)
    return number_lines(t.feed_lines, t.files)


def format_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line formatted with its position in its file."""
    return FeedTables(spark, folder).feed_lines.select(
        "line_id", numbered_line(F.col("line_no"), F.col("value")).alias("formatted")
    )


def code_points(value: Column) -> Column:
    """Number of Unicode code points of a text (a mapper for :func:`map_lines`)."""
    return F.length(value).cast("bigint")


def apply_to_lines(lines: DataFrame, fn: Callable[[Column], Column], name: str) -> DataFrame:
    """Apply a caller's column function to every line; the result frame is the consumer's input.

    ``fn`` builds a Column, so built-in expressions stay in the JVM; an
    opaque Python function can be passed as a ``pandas_udf``.
    """
    return lines.select("line_id", fn(F.col("value")).alias(name))


def map_lines(spark: SparkSession, folder: str) -> DataFrame:
    """line_id and the number of code points of its text."""
    return apply_to_lines(FeedTables(spark, folder).feed_lines, code_points, "n_chars")


def document_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no and line: each text split at every line feed, trailing empty line kept."""
    return documents.select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line")
    )


def number_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document line numbered in (doc_id, line position) order and formatted."""
    lines = document_lines(FeedTables(spark, folder).table("documents")).select(
        F.col("doc_id").alias("file_id"), F.col("line_no").cast("bigint").alias("line_no"), "line"
    )
    numbered = assign_ordinals(lines, None, "id")
    return numbered.select(
        "id",
        F.col("file_id").alias("doc_id"),
        F.col("line_no").cast("int").alias("line_no"),
        numbered_line(F.col("id"), F.col("line")).alias("line"),
    )


def write_numbered_listing(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the numbered listing as text under ``out``, lines in id order; return it.

    Text lines end with a line feed only, so a value's own trailing
    carriage return stays part of its line.
    """
    listing = numbered_listing(spark, folder)
    write_text_lines(listing, out, order_by="id", value="line")
    return spark.read.option("lineSep", "\n").text(out).select(
        F.regexp_extract("value", r"^ *([0-9]+) ", 1).cast("bigint").alias("id"), F.col("value").alias("line")
    )


def listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered listing written as text to a new folder and read back."""
    return write_numbered_listing(spark, folder, staging_path(spark, "listing"))


def sink_text_lines(spark: SparkSession, folder: str, *, ordered: bool = True) -> DataFrame:
    """Write every full-extract line as a text line (in line_id order) and read the folder back."""
    out = staging_path(spark, "text-lines")
    lines = FeedTables(spark, folder).feed_lines.select("line_id", "value")
    write_text_lines(lines, out, order_by="line_id" if ordered else None)
    return spark.read.text(out).select("value")
