"""Feeds and stores with faults, on a few rows made up for each test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from feedtables.functions import json as J
from feedtables.operators.ordinals import assign_ordinals

NESTED = (
    "id bigint, uid string, train_category string, train_service_code string, scheduleDayRuns string, "
    "schedule_start_date date, schedule_end_date date, children array<struct<tiploc:string,departure:string,arrival:string>>"
)


def records(spark, *uids):
    return spark.createDataFrame([(i, u, None, None, None, None, None, []) for i, u in enumerate(uids)], NESTED)


def test_only_one_whole_json_value_is_valid(spark):
    good = ['{"a":1}', ' {"a":1} \r', "12", "null", "[1,2]", '"x"']
    bad = ['{"a":1} junk', "12 junk", "1,2", '{"a":1}{"a":2}', "", "  ", '{"a":', '{"a":1}]', None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, value string")
    got = {r["i"]: r["parsed"] or False for r in J.parse_lines(rows).collect()}
    assert got == {i: i < len(good) for i in range(len(good + bad))}
    with pytest.raises(Exception, match="not valid JSON"):
        J.parse_lines(rows.where("i = 6"), strict=True).collect()


def test_numbering_spreads_one_file_and_many_documents(spark):
    lines = spark.range(0, 20_000).select(F.lit(7).cast("bigint").alias("file_id"), F.col("id").alias("line_no"))
    files = spark.createDataFrame([(7, "f")], "file_id bigint, file_name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few
    rows = assign_ordinals(lines, files, block_lines=1000).select("ordinal", "line_no", F.spark_partition_id().alias("p")).collect()
    assert all(r["ordinal"] == r["line_no"] for r in rows) and len(rows) == 20_000
    assert len({r["p"] for r in rows}) > 1
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    documents = spark.range(0, 9_000).select(F.col("id").alias("file_id"), F.explode(F.expr("array(0L, 1L)")).alias("line_no"))
    rows = assign_ordinals(documents, None).collect()
    assert all(r["ordinal"] == 2 * r["file_id"] + r["line_no"] for r in rows) and len(rows) == 18_000
