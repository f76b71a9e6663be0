"""Operators on small inputs built here, checked against plain-Python versions."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from feedtables.functions import dates, json
from feedtables.operators import schedules
from feedtables.operators.graph import connected_components
from feedtables.operators.kinds import with_kinds
from feedtables.operators.ordinals import assign_ordinals


def test_ordinals_match_a_global_row_number(spark):
    rng = random.Random(7)
    rows = []
    for file_id in range(6):
        for line_no in range(rng.randint(0, 40)):
            rows.append((file_id * 1000 + line_no, file_id, line_no))
    # File names sort differently from file ids; one file has no manifest row.
    names = [(0, "c"), (1, "a"), (2, "b"), (3, "a2"), (4, None)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_id bigint, line_no bigint")
    files = spark.createDataFrame(names, "file_id bigint, file_name string")
    got = assign_ordinals(lines, files, "ordinal", block_lines=7).select("line_id", "ordinal").collect()
    name_of = dict(names)
    expected_order = sorted(
        rows, key=lambda r: (name_of.get(r[1]) is None, name_of.get(r[1]) or "", r[1], r[2])
    )
    expected = {r[0]: i for i, r in enumerate(expected_order)}
    assert {r["line_id"]: r["ordinal"] for r in got} == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-06-31", datetime.date(2026, 7, 1)),
        ("2026-13-01", datetime.date(2027, 1, 1)),
        ("2026-2-3", datetime.date(2026, 2, 3)),
        ("  2026-01-05T10:00", datetime.date(2026, 1, 5)),
        ("2026-00-00", datetime.date(2025, 11, 30)),
        ("05/01/2026", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(dates.lenient_date(F.col("t"))).first()[0] == expected


def test_required_date_fails_on_unparseable_text(spark):
    df = spark.createDataFrame([("31/12/2026",)], "t string")
    with pytest.raises(Exception, match="bad date"):
        df.select(dates.required_date(F.col("t"), F.lit("bad date"))).collect()


def test_line_kinds(spark):
    # Made-up lines covering every kind.
    lines = ['{"TiplocV1":{}}', "  ", "", "{cut", "[1]", "{}", ' {"EOF":true}', "junk é"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r[0] for r in with_kinds(df).select("kind").collect()]
    assert got == ["TiplocV1", "blank", "blank", "malformed", "not_object", "", "EOF", "malformed"]


def test_optional_strings_take_only_json_strings(spark):
    # Made-up records: a number, a null, an object and a repeated key.
    rows = ['{"a":"x"}', '{"a":7}', '{"a":null}', '{"a":{"b":"c"}}', '{"a":"first","a":"last"}', "{}"]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    got = [r[0] for r in json.parse_lines(df).select(json.optional_string(F.col("record"), "a")).collect()]
    assert got == ["x", None, None, None, "last", None]


def test_object_arrays_hold_only_json_strings(spark):
    df = spark.createDataFrame([('{"l":[{"t":"a","n":5},{"t":7},{"t":null,"n":"5"},{"t":{"u":"b"},"n":["c"]}]}',)], "value string")
    points = json.parse_lines(df).select(json.object_array(F.col("record"), "l", "t", "n").alias("l"))
    assert points.schema["l"].dataType.simpleString() == "array<struct<t:string,n:string>>"
    assert [tuple(e) for e in points.first()["l"]] == [("a", None), (None, None), (None, "5"), (None, None)]


def test_object_arrays_need_objects_only(spark):
    rows = ['{"l":[{"t":"A"},{"t":"B"}]}', '{"l":[{"t":"A"},3]}', '{"l":null}', '{"l":"x"}', "{}", '{"l":[{"t":"A"},null]}']
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    got = [r[0] for r in json.parse_lines(df).select(F.size(json.object_array(F.col("record"), "l", "t"))).collect()]
    assert got == [2, 0, 0, 0, 0, 0]


def test_rows_where_present_keeps_only_flagged_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, flag string")
    got = schedules.rows_where_present(df, "flag").collect()
    assert [tuple(r) for r in got] == [(1, "a"), (3, "c")]
    assert schedules.rows_where_present(df, "flag").columns == ["k", "flag"]


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = [f"U{i:03d}" for i in range(60)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(45)] + [("Z1", "Z1")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {v: find(v) for e in edges for v in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_connected_components_of_a_long_chain(spark):
    names = [f"{i:04d}" for i in range(1500)]
    random.Random(5).shuffle(names)
    labels = connected_components(spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string"))
    assert {tuple(r) for r in labels.collect()} == {(n, "0000") for n in names}
    # The size that Spark plans with stays that of the labels, however many rounds there were.
    assert int(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
