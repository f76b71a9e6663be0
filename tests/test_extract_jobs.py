"""Associations with their schedules, compacted extracts, code repairs and overdue files against plain Python."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from feedtables.feed import FeedTables
from feedtables.plans import  repairs
from feedtables.streaming import arrivals


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def nearest(codes, known):
    out = set()
    for code in codes:
        found = {k: distance(code, k) for k in known}
        out |= {(code, k, n) for k, n in found.items() if n == min(found.values())}
    return out


def test_nearest_codes(spark):
    """Made-up codes of one to nine letters, so that some are like nothing known."""
    rng = random.Random(4)
    texts = ["".join(rng.choice("ABCDé𝄞") for _ in range(rng.randint(1, 9))) for _ in range(160)]
    known, codes = set(texts[:80]), set(texts[80:]) - set(texts[:80]) | {"", "zzzzzzzzzzzz", "A "}
    frame = lambda rows, name: spark.createDataFrame([(r,) for r in rows], f"{name} string")
    got = repairs.nearest_codes(frame(codes, "code"), frame(known, "nearest_code")).collect()
    assert {tuple(r) for r in got} == nearest(codes, known) and len(got) == len(nearest(codes, known))
    assert repairs.nearest_codes(frame(codes, "code"), frame([], "nearest_code")).collect() == []
    assert repairs.nearest_codes(frame([], "code"), frame(known, "nearest_code")).collect() == []


def test_overdue_files_of_a_feed(spark, sf_dir):
    want = set()
    for r in FeedTables(spark, sf_dir).files.collect():
        due = r["extracted_at"] + datetime.timedelta(hours=1)
        if r["arrived_at"] is None or r["arrived_at"] > due:
            want.add((r["file_id"], r["file_name"], due, r["arrived_at"]))
    got = arrivals.stream_overdue_files(spark, sf_dir).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_across_restarts(spark, scratch, seed):
    """Made-up files: announced first and arriving in a later run, repeated, in time to the second, and due in future."""
    cut = datetime.datetime(2026, 1, 1)
    hour, second = datetime.timedelta(hours=1), datetime.timedelta(seconds=1)
    ahead = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0) + hour
    first = [(1, "a", cut, None), (2, "b", cut, cut + hour), (3, "c", cut, cut + hour + second), (4, "d", cut, None), (4, "d", cut, None), (5, "e", ahead, None), (8, "h", cut, None)]
    second_run = [(1, "a", cut, cut + 3 * hour), (3, "c", cut, cut + hour + second), (6, "f", cut, None), (6, "f", cut, cut + 2 * hour), (8, "h", cut, cut + second)]
    rng = random.Random(seed)
    for rows in (first, second_run):
        rng.shuffle(rows)
        spark.createDataFrame(rows, arrivals.ANNOUNCEMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        arrivals.overdue_files_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress")
    due = cut + hour
    want = {(1, "a", due, cut + 3 * hour), (3, "c", due, due + second), (4, "d", due, None), (6, "f", due, cut + 2 * hour)}
    got = arrivals.read_alerts(spark, f"{scratch}/out").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    events = [r["file_id"] for r in spark.read.parquet(f"{scratch}/out").where("arrived_at is null").collect()]
    assert len(events) == len(set(events))
