"""Stays in platforms on made-up days."""

from __future__ import annotations

import datetime

from feedtables.plans import platforms


def test_conflicts_over_midnight_at_every_day(spark):
    days = spark.sql(
        "select u.uid, u.line_id, explode(sequence(date'2026-01-01', date'2026-06-30')) run_date from values ('A', 1L), ('B', 2L) u(uid, line_id)"
    )
    # A stays from a minute before midnight until a minute after, B half a minute from midnight.
    visits = spark.createDataFrame(
        [(1, 0, "X", "1", 86_340, 86_460, 0), (2, 3, "X", "1", 0, 30, 0)],
        "line_id bigint, stop_no int, tiploc string, platform string, from_s bigint, to_s bigint, n_own int",
    )
    stays = platforms.stays_by_span(visits, days)
    assert stays.count() < 20  # not one for each of the 362 days
    found = stays.groupBy(*platforms.PLACE, "span").applyInArrow(platforms.conflicts_in_span, platforms.FOUND)
    first = (datetime.date(2026, 1, 1) - datetime.date(1970, 1, 1)).days
    want = {("A", first + i, 1) for i in range(180)} | {("B", first + i, 1) for i in range(1, 181)}
    rows = [(r["uid"], r["day"], r["n_conflicts"]) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
