"""Trips, their times, running times and versions against a plain version in Python."""

from __future__ import annotations

import datetime
import json
import random
import re
from collections import defaultdict

import pytest
from feedtables.plans import journeys

DAY = datetime.timedelta(days=1)


def key(row):
    return row["uid"], row["schedule_start_date"], row["stp"]


def points(record):
    found = (record.get("schedule_segment") or {}).get("schedule_location")
    return found if isinstance(found, list) and all(isinstance(p, dict) for p in found) else []


def test_changes_of_train_and_midnight(spark):
    """Made-up trains: the third is caught only by changing twice, after midnight."""
    stops = [
        ("A", 0, "x", None, 100), ("A", 1, "y", 200, 210), ("B", 0, "y", None, 200), ("B", 1, "z", 86500, None),
        ("C", 0, "z", None, 86500), ("C", 1, "w", 86600, None), ("D", 0, "z", None, 86499), ("D", 1, "v", 86550, None),
    ]
    stops = spark.createDataFrame(stops, "uid string, stop_no int, tiploc string, arrival_s bigint, departure_s bigint")
    assert dict(map(tuple, journeys.reach(stops, "x", 100).collect())) == {"x": 100, "y": 200, "z": 86500, "w": 86600}
    assert dict(map(tuple, journeys.reach(stops, "x", 101).collect())) == {"x": 101}


def plain_diagrams(trains):
    """Units by playing through every departure in order; ``trains`` maps a uid to its two places and times."""
    waiting, unit, leg = defaultdict(list), {}, {}
    for uid in sorted(trains, key=lambda u: (trains[u][1], u)):
        start, departs, _, _ = trains[uid]
        ready = sorted(w for w in waiting[start] if w[0] < departs)
        if ready:
            waiting[start].remove(ready[0])
        before = ready[0][1] if ready else None
        unit[uid], leg[uid] = (unit[before], leg[before] + 1) if before else (uid, 1)
        waiting[trains[uid][2]].append((trains[uid][3], uid))
    return {(uid, unit[uid], leg[uid], *trains[uid]) for uid in trains}


def test_unit_diagrams_of_busy_places(spark):
    """Made-up trains between three places, so that chains are long and many times are equal."""
    rng = random.Random(9)
    trains = {}
    for i in range(300):
        departs = rng.randrange(500)
        trains[f"T{i:03}"] = (rng.choice("xyz"), departs, rng.choice("xyz"), departs + rng.randint(1, 30))
    rows = [(uid, *train) for uid, train in trains.items()]
    frame = spark.createDataFrame(rows, "uid string, from_tiploc string, departs_s bigint, to_tiploc string, arrives_s bigint")
    assert {tuple(r) for r in journeys.diagrams(frame).collect()} == plain_diagrams(trains)


def contains(places, pattern):
    rest = iter(places)
    return all(p in rest for p in pattern)


def plain_patterns(visits, least):
    """All patterns of at least ``least`` trips by trying every next place, then those that no longer one makes needless."""
    found, open_ = {}, [((), visits)]
    while open_:
        pattern, rests = open_.pop()
        for place in {p for rest in rests for p in rest}:
            after = [rest[rest.index(place) + 1 :] for rest in rests if place in rest]
            if len(after) >= least:
                found[*pattern, place] = len(after)
                open_.append(((*pattern, place), after))
    same = defaultdict(list)
    for pattern, n in found.items():
        same[n].append(pattern)
    return {(p, n) for p, n in found.items() if len(p) > 1 and not any(len(q) > len(p) and contains(q, p) for q in same[n])}
