"""Update merge on made-up feeds against a plain-Python merge; text round trips."""

from __future__ import annotations

import datetime
import json
import os
import random
import re
from feedtables.sinks.text import write_text_lines
from feedtables.sources.text import scan_text_lines

D = datetime.date


def _schedule(action, uid, start, end=None, stp="P", points=()):
    """A made-up update schedule line."""
    rec = {"transaction_type": action, "CIF_train_uid": uid, "CIF_stp_indicator": stp,
           "schedule_start_date": start, "schedule_days_runs": "1111100",
           "schedule_segment": {"CIF_train_category": "OO", "CIF_train_service_code": "1",
                                "schedule_location": [{"tiploc_code": p, "departure": "0800"} for p in points]}}
    if end is not None:
        rec["schedule_end_date"] = end
    return json.dumps({"JsonScheduleV1": rec})


def test_text_scan_rebuilds_line_positions(spark, scratch):
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    # Made-up files: CR, CRLF and LF endings, blank lines, a mid-file BOM, Unicode.
    body = "a\r\nb\rc\n\n  d  \n﻿e\nü\n" * 500
    with open(os.path.join(folder, "one.txt"), "w", encoding="utf-8", newline="") as f:
        f.write(body)
    open(os.path.join(folder, "empty.txt"), "w").close()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r["line_no"], r["value"]) for r in scan_text_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = list(enumerate(["a", "b", "c", "", "  d  ", "﻿e", "ü"] * 500))
    assert got == expected


def test_ordered_text_sink_lists_lines_in_id_order(spark, scratch):
    rows = [(i, f"line {i}") for i in range(300, 0, -1)]
    df = spark.createDataFrame(rows, "id bigint, value string").repartition(5)
    out = os.path.join(scratch, "out")
    write_text_lines(df, out, order_by="id")
    lines = []
    for name in sorted(n for n in os.listdir(out) if n.startswith("part-")):
        with open(os.path.join(out, name), encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert lines == [f"line {i}" for i in range(1, 301)]


def test_lines_of_files_in_several_blocks(spark, scratch):
    """Made-up bytes with every terminator, cut at every place by small blocks."""
    rng = random.Random(5)
    texts = {}
    for i in range(12):
        parts = rng.choices([b"\n", b"\r", b"\r\n", b"a", "\u00e9".encode(), b" ", b"long" * 9, b"\xff"], k=rng.randint(0, 60))
        texts[f"made up {i}%.txt"] = b"".join(parts)
    texts["mark.txt"] = b"\xef\xbb\xbfx\r"
    for name, data in texts.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    want = []
    for name, data in texts.items():
        lines = re.split("\r\n|\r|\n", data.decode("utf-8", "replace"))
        want += [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    for block in (1, 2, 7, 1 << 20):
        assert sorted(map(tuple, scan_text_lines(spark, scratch, block).collect())) == sorted(want)
