"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import pytest

from feedtables.llm import totals
from feedtables.llm.near_duplicates import join_near_duplicates
from feedtables.llm.passages import remove_repeated_passages
from tests.llm.texts import corpus, frame, words


@pytest.fixture(params=[4 << 20, 2_000], ids=["one part", "many parts"])
def part_bytes(request, monkeypatch):
    monkeypatch.setattr(totals, "PART_BYTES", request.param)
    monkeypatch.setattr(totals, "PACKET_BYTES", 1)


def shingles(text, width=5):
    found = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(rows):
    sets, label = [shingles(t) for _, t in rows], [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                near = 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) if sets[a] and sets[b] else False
                if near and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def test_components_equal_brute_force(spark, part_bytes):
    rows = corpus()
    out = join_near_duplicates(frame(spark, rows))
    assert out.columns == ["doc_id", "text", "rest", "part", "n_words", "n_shingles", "component_id", "is_first"]
    got = out.collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == components(rows)
    assert sum(r["is_first"] for r in got) == len({r["component_id"] for r in got})
    assert {r["doc_id"]: r["text"] for r in got} == dict(rows)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (None, text), (7, text), (8, None), (8, None)]
    got = join_near_duplicates(frame(spark, rows)).collect()
    assert [r["component_id"] for r in got if r["text"]] == [5, 5, 5, 5]
    assert sum(r["is_first"] for r in got if r["text"]) == 1
    assert join_near_duplicates(frame(spark, rows).limit(0)).collect() == []


def test_passages_equal_brute_force(spark, part_bytes):
    rows = corpus(2)
    first = {}
    for i, text in sorted(rows):
        found = words(text)
        for k in range(len(found) - 12):
            first.setdefault(tuple(found[k : k + 13]), i)
    got = {r["doc_id"]: r for r in remove_repeated_passages(frame(spark, rows)).collect()}
    for i, text in rows:
        found, gone = words(text), set()
        for k in range(len(found) - 12):
            if first[tuple(found[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        assert words(got[i]["text"]) == [w for k, w in enumerate(found) if k not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(found), len(gone))
        assert sorted(k for s in got[i]["removed"] for k in range(s["start"], s["start"] + s["length"])) == sorted(gone)
        assert (got[i]["text"] is None) == (text is None)


def test_equal_ids_do_not_repeat_each_other(spark):
    text = " ".join(f"w{i}" for i in range(20))
    got = remove_repeated_passages(frame(spark, [(2, text), (2, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 20), (2, 0), (2, 0)]
    assert remove_repeated_passages(frame(spark, [(1, "a")]).limit(0)).collect() == []
