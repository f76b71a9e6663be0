"""Values gathered over a whole corpus for the keys that a part of it holds.

Several operators must know, for each of billions of hashed word windows, something that only the
whole corpus tells: the first document with it, or how many documents have it.  A row for every
window would shuffle many times the size of the input, and joining the answers back would do so
again.  Here documents are dealt to parts of a few megabytes; each part asks once for each
distinct key it holds, packed by ranges of the hash; each range combines what all parts sent; and
the answers return to the parts in the order in which they were asked, so without their keys.

* A key in a third of all documents costs one entry for each part, not one for each document.
* The documents are shuffled once, by part; both passes over them read the same exchange.
* A task holds one part or one range of keys; both have a bounded share of the input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in one part.
PART_BYTES = 4 << 20
#: Least text for each pair of a part and a range of keys: as the corpus grows so do the parts,
#: or there would be more packets than documents.
PACKET_BYTES = 1 << 10

Ask = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Any]]
Finish = Callable[[pa.Table, np.ndarray, Any], pa.Table]


def count_parts(text_bytes: int) -> int:
    """How many parts, and ranges of keys, a corpus of this size is dealt to."""
    return max(1, min(-(-text_bytes // PART_BYTES), round((text_bytes / PACKET_BYTES) ** 0.5)))


def pack(values: np.ndarray) -> bytes:
    """64-bit values as planes of bytes, low bytes first, without the planes that are all zero."""
    values = values.T.ravel()
    top = int(values.max()) if len(values) else 0
    width = (top.bit_length() + 7) // 8
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(packed, n: int, columns: int = 0) -> np.ndarray:
    """What ``pack`` packed: n values, or n rows of some columns."""
    size = n * max(1, columns)
    out = np.zeros((size, 8), np.uint8)
    if size and len(packed):
        planes = np.frombuffer(packed, np.uint8).reshape(-1, size)
        out[:, : len(planes)] = planes.T
    values = out.view("<u8").ravel()
    return values.reshape(columns, n).T if columns else values


def short_keys(parts: int) -> np.uint64:
    """A mask for keys that may be taken for another in one of 1,000 cases; it saves a third of their bytes."""
    return np.uint64(2**64 - 2 ** (30 - min(30, parts.bit_length())))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the order that sorts all keys, where each begins in it, and each key's index."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    index = np.empty(len(keys), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - 1
    begins = np.flatnonzero(new)
    return ordered[begins], order, begins, index


def _ranges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit values begins in sorted keys."""
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def with_totals(
    documents: DataFrame, part: str, parts: int, ask: Ask, finish: Finish, schema, combine: str, columns: int = 0
) -> DataFrame:
    """Rows that ``finish`` makes of each part's documents, given the values of the whole corpus.

    ``documents`` has a column ``part`` (0 to parts - 1) that deals its rows.  ``ask`` returns the
    sorted distinct 64-bit keys of a part, one unsigned value for each (or a row of ``columns``), and
    anything that ``finish`` can use again.  ``combine`` is "sum" or "min".  ``finish`` gets the rows, the combined values in
    the order of the keys, and that third thing.
    """
    gather = {"sum": np.add, "min": np.minimum}[combine]
    placed = documents.repartition(parts, part)

    def send(rows: pa.Table) -> pa.Table:
        keys, values, _ = ask(rows)
        cuts = _ranges(keys, parts)
        full = np.flatnonzero(np.diff(cuts))
        packets = [(keys[cuts[k] : cuts[k + 1]], values[cuts[k] : cuts[k + 1]]) for k in full]
        steps = [np.diff(k, prepend=np.uint64(0)) for k, _ in packets]
        return pa.table({
            "sender": pa.array([rows[part][0].as_py()] * len(full), pa.int32()),
            "range": pa.array(full, pa.int32()),
            "n": pa.array([len(k) for k, _ in packets], pa.int32()),
            "keys": pa.array([pack(s) for s in steps], pa.binary()),
            "values": pa.array([pack(v) for _, v in packets], pa.binary()),
        })

    def answer(packets: pa.Table) -> pa.Table:
        sizes = packets["n"].to_numpy()
        keys = np.concatenate([np.cumsum(unpack(k.as_buffer(), n), dtype=np.uint64) for k, n in zip(packets["keys"], sizes)])
        values = np.concatenate([unpack(v.as_buffer(), n, columns) for v, n in zip(packets["values"], sizes)])
        _, order, begins, index = distinct(keys)
        changed = gather.reduceat(values[order], begins)[index] ^ values
        ends = np.cumsum(sizes)
        told = [pack(changed[end - n : end]) for n, end in zip(sizes, ends)]
        out = pa.table({
            "sender": packets["sender"], "range": packets["range"], "n": packets["n"], "changed": pa.array(told, pa.binary()),
        })
        return out.filter(pa.array([len(t) > 0 for t in told]))

    def close(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values, known = ask(rows)
        cuts = _ranges(keys, parts)
        values = values.astype(np.uint64)
        for k, n, changed in zip(answers["range"].to_numpy(), answers["n"].to_numpy(), answers["changed"]):
            values[cuts[k] : cuts[k + 1]] ^= unpack(changed.as_buffer(), n, columns)
        return finish(rows, values, known)

    packets = placed.groupBy(part).applyInArrow(send, "sender int, range int, n int, keys binary, values binary")
    answers = packets.groupBy("range").applyInArrow(answer, "sender int, range int, n int, changed binary")
    return (
        placed.groupBy(part)
        .cogroup(answers.repartition(parts, "sender").groupBy("sender"))
        .applyInArrow(close, schema)
    )


def dealt(documents: DataFrame, text: str, by: str, name: str) -> tuple[DataFrame, int]:
    """``documents`` with a column ``name`` that deals them to parts by a hash of ``by``; how many parts."""
    size = documents.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"] or 0
    parts = count_parts(size)
    return documents.withColumn(name, F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")), parts
