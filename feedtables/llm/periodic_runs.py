"""Runs of words that repeat with a fixed period, as stuck generators and pasted tables leave them.

Two positions of a text that are q words apart and have their next q words or more in common begin a
stretch of period q.  Which positions do is found by uniting them: the suffixes of the text are sorted,
and neighbours are united in order of decreasing common prefix, as Kruskal's algorithm does with
edges.  Each set keeps its positions in order.  Whenever a union makes two positions neighbours in
their set, they have exactly the present length in common, and if they are near enough they are the
seed of a run.  A run has several seeds; that which can't be moved one word to the left is its start.

Most texts have no run at all, and are told by their repeated windows of a few words before any suffix
is sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedtables.llm.rows import adding, carry, restore
from feedtables.llm.words import Words, find_words, mix, sliced, window_hashes

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words that every run has in common with itself one period on.
WINDOW = LEAST_WORDS - 1
BATCH_BYTES = 4 << 20
RESULTS = ["n_words", "runs", "collapsed"]
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suspects(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Documents in which a window of words comes again near enough for a run."""
    keys, at = window_hashes(hashes, words.first, WINDOW)
    owner = words.documents()[at]
    order = np.argsort(keys ^ mix(owner.astype(np.uint64)), kind="stable")
    keys, at, owner = keys[order], at[order], owner[order]
    again = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    near = np.diff(at) * LEAST_TIMES <= words.counts[owner[1:]]
    return np.unique(owner[1:][again & near])


def _neighbours(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of all suffixes, and how many words each pair has in common, the most first.

    ``word`` numbers the words of several texts apart, so that no common prefix reaches across them.
    """
    n = len(word)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    levels, k = [word.astype(np.int32)], 1
    while True:
        rank = levels[-1].astype(np.int64)
        key = rank * (n + 1)
        key[: n - k] += np.where(left[: n - k] > k, rank[k:] + 1, 0)
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(n, np.int32)
        rank[order] = np.cumsum(new) - 1
        if new.all():
            break
        levels.append(rank)
        k *= 2
    a, b = order[:-1], order[1:]
    length = np.zeros(n - 1, np.int64)
    for i in range(len(levels) - 1, -1, -1):
        step = 1 << i
        fits = np.flatnonzero((left[a] - length >= step) & (left[b] - length >= step))
        fits = fits[levels[i][a[fits] + length[fits]] == levels[i][b[fits] + length[fits]]]
        length[fits] += step
    kept = np.flatnonzero(length >= WINDOW)
    kept = kept[np.argsort(-length[kept], kind="stable")]
    return a[kept], b[kept], length[kept]


def _seeds(a: np.ndarray, b: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Positions, distance and common words of newly adjacent positions near enough for a run."""
    sets: dict[int, list[int]] = {}
    for x, y, length in zip(a.tolist(), b.tolist(), common.tolist()):
        most = length // (LEAST_TIMES - 1)
        into, of = sets.setdefault(x, [x]), sets.setdefault(y, [y])
        if len(into) < len(of):
            into, of = of, into
        for i, p in enumerate(of):
            at = bisect_left(into, p)
            # Neighbours that come from the same set were neighbours before.
            if at and p - into[at - 1] <= most and not (i and of[i - 1] == into[at - 1]):
                yield into[at - 1], p - into[at - 1], length
            # The next of the smaller set may still come between.
            if at < len(into) and into[at] - p <= most and (i + 1 == len(of) or of[i + 1] > into[at]):
                yield p, into[at] - p, length
            into.insert(at, p)
            sets[p] = into


def find_runs(words: Words) -> list[list[tuple[int, int, int]]]:
    """The runs of each document: start, length and period in words, by start and then by period."""
    hashes = words.hashes()
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words.counts]
    chosen = _suspects(words, hashes)
    if not len(chosen):
        return runs
    counts = words.counts[chosen]
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(chosen)), counts)
    at = np.arange(first[-1]) - first[owner] + words.first[chosen][owner]
    _, word = np.unique(hashes[at] ^ mix(owner.astype(np.uint64)), return_inverse=True)
    for start, period, common in _seeds(*_neighbours(word, first)):
        document = owner[start]
        if start > first[document] and word[start - 1] == word[start - 1 + period]:
            continue
        if period + common >= LEAST_WORDS:
            runs[chosen[document]].append((int(start - first[document]), period + common, period))
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]


def collapse_runs(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the periodic runs of each text, and the text with one period left of each.

    Adds ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in words, by start) and
    ``collapsed``: the words that are in no run after its first period, joined by single spaces.  A run is a
    stretch of ``LEAST_WORDS`` words and ``LEAST_TIMES`` periods or more that goes on on neither side; its
    period is the smallest that it has, and runs may overlap.

    Null and empty texts have no words, no runs and an empty ``collapsed``.  Very long texts are looked at as
    a whole.  Rows are independent of each other; columns named as the three results are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            words = find_words(batch["text"])
            runs, data, collapsed = find_runs(words), words.data.tobytes(), []
            for d, found in enumerate(runs):
                if not found:
                    collapsed.append(b" ".join(data[words.offsets[d] : words.offsets[d + 1]].split()))
                    continue
                kept = np.ones(words.counts[d], bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                at = words.first[d] + np.flatnonzero(kept)
                collapsed.append(b" ".join([data[a:b] for a, b in zip(words.starts[at], words.ends[at])]))
            yield (
                batch.append_column("n_words", pa.array(words.counts, pa.int64()))
                .append_column("runs", pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(RUN)))
                .append_column("collapsed", pa.array(collapsed, pa.binary()).cast(pa.string()))
            )

    rows = carry(documents, text=text_column)
    schema = adding(rows, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return restore(rows.mapInArrow(run, schema), documents, {text_column: "text"}, RESULTS)

