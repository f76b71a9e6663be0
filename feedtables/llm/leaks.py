"""Benchmark items that a training corpus contains, verbatim or edited.

Every run of ``SEED`` words of a test item is a seed, as any of them may be all that edits left.  Where a
document has a seed, the passage around it is aligned with the item by Smith-Waterman: the score
allows for changed, added and missing words.  Common phrases lead to many passages that have little
else of the item; those whose words cannot add up to the least score are told before the alignment.

The corpus is read once and never shuffled.  Test items go to every task in blocks of at most
``BLOCK_BYTES``, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import adding, carry, restore
from feedtables.llm.words import find_words, sliced, window_hashes

#: Words in a seed.  Of a copy that reaches half of the points, edits always leave two words in a row, unless a
#: word is added after nearly each of its own.
SEED = 2
#: Points for a word that agrees, one that differs, and one that is missing on either side.
SAME, DIFFERENT, MISSING = 2, -1, -1
#: An item is leaked if a passage has this share of the most points, from items of so many words.
LEAST_SCORE = 0.5
LEAST_WORDS = 8
BLOCK_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
#: Cells of all alignments made at once, for each word of the items.
CELLS = 1 << 20
#: Pairs of a seed in a text and an item that has it, looked at together.
PAIRS = 1 << 20


class Items:
    """Test items with an index of their seeds."""

    def __init__(self, items: pa.Table):
        words = find_words(items["text"])
        self.ids = items["item_id"].to_pylist()
        self.words, self.first = words.hashes(lower=True), words.first
        seeds, at = window_hashes(self.words, self.first, SEED)
        item = np.searchsorted(self.first, at, "right") - 1
        long_ = np.diff(self.first)[item] >= LEAST_WORDS
        seeds, item, at = seeds[long_], item[long_], (at - self.first[item])[long_]
        order = np.argsort(seeds, kind="stable")
        self.item, self.at = item[order], at[order]
        self.keys, self.begins = np.unique(seeds[order], return_index=True)
        self.ends = np.append(self.begins[1:], len(seeds))
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where texts have seeds: the index of the key and of the word."""
        runs, at = window_hashes(hashes, first, SEED)
        maybe = np.flatnonzero(self.sieve[(runs >> np.uint64(44)).astype(np.int64)])
        key = np.searchsorted(self.keys, runs[maybe])
        hit = self.keys[np.minimum(key, len(self.keys) - 1)] == runs[maybe] if len(self.keys) else np.zeros(0, bool)
        return key[hit], at[maybe[hit]]


def align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each item (a row of word hashes, 0 beyond its end) with its passage (1 beyond its end)."""
    along = np.arange(passages.shape[1] + 1, dtype=np.int32) * -MISSING
    above = np.zeros((len(items), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        score = np.zeros_like(above)
        step = np.where(passages == word[:, None], SAME, DIFFERENT).astype(np.int32)
        np.maximum(above[:, :-1] + step, above[:, 1:] + MISSING, out=score[:, 1:])
        np.maximum(score, 0, out=score)
        # The best score to the left, less what the words between cost.
        above = np.maximum.accumulate(score + along, axis=1) - along
        np.maximum(best, above.max(axis=1), out=best)
    return best


def most_points(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """What no alignment of an item with its passage can exceed: the points for all its words that the passage has.

    Words are told apart by some bits of their hashes, so this may be too high but never too low.
    """
    bits = (8 * passages.shape[1]).bit_length()
    has = np.zeros((len(items), 1 << bits), bool)
    np.put_along_axis(has, (passages >> np.uint64(64 - bits)).astype(np.int64), True, axis=1)
    found = np.take_along_axis(has, (items >> np.uint64(64 - bits)).astype(np.int64), axis=1)
    return SAME * (found & (items != 0)).sum(axis=1)


def _rows(words: np.ndarray, begin: np.ndarray, end: np.ndarray, beyond: int) -> np.ndarray:
    """Each range of words as a row, filled up with ``beyond``."""
    at = begin[:, None] + np.arange(max(1, (end - begin).max()))
    return np.where(at < end[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(beyond))


def _scores(items: Items, hashes: np.ndarray, first: np.ndarray, least_score: float) -> Iterator[tuple[int, int, float]]:
    """Document, item and share of the most points, from ``least_score`` on, for passages that share a seed."""
    key, at = items.find(hashes, first)
    pairs = np.cumsum(items.ends[key] - items.begins[key])
    start = 0
    while start < len(key):
        done = pairs[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(pairs, done + PAIRS, "right")))
        document, item, share = _compare(items, hashes, first, key[start:stop], at[start:stop], least_score)
        leaked = share >= least_score
        yield from zip(document[leaked], item[leaked], share[leaked])
        start = stop


def _compare(
    items: Items, hashes: np.ndarray, first: np.ndarray, key: np.ndarray, at: np.ndarray, least_score: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, items and shares for the passages around some seeds; a share that cannot reach ``least_score`` is 0."""
    times = items.ends[key] - items.begins[key]
    entry = np.repeat(items.begins[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
    at, item = np.repeat(at, times), items.item[entry]
    document = np.searchsorted(first, at, "right") - 1
    size = np.diff(items.first)[item]
    # Passages that begin within half an item of each other are compared once.
    slot = first[document] + (at - items.at[entry] - first[document]) // (size // 2) * (size // 2)
    low = slot.min(initial=0)
    spot = np.unique((document * len(items.ids) + item) * (len(hashes) - low + 1) + slot - low)
    spot, slot = np.divmod(spot, len(hashes) - low + 1)
    document, item = np.divmod(spot, len(items.ids))
    size, slot = np.diff(items.first)[item], slot + low
    # More added words than these, on either side of the seed, would cost too many points.
    room = np.ceil(SAME * size * (1 - least_score) / -MISSING).astype(np.int64)
    begin = np.maximum(first[document], slot - room)
    end = np.minimum(first[document + 1], slot + size // 2 + size + room)
    share = np.zeros(len(item))
    order = np.argsort(size, kind="stable")
    start = 0
    while start < len(order):
        part = order[start : start + max(1, CELLS // int(3 * size[order[start]] + 1))]
        part = part[size[part] <= 2 * size[part[0]]]
        start += len(part)
        rows = _rows(items.words, items.first[item[part]], items.first[item[part] + 1], 0)
        passages = _rows(hashes, begin[part], end[part], 1)
        able = np.flatnonzero(most_points(rows, passages) / (SAME * size[part]) >= least_score)
        share[part[able]] = align(rows[able], passages[able]) / (SAME * size[part[able]])
    return document, item, share


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items that each contains, with the best score of each.

    ``benchmark`` has ``item_id`` and ``text``.  A score is the share of the points that a verbatim copy
    gets; ``leaks`` lists items from ``least_score`` on, by id, and is empty for clean documents.

    Items of fewer than ``LEAST_WORDS`` words are too short to tell a copy from chance and are passed
    over, as are null texts on either side, and a copy is only seen where ``SEED`` words in a row are
    unchanged.  Repeated items are each found.  An empty benchmark leaves every document clean.
    """
    size = benchmark.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = carry(documents, text=text_column).withColumn("leaks", F.expr("cast(array() as array<struct<item_id:bigint,score:double>>)"))
    for block in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(chosen.select(F.col("item_id").cast("bigint"), "text").toArrow())
        if not len(items.keys):
            continue

        def look(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text", BATCH_BYTES):
                words = find_words(batch["text"])
                leaks = batch["leaks"].to_pylist()
                best: dict[tuple[int, int], float] = {}
                for document, item, score in _scores(items, words.hashes(lower=True), words.first, least_score):
                    best[document, item] = max(score, best.get((document, item), 0))
                for (document, item), score in best.items():
                    leaks[document].append({"item_id": items.ids[item], "score": float(score)})
                leaks = [sorted(found, key=lambda x: (x["item_id"] is None, x["item_id"] or 0)) for found in leaks]
                yield batch.set_column(batch.schema.get_field_index("leaks"), "leaks", pa.array(leaks, batch["leaks"].type))

        rows = rows.mapInArrow(look, rows.schema)
    return restore(rows, documents, {text_column: "text"}, ["leaks"])


def leak_report(spark, folder: str) -> DataFrame:
    """For every document that contains a benchmark item: the item, and how much of it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
