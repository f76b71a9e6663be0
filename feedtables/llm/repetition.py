"""Quality rules for single documents, with repeats inside a text found by suffix arrays.

The suffix array of a text's words puts suffixes that begin alike next to each other.  Each
interval of neighbours with a common prefix is a maximal repeated substring; what any of these
covers, and the longest of them, tell boilerplate and machine loops from prose.  A text is kept if
it passes the base rules, repeats cover at most ``MOST_COVERED`` of its words, and none is longer
than ``LONGEST`` words.

All documents of a batch share one suffix array: their words are numbered apart, so that no common
prefix reaches across documents, and numpy sorts them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import adding, carry, restore
from feedtables.llm.words import Words, find_words, line_hashes, mix, sliced

#: Shorter repeats than this many words are common in prose and don't count.
LEAST_REPEAT = 10
#: Well below the half that the base rules allow for repeats of three words or more, which include all longer ones.
MOST_COVERED = 0.3
LONGEST = 200
#: Bytes of text in one suffix array.
BATCH_BYTES = 2 << 20
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
RESULTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat", "base_failed", "kept",
]


def _dense(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts keys, each key's rank (1 for the smallest), and how many have that rank."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order[:1]] ^ keys.dtype.type(1)) != 0
    groups = np.cumsum(new)
    rank = np.empty(len(keys), np.int64)
    rank[order] = groups
    return order, rank, np.bincount(groups)[rank]


def _spread(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in any of the runs."""
    step = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(step[:n]) > 0


def repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word: whether a 3-word run around it is repeated in its text, and the longest repeat that starts there."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return np.zeros(0, bool), longest
    documents = words.documents()
    left = words.first[documents + 1] - np.arange(n)  # words to the end of the text
    _, number, _ = _dense(words.hashes() ^ mix(documents.astype(np.uint64)))

    def after(values: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
        """The value k words on, or 0 beyond the end of the text."""
        return np.where(left[at] > k, values[np.minimum(at + k, n - 1)], 0)

    # Suffixes by their first three words (21 bits each), then by twice as many, as long as some are still alike.
    every = np.arange(n)
    order, rank, alike = _dense(number << 42 | after(number, every, 1) << 21 | after(number, every, 2))
    triples = np.flatnonzero((alike > 1) & (left > 2))
    covered = _spread(triples, np.full(len(triples), 3), n)
    # Ranks leave room for the members of each group, so that a group can be ordered by itself.
    place = np.empty(n, np.int64)
    place[order] = every
    begins = np.flatnonzero(np.diff(rank[order], prepend=0))
    rank = begins[rank - 1] + 1
    levels, k = [rank], 3
    open_ = order[alike[order] > 1]
    array = open_  # the part of the suffix array that has common prefixes of three words or more
    while len(open_):
        key = rank[open_] << 32 | after(rank, open_, k)
        by = np.argsort(key, kind="stable")
        open_, key = open_[by], key[by]
        new = np.diff(key, prepend=-1) != 0
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(key))
        group = np.cumsum(new) - 1
        # Where a group begins among those that had its old rank.
        old = key[starts] >> 32
        first = np.diff(old, prepend=-1) != 0
        base = np.maximum.accumulate(np.where(first, starts, 0))
        rank = rank.copy()
        rank[open_] = (old + starts - base)[group]
        place[open_] = rank[open_] - 1 + np.arange(len(open_)) - starts[group]
        levels.append(rank)
        k *= 2
        open_ = open_[sizes[group] > 1]
    # Common prefixes of neighbours: from the longest steps to single words.
    array = array[np.argsort(place[array])]
    a, b = array[:-1], array[1:]
    both = levels[0][a] == levels[0][b]
    a, b = a[both], b[both]
    length = np.zeros(len(a), np.int64)
    for step, ranks in [(3 << i, r) for i, r in reversed(list(enumerate(levels)))] + [(1, number), (1, number)]:
        fits = np.flatnonzero((left[a] - length >= step) & (left[b] - length >= step))
        fits = fits[ranks[a[fits] + length[fits]] == ranks[b[fits] + length[fits]]]
        length[fits] += step
    np.maximum.at(longest, a, length)
    np.maximum.at(longest, b, length)
    return covered, longest


def judge(texts: pa.Array | pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The figures and the verdict for each text of a batch."""
    words = find_words(texts)
    n, docs, owner = words.counts, len(words.counts), words.documents()

    def by_document(marks: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marks], minlength=docs)

    def between(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[ends] - total[starts]

    letters = between((words.data & 0xC0) != 0x80, words.starts, words.ends)
    lines, line_owner = line_hashes(words)
    order = np.lexsort((lines, line_owner))
    same = (np.diff(lines[order]) == 0) & (np.diff(line_owner[order]) == 0)
    again, longest = repeats(words)
    long_ = np.flatnonzero(longest >= LEAST_REPEAT)
    out = {
        "n_words": n,
        "word_chars": np.bincount(owner, letters, docs).astype(np.int64),
        "n_symbols": between(_IS_SYMBOL[words.data], words.offsets[:-1], words.offsets[1:]),
        "n_dup_lines": np.bincount(line_owner[order][1:][same], minlength=docs),
        "n_repeat_words": by_document(again),
        "n_covered_words": by_document(_spread(long_, longest[long_], len(words))),
    }
    most = np.zeros(docs, np.int64)
    np.maximum.at(most, owner, longest)
    out["longest_repeat"] = most
    out["base_failed"] = (n < 50) | (100 * out["n_repeat_words"] > 50 * n)
    out["kept"] = ~out["base_failed"] & (out["n_covered_words"] <= MOST_COVERED * n) & (most <= LONGEST)
    return out


def judge_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with the figures of each text and ``kept``, whether it passes all rules.

    ``word_chars`` counts characters in words, ``n_symbols`` those of ``SYMBOLS``, ``n_dup_lines`` lines
    that equal an earlier one, ``n_repeat_words`` words in repeated 3-word runs; ``base_failed`` is true
    below 50 words or if more than half of the words are in such runs.  ``n_covered_words`` counts
    words in repeats of ``LEAST_REPEAT`` words or more, ``longest_repeat`` is the longest of all.

    Null and empty texts have no words and fail.  Rows are independent of each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            for name, values in judge(batch["text"]).items():
                batch = batch.append_column(name, pa.array(values))
            yield batch

    rows = carry(documents, text=text_column)
    numbers = ", ".join(f"{c} bigint" for c in RESULTS[:-2])
    out = rows.mapInArrow(run, adding(rows, f"{numbers}, base_failed boolean, kept boolean"))
    return restore(out, documents, {text_column: "text"}, RESULTS)


def quality_report(spark, folder: str) -> DataFrame:
    """For every document: the figures that the quality rules look at, and their verdict."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(documents).select("doc_id", *RESULTS)
