"""Sets of word shingles, with each shingle's document frequency over the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedtables.llm.rows import REST, adding, carry
from feedtables.llm.totals import dealt, short_keys, with_totals
from feedtables.llm.words import find_words, mix, window_hashes

#: Two sets are near when 100 * shared >= NEAR * union.
NEAR = 75


def least_shared(sizes: np.ndarray) -> np.ndarray:
    """How many shingles a set must share with any set that it is near to."""
    return -(-NEAR * sizes // 100)


def rare_first_sets(documents: DataFrame, id_column: str, text_column: str, width: int, keep_text: bool) -> DataFrame:
    """Each document's shingle set, rarest shingles first, where it can be near to another at all.

    Returns id, text (null unless ``keep_text``), rest, ``n_shingles``, and for candidates ``shingles``
    (64-bit hashes, by document frequency and then by value), ``n_alone`` (how many of them no other
    document has; these come first), ``kind`` (a 64-bit hash, equal for equal sets) and ``again`` (an
    earlier row has the same id and set).  A document of which more than a quarter is found nowhere
    else can't be near to any: it has null there.
    """

    def ask(rows: pa.Table):
        words = find_words(rows["text"])
        hashes = words.hashes(lower=True)
        keys, at = window_hashes(hashes, words.first, width)
        short = np.flatnonzero((words.counts > 0) & (words.counts < width))
        rest = [window_hashes(hashes[words.first[d] : words.first[d + 1]], np.array([0, n]), n)[0] for d, n in zip(short, words.counts[short])]
        owner = np.concatenate([words.documents()[at], short]).astype(np.int32)
        keys = np.concatenate([keys, *rest])
        del words, hashes, at
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        keys, owner = keys[new], owner[new]
        # Frequencies only rank shingles and may be too high for a few, so they go by fewer bits.
        begins = np.flatnonzero(np.diff(keys & coarse, prepend=~keys[:1]))
        frequency = np.diff(begins, append=len(keys))
        return keys[begins] & coarse, frequency.astype(np.uint64), (keys, owner, frequency)

    def finish(rows: pa.Table, totals: np.ndarray, known) -> pa.Table:
        keys, owner, here = known
        frequency = np.repeat(totals, here)
        sizes = np.bincount(owner, minlength=len(rows))
        alone = np.bincount(owner, frequency == 1, len(rows)).astype(np.int64)
        near = (sizes > 0) & (sizes - alone >= least_shared(sizes))
        picked = near[owner]
        keys, owner, frequency = keys[picked], owner[picked], frequency[picked]
        keys = keys[np.lexsort((keys, frequency, owner))]
        starts = np.concatenate([[0], np.cumsum(np.where(near, sizes, 0))])
        kind = np.zeros(len(rows), np.uint64)
        if len(keys):
            kind[near] = np.add.reduceat(mix(keys), starts[:-1][near])
        ids, seen, again = rows["id"].to_pylist(), set(), np.zeros(len(rows), bool)
        for d in np.flatnonzero(near):
            again[d] = (ids[d], kind[d]) in seen
            seen.add((ids[d], kind[d]))
        lists = pa.LargeListArray.from_arrays(starts, pa.array(keys.view(np.int64)))
        return pa.table({
            "id": rows["id"],
            "text": rows["text"] if keep_text else pa.nulls(len(rows), pa.string()),
            REST: rows[REST],
            "n_shingles": pa.array(sizes, pa.int64()),
            "n_alone": pa.array(alone, pa.int64(), mask=~near),
            "kind": pa.array(kind.view(np.int64), mask=~near),
            "again": pa.array(again, mask=~near),
            "shingles": lists.cast(pa.list_(pa.int64())),
        })

    rows, parts = dealt(carry(documents, id=id_column, text=text_column), "text", "id", "part")
    coarse = short_keys(parts)
    schema = adding(rows.drop("part"), "n_shingles bigint, n_alone bigint, kind bigint, again boolean, shingles array<bigint>")
    return with_totals(rows, "part", parts, ask, finish, schema, "sum")
