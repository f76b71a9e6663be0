"""Removal of passages that an earlier document already has.

Every run of 13 consecutive words gets a Rabin-Karp hash.  Spark counts over the whole corpus which
document first has each hash; a run that an earlier document has is repeated, and overlapping
repeated runs merge into maximal intervals of words, which are cut out of the text.

A hash has 64 bits: of n different runs, about n / 2**64 of each run's chance is to be taken for
another, which is one run in a million at 10**13 runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import REST, adding, carry, restore
from feedtables.llm.totals import dealt, distinct, with_totals
from feedtables.llm.words import find_words, window_hashes

WIDTH = 13
RESULTS = ["n_words", "n_removed", "removed"]
_LAST = np.uint64(2**64 - 1)
_SIGN = np.uint64(1 << 63)


def ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Integer ids as unsigned numbers in the same order, null after all others."""
    values = ids.fill_null(0).to_numpy().astype(np.int64).view(np.uint64) ^ _SIGN
    return np.where(ids.is_null().to_numpy(), _LAST, values)


def remove_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH
) -> DataFrame:
    """``documents`` without the passages of ``width`` or more words that a smaller id already has.

    Adds ``n_words`` (before), ``n_removed`` and ``removed``, the maximal intervals cut out as
    structs of ``start`` and ``length`` in words.  Runs are judged on the texts as given, not on
    what is left of them; what repeats only within one text stays.  The white space before a
    removed passage stays, that behind it goes.

    A null text stays null, with no words.  Rows with equal ids do not repeat each other; a null id
    comes after all others.  An empty table gives an empty table.
    """

    def ask(rows: pa.Table):
        words = find_words(rows["text"])
        keys, at = window_hashes(words.hashes(), words.first, width)
        owner = np.repeat(ranks(rows["id"]), words.counts)[at]
        keys, order, begins, index = distinct(keys)
        first = np.minimum.reduceat(owner[order], begins) if len(begins) else owner
        return keys, first, (words, at, owner, index)

    def finish(rows: pa.Table, first: np.ndarray, known) -> pa.Table:
        words, at, owner, index = known
        repeated = at[first[index] < owner]
        step = np.zeros(len(words) + 1, np.int32)
        np.add.at(step, repeated, 1)
        np.add.at(step, repeated + width, -1)
        gone = np.concatenate([[False], np.cumsum(step[:-1]) > 0, [False]])
        edge = np.zeros(len(words) + 1, bool)
        edge[words.first] = True  # an interval does not go on into the next document
        begins = np.flatnonzero(gone[1:] & (~gone[:-1] | edge))
        ends = np.flatnonzero(gone[:-1] & (~gone[1:] | edge))
        document = np.searchsorted(words.first, begins, "right") - 1
        texts, removed = rows["text"].to_pylist(), [[] for _ in range(len(rows))]
        n_removed = np.bincount(document, ends - begins, len(rows)).astype(np.int64)
        for d in np.unique(document):
            mine = slice(*np.searchsorted(document, [d, d + 1]))
            text, kept, done = texts[d].encode(), [], 0
            base = words.offsets[d]
            for begin, end in zip(begins[mine], ends[mine]):
                kept.append(text[done : words.starts[begin] - base])
                done = words.starts[end] - base if end < words.first[d + 1] else len(text)
                removed[d].append({"start": int(begin - words.first[d]), "length": int(end - begin)})
            texts[d] = b"".join([*kept, text[done:]]).decode()
        return pa.table({
            "id": rows["id"],
            "text": pa.array(texts, pa.string()),
            REST: rows[REST],
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        })

    rows, parts = dealt(carry(documents, id=id_column, text=text_column), "text", "id", "part")
    schema = adding(rows.drop("part"), "n_words bigint, n_removed bigint, removed array<struct<start:bigint,length:bigint>>")
    out = with_totals(rows, "part", parts, ask, finish, schema, "min")
    return restore(out, documents, {id_column: "id", text_column: "text"}, RESULTS)


def repeated_passage_report(spark, folder: str) -> DataFrame:
    """For every document: its words, how many repeat earlier documents, and a digest of the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.btrim(words), 256).alias("kept_sha256"), "removed"
    )
