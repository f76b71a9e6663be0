"""Cross-entropy difference between a target and a background language model, for every document.

Both models are bigram models over all documents: those chosen as target, and all others.  They are
matched: they share one vocabulary and one unigram distribution to fall back on, and background
counts are scaled to the size of the target.  A document's own words, and those of all its copies, are
taken out of the counts before it is scored, so no text is judged by a model that has seen it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import REST, adding, carry, restore
from feedtables.llm.totals import dealt, distinct, short_keys, with_totals
from feedtables.llm.words import find_words, mix

#: How many observations the fall-back distribution is worth, after a word and for single words.
PRIOR = 2.0
RESULTS = ["n_words", "target_loss", "background_loss", "loss_difference"]
_START = np.uint64(0x5851F42D4C957F2D)


def score_documents(
    documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", prior: float = PRIOR
) -> DataFrame:
    """``documents`` with their mean loss per word (in nats) under both models, and target minus background.

    ``target`` has the ids of the documents that the target model is to be learned from, in a column
    named as in ``documents``.  The lower ``loss_difference``, the more a text is like the target.

    Null and empty texts have 0 words and null losses.  Without any target both losses come from the
    shared distribution.  Ids that repeat or are unknown do no harm; a null id is never a target.  Texts of any
    length are scored as a whole, and copies in the same set of documents have equal scores.
    """

    def ask(rows: pa.Table):
        words = find_words(rows["text"])
        owner, word = words.documents(), words.hashes(lower=True)
        before = np.concatenate([[_START], word[:-1]])
        before[words.first[:-1][words.counts > 0]] = _START
        pair = mix(before * np.uint64(3) + word)
        # A text is known by its words and their places, whatever is between them.
        place = np.arange(len(word)) - words.first[owner]
        text = np.zeros(len(rows), np.uint64)
        np.add.at(text, owner, mix(word ^ mix(place.astype(np.uint64) + _START)))
        keys = np.maximum(np.concatenate([word, before, pair]) & coarse, ~coarse + np.uint64(1))
        keys = np.concatenate([keys, np.maximum(mix(text), np.uint64(1))])
        wanted = pc.is_in(rows["id"], pc.filter(rows["id"], rows["is_target"])).to_numpy()
        filled = words.counts > 0
        found, order, begins, index = distinct(keys)
        # In the background and the target: words and pairs, then words as contexts.  Key 0 has the totals.
        counts = np.zeros((len(found) + 1, 4), np.uint64)
        side = wanted[owner].astype(np.int64)
        n = len(word)
        for column, part in ((0, index[:n]), (2, index[n : 2 * n]), (0, index[2 * n : 3 * n])):
            for chosen in (0, 1):
                counts[1:, column + chosen] += np.bincount(part[side == chosen], minlength=len(found)).astype(np.uint64)
        for chosen in (0, 1):  # texts are counted as words are
            counts[1:, chosen] += np.bincount(index[3 * n :][filled & (wanted == chosen)], minlength=len(found)).astype(np.uint64)
        counts[0, :2] = n - side.sum(), side.sum()
        return np.concatenate([[np.uint64(0)], found]), counts, (words, owner, side, index)

    def finish(rows: pa.Table, totals: np.ndarray, known) -> pa.Table:
        words, owner, side, index = known
        n, totals = len(owner), totals.astype(np.float64)
        size = np.bincount(owner, minlength=len(rows))
        copies = totals[index[3 * n :] + 1, :2]

        def others(part: np.ndarray, column: int) -> list[np.ndarray]:
            """Background and target counts of each word's key, without those of its own document and its copies."""
            _, _, begins, same = distinct(mix(owner.astype(np.uint64)) ^ part.astype(np.uint64))
            own = np.bincount(same)[same]
            return [totals[part + 1, column + chosen] - own * copies[owner, chosen] for chosen in (0, 1)]

        word, before, pair = others(index[:n], 0), others(index[n : 2 * n], 2), others(index[2 * n : 3 * n], 0)
        everything = totals[0, :2]
        shared = totals[index[:n] + 1, :2].sum(axis=1) / max(1.0, everything.sum())
        scale = min(1.0, everything[1] / max(1.0, everything[0])) or 1.0
        losses = []
        for chosen, factor in ((1, 1.0), (0, scale)):
            left = everything[chosen] - (size * copies[:, chosen])[owner]
            single = (word[chosen] * factor + prior * shared) / (left * factor + prior)
            chance = (pair[chosen] * factor + prior * single) / (before[chosen] * factor + prior)
            losses.append(np.bincount(owner, -np.log(chance), len(rows)) / np.maximum(1, size))
        none = size == 0
        out = pa.table({
            "id": rows["id"], "text": rows["text"], REST: rows[REST],
            "n_words": pa.array(size, pa.int64()),
            "target_loss": pa.array(losses[0], mask=none),
            "background_loss": pa.array(losses[1], mask=none),
            "loss_difference": pa.array(losses[0] - losses[1], mask=none),
        })
        return out.filter(pa.array(~rows["is_target"].to_numpy()))

    rows = carry(documents, id=id_column, text=text_column).withColumn("is_target", F.lit(False))
    marks = target.select(F.col(f"`{id_column}`").alias("id"), F.lit(True).alias("is_target")).where("id is not null").distinct()
    rows, parts = dealt(rows.unionByName(marks, allowMissingColumns=True), "text", "id", "part")
    coarse = short_keys(parts)
    schema = adding(rows.select("id", "text", REST), "n_words bigint, target_loss double, background_loss double, loss_difference double")
    out = with_totals(rows, "part", parts, ask, finish, schema, "sum", columns=4)
    return restore(out, documents, {id_column: "id", text_column: "text"}, RESULTS)


def domain_report(spark, folder: str) -> DataFrame:
    """For every document: how much more it is like those of high quality than like the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return score_documents(documents, good).select("doc_id", *RESULTS)
