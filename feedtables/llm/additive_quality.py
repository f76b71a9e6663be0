"""Quality of documents by a generalised additive model with pairwise interactions.

The score of a text is a sum of table look-ups: one table for each feature and one for each of a few
pairs of features.  Tables are learned by cyclic boosting: each round goes over all features in turn and
adds a small step of a shallow tree on that feature alone, so that none can take over what another
explains.  Then the pairs that explain most of the rest are boosted in the same way.  Scoring
looks up a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.rows import adding, carry, restore
from feedtables.llm.words import find_words, mix, sliced

#: Labelled documents that a model is learned from, at most.
SAMPLE = 20_000
#: Ranges of values in each table, at most.
BINS = 32
#: Rounds over all features, and then over all pairs; the share of each step that is taken.
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
PAIRS = 6
#: Leaves of a tree on one feature, and rows that each must have.
LEAVES, LEAST_ROWS = 4, 10
#: A text is good from this score on.
GOOD = 0.3
BATCH_BYTES = 4 << 20
RESULTS = ["score", "predicted"]
#: Bytes that are counted together.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "symbols": b"#*$%&<>@=+~^_\\/{}[]",
    "bars": b"|",
    "shouts": b"!?",
    "stops": b".",
    "commas": b",;:",
    "lines": b"\n",
    "others": bytes(range(0xC0, 0x100)),
}
FEATURES = [*KINDS, "words", "word_length", "distinct", "stutter"]


def features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of ``FEATURES`` for each text: bytes of each kind and letters by word, and how words repeat."""
    words = find_words(texts)
    n, counts = len(words.counts), words.counts
    kinds = np.array([np.bincount(list(chosen), minlength=256) for chosen in KINDS.values()]).T
    bytes_ = np.array([np.bincount(words.data[a:b], minlength=256) for a, b in zip(words.offsets[:-1], words.offsets[1:])])
    found = bytes_.reshape(n, 256) @ kinds
    hashes, owner = words.hashes(lower=True), words.documents()
    keys = hashes ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    repeated = np.bincount(owner[again], minlength=n)
    stutter = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    least = np.maximum(counts, 1)
    length = np.bincount(owner, words.ends - words.starts, n)
    return np.column_stack([
        found / least[:, None], np.log1p(counts), length / least, 1 - repeated / least, np.bincount(owner[stutter], minlength=n) / least,
    ])


@dataclass
class Model:
    """Tables of an additive model: ``cuts`` between the bins of each feature, and what each bin or pair of bins adds."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, v, "right") for c, v in zip(self.cuts, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """How likely each row is to be good."""
        bins = self.bins(values)
        total = self.base + sum(table[b] for table, b in zip(self.tables, bins.T))
        for (a, b), table in self.pairs.items():
            total = total + table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(step: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return step**2 / (weight + 1)


def _tree(step: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What a tree of ``LEAVES`` leaves over ordered bins adds to each."""
    leaves = [(0, len(step))]
    while len(leaves) < LEAVES:
        best = None
        for leaf in leaves:
            a, b = leaf
            s, w, r = (np.cumsum(x[a:b]) for x in (step, weight, rows))
            gain = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1]) - _gain(s[-1], w[-1])
            gain[(r[:-1] < LEAST_ROWS) | (r[-1] - r[:-1] < LEAST_ROWS)] = 0
            if len(gain) and gain.max() > 1e-9 and (best is None or gain.max() > best[0]):
                best = gain.max(), leaf, a + int(gain.argmax()) + 1
        if best is None:
            break
        _, (a, b), cut = best
        leaves.remove((a, b))
        leaves += [(a, cut), (cut, b)]
    out = np.zeros(len(step))
    for a, b in leaves:
        out[a:b] = step[a:b].sum() / (weight[a:b].sum() + 1)
    return out


def _quarters(step: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts two features once each: its gain, and what it adds to each pair of bins."""
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (step, weight, rows)]
    parts = []
    for t in sums:
        inner, right, below = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1]
        parts.append([inner, right - inner, below - inner, t[-1, -1] - right - below + inner])
    gain = sum(_gain(s, w) for s, w in zip(parts[0], parts[1])) - _gain(sums[0][-1, -1], sums[1][-1, -1])
    gain[np.minimum.reduce(parts[2]) < LEAST_ROWS] = 0
    out = np.zeros_like(step)
    if not gain.size or gain.max() <= 1e-9:
        return 0.0, out
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [s[i, j] / (w[i, j] + 1) for s, w in zip(parts[0], parts[1])]
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain.max()), out


def learn(values: np.ndarray, good: np.ndarray) -> Model:
    """A model of which rows are good.  Without both good and other rows it scores all alike."""
    share = (good.sum() + 1) / (len(good) + 2)
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.empty(0) for v in values.T]
    # A feature that is mostly 0 would have one bin for all of its other values.
    cuts = [np.unique(np.concatenate([c, np.quantile(v[v > v.min()], [0, 0.25, 0.5, 0.75])])) if len(v) and v.max() > v.min() else c for c, v in zip(cuts, values.T)]
    model = Model(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    bins, total = model.bins(values), np.full(len(good), model.base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for f, table in enumerate(model.tables):
            step, weight = rest()
            added = RATE * _tree(*(np.bincount(bins[:, f], x, len(table)) for x in (step, weight, np.ones(len(good)))))
            table += added
            total += added[bins[:, f]]

    def quarters(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = bins[:, a] * shape[1] + bins[:, b]
        step, weight = rest()
        return _quarters(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (step, weight, np.ones(len(good)))))

    every = [(a, b) for b in range(len(cuts)) for a in range(b)]
    chosen = sorted(every, key=lambda pair: -quarters(*pair)[0])[:PAIRS]
    model.pairs = {(a, b): np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in chosen}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            added = RATE * quarters(a, b)[1]
            table += added
            total += added[bins[:, a], bins[:, b]]
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> Model:
    """A model of ``quality`` (1 is good) in ``labels``, from at most ``sample`` labelled documents.

    The sample goes by a hash of the id, so that it is the same in every run.  Rows without an id or a
    label are passed over.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), (F.col("quality") == 1).cast("int").alias("good")).where("id is not null and good is not null")
    known = known.orderBy(F.xxhash64("id"), "id", "good").limit(sample)
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).join(F.broadcast(known), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            found = pa.array(list(features(batch["text"])), pa.list_(pa.float64()))
            yield pa.record_batch({"id": batch["id"], "good": batch["good"], "features": found})

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.select("id", "text", "good").mapInArrow(measure, f"id {kind}, good int, features array<double>").toArrow().sort_by("id")
    values = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return learn(values, found["good"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: Model, text_column: str = "text", good: float = GOOD) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1 and higher the likelier a text is good, and ``predicted``, 1 from ``good`` on.

    Null texts are scored as empty ones, and texts of any length as a whole.  Equal texts have equal scores.
    Columns named as the two results are replaced.  An empty table gives an empty table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            score = model.score(features(batch["text"]))
            yield batch.append_column("score", pa.array(score)).append_column("predicted", pa.array((score >= good).astype(np.int32)))

    rows = carry(documents, text=text_column)
    return restore(rows.mapInArrow(run, adding(rows, "score double, predicted int")), documents, {text_column: "text"}, RESULTS)


def additive_quality_report(spark, folder: str) -> DataFrame:
    """For every document: its quality by a model learned from four fifths of the labels, and whether it is of the last fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), *RESULTS)
