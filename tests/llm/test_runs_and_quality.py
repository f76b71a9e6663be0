"""Periodic runs against a search of every period, and the additive model on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from feedtables.llm.additive_quality import learn, learn_quality, score_quality
from feedtables.llm.periodic_runs import collapse_runs


def every_run(words):
    """All runs of six words and four periods or more, by trying each period from each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(6, 4 * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_texts(n):
    """Made-up texts of few different words, in which short runs are frequent."""
    rng = random.Random(8)
    for _ in range(n):
        letters = "abcde"[: rng.randint(1, 5)]
        words = rng.choices(letters, k=rng.randint(0, 40))
        loop = rng.choices(letters, k=rng.randint(1, 6))
        yield words[: rng.randint(0, 40)] + (loop * 9)[: rng.randint(1, 50)] + words


def test_runs_equal_a_search_of_every_period(spark):
    texts = list(looping_texts(400)) + [["w"] * 5000, [str(i % 700) for i in range(9000)], [str(i) for i in range(50)]]
    rows = [(i, " \n".join(words), "clash") for i, words in enumerate(texts)]
    got = collapse_runs(spark.createDataFrame(rows, "id int, text string, runs string")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = texts[row["id"]]
        assert [tuple(r) for r in row["runs"]] == (every_run(words) if len(words) < 1000 else [(0, len(words), len(set(words)))])
        gone = {i for start, length, period in row["runs"] for i in range(start + period, start + length)}
        assert row["collapsed"].split() == [w for i, w in enumerate(words) if i not in gone]
        assert row["n_words"] == len(words)


def test_texts_without_words_have_no_runs(spark):
    texts = spark.createDataFrame([(None,), ("",), (" \t\n",), (None,)], "text string")
    assert [tuple(r)[1:] for r in collapse_runs(texts).collect()] == [(0, [], "")] * 4
    assert collapse_runs(texts.limit(0)).count() == 0


def test_tables_learn_what_two_features_say_together():
    rng = np.random.default_rng(4)
    values = rng.random((4000, 3))
    good = (values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)  # no feature tells anything alone
    model = learn(values[:3000], good[:3000].astype(float))
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.95


def labelled(spark, n):
    """Made-up documents: sentences, and strings of shouted words."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 8))) for _ in range(rng.randint(5, 80))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else "!! ".join(words).upper(), int(good), "clash"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, score string")


def test_quality_of_unseen_texts(spark):
    rows = labelled(spark, 1000)
    seen, unseen = rows.where("doc_id < 700"), rows.where("doc_id >= 700")
    labels = seen.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3000, 0), (4, None)], "doc_id bigint, quality int"))
    model = learn_quality(seen.drop("quality"), labels)
    got = score_quality(unseen, model).collect()
    assert np.mean([r["predicted"] == r["quality"] for r in got]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got)


def test_empty_texts_and_no_labels(spark):
    rows = labelled(spark, 50)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "word " * 200_000), (2, "")], "doc_id bigint, text string")
    model = learn_quality(rows, rows.select("doc_id", "quality"))
    got = score_quality(odd, model).collect()
    assert got[0]["score"] == got[1]["score"] == got[3]["score"] and got[2]["score"] is not None
    untaught = learn_quality(rows, rows.limit(0).select("doc_id", "quality"))
    assert {r["score"] for r in score_quality(rows, untaught).collect()} == {0.5}
    assert score_quality(odd.limit(0), model).count() == 0
