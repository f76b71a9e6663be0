"""Small made-up corpora for the tests of the corpus jobs."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns beside id and text that have the names of working or result columns.
COLUMNS = "doc_id bigint, text string, rest string, part int, n_words string, component_id string"


def words(text):
    return WORD.findall(text or "")


def corpus(seed=1, families=12):
    """Texts with copies, edited copies, shared passages and odd rows."""
    r = random.Random(seed)
    vocabulary = [a + b for a in ("the", "én", "Or", "sh", "qu") for b in ("", "a", "ing", "er,", "ß", "t.")]

    def prose(n):
        return [r.choice(vocabulary) + str(r.randint(0, 40)) for _ in range(n)]

    passage, texts = prose(20), [None, "", " \n\t ", "one", "One", "a b c", "a b c", "x " * 60, "é b " * 30]
    for _ in range(families):
        base = prose(r.randint(30, 90))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "new" + str(r.randint(0, 999))
            texts.append("\n".join([" ".join(copy[:10]), " ".join(copy[10:])]))
        texts.append(" ".join(prose(15) + passage + prose(15)))
    r.shuffle(texts)
    return list(enumerate(texts, 3))


def frame(spark, rows):
    """``rows`` of id and text, with further columns whose names clash."""
    return spark.createDataFrame([(i, t, "r", 1, "n", None) for i, t in rows], COLUMNS).repartition(4)
