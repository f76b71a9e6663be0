"""Token ids by a vocabulary of lower-case words, through the tokenizers library.

The vocabulary drops white space and never merges across it, nor from a letter to a full stop,
comma or most other ASCII signs.  So a text's ids are those of its words in turn, and the library encodes
each different word once for a worker rather than once for each time that it occurs.  Letters A-Z count as lower case there,
but for words that hold one of the vocabulary's special strings, which are told apart by case.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtables.llm.totals import distinct
from feedtables.llm.words import Words, find_words, sliced

VOCABULARY = 49_408
#: Different words that a worker remembers before it starts afresh, and bytes of text at once.
REMEMBERED = 2_000_000
BATCH_BYTES = 4 << 20
#: New words that the library gets as one text.
WORDS_IN_LINE = 200
_known: dict[str, WordIds] = {}


class WordIds:
    """Ids of the words met so far, by the hash of the word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.last = np.zeros(1 << 16, bool)  # ids that end a run of letters, digits or signs
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint16)

    def _hashes(self, words: Words) -> np.ndarray:
        """A hash of each word that is equal only for words with equal ids."""
        hashes, data = words.hashes(lower=True), words.data.tobytes()
        lower = data.lower()
        for string in self.special:
            at = lower.find(string)
            while at >= 0:
                word = np.searchsorted(words.starts, at, "right") - 1
                exact = hashlib.blake2b(data[words.starts[word] : words.ends[word]], digest_size=8).digest()
                hashes[word] = int.from_bytes(exact)
                at = lower.find(string, at + 1)
        return hashes

    def _encode_one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for word in ids for i in word], np.uint16), np.array([len(i) for i in ids], np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, and how many each has.

        One call for a line of words costs half of a call for each.  Where every word is one run, the ids that end runs part them.
        """
        lines = [" ".join(words[k : k + WORDS_IN_LINE]) for k in range(0, len(words), WORDS_IN_LINE)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint16), *[np.array(e.ids, np.uint16) for e in encoded]])
        ends = np.flatnonzero(self.last[ids]) + 1
        # Each word has at least one run, so equal numbers mean one each.
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_one_by_one(words)

    def encode(self, texts: pa.Array, end: int) -> list[bytes]:
        """The ids of each text, and ``end`` after them, as little-endian 16-bit numbers."""
        words = find_words(texts, punctuation=True)
        keys, order, begins, index = distinct(self._hashes(words))
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            data, first = words.data.tobytes(), order[begins[new]]
            spelled = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            letters = np.array([word.lower().isalpha() for word in spelled])  # lower case may part a letter from its mark
            plain, mixed = np.flatnonzero(letters), np.flatnonzero(~letters)
            ids, sizes = self.encode_words([spelled[k] for k in plain.tolist()])
            others, other_sizes = self._encode_one_by_one([spelled[k] for k in mixed.tolist()])
            places = np.empty(len(new), np.int64)
            places[np.concatenate([plain, mixed])] = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(new))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([sizes, other_sizes]))])
            self.ids = np.concatenate([self.ids, ids, others])
            self.keys, self.place = np.insert(self.keys, at[new], keys[new]), np.insert(self.place, at[new], places)
            at = np.searchsorted(self.keys, keys)
        place = self.place[at][index] if len(keys) else np.empty(0, np.int64)
        sizes = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(self.starts[place] - ends + sizes, sizes) + np.arange(sizes.sum())].astype("<u2")
        cuts = np.concatenate([[0], ends])[words.first]
        last = np.array([end], "<u2").tobytes()
        return [flat[a:b].tobytes() + last for a, b in zip(cuts[:-1], cuts[1:])]


def word_token_ids(documents: DataFrame, tokenizer: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``token_ids`` of each document: little-endian 16-bit ids of the whole text, then ``end``.

    ``tokenizer`` is the path of the vocabulary on every worker.  Null and empty texts have only ``end``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _known:
            _known[tokenizer] = WordIds(tokenizer)
        for batch in sliced(batches, "text", BATCH_BYTES):
            yield pa.record_batch({"id": batch["id"], "token_ids": pa.array(_known[tokenizer].encode(batch["text"], end), pa.binary())})

    rows = documents.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(run, "id bigint, token_ids binary")
