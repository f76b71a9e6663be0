"""Words of whole texts as numpy arrays: boundaries and 64-bit hashes, a batch of documents at a time.

A word is a maximal run of bytes other than the six ASCII white-space characters.  Work goes over
the bytes of an Arrow string column directly, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_IS_STOP = np.zeros(256, bool)
_IS_STOP[list(b".,;:!?\"#$%&'()*+-/=@[]_")] = True
# Random 64-bit value of each byte; white space is worth nothing, so it may trail a word.
_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LINE_VALUE = _VALUE.copy()
_LINE_VALUE[ord("\n")] = 0
_VALUE[list(WHITE_SPACE)] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that every bit range is near uniform."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, _CHUNK), base, np.uint64)
        factors[0] = 1
        known = _powers[str(base)] = np.multiply.accumulate(factors)
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; bytes between two spans must be worth 0."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        begin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, begin + _CHUNK, "right")))
        piece = data[begin : ends[to - 1]]
        values = worth[piece]
        values *= _power(_BASE, len(piece))
        where = starts[at:to] - begin
        out[at:to] = np.add.reduceat(values, where) * _power(_INVERSE, len(piece))[where]
        at = to
    return mix(out)


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes in ``column``, or of one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of a batch: byte range of each in ``data``, and the range of words of each document."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word of each document, with the total at the end
    offsets: np.ndarray  # of each document in ``data``, with the total at the end

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word's bytes, A-Z folded to lower case if asked."""
        return span_hashes(self.data, self.starts, self.ends, _VALUE[_LOWER] if lower else _VALUE)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array | pa.ChunkedArray, punctuation: bool = False) -> Words:
    """The words of every text of a string column; with ``punctuation`` what follows a letter begins a word of its own."""
    data, offsets = text_bytes(texts)
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if punctuation:
        edge[1:-1] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each line that has a word, white space included, and the index of its document."""
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    starts = np.unique(np.concatenate([words.offsets[:-1], np.flatnonzero(words.data == ord("\n")) + 1]))
    starts = starts[starts < len(words.data)]
    hashes = span_hashes(words.data, starts, np.append(starts[1:], len(words.data)), _LINE_VALUE)
    line = np.unique(np.searchsorted(starts, words.starts, "right") - 1)
    return hashes[line], np.searchsorted(words.offsets, starts[line], "right") - 1


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``width`` words inside one document, and where it starts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = hashes[:n].copy()
    for k in range(1, width):
        rolled *= _BASE
        rolled += hashes[k : k + n]
    whole = np.ones(len(hashes), bool)
    for k in range(1, width):  # a window that starts in a document's last words would cross its end
        whole[np.maximum(first[1:] - k, first[:-1])[np.diff(first) > 0]] = False
    at = np.flatnonzero(whole[:n])
    return mix(rolled[at]), at
