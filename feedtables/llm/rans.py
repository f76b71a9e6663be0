"""Static range asymmetric numeral system (rANS) for token ids, on many interleaved lanes.

Token i of a block belongs to lane i modulo ``LANES``.  Each lane has a 64-bit state; all lanes take a
step together, and a lane whose state leaves its range writes or reads 32 bits of the one stream they
share.  Every ``STRIDE`` steps the states and the place in the stream are kept: from such a checkpoint
a block can be decoded without what lies before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
STRIDE = 256
#: Frequencies add up to 2**SCALE.
SCALE = 20
_LOW = np.uint64(1 << 31)
_32 = np.uint64(32)
_SCALE = np.uint64(SCALE)
_MASK = np.uint64((1 << SCALE) - 1)


def share_out(counts: np.ndarray) -> np.ndarray:
    """Counts as frequencies that add up to 2**SCALE, with at least 1 for each symbol that occurs."""
    total, seen = int(counts.sum()), counts > 0
    if not total:
        return np.zeros(len(counts), np.uint32)
    spare = (1 << SCALE) - int(seen.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} different symbols")
    exact = counts / total * spare
    out = seen + np.floor(exact).astype(np.int64)
    missing = (1 << SCALE) - int(out.sum())
    most = np.argsort(np.where(seen, exact - np.floor(exact), -1), kind="stable")[::-1]
    out[most[:missing]] += 1
    return out.astype(np.uint32)


@dataclass
class Block:
    """An encoded run of tokens; ``places`` has where in ``stream`` each checkpoint reads on."""

    size: int
    stream: bytes
    states: bytes
    places: list[int]


class Coder:
    """Encodes and decodes by one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, tokens: np.ndarray) -> Block:
        """Encode token ids that all have a frequency."""
        state = np.full(LANES, _LOW)
        steps = -(-len(tokens) // LANES)
        written: list[np.ndarray] = []
        states, left = [], []
        for step in range(steps - 1, -1, -1):
            symbols = tokens[step * LANES : (step + 1) * LANES]
            x, f = state[: len(symbols)], self.frequencies[symbols]
            full = x >= f << np.uint64(63 - SCALE)
            written.append(x[full].astype("<u4"))
            x = np.where(full, x >> _32, x)
            whole, rest = np.divmod(x, f)
            state[: len(symbols)] = (whole << _SCALE) + rest + self.starts[symbols]
            if step % STRIDE == 0:
                states.append(state.astype("<u8"))
                left.append(sum(map(len, written[-STRIDE:])))
        # The decoder goes the other way.
        places = np.cumsum([0, *left[::-1]])[:-1].tolist() if steps else []
        return Block(len(tokens), b"".join(w.tobytes() for w in written[::-1]), b"".join(s.tobytes() for s in states[::-1]), places)

    def decode(self, block: Block, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Tokens ``begin`` to ``end`` of a block, from the last checkpoint before them."""
        end = block.size if end is None else min(end, block.size)
        if begin >= end:
            return np.empty(0, np.uint32)
        mark = begin // (LANES * STRIDE)
        stream = np.frombuffer(block.stream, "<u4").astype(np.uint64)
        state = np.frombuffer(block.states, "<u8")[mark * LANES : (mark + 1) * LANES].astype(np.uint64)
        at, first = block.places[mark], mark * STRIDE * LANES
        out = np.empty(end - first, np.uint32)
        for start in range(first, end, LANES):
            n = min(LANES, block.size - start)
            x = state[:n]
            slot = x & _MASK
            symbols = self.symbols[slot]
            x = self.frequencies[symbols] * (x >> _SCALE) + slot - self.starts[symbols]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << _32 | stream[at : at + len(low)]
            at += len(low)
            state[:n] = x
            out[start - first : start - first + n] = symbols[: end - start]
        return out[begin - first :]
