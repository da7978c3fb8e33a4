"""Words and word shingles of many texts at once, as 64-bit fingerprints.

The text operators run inside Arrow batches.  These helpers read a batch's UTF-8
buffer directly and work on whole arrays, so no Python object is made per word.
Texts are handled in slices of about ``SLICE_BYTES``, which bounds the memory of a
task whatever the size of a batch; a single longer text is one slice.

Fingerprints depend on the bytes alone, never on the machine or the run.  Two
different words or shingles share one with probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def word_bytes(separators: bytes) -> np.ndarray:
    """Table over byte values: True where the byte belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


NOT_SPACE = word_bytes(SPACES)
# Digits, letters and every byte of a non-ASCII character; everything else separates.
ALPHANUMERIC = word_bytes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class Texts:
    """A slice of texts: their joined bytes and where each one begins and ends."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first = first          # row of the first text in the batch
        self.data = data
        self.offsets = offsets      # len(texts) + 1 positions in data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def find_words(self, table: np.ndarray) -> Words:
        inside = table[self.data]
        edges = self.offsets[self.offsets < len(self.data)]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes = inside
        closes[:-1] &= ~inside[1:]
        last = edges[edges > 0] - 1
        closes[last] = table[self.data[last]]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


class Words:
    """Words of a slice: byte ranges, and ``offsets`` of each text's first word."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
        self.texts, self.starts, self.ends, self.offsets = texts, starts, ends, offsets

    def fingerprints(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit value per word; ``fold_case`` treats A-Z as a-z."""
        codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):  # long texts go through in runs of words
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + SLICE_BYTES, side="right")))
            high = self.ends[to - 1]
            up, down = _Powers.to(high - low)
            cuts = np.empty(2 * (to - at), dtype=np.int64)
            cuts[::2], cuts[1::2] = self.starts[at:to] - low, self.ends[at:to] - low
            sums = np.add.reduceat(codes[self.texts.data[low:high]] * up, cuts[:-1])[::2]
            out[at:to] = mix(sums * down[cuts[::2]])
            at = to
        return out


def joined(values: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every run of ``width`` consecutive values, in order."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _Powers.to(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[:n] + np.uint64(width))


def shingles(values: np.ndarray, offsets: np.ndarray, width: int,
             whole_short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``width`` words that lie within one text.

    Returns their fingerprints, the first word of each, and per-text offsets.  With
    ``whole_short``, a text of 1 to width - 1 words gives one run of all its words.
    """
    counts = np.diff(offsets)
    runs = np.maximum(counts - width + 1, 0)
    begins = np.arange(len(values))
    begins = begins[begins + width <= np.repeat(offsets[1:], counts)]
    found = joined(values, width)[begins]
    if whole_short and (short := np.flatnonzero((counts > 0) & (counts < width))).size:
        whole = np.array([joined(values[offsets[i]:offsets[i + 1]], int(counts[i]))[0] for i in short],
                         dtype=np.uint64)
        where = np.searchsorted(begins, offsets[short])
        found, begins = np.insert(found, where, whole), np.insert(begins, where, offsets[short])
        runs[short] = 1
    return found, begins, np.concatenate([[0], np.cumsum(runs)])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row])
        row = to


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with the new offsets."""
    values = values.copy()
    cuts = offsets.tolist()
    for begin, end in zip(cuts, cuts[1:]):
        values[begin:end].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[offsets < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values modulo 2**64; 0 for a text without any."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[offsets[1:]] - total[offsets[:-1]]
