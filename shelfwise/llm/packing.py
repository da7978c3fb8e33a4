"""Pack token streams into fixed-length training sequences.

Documents are tokenized and laid end to end in table order, each closed by one
separator token.  A dynamic program then chooses where sequences end.  Ending one
costs its padding plus a truncation penalty: none where a document ends, little
where a sentence ends, more inside a sentence.  For an end at position p the best
earlier end q minimises ``cost(q) + q`` over the window ``p - q <= length``, which a
monotone queue yields in constant time, so the work is linear in the boundaries.

Each slice of texts (about a megabyte) is one such problem, so a task holds little
at a time and any lost task can be redone alone.  What is left at a slice's end is
cut into power-of-two lengths when that costs less than padding it.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Texts, Words, slices

PROBLEM_BYTES = 1 << 20  # text laid end to end for one dynamic program
SENTENCE_END = 2      # penalties, in tokens of padding
INSIDE_SENTENCE = 8
STRIDE = 24           # tokens between possible ends inside a long sentence

PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, ids ARRAY<INT>, doc_tokens BIGINT, " \
         "sequence_id BIGINT, offset BIGINT"


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary."""

    ranks: bytes                             # rank file: a token in base64 and its id on each line
    added: tuple[tuple[str, int], ...] = ()  # strings that are one token wherever they stand, and their ids


class ByteTokenizer:
    """Token ids of whole texts under a byte-level BPE vocabulary, looked up word by word.

    Such a vocabulary never merges across a space that a visible character follows, so
    the ids of a text are those of its space-led words in a row.  Texts are cut at added
    tokens first, and each of those is a word of its own.  Each distinct word is
    tokenized once and kept by its fingerprint; up to ``KEEP`` words (about 26 bytes
    each) stay for the task's later texts.
    """

    # Contractions, then letters, digits or other signs with at most one space before, then spaces.
    PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
               r"|\s++$|\s+(?!\S)|\s")
    KEEP = 2_000_000

    def __init__(self, vocabulary: Vocabulary):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.added = dict(vocabulary.added)
        # Where several begin at one place, the longest counts.
        longest_first = sorted((token.encode() for token in self.added), key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, longest_first))) if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.words = np.empty(0, np.uint64)  # fingerprints, sorted
        self.begins = self.sizes = np.empty(0, np.int64)  # where each word's ids lie in self.ids
        self.ids = np.empty(0, np.uint32)

    def _look_up(self, marks: np.ndarray, spans: Callable[[np.ndarray], Iterator[str]]) -> np.ndarray:
        """Rows of these distinct words; ``spans`` gives the text of those not met before."""
        if len(self.words) > self.KEEP:
            self._forget()
        new = np.flatnonzero(~np.isin(marks, self.words, assume_unique=True))
        if new.size:
            ids, sizes = array("I"), []
            for word in spans(new):
                found = [self.added[word]] if word in self.added else self.encode(word)
                ids.extend(found)
                sizes.append(len(found))
            words = np.concatenate([self.words, marks[new]])
            begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
            order = np.argsort(words)
            self.words, self.begins = words[order], begins[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.uint32)])
        return np.searchsorted(self.words, marks)

    def _added_tokens(self, raw: bytes, cuts: list[int]) -> np.ndarray:
        """Begin and end of every added token; none reaches from one text into the next."""
        spans = []
        if self.find_added and self.find_added.search(raw):
            spans = [found.span() for a, b in zip(cuts, cuts[1:]) for found in self.find_added.finditer(raw, a, b)]
        return np.array(spans, dtype=np.int64).reshape(-1, 2)

    def documents(self, texts: Texts, separator: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids in a row, each closed by ``separator``; where each text begins and
        the last ends; and the positions after sentences."""
        raw = texts.data.tobytes()
        words = space_led(texts, self._added_tokens(raw, texts.offsets.tolist()))
        marks, first, which = np.unique(words.fingerprints(), return_index=True, return_inverse=True)

        def spans(new: np.ndarray) -> Iterator[str]:
            at = first[new]
            for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist()):
                yield raw[a:b].decode("utf-8")

        rows = self._look_up(marks, spans)[which]
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.begins[rows] - ends + sizes, sizes) + np.arange(sizes.sum())]
        offsets = np.concatenate([[0], ends])[words.offsets]
        sentences = ends[np.isin(texts.data[words.ends - 1], np.frombuffer(b".!?\n", np.uint8))]
        # The separators move what follows them along.
        sentences = sentences + np.searchsorted(offsets[1:], sentences)
        ids = np.insert(ids, offsets[1:], separator).astype(np.int32)
        return ids, offsets + np.arange(len(offsets)), sentences


def space_led(texts: Texts, added: np.ndarray) -> Words:
    """Cut texts where no token can reach across, and around ``added`` tokens; every byte lies in one word."""
    data, opens = texts.data, np.zeros(len(texts.data), dtype=bool)
    if len(data):
        # Lead bytes C2, E1, E2 and E3 may begin a Unicode space; no cut there.
        visible = (data > 32) & (data != 127) & ~np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        opens[:-1] = (data[:-1] == 32) & visible[1:]
        # A line feed between two visible characters is a token of its own.
        opens[2:] |= (data[1:-1] == 10) & visible[2:] & (data[:-2] > 32) & (data[:-2] < 127)
        # Spaces before an added token belong together, as at the end of a text.
        opens[added[added[:, 0] > 0, 0] - 1] = False
        opens[added[:, 0]] = True
        opens[added[added[:, 1] < len(data), 1]] = True
        opens[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Words(texts, starts, ends, np.searchsorted(starts, texts.offsets))


@functools.lru_cache(maxsize=1)
def tokenizer_of(vocabulary: Vocabulary) -> ByteTokenizer:
    """The worker process keeps the last vocabulary and its words from task to task."""
    return ByteTokenizer(vocabulary)


def choose_ends(document_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> list[int]:
    """Where sequences end, for documents laid end to end; the last end is the total."""
    total = int(document_ends[-1])
    ends = np.union1d(document_ends, sentence_ends)
    gaps = np.diff(ends, prepend=0)
    wide = np.flatnonzero(gaps > STRIDE)
    inner = (gaps[wide] - 1) // STRIDE
    steps = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    inside = np.repeat(ends[wide] - gaps[wide], inner) + steps * STRIDE
    places = np.concatenate([ends, inside])
    costs = np.concatenate([np.where(np.isin(ends, document_ends), 0, SENTENCE_END),
                            np.full(len(inside), INSIDE_SENTENCE)])
    order = np.argsort(places, kind="stable")
    places, costs = places[order].tolist(), costs[order].tolist()
    before = [0] * len(places)
    queue = deque([(0, 0, -1)])  # (cost so far + position, position, index), rising in the first
    for i, place in enumerate(places):
        while place - queue[0][1] > length:
            queue.popleft()
        best = queue[0]
        before[i] = best[2]
        # cost(best) + padding + penalty + place, where cost(best) = best[0] - best[1]
        key = best[0] + length + costs[i]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, i))
    cuts, i = [], len(places) - 1
    while i >= 0:
        cuts.append(places[i])
        i = before[i]
    cuts.reverse()
    return split_last(cuts, total, length)


def split_last(cuts: list[int], total: int, length: int) -> list[int]:
    """Cut the last sequence into power-of-two lengths where that costs less than its padding."""
    start = cuts[-2] if len(cuts) > 1 else 0
    left = total - start
    parts = [1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1]
    if len(parts) == 1 or (len(parts) - 1) * INSIDE_SENTENCE >= length - left:
        return cuts
    return cuts[:-1] + (start + np.cumsum(parts)).tolist()


def pack(docs: DataFrame, vocabulary: Vocabulary, length: int = 1024, separator: int = 0,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``length`` tokens.

    Strings of the vocabulary's added tokens become those tokens.  Returns one row per piece:
    ``doc_id`` (the key), ``start`` (tokens of its document before it), ``length``, ``ids``
    (its token ids), ``doc_tokens`` (with the separator), ``sequence_id`` and ``offset`` in
    that sequence.  A sequence is the ids of its pieces by ``offset``.  Every token lies in
    exactly one piece.

    A null or empty text is one separator token.  Repeated rows are packed as often as
    they occur, an empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for texts in slices(batch.column(1), PROBLEM_BYTES):
                ids, offsets, sentences = tokenizer.documents(texts, separator)
                cuts = np.array(choose_ends(offsets[1:], sentences, length))
                ends = np.union1d(cuts, offsets[1:])
                begins = np.concatenate([[0], ends[:-1]])
                owner = np.searchsorted(offsets, begins, side="right") - 1
                place = np.searchsorted(cuts, begins, side="right")
                opened = np.concatenate([[0], cuts])[place]
                pieces = pa.ListArray.from_arrays(pa.array(np.append(begins, ends[-1]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner + texts.first)),
                    pa.array(begins - offsets[owner]), pa.array(ends - begins), pieces,
                    pa.array(np.diff(offsets)[owner]), pa.array(sequence + place), pa.array(begins - opened),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += len(cuts)

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
                .mapInArrow(run, PIECES))
