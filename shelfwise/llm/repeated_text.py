"""Find and cut passages that already occur in an earlier document.

A passage repeats where ``WINDOW`` words in a row also stand in another document, so the
corpus' suffix tree has an inner node at least that deep above both places.  The tree is
built in parts that fit a task's memory.  A prefix of each suffix decides its part: four
words as a rule, and ``ANCHOR`` words where too many suffixes begin with the same four.

Neighbouring suffixes overlap in all but a word, so sending each to a part of its own would
send every word 13 times.  They share a prefix instead: of those that begin within a window,
the one with the least hash.  Equal windows thus still meet, and a stretch of text travels
for about four suffixes at once.  Most texts need not travel at all: a first pass over the
hashes of these prefixes alone tells which ones stand in several documents.

The parts compare real words, so no hash decides what is cut.  A task first settles the
repeats within its own slice of texts: a passage that very many documents share is one entry
per slice, whatever the number of its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import unused_name
from .words import NOT_SPACE, Texts, Words, joined, slices

WINDOW = 13
ANCHOR = 8
PREFIX = 4
GROUP_SIZE = 200_000         # anchors in a part; each may bring a hundred bytes of text
CODES_PER_GROUP = 16
MOST_CODES = 1 << 22         # 32 MB of counts; fuller codes are split by longer prefixes
SLICE = 4 << 20

RUNS = "part BIGINT, documents BINARY, starts BINARY, sizes BINARY, content BINARY"
SPANS = "doc_id BIGINT, starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"


def pack_ints(values: np.ndarray) -> bytes:
    """Steps between integers, byte planes apart, so that shuffle compression drops the zeros."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    steps = (steps << 1) ^ (steps >> 63)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_ints(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0]
    return np.cumsum((steps >> np.uint64(1)).astype(np.int64) ^ -(steps & np.uint64(1)).astype(np.int64))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column; the first row always does."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(out)


class Runs:
    """Runs of consecutive places in documents: the first place of each, and how many there are."""

    def __init__(self, documents: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.documents, self.starts, self.sizes = documents, starts, sizes

    @classmethod
    def of(cls, documents: np.ndarray, places: np.ndarray) -> Runs:
        first = changes(documents, places - np.arange(len(places)))
        return cls(documents[first], places[first], np.diff(first, append=len(places)))

    @classmethod
    def read(cls, table: pa.Table) -> Runs:
        return cls(*(np.concatenate([unpack_ints(v) for v in table.column(name).to_pylist()])
                     for name in ("documents", "starts", "sizes")))

    def rows(self, part: np.ndarray, content: Callable[[np.ndarray], bytes] | None = None) -> pa.RecordBatch:
        """One row per part; ``content`` gives what goes with the runs of these numbers."""
        order = np.argsort(part, kind="stable")
        rows = [(int(part[at[0]]), pack_ints(self.documents[at]), pack_ints(self.starts[at]), pack_ints(self.sizes[at]),
                 content(at) if content else None) for at in np.split(order, changes(part[order])[1:]) if len(at)]
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 4)],
                                          names=["part", "documents", "starts", "sizes", "content"])


class Suffixes:
    """The suffixes of a slice of texts that are ``WINDOW`` words or longer, and the anchor of each."""

    def __init__(self, texts: Texts):
        self.words = texts.find_words(NOT_SPACE)
        values, offsets = self.words.fingerprints(), self.words.offsets
        counts = np.diff(offsets)
        begins = np.arange(len(values))
        self.begins = begins[begins + WINDOW <= np.repeat(offsets[1:], counts)]
        self.owners = np.repeat(np.arange(len(texts)), np.maximum(counts - WINDOW + 1, 0))
        self.marks, self.prefixes = joined(values, ANCHOR), joined(values, PREFIX)
        self.anchors, least = self.begins.copy(), self.marks[self.begins]
        for step in range(1, WINDOW - ANCHOR + 1):
            other = self.marks[self.begins + step]
            less = other < least
            self.anchors[less], least[less] = self.begins[less] + step, other[less]

    def places(self, words: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Numbers of these words within their own texts."""
        return words - self.words.offsets[owners]


class Groups:
    """Which part an anchor belongs to, from how many share its first words' code."""

    def __init__(self, counts: np.ndarray):
        self.ways = np.maximum(1, -(-counts // GROUP_SIZE))  # over 1: the whole anchor decides
        whole = self.ways > 1
        filled = np.cumsum(np.where(whole, 0, counts)) // GROUP_SIZE
        self.base = np.where(whole, filled[-1] + 1 + np.cumsum(np.where(whole, self.ways, 0)) - self.ways, filled)
        self.total = int(filled[-1] + 1 + self.ways[whole].sum())

    def of(self, suffixes: Suffixes, anchors: np.ndarray) -> np.ndarray:
        codes = suffixes.prefixes[anchors] % np.uint64(len(self.base))
        return self.base[codes] + (suffixes.marks[anchors] % self.ways[codes].astype(np.uint64)).astype(np.int64)


def count_prefixes(docs: DataFrame) -> np.ndarray:
    """Anchors per code of their first words; the codes grow with the corpus, ``CODES_PER_GROUP``
    to a part, as far as every task can hold their counts."""
    bytes_in = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    codes = min(MOST_CODES, CODES_PER_GROUP * (1 + bytes_in // (16 * GROUP_SIZE)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(codes, dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column(1)):
                suffixes = Suffixes(texts)
                if len(suffixes.begins):
                    anchors = suffixes.anchors[changes(suffixes.anchors)]
                    counts += np.bincount((suffixes.prefixes[anchors] % np.uint64(codes)).astype(np.int64), minlength=codes)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["code", "n"])

    counts = np.zeros(codes, dtype=np.int64)
    for code, n in docs.mapInArrow(run, "code BIGINT, n BIGINT").groupBy("code").agg(F.sum("n")).toLocalIterator():
        counts[code] = n
    return counts


def node_documents(leaves: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest document under the node of each leaf; equal leaves share a node."""
    order = np.argsort(leaves)
    first = changes(leaves[order])
    sizes = np.diff(first, append=len(order))
    out = []
    for choose in (np.minimum, np.maximum):
        found = np.empty_like(documents)
        found[order] = np.repeat(choose.reduceat(documents[order], first), sizes)
        out.append(found)
    return out[0], out[1]


def word_numbers(words: Words) -> np.ndarray:
    """A number for every word, equal only for equal words."""
    data = words.texts.data[NOT_SPACE[words.texts.data]]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    column = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def suffix_order(numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Values that sort suffixes by their first ``WINDOW`` words; equal ones share a node of that depth.

    Ranks of suffixes by their first words give those by twice as many.
    """
    width = 1
    while 2 * width <= WINDOW:
        pairs = numbers[:-width] * (numbers.max() + 1) + numbers[width:]
        numbers = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return numbers[begins] * (numbers.max() + 1) + numbers[begins + WINDOW - width]


def stretches(words: Words, first: np.ndarray, last: np.ndarray) -> bytes:
    """The bytes from each first to each last word, every stretch followed by a space."""
    low = words.starts[first]
    sizes = words.ends[last] - low + 1
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)
    out = words.texts.data[np.minimum(at, len(words.texts.data) - 1)]
    out[ends - 1] = 32
    return out.tobytes()


def by_document(rows: DataFrame, judge: Callable[[Runs, list[bytes]], Runs], total: int, width: int) -> DataFrame:
    """Let each part judge its runs, and join what it finds to spans of every document.

    Runs without content are settled and pass through.  A place stands for ``width`` words.
    """
    def settle(table: pa.Table) -> pa.Table:
        is_open = table.column("content").is_valid()
        found = []
        if (pending := table.filter(is_open)).num_rows:
            found.append(judge(Runs.read(pending), pending.column("content").to_pylist()))
        if (settled := table.filter(pc.invert(is_open))).num_rows:
            found.append(Runs.read(settled))
        runs = Runs(*(np.concatenate([getattr(f, name) for f in found]) for name in ("documents", "starts", "sizes")))
        return pa.Table.from_batches([runs.rows(runs.documents % total)])

    def spans(table: pa.Table) -> pa.Table:
        runs = Runs.read(table)
        order = np.lexsort((runs.starts, runs.documents))
        documents, starts = runs.documents[order], runs.starts[order]
        ends = starts + runs.sizes[order] + width - 1
        owners, number = np.unique(documents, return_inverse=True)
        shift = number * (ends.max() + 1)
        reach = np.maximum.accumulate(ends + shift) - shift  # the furthest end so far in this document
        opens = np.ones(len(order), dtype=bool)
        opens[1:] = (number[1:] != number[:-1]) | (starts[1:] > reach[:-1])
        first = np.flatnonzero(opens)
        where = pa.array(np.append(np.searchsorted(number[first], np.arange(len(owners))), len(first)).astype(np.int32))
        last = np.append(first[1:], len(order)) - 1
        return pa.table({"doc_id": owners, "starts": pa.ListArray.from_arrays(where, pa.array(starts[first])),
                         "ends": pa.ListArray.from_arrays(where, pa.array(reach[last]))})

    return rows.groupBy("part").applyInArrow(settle, RUNS).groupBy("part").applyInArrow(spans, SPANS)


def shared_anchors(docs: DataFrame, groups: Groups) -> DataFrame:
    """Spans of the anchors whose hash stands in several documents."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1), SLICE):
                suffixes = Suffixes(texts)
                if not len(suffixes.begins):
                    continue
                at = changes(suffixes.anchors)
                anchors, owners = suffixes.anchors[at], suffixes.owners[at]
                documents = batch.column(0).slice(texts.first, len(texts)).to_numpy()[owners]
                places, marks = suffixes.places(anchors, owners), suffixes.marks[anchors]
                least, most = node_documents(marks, documents)
                asks = documents == least
                short = (marks[asks] >> np.uint64(32)).astype(np.uint32)  # a false match costs a look at the words
                yield Runs(documents[asks], places[asks], np.ones(len(short), np.int64)).rows(
                    groups.of(suffixes, anchors[asks]), lambda at: short[at].tobytes())
                if (shared := most > least).any():
                    runs = Runs.of(documents[shared], places[shared])
                    yield runs.rows(runs.documents % groups.total)

    def judge(runs: Runs, marks: list[bytes]) -> Runs:
        least, most = node_documents(np.frombuffer(b"".join(marks), np.uint32), runs.documents)
        shared = most > least
        return Runs(runs.documents[shared], runs.starts[shared], runs.sizes[shared])

    return by_document(docs.mapInArrow(send, RUNS), judge, groups.total, 1)


def repeated_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc_id, starts, ends): runs of words that also occur in a document with a smaller key.

    A run is a union of windows of ``WINDOW`` words; words count from 0 and ``ends`` are
    exclusive.  ``key`` is a long column.  Documents without repeats give no row.
    """
    known = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    groups = Groups(count_prefixes(known))
    id_at, text_at, wide = docs.columns.index(key), docs.columns.index(text), len(docs.columns)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(wide).is_valid())
            for texts in slices(batch.column(text_at), SLICE):
                suffixes = Suffixes(texts)
                part = batch.slice(texts.first, len(texts))
                is_shared = np.zeros(len(suffixes.words.starts) + 1, dtype=bool)
                for begin, end, starts, ends in zip(suffixes.words.offsets, suffixes.words.offsets[1:],
                                                    part.column(wide).to_pylist(), part.column(wide + 1).to_pylist()):
                    for low, high in zip(starts, ends):
                        is_shared[min(begin + low, end):min(begin + high, end)] = True
                at = np.flatnonzero(is_shared[suffixes.anchors])
                if not len(at):
                    continue
                begins, owners = suffixes.begins[at], suffixes.owners[at]
                documents = part.column(id_at).to_numpy()[owners]
                places = suffixes.places(begins, owners)
                edges = np.zeros(len(is_shared) + WINDOW, dtype=np.int64)
                edges[begins] += 1
                edges[begins + WINDOW] -= 1
                inside = np.cumsum(edges)[:len(suffixes.words.starts)] > 0
                leaves = suffix_order(word_numbers(suffixes.words)[inside], (np.cumsum(inside) - 1)[begins])
                later = documents > node_documents(leaves, documents)[0]
                if later.any():
                    runs = Runs.of(documents[later], places[later])
                    yield runs.rows(runs.documents % groups.total)
                begins, documents, places = begins[~later], documents[~later], places[~later]
                parts = groups.of(suffixes, suffixes.anchors[at][~later])
                first = changes(parts, begins - np.arange(len(begins)))
                sizes = np.diff(first, append=len(begins))
                begins = begins[first]
                yield Runs(documents[first], places[first], sizes).rows(
                    parts[first], lambda i: stretches(suffixes.words, begins[i], begins[i] + sizes[i] + WINDOW - 2))

    def subtree(runs: Runs, content: list[bytes]) -> Runs:
        data = np.frombuffer(b"".join(content), np.uint8)
        words = Texts(0, data, np.array([0, len(data)])).find_words(NOT_SPACE)
        number = np.repeat(np.arange(len(runs.sizes)), runs.sizes)
        begins = np.arange(len(number)) + number * (WINDOW - 1)  # a run of n suffixes has n + 12 words
        documents = runs.documents[number]
        later = documents > node_documents(suffix_order(word_numbers(words), begins), documents)[0]
        places = runs.starts[number] + np.arange(len(number)) - np.repeat(np.cumsum(runs.sizes) - runs.sizes, runs.sizes)
        return Runs.of(documents[later], places[later])

    rows = with_spans(docs, key, shared_anchors(known, groups)).mapInArrow(send, RUNS)
    return by_document(rows, subtree, groups.total, WINDOW)


def with_spans(docs: DataFrame, key: str, spans: DataFrame) -> DataFrame:
    """All documents, with the starts and ends of their spans as last columns; null without any."""
    of, starts, ends = (unused_name(docs, name) for name in ("of", "starts", "ends"))
    spans = spans.select(F.col("doc_id").alias(of), F.col("starts").alias(starts), F.col("ends").alias(ends))
    return docs.join(spans, F.col(key) == F.col(of), "left").drop(of)


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word of a passage that an earlier document holds.

    A word goes if it lies in ``WINDOW`` consecutive words that also stand in a document
    with a smaller key, whether or not they stay there.  Words are runs of anything but
    ASCII white space.  Returns the given columns with the text cut, and adds ``n_words``
    (before the cut) and ``n_removed``, in place of columns of these names.  A text that
    loses nothing is unchanged; else the words that stay are joined by one space.

    Null and empty texts have no words, and a null text stays null.  A row with a null key
    loses nothing.  Rows with the same key count as one document and lose the same
    positions.  An empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    number = unused_name(docs, "number")
    numbered = docs.withColumn(text, F.col(text).cast("string")).withColumn(number, F.col(key).cast("long"))
    spans = repeated_spans(numbered, number, text)
    at, wide = docs.columns.index(text), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(at)):
                words = texts.find_words(NOT_SPACE)
                part = batch.slice(texts.first, len(texts))
                kept, removed = part.column(at).to_pylist(), np.zeros(len(texts), dtype=np.int64)
                starts, ends = part.column(wide + 1).to_pylist(), part.column(wide + 2).to_pylist()
                for i in part.column(wide + 1).is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
                    every = kept[i].encode("utf-8").split() if kept[i] else []
                    left, last = [], 0
                    for start, end in zip(starts[i], ends[i]):
                        left += every[last:start]
                        last = end
                    left += every[last:]
                    if len(left) < len(every):
                        kept[i] = b" ".join(left).decode("utf-8")
                        removed[i] = len(every) - len(left)
                columns = part.columns[:wide]
                columns[at] = pa.array(kept, part.column(at).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(words.offsets)), pa.array(removed)],
                                                 names=[*part.schema.names[:wide], "n_words", "n_removed"])

    zero = F.lit(0).cast("long")
    return with_spans(numbered, number, spans).mapInArrow(
        run, numbered.drop(number).withColumn("n_words", zero).withColumn("n_removed", zero).schema)
