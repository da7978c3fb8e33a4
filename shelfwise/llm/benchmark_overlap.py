"""Find benchmark items that occur inside documents.

An item is contained in a document when most of its five-word shingles are.  Items are
far shorter than documents, so whole-document sketches would never agree.  Instead each
item is sketched by its smallest shingle hashes and the sketch is looked up among all
shingles of a document.  Items are partitioned by size: for sizes up to u, and a wanted
share t, the sketch has floor((1 - t) * u) + 1 values.  A document that lacks all of
them lacks more than the allowed share of the item, so this search misses nothing.
Whatever it finds is confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, Texts, distinct, shingles, slices

WIDTH = 5
BLOCK_BYTES = 16 << 20   # item text searched for in one pass over the documents
FILTER_BITS = 18

PAIRS = "doc_id BIGINT, item_id BIGINT, shared BIGINT, containment DOUBLE"


def item_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text: runs of letters and digits, A-Z as a-z."""
    words = texts.find_words(ALPHANUMERIC)
    return words.fingerprints(fold_case=True), words.offsets


class ItemIndex:
    """Shingle sets of some items, and their sketches by hash."""

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        sets, self.widths = [], {WIDTH}  # of the items' shingles
        for part in slices(pa.array(texts, pa.large_string())):
            words, offsets = item_words(part)
            self.widths.update(n for n in np.diff(offsets).tolist() if 0 < n < WIDTH)
            values, _, offsets = shingles(words, offsets, WIDTH, whole_short=True)
            values, offsets = distinct(values, offsets)
            sets += [values[a:b] for a, b in zip(offsets, offsets[1:])]
        self.ids, self.sets, self.percent = ids, sets, percent
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        largest = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)  # of each size partition
        kept = np.minimum(sizes, (100 - percent) * largest // 100 + 1)
        marks = np.concatenate([s[:k] for s, k in zip(sets, kept)] + [np.empty(0, np.uint64)])
        owners = np.repeat(np.arange(len(sets)), kept)
        order = np.argsort(marks, kind="stable")
        self.marks, self.owners = marks[order], owners[order]
        self.coarse = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.coarse[self.marks >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, texts: Texts) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) for each item contained in one of these texts."""
        words, offsets = item_words(texts)
        return [hit for width in sorted(self.widths) for hit in self.search_runs(*shingles(words, offsets, width)[::2])]

    def search_runs(self, values: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        near = np.flatnonzero(self.coarse[values >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.marks, values[near])
        hits = np.searchsorted(self.marks, values[near], side="right") - low
        where = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        holder = np.repeat(np.searchsorted(offsets, near, side="right") - 1, hits)
        found, last, whole = [], None, None
        for text, item in np.unique(np.stack([holder, self.owners[where]]), axis=1).T.tolist():
            if text != last:
                last, whole = text, np.unique(values[offsets[text]:offsets[text + 1]])
            shared = int(np.isin(self.sets[item], whole, assume_unique=True).sum())
            if 100 * shared >= self.percent * len(self.sets[item]):
                found.append((text, item, shared))
        return found


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of a document and an item (item_id, text) with ``percent`` % of the item's shingles in it.

    Returns ``doc_id`` (the key), ``item_id``, ``shared`` (shingles) and ``containment``
    (their share of the item's).  Items go through in blocks of about 16 MB of text, one
    pass over the documents each, so the index a task holds is bounded however many items
    there are.

    An item of 1 to 4 words is one shingle of that width, found wherever its words stand
    in a row; take such items out first if they are too common to tell anything.
    Null, empty and wordless items or texts match nothing.  Repeated rows give repeated
    pairs.  Empty tables give no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                for texts in slices(batch.column(1)):
                    rows = known.search(texts)
                    at, item, shared = (list(c) for c in zip(*rows)) if rows else ([], [], [])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array([texts.first + i for i in at], pa.int64())),
                        pa.array([known.ids[i] for i in item], pa.int64()), pa.array(shared, pa.int64()),
                        pa.array([n / len(known.sets[i]) for n, i in zip(shared, item)], pa.float64()),
                    ], names=["doc_id", "item_id", "shared", "containment"])

        return docs.mapInArrow(run, PAIRS)

    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], percent)
        found.append(search(spark.sparkContext.broadcast(index)))
    return reduce(DataFrame.union, found)
