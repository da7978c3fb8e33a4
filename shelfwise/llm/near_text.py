"""Find near-duplicate texts by MinHash sketches, confirmed on whole shingle sets.

A text is the set of its distinct five-word shingles.  Its sketch comes from rounds of
hashed bin placement: in round i every shingle falls into one of ``BINS`` bins with a
value that grows with i, and a bin keeps its least value.  Rounds go on until every bin
is filled, and from round ``BINS`` on all shingles go to one bin in turn, so even a
one-shingle text fills every bin after twice as many.  Two texts agree in a bin with a
probability equal to their similarity, with Chernoff-style concentration over the bins.

Texts that agree in one of ``BANDS`` bands of bins are candidates.  At a similarity of
0.85 a pair misses every band with probability 7e-8, at 0.8 with 1.4e-5.

Texts with equal shingle sets are one class throughout, so copies never meet.  The classes
of all buckets with the same smallest member form one canopy, which holds every two that
share a bucket, mostly once.  A canopy is dealt into blocks, and tiles of one or two blocks
count all shared shingles by matrix products.  A tile reports only one class that each one
reaches, never pairs, and no task holds more than two blocks.

The canopy's centre, the class that shares most buckets, joins every block first.  Two
classes that both reach it are in one group already, so only blocks of those that do not
go on to meet all other blocks.  A large group of near copies of one text thus costs work
in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.staging import stage
from .components import connected_components, least_members
from .words import NOT_SPACE, Texts, distinct, mix, shingles, slices, sums

WIDTH = 5
BAND_ROWS = 5
BANDS = 28
BINS = BANDS * BAND_ROWS
BLOCK = 256
COLUMNS = 8192            # shingles in one matrix product
TILE = ["canopy", "low", "high"]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text; one of 1 to 4 words is a single shingle."""
    words = texts.find_words(NOT_SPACE)
    found, _, offsets = shingles(words.fingerprints(fold_case=True), words.offsets, WIDTH, whole_short=True)
    return distinct(found, offsets)


def sketch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values for each set; a set must not be empty."""
    empty = np.uint64(2**64 - 1)
    bins = np.full(BINS * (len(offsets) - 1), empty)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for turn in range(2 * BINS):
        x = mix(values + np.uint64(turn * 0x632BE59BD9B4E019 % 2**64))
        place = (x >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32) if turn < BINS else turn - BINS
        np.minimum.at(bins, owner * BINS + np.asarray(place).astype(np.int64),
                      (x & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32))
        open_sets = (bins.reshape(-1, BINS) == empty).any(axis=1)
        if not open_sets.any():
            break
        left = open_sets[owner]
        values, owner = values[left], owner[left]
    return bins.reshape(-1, BINS)


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): size and fingerprint of its shingle set, and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                values, offsets = shingle_sets(texts)
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                rows = sketch(values, np.append(offsets[:-1][filled], offsets[-1])) if len(filled) else \
                    np.empty((0, BINS), np.uint64)
                bands = np.empty((len(rows), BANDS), np.uint64)
                for k in range(BANDS):
                    of_band = np.zeros(len(rows), np.uint64) + np.uint64(k)
                    for column in rows[:, k * BAND_ROWS:(k + 1) * BAND_ROWS].T:
                        of_band = mix(of_band * np.uint64(0x9E3779B97F4A7C15) + column)
                    bands[:, k] = of_band
                counts = np.where(sizes > 0, BANDS, 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(texts)), pa.array(sizes),
                    pa.array(sums(mix(values), offsets).view(np.int64)),
                    pa.array(sums(mix(values ^ np.uint64(0x5851F42D4C957F2D)), offsets).view(np.int64)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32),
                                             pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "mark", "mark2", "bands"])

    return docs.mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, mark BIGINT, mark2 BIGINT, bands ARRAY<BIGINT>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two of these sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count > 1
    owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(often.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(sets), min(COLUMNS, int(often.sum()) - first)), dtype=np.float32)
        held[owner[part], column[part] - first] = 1
        shared += held @ held.T
    return shared


def tile_links(nodes: np.ndarray, first: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest class that each one of a tile reaches; ``first`` marks the lower block."""
    sizes = np.array([len(x) for x in sets])
    shared = shared_counts(sets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    if first.all():
        return least_members(linked, nodes, nodes)[0]
    least = np.empty_like(nodes)
    least[first], least[~first] = least_members(linked[np.ix_(first, ~first)], nodes[first], nodes[~first])
    return least


def compare_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) of a forest over the links of each tile.

    ``rows`` has canopy (its centre), low, high, block, node and text, and is dealt and sorted
    by the first three, so a tile's rows follow each other.  What reaches the centre in a
    tile has its edge to it.
    """
    first_of_all = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            nodes, first = table.column(4).to_numpy(), table.column(3).to_numpy() == keys[1]
            ranks = np.where(nodes == keys[0], first_of_all, nodes)
            sets = [v[a:b] for texts in slices(table.column(5).combine_chunks())
                    for v, o in [shingle_sets(texts)] for a, b in zip(o, o[1:])]
            least = ranks.copy()
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(nodes)]):
                if b > a + 1:
                    least[a:b] = tile_links(ranks[a:b], first[a:b], sets[a:b], percent)
            least = np.where(least == first_of_all, keys[0], least)
            moved = least != nodes
            return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(least[moved])], names=["a", "b"])

        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                keys = np.stack([part.column(i).to_numpy() for i in range(3)])
                own = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
                last = int(own[-1]) + 1 if len(own) else 0  # where the tile that may go on begins
                if held and (last or any(held[-1].column(i)[-1] != part.column(i)[0] for i in range(3))):
                    yield finish(pa.Table.from_batches([*held, part.slice(0, last)]))
                    held = []
                elif last:
                    yield finish(pa.Table.from_batches([part.slice(0, last)]))
                held.append(part.slice(last))
        if held:
            yield finish(pa.Table.from_batches(held))

    return rows.mapInArrow(run, "a BIGINT, b BIGINT")


def canopies(placed: DataFrame) -> DataFrame:
    """(canopy, node) for (node, bucket): who may be near whom; a canopy is named for its centre."""
    crowded = placed.groupBy("bucket").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = placed.join(crowded, "bucket").groupBy("least", "node").agg(F.sum("n").alias("shared")).checkpoint()
    centres = members.groupBy("least").agg(F.max(F.struct("shared", "node"))["node"].alias("canopy"))
    return members.join(centres, "least").select("canopy", "node").distinct().checkpoint()


def canopy_links(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all classes linked within a canopy."""
    def compare(tiles: DataFrame) -> DataFrame:
        return compare_tiles(tiles.select(*TILE, "block", "node", "text")
                                  .repartition(*TILE).sortWithinPartitions(*TILE), percent)

    def block(blocks: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("node"), blocks)

    def numbers(n: F.Column) -> F.Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)

    blocks = F.col("blocks")
    sizes = members.groupBy("canopy").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "canopy")
    own = F.when(F.col("node") == F.col("canopy"), numbers(blocks)).otherwise(F.array(block(blocks)))
    tiles = stage(dealt.withColumn("block", F.explode(own))
                       .withColumn("low", F.col("block")).withColumn("high", F.col("block"))
                       .join(docs.withColumnRenamed("doc_id", "node"), "node"), "canopies")
    near = compare(tiles).checkpoint()

    # In canopies of several blocks, those that did not reach the centre fill the first blocks.
    reached = near.select(F.col("a").alias("node"), F.col("b").alias("canopy"), F.lit(False).alias("apart")).distinct()
    split = (dealt.where("blocks > 1").drop("blocks").join(reached, ["canopy", "node"], "left")
                  .withColumn("apart", F.coalesce("apart", F.col("node") != F.col("canopy"))))
    counts = (split.groupBy("canopy").agg(F.ceil(F.count_if("apart") / BLOCK).alias("open"),
                                          F.ceil(F.count_if(~F.col("apart")) / BLOCK).alias("closed"))
                   .where("open > 0"))
    apart, others = F.col("apart"), F.col("open") + F.col("closed")
    left = (split.join(counts, "canopy")
                 .withColumn("block", F.when(apart, block(F.col("open"))).otherwise(F.col("open") + block(F.col("closed"))))
                 .withColumn("other", F.explode(numbers(F.when(apart, others).otherwise(F.col("open")))))
                 .select("canopy", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "node").checkpoint())
    if left.isEmpty():
        return near
    # Their texts are at hand; the centre's stands in every block, so it is taken from the first.
    texts = tiles.where("blocks > 1 AND (node <> canopy OR block = 0)").select("canopy", "node", "text")
    return near.union(compare(left.join(texts, ["canopy", "node"])))


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose shingle sets are at least ``percent`` % similar, directly or by way of others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Returns per row
    ``doc_id`` (the key), ``n_shingles``, ``component_id`` (the smallest key of its group) and
    ``kept`` (true for that smallest one).

    A null or empty text, or one without words, has no shingles and is its own group.  Rows
    with the same key count as one text.  A row with a null key is kept, with a null group.
    An empty table gives no rows, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = stage(signatures(docs), "signatures")
    marks = ["n_shingles", "mark", "mark2"]
    filled = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy(*marks).agg(F.min("doc_id").alias("node")).checkpoint()

    placed = (filled.join(classes, marks).where("doc_id = node").dropDuplicates(["node", "mark"])
                    .select("node", F.explode("bands").alias("bucket")))
    links = canopy_links(canopies(placed), docs, percent)
    groups = connected_components(links).withColumnRenamed("node", "of")
    grouped = (classes.join(groups, classes["node"] == groups["of"], "left")
                      .withColumn("component_id", F.coalesce("component", "node")))
    out = rows.drop("bands").join(grouped.select("component_id", *marks), marks, "left")
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("doc_id")).alias("kept"))
