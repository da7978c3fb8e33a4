"""Score text quality by the labels of the most similar labelled texts.

A text is the frequencies of its byte trigrams and of words that repeat the one before.
A truncated singular value decomposition of labelled texts turns these into
``DIMENSIONS`` latent numbers.  The labelled vectors, a bounded sample, go to every task,
which compares each text with all of them and lets the nearest vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import NOT_SPACE, Texts, mix, slices

TERMS = 2048
REPEATS = 8               # terms for repeated words, after those for trigrams
DIMENSIONS = 48
NEIGHBOURS = 15
LABELLED_PER_CLASS = 2000

_CODES = (mix(np.arange(768, dtype=np.uint64)) % np.uint64(TERMS)).astype(np.int32).reshape(3, 256)


def term_frequencies(texts: Texts) -> np.ndarray:
    """Damped term counts, one row per text."""
    wide = TERMS + REPEATS
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    data = texts.data
    counts = np.zeros(len(texts) * wide, dtype=np.int64)
    if len(data) > 2:
        terms = (_CODES[0][data[:-2]] + _CODES[1][data[1:-1]] + _CODES[2][data[2:]]) % TERMS
        inside = rows[:-2] == rows[2:]
        counts += np.bincount((rows[:-2] * np.int64(wide) + terms)[inside], minlength=len(counts))
    counts = counts.reshape(len(texts), wide)
    words = texts.find_words(NOT_SPACE)
    marks = words.fingerprints()
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    same = (marks[1:] == marks[:-1]) & (owner[1:] == owner[:-1])
    counts[:, TERMS:] = np.bincount(owner[1:][same], minlength=len(texts))[:, None]
    return np.log1p(counts, dtype=np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by randomised subspace iteration with a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions + 8)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turn[:dimensions].T


class NeighbourVote:
    """Latent vectors of labelled texts and what each one's vote counts."""

    def __init__(self, frequencies: np.ndarray, labels: np.ndarray, votes: np.ndarray):
        seen = (frequencies > 0).sum(axis=0)
        self.weights = np.log((1 + len(labels)) / (1 + seen)).astype(np.float32) + 1
        rows = unit(frequencies * self.weights)
        self.axes = latent_axes(rows, min(DIMENSIONS, len(labels)))
        self.vectors = unit(rows @ self.axes)
        self.labels, self.votes = labels.astype(np.float32), votes.astype(np.float32)

    def scores(self, texts: Texts) -> np.ndarray:
        vectors = unit(unit(term_frequencies(texts) * self.weights) @ self.axes)
        cosines = vectors @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        power = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3) ** 8 * self.votes[near]
        return (power * self.labels[near]).sum(axis=1) / power.sum(axis=1)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> NeighbourVote | None:
    """Fit on up to ``LABELLED_PER_CLASS`` texts of each label, chosen by a hash of their key.

    A vote counts for as many labelled texts as its class has for each one chosen.  Null
    labels and labels without a document are passed over; None if nothing is left.
    """
    labels = labels.select(F.col(key).alias("of"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == c).orderBy(F.xxhash64("of"), "of").limit(LABELLED_PER_CLASS) for c in (0, 1)]
    texts = docs.select(F.col(key).alias("of"), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "of").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                rows = [r.tobytes() for r in term_frequencies(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(rows)],
                                                 names=["label", "terms"])

    rows = sorted((r["label"], bytes(r["terms"])) for r in sample.mapInArrow(run, "label INT, terms BINARY").collect())
    if not rows:
        return None
    kinds = np.array([r[0] for r in rows])
    found = np.frombuffer(b"".join(r[1] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    votes = np.array([sizes[k] / (kinds == k).sum() for k in kinds])
    return NeighbourVote(found, kinds, votes)


def score_quality(docs: DataFrame, model: NeighbourVote | None, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row: the likelihood of label 1 by its text alone.

    Null, empty and very short texts get the votes nearest to having no terms.  Without a
    model every score is 0.5.  All given columns stay, but for one named ``score``.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(at)):
                part = batch.slice(texts.first, len(texts))
                yield part.append_column("score", pa.array(shared.value.scores(texts).astype(np.float64)))

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.5)).schema)
