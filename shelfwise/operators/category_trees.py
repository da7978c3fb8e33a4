"""Regression trees on one-hot categories that never build the one-hot columns.

A split asks whether a row has one certain category, as a split on its one-hot column
would, or whether a number is at most a threshold.  For each level of the trees, every
row adds its label to one sum per column, that of its own category.  So a level costs work
in proportion to rows times columns, however many categories a column has, and the sums of
categories meet by (tree, node, column, category), which no single task holds together.

Only the chosen splits reach the driver: at most one for each node of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = "tree INT, node INT, col INT, code INT, n DOUBLE, total DOUBLE, all_n DOUBLE, all_total DOUBLE"
GAIN = "total * total / n + (all_total - total) * (all_total - total) / (all_n - n) - all_total * all_total / all_n"
# Chance that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
LEAST_GAIN = 1e-6


def scrambled(*numbers: np.ndarray | int, begun: np.ndarray | int = 0) -> np.ndarray:
    """An even 64-bit number for each combination of whole numbers.

    ``begun`` is the result for the numbers before these, which need not be gone through again.
    """
    x = np.asarray(begun, np.uint64)
    with np.errstate(over="ignore"):
        for number in numbers:
            x = (x ^ np.asarray(number).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            x = x ^ (x >> np.uint64(32))
    return x


class Trees:
    """Several trees of one depth; node i has the children 2i (yes) and 2i + 1 (no), the root is 1."""

    def __init__(self, n: int, depth: int, n_categorical: int):
        self.depth, self.n_categorical = depth, n_categorical
        shape = (n, 2 << depth)
        self.col, self.code, self.value = np.full(shape, -1, np.int32), np.zeros(shape, np.int32), np.zeros(shape)

    def nodes(self, codes: np.ndarray) -> np.ndarray:
        """The node that each row reaches, a row of the result for each tree."""
        first, rows = np.arange(len(self.col))[:, None] * self.col.shape[1], np.arange(len(codes)) * codes.shape[1]
        at = np.ones((len(self.col), len(codes)), dtype=np.int64)
        last_split = np.flatnonzero((self.col >= 0).any(axis=0)).max(initial=0)
        for _ in range(int(last_split).bit_length()):  # the levels grown so far
            col, code = self.col.take(first + at), self.code.take(first + at)
            own = codes.take(rows + np.maximum(col, 0))
            yes = np.where(col < self.n_categorical, own == code, own <= code)
            at = np.where(col < 0, at, 2 * at + ~yes)
        return at

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Mean prediction of the trees."""
        return self.value[np.arange(len(self.col))[:, None], self.nodes(codes)].mean(axis=0)


class Boosted:
    """Trees that each correct the ones before."""

    def __init__(self, steps: list[tuple[float, Trees]]):
        self.steps = steps

    def predict(self, codes: np.ndarray) -> np.ndarray:
        return sum((rate * trees.predict(codes) for rate, trees in self.steps), np.zeros(len(codes)))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Level:
    """What a task needs to add up the labels under the open nodes of half-grown trees."""

    def __init__(self, trees: Trees, nodes: dict[tuple[int, int], tuple[float, float]], bins: list[int], earlier: Boosted, sampled: bool):
        self.trees, self.bins, self.earlier, self.sampled = trees, bins, earlier, sampled
        self.known = np.zeros((2, trees.col.size))  # rows and sum of labels under each node
        self.is_open = np.zeros(trees.col.shape, dtype=bool)
        for (tree, node), sums in nodes.items():
            self.known[:, tree * trees.col.shape[1] + node] = sums
            self.is_open[tree, node] = sums[0] > 1

    def rows(self, batch: pa.RecordBatch) -> tuple:
        """Codes, and for each pair of a tree and a row that counts: tree, node, row, weight and label."""
        codes, label = matrix(batch.column("codes")), batch.column("label").to_numpy()
        if self.earlier.steps:
            label = 2 * (label - self.earlier.predict(codes))  # the slope of the squared error
        at = self.trees.nodes(codes)
        weight = np.ones(at.shape)
        if self.sampled:
            draw = scrambled(batch.column("key").to_numpy(), np.arange(len(at))[:, None]) / 2.0 ** 64
            weight = np.searchsorted(DRAWN, draw).astype(float)
        tree, row = np.nonzero((weight > 0) & self.is_open[np.arange(len(at))[:, None], at])
        return codes, tree, at[tree, row], row, weight[tree, row], label[row]

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, tree, node, _, weight, label = self.rows(batch)
            yield self.sums(tree * self.trees.col.shape[1] + node, -1, np.zeros_like(tree), weight, weight * label)

    def splits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums on the yes side of every split."""
        every_tree, every_node = np.indices(self.trees.col.shape).reshape(2, -1)
        nodes = scrambled(every_tree, every_node)
        for batch in batches:
            codes, tree, node, row, weight, label = self.rows(batch)
            place, total = tree * self.trees.col.shape[1] + node, weight * label
            for col in range(codes.shape[1]):
                code, numeric = codes[:, col].take(row), col >= self.trees.n_categorical
                parts = place, code, weight, total
                if self.sampled:  # a tree of many looks at a third of the splits in each node
                    draw = scrambled(0, begun=scrambled(col, begun=nodes)).take(place) if numeric else \
                        scrambled(code, begun=scrambled(col, begun=nodes).take(place))
                    seen = np.flatnonzero(draw % np.uint64(3) == 0)
                    parts = [part.take(seen) for part in parts]
                yield self.up_to(col, *parts) if numeric else self.sums(parts[0], col, *parts[1:])

    def sums(self, place: np.ndarray, col: int, code: np.ndarray, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        keys, which = np.unique((place << 32) | (code.astype(np.int64) + 1), return_inverse=True)
        place = keys >> 32
        return self.batch(place, col, (keys & 0xFFFFFFFF) - 1,
                          np.bincount(which, n, len(keys)), np.bincount(which, total, len(keys)))

    def up_to(self, col: int, place: np.ndarray, code: np.ndarray, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        bins = self.bins[col - self.trees.n_categorical]
        places, which = np.unique(place, return_inverse=True)
        below = [np.bincount(which * (bins + 1) + code, w, len(places) * (bins + 1)).reshape(-1, bins + 1).cumsum(axis=1)[:, :-1].ravel()
                 for w in (n, total)]
        places = np.repeat(places, bins)
        return self.batch(places, col, np.tile(np.arange(bins), len(places) // max(bins, 1)), *below)

    def batch(self, place: np.ndarray, col: int, code: np.ndarray, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        tree, node = np.divmod(place, self.trees.col.shape[1])
        whole = [pa.array(x.astype(np.int32)) for x in (tree, node, np.full(len(tree), col), code)]
        return pa.RecordBatch.from_arrays([*whole, pa.array(n), pa.array(total), *map(pa.array, self.known[:, place])],
                                          names=["tree", "node", "col", "code", "n", "total", "all_n", "all_total"])


def grow(rows: DataFrame, bins: list[int], n: int, depth: int, n_categorical: int, sampled: bool = False,
         earlier: Boosted = Boosted([])) -> Trees:
    """Grow ``n`` trees side by side, a level at a time.

    ``rows`` has codes (an array: categories by number, then numbers by the count of
    thresholds below them), label and key.  ``bins`` says how many thresholds each number
    has.  ``sampled`` trees draw their rows by the key and look at a third of the splits.
    """
    trees = Trees(n, depth, n_categorical)
    rows = rows.select("codes", "label", "key")

    def added_up(function: str, nodes: dict) -> DataFrame:
        level = Level(trees, nodes, bins, earlier, sampled)
        return (rows.mapInArrow(getattr(level, function), SUMS).groupBy("tree", "node", "col", "code")
                    .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("all_n").alias("all_n"), F.max("all_total").alias("all_total")))

    roots = {(tree, 1): (np.inf, 0.0) for tree in range(n)}
    nodes = {(r["tree"], 1): (r["n"], r["total"]) for r in added_up("totals", roots).collect()}
    for level in range(depth + 1):
        for (tree, node), (count, total) in nodes.items():
            trees.value[tree, node] = total / count
        if level == depth or not nodes:
            break
        # Equal gains go to the first column, then to the commonest category.
        best = (added_up("splits", nodes).where("n > 0 AND n < all_n")
                .groupBy("tree", "node").agg(F.max(F.struct(F.round(F.expr(GAIN), 6).alias("gain"), (-F.col("col")).alias("col"),
                                                            (-F.col("code")).alias("code"), "n", "total")).alias("best"))
                .select("tree", "node", "best.*").where(F.col("gain") > LEAST_GAIN).collect())
        below = {}
        for r in best:
            tree, node = r["tree"], r["node"]
            count, total = nodes[tree, node]
            trees.col[tree, node], trees.code[tree, node] = -r["col"], -r["code"]
            below[tree, 2 * node] = r["n"], r["total"]
            below[tree, 2 * node + 1] = count - r["n"], total - r["total"]
        nodes = below
    return trees


def forest(rows: DataFrame, bins: list[int], n_categorical: int, n: int = 100, depth: int = 5) -> Trees:
    """A random forest: every tree learns from rows drawn anew."""
    return grow(rows, bins, n, depth, n_categorical, sampled=True)


def boosted(rows: DataFrame, bins: list[int], n_categorical: int, n: int = 10, depth: int = 5, step: float = 0.1) -> Boosted:
    """Gradient boosting with squared error: the first tree counts in full, later ones by ``step``."""
    model = Boosted([])
    for i in range(n):
        model = Boosted([*model.steps, (step if i else 1.0, grow(rows, bins, 1, depth, n_categorical, earlier=model))])
    return model


def prediction(model: Trees | Boosted, codes: str = "codes") -> Column:
    """What the model says of each row."""
    @F.pandas_udf("double")
    def run(column: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.stack(column.to_numpy())) if len(column) else [], dtype=float)

    return run(codes)
