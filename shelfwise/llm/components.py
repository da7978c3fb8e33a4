"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest of itself and its neighbours, for all its edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least.select("u", F.least("u", "m").alias("m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    The component is its smallest node.  Two steps alternate until every edge joins a
    node to its component: hang each node's larger neighbours on its smallest one, then
    its smaller neighbours.  A step is an aggregation and a join on the node, so a node
    with very many links is combined before the shuffle and split by adaptive execution.
    Edges with a null end and loops are ignored; an empty table gives no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct().checkpoint())
    before = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _nearest(larger)
        current = (near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(near.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("v").alias("node")).distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
                   .union(roots.select("node", F.col("node").alias("component"))))


def least_members(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches along the links."""
    rows, columns = rows.copy(), columns.copy()
    none = np.iinfo(np.int64).max
    r, c = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    inner = linked[np.ix_(r, c)]
    while len(r):
        lower = np.minimum(rows[r], np.where(inner, columns[c], none).min(axis=1))
        across = np.minimum(columns[c], np.where(inner, lower[:, None], none).min(axis=0))
        if (lower == rows[r]).all() and (across == columns[c]).all():
            break
        rows[r], columns[c] = lower, across
    return rows, columns
