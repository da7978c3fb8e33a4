"""Find near-duplicate vectors by int8 tile products with proven error bounds.

Vectors are scaled to length one and rounded to 8-bit steps.  With e the length of what
a vector loses by that, a product of two rounded vectors a and b is off by at most
e_a + (1 + e_a) * e_b.  Only pairs whose product lies within that bound of the
threshold are computed again in double precision; all others are already decided.

The vectors of a label are dealt into blocks, and every two blocks meet in one tile, so
no task holds more than two blocks.  A tile reports each vector's number of links and
the smallest member of its group there, never the links themselves.  Equal vectors are
one class throughout, so copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .components import connected_components, least_members

BLOCK = 2048
SLAB = 256
ROUNDING = 1e-9  # covers the floating-point error of products and bounds


class Rounded:
    """Vectors of length one, their 8-bit steps, and the error this makes."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of any length stay in range
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        steps = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - steps * self.scale[:, None], axis=1)
        # Sums of int8 products are exact in float32 up to this width, and its products are fast.
        self.steps = steps.astype(np.float32 if vectors.shape[1] <= 1040 else np.float64)


def links(rows: Rounded, columns: Rounded, threshold: float) -> np.ndarray:
    """True where a row and a column have a cosine of at least ``threshold``."""
    out = np.empty((len(rows.scale), len(columns.scale)), dtype=bool)
    for at in range(0, len(out), SLAB):
        part = slice(at, at + SLAB)
        product = (rows.steps[part] @ columns.steps.T) * rows.scale[part, None] * columns.scale
        bound = rows.error[part, None] + (1 + rows.error[part, None]) * columns.error + ROUNDING
        out[part] = product - bound >= threshold
        left, right = np.nonzero(~out[part] & (product + bound >= threshold))
        for some in range(0, len(left), 1 << 14):
            i, j = left[some:some + (1 << 14)] + at, right[some:some + (1 << 14)]
            out[i, j] = np.einsum("ij,ij->i", rows.unit[i], columns.unit[j]) >= threshold
    return out


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """Group vectors of a label whose cosine is at least ``threshold``, directly or by way of others.

    Returns per row ``vec_id`` (the key), ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key of its group) and ``kept`` (true for that one).

    A vector links with nothing if it or its label is null, if it is empty or zero, or if it
    holds a null or non-finite number; vectors of different lengths do not link.  Repeated rows
    count as so many vectors.  A row with a null key is kept, with a null group.  An empty
    table gives no rows, and other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0))
    classes = (usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                     .withColumn("width", F.size("embedding")).checkpoint())

    sizes = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (classes.join(sizes, ["label", "width"])
                     .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
                     .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    tiles = placed.select("label", "width", F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high"), "block", "node", "copies", "embedding")

    def tile(table: pa.Table) -> pa.Table:
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        values = table.column("embedding").combine_chunks().flatten().to_numpy()
        values = values.reshape(len(nodes), -1)
        first = block == table.column("low")[0].as_py()
        rows = Rounded(values[first])
        if first.all():
            linked = links(rows, rows, threshold)
            np.fill_diagonal(linked, False)
            counts, least = linked @ copies, least_members(linked, nodes, nodes)[0]
        else:
            linked = links(rows, Rounded(values[~first]), threshold)
            counts, least = np.empty_like(nodes), np.empty_like(nodes)
            counts[first], counts[~first] = linked @ copies[~first], copies[first] @ linked
            least[first], least[~first] = least_members(linked, nodes[first], nodes[~first])
        some = counts > 0
        return pa.table({"node": nodes[some], "links": counts[some], "least": least[some]})

    found = (tiles.groupBy("label", "width", "low", "high")
                  .applyInArrow(tile, "node BIGINT, links BIGINT, least BIGINT").checkpoint())
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    classes = (classes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                      .join(groups, "node", "left"))
    out = rows.join(classes.select("label", "embedding", "node", "copies", "links", "component"),
                    ["label", "embedding"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "node", "vec_id"))
    links_of = F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0))),
                          F.lit(0))
    return out.select("vec_id", links_of.cast("long").alias("n_links"), component.alias("component_id"),
                      component.eqNullSafe(F.col("vec_id")).alias("kept"))
