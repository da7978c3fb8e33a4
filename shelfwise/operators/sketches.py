"""Approximate aggregates with stated error bounds, all single-pass and mergeable.

* distinct counts per group: HyperLogLog sketches of 2**12 registers; a small
  group's sketch is a short list of its values' hashes (some tens of bytes) and
  counts almost exactly, and partial sketches are merged after the shuffle, so a
  bestseller is no hotter than any other key;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), rank error at
  most n / accuracy, always returning an input value;
* heavy hitters: a frequent-items summary keeps at most 1 / support candidates
  (it may hold false positives, never misses an item above the support), then the
  candidates alone are counted exactly with a broadcast semi-join whose size is
  bounded by 1 / support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, log2_registers: int = 12,
                              out: str = "estimate") -> DataFrame:
    sketch = F.hll_sketch_agg(value, log2_registers)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(df: DataFrame, value: str, probabilities, accuracy: int = 1000) -> DataFrame:
    """(p, value) rows; each value is an input value within n / accuracy ranks of p * n."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(F.col(value), probs, accuracy).alias("q"))
    return (q.select(F.posexplode("q").alias("i", "value"))
             .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                     F.col("value").cast("double").alias("value")))


def heavy_hitters(df: DataFrame, key: str, min_share: float, candidate_support: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts.

    ``candidate_support`` (at most ``min_share``) sizes the candidate summary:
    at most 1 / candidate_support keys survive the first pass.
    """
    if candidate_support > min_share:
        raise ValueError("candidate_support must not exceed min_share")
    candidates = (df.freqItems([key], support=candidate_support)
                    .select(F.explode(f"{key}_freqItems").alias(key)))
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (df.join(F.broadcast(candidates), key, "left_semi")
                .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    return counts.where(F.col("n") >= total * F.lit(min_share))
