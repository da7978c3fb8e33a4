"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of both, and the best score wins.
A shard's share is its weight's, and a new shard takes only the records for which it
draws the best score: nothing moves between the old ones.  A record's shard depends on
its key and the weights alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import unused_name
from ..session import ensure_checkpoint_dir


def score(key: Column, shard: Column, weight: Column) -> Column:
    """The shard's draw for this key: weight / -ln(u), with u in (0, 1) from their hash."""
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double")
    return -weight / F.log((bits + 0.5) / F.lit(float(1 << 53)))


def best_shard(key: Column, weights: list[float]) -> Column:
    """(score, shard) of the winner."""
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    return F.array_max(F.transform(shards, lambda s: F.struct(
        score(key, s["shard"], s["weight"]).alias("score"), s["shard"].alias("shard"))))


def assign_shards(records: DataFrame, weights: list[float], added_weight: float = 1.0,
                  key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` to every record, and ``grown_shard`` with one more shard.

    ``shard`` counts from 0 in the order of ``weights``.  ``slot`` numbers a shard's records
    from 0 without gaps.  ``grown_shard`` is the record's shard once a further one of
    ``added_weight`` joins.

    Records with equal keys share a shard, and a null key is a key like any other.  Slots
    follow the order of the input's partitions, so even a key that many records share is
    numbered by many tasks.  An empty table gives no rows.  Given columns named like
    the new ones are replaced.
    """
    ensure_checkpoint_dir(records.sparkSession)
    part, row, start, at = (unused_name(records, name) for name in ("part", "row", "start", "at"))
    best, more = best_shard(F.col(key), weights), F.lit(len(weights))
    grown = score(F.col(key), more, F.lit(float(added_weight))) > best["score"]
    # Both from the given columns, as one of them may be the key.
    dealt = (records.withColumns({"shard": best["shard"], "grown_shard": F.when(grown, more).otherwise(best["shard"]),
                                  part: F.spark_partition_id(), row: F.monotonically_increasing_id()})
                    .drop("slot").checkpoint())
    counts = dealt.groupBy("shard", part).agg(F.count("*").alias(at))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", part, F.coalesce(F.sum(at).over(earlier), F.lit(0)).alias(start))
    inside = Window.partitionBy("shard", part).orderBy(row)
    return (dealt.withColumn(at, F.row_number().over(inside) - 1)
                 .join(starts, ["shard", part])
                 .withColumn("slot", F.col(start) + F.col(at))
                 .drop(part, row, start, at))
