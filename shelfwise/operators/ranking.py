"""Numbering, frequency indexing and top-n operators.

None of them uses a window over a whole table: a global numbering is a range
partitioned sort plus per-partition offsets, and top-n per group is a
``row_number`` filter that Spark plans as a partial group limit before the
shuffle, so a very large group (one reader with a tenth of all ratings) sends at
most n rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def dense_index(df: DataFrame, order_by, index_col: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in the total order given by ``order_by``.

    ``order_by`` must order the rows totally (end with a unique key) for the
    numbering to be repeatable.  The rows are range-partitioned and sorted, each
    row takes its position inside its partition, and a partition's offset is the
    number of rows in all earlier partitions.  The sorted rows are checkpointed to
    the shared checkpoint folder so that positions and partition sizes come from
    one materialization.  Only one row per partition reaches the driver-side
    broadcast of offsets.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order)
                 .sortWithinPartitions(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
                   .withColumn(index_col, F.col("_offset") + F.col("_pos") - F.col("_first"))
                   .drop("_part", "_pos", "_first", "_offset"))


def dense_codes(df: DataFrame, key: str, code_col: str = "code") -> DataFrame:
    """One row per distinct non-null ``key`` with a code 0..n-1 in key order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return (dense_index(keys, [key], code_col)
            .select(key, F.col(code_col).cast("int").alias(code_col)))


def frequency_index(df: DataFrame, columns, index_col: str = "idx",
                    count_col: str = "n_train") -> DataFrame:
    """Number each column's values by descending frequency, ties by value.

    Result: (column_name, category, n_train, idx) with idx 0, 1, ... per column,
    the commonest value first and equal counts in ascending binary string order.
    Counting is a grouped aggregation (map-side combined), so no vocabulary is
    held on the driver.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
        for c in columns])).alias("v")).select("v.*").where(F.col("category").isNotNull())
    counts = stacked.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias(count_col))
    numbered = dense_index(counts, [F.col("column_name"), F.col(count_col).desc(),
                                    F.col("category")], "_g")
    first = numbered.groupBy("column_name").agg(F.min("_g").alias("_start"))
    return (numbered.join(F.broadcast(first), "column_name")
                    .select("column_name", "category", count_col,
                            (F.col("_g") - F.col("_start")).cast("int").alias(index_col)))


def top_n_per_group(df: DataFrame, group_by, order_by, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_by`` order, numbered 1..n.

    ``order_by`` should end with a unique key so that ties resolve the same way on
    every run.
    """
    w = Window.partitionBy(*_cols(group_by)).orderBy(*_cols(order_by))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_n(df: DataFrame, order_by, n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (a take-ordered, not a full sort)."""
    out = df.orderBy(*_cols(order_by)).limit(n)
    if rank_col:
        w = Window.orderBy(*_cols(order_by))
        out = out.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return out


def first_rows(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """Preview: the first ``n`` rows in ascending order of ``order_by``."""
    return df.orderBy(*_cols(order_by)).limit(n)


def last_rows(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """Preview: the last ``n`` rows in order of ``order_by`` (largest first)."""
    return df.orderBy(*[F.col(c).desc() if isinstance(c, str) else c.desc()
                        for c in _cols(order_by)]).limit(n)


def smallest_free_positions(taken: DataFrame, group: str, position: str, n_positions,
                            k: int, chunk: int = 4096, groups: DataFrame | None = None) -> DataFrame:
    """For each group, the ``k`` smallest positions in 1..n_positions not in ``taken``.

    ``taken`` holds distinct (group, position) pairs.  Groups absent from it get
    nothing, unless ``groups`` lists all groups to serve, each once.  The answer lies within 1..k + t, where t is the number of positions
    the group took, so exactly k + t candidate positions are generated per group
    (in chunks, spread by (group, chunk) before expanding, so a group that took
    millions of positions is expanded by many tasks), taken ones are removed by
    an anti-join on the composite key, and the k smallest survivors are kept with
    a partial group limit.  Work is linear in the size of ``taken``.

    ``n_positions`` is a Column (e.g. a scalar subquery) or an int.
    """
    total = n_positions if isinstance(n_positions, Column) else F.lit(int(n_positions))
    sizes = taken.groupBy(group).agg(F.count(F.lit(1)).alias("_t"))
    if groups is not None:
        sizes = groups.select(group).join(sizes, group, "left").na.fill(0, ["_t"])
    limits = sizes.select(group, F.least(F.col("_t") + k, total).alias("_m")).where(F.col("_m") > 0)
    chunks = (limits.select(group, "_m", F.explode(
                  F.sequence(F.lit(0), F.floor((F.col("_m") - 1) / chunk).cast("long"))).alias("_c"))
              .repartition(group, "_c"))
    candidates = chunks.select(group, F.explode(F.sequence(
        F.col("_c") * chunk + 1, F.least((F.col("_c") + 1) * chunk, F.col("_m")))).alias(position))
    free = candidates.join(taken.select(group, position), [group, position], "left_anti")
    return top_n_per_group(free, group, [F.col(position)], k)


def prefix_sum(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add the exclusive running total of ``value_col`` in ascending ``order_col`` order.

    ``order_col`` must be unique.  Rows are range-partitioned (and checkpointed
    so the ranges are fixed), each partition sums its own rows, and partition
    offsets - one row per partition - are broadcast.  No window spans the table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, order_col)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    inside = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    totals = parted.groupBy("_part").agg(F.sum(value_col).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(out_col, F.col("_local") + F.col("_offset"))
                 .drop("_part", "_local", "_offset"))
