"""Error metrics as aggregations: the scalar results stay one-row DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import squared_error


def rmse_summary(rows: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: n_test (all rows), n_scored (rows with a prediction) and rmse.

    Rows without a prediction count in n_test only; rmse is null when nothing
    is scored.
    """
    err = squared_error(label, prediction)
    return rows.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count(F.col(prediction)).alias("n_scored"),
                    F.sqrt(F.avg(err)).alias("rmse"))


def rmse(label: str, prediction: str):
    """Root mean squared error over rows with a prediction (a Column aggregate)."""
    return F.sqrt(F.avg(squared_error(label, prediction)))


def mse_per_group(scored: DataFrame, key: str, label: str, prediction: str) -> DataFrame:
    return (scored.where(F.col(prediction).isNotNull())
                  .groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(squared_error(label, prediction)).alias("mse")))


def macro_mean(per_group: DataFrame, value: str = "mse") -> DataFrame:
    """Unweighted mean of a per-group value, with group counts."""
    return per_group.agg(F.count(F.lit(1)).alias("n_books"),
                         F.count_if(F.col(value) == 0).cast("bigint").alias("n_zero_error_books"),
                         F.avg(value).alias("macro_mse"))


def roc_auc(scored: DataFrame, label: str, score: str, positive=1.0, weight: str | None = None) -> DataFrame:
    """One row (n_pos, n_neg, auc): exact area under the ROC curve.

    The Mann-Whitney form: each positive earns the negatives scored lower plus
    half of those tied with it.  Rows are grouped by distinct score (partial
    aggregation), and the running count of negatives below each score is a
    distributed prefix sum, so no step holds all scores in one task.  auc is
    null when either class is empty.  A row counts ``weight`` times, a whole number.
    """
    from .ranking import prefix_sum
    times = F.lit(1) if weight is None else F.col(weight)
    rows = scored.select(F.col(score).cast("double").alias("_s"), times.alias("_n"),
                         (F.col(label) == F.lit(positive)).cast("int").alias("_p"))
    groups = rows.groupBy("_s").agg(F.sum(F.col("_n") * F.col("_p")).alias("_pos"),
                                    (F.sum("_n") - F.sum(F.col("_n") * F.col("_p"))).alias("_neg"))
    ranked = prefix_sum(groups, "_s", "_neg", "_below")
    totals = ranked.agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                        F.sum(F.col("_pos") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"))
    return totals.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).cast("double").alias("auc"))
