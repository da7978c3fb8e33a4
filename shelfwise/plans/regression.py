"""Rating regression from reader and book attributes, and the model comparison.

Features: author, title, publisher, city and state, one-hot encoded with categories
numbered by training frequency, then year and age.  Titles can number in the millions, so
the one-hot columns are never built: ``operators.category_trees`` splits on the numbers
themselves, at a cost in proportion to the rows.  The label is the rating itself.  Test
rows carrying a category unseen in training are not scored, and every result reports how
many rows were scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import squared_error
from ..operators import category_trees
from ..operators.metrics import rmse
from ..operators.ranking import frequency_index
from . import baseline, factorization

CATEGORICAL = ["author", "title", "publisher", "city", "state"]
NUMERIC = ["year", "age"]
SEED = 5
MOST_THRESHOLDS = 31


def category_index(train: DataFrame) -> DataFrame:
    return frequency_index(train, CATEGORICAL)


def label_index(train: DataFrame) -> DataFrame:
    """Rating values numbered by training frequency, ties by the rating's text."""
    return (frequency_index(train, ["rating"])
            .select(F.col("category").cast("int").alias("rating"), "n_train",
                    F.col("idx").cast("double").alias("label")))


INVALID = ("skip", "keep", "error")


class FeatureEncoder:
    """Category numbers and thresholds learned from training rows.

    A value unseen in training drops its row (``skip``), counts as none of the known
    categories (``keep``), or fails the job with a count of such rows (``error``).
    """

    def __init__(self, train: DataFrame, invalid: str = "skip"):
        if invalid not in INVALID:
            raise ValueError(f"invalid must be one of {INVALID}")
        self.invalid = invalid
        self.numbers = category_index(train)
        self.thresholds = [thresholds(train, c) for c in NUMERIC]
        self.bins = [len(t) for t in self.thresholds]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``codes``, ``label`` and ``key``, as the trees read them."""
        names = [f"{c}_number" for c in CATEGORICAL]
        for c, name in zip(CATEGORICAL, names):
            numbers = self.numbers.where(F.col("column_name") == c).select(F.col("category").alias(c), F.col("idx").alias(name))
            rows = rows.join(numbers, c, "inner" if self.invalid == "skip" else "left")
        if self.invalid == "error" and (unseen := rows.where(" OR ".join(f"{c} IS NULL" for c in names)).count()):
            raise ValueError(f"{unseen} rows carry a category unseen in training")
        places = [F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < F.col(c)))
                  for c, cuts in zip(NUMERIC, self.thresholds)]
        return (rows.withColumn("codes", F.array(*[F.coalesce(name, F.lit(-1)) for name in names], *places)).drop(*names)
                    .withColumn("label", F.col("rating").cast("double"))
                    .withColumn("key", F.xxhash64(F.lit(SEED), "user_id", "isbn", "rating")))


def thresholds(train: DataFrame, column: str) -> list[float]:
    """Between all neighbouring values where they are few, else at even quantiles."""
    values = [r[0] for r in train.select(F.col(column).cast("double")).distinct().limit(MOST_THRESHOLDS + 2).collect()]
    if len(values) <= MOST_THRESHOLDS + 1:
        values.sort()
        return [(a + b) / 2 for a, b in zip(values, values[1:])]
    places = [i / (MOST_THRESHOLDS + 1) for i in range(1, MOST_THRESHOLDS + 1)]
    return sorted(set(train.approxQuantile(column, places, 0.001)))


LEARNERS = {"forest": category_trees.forest, "boosted": category_trees.boosted}


def learn(model: str, encoder: FeatureEncoder, encoded: DataFrame):
    """Fit one of the ``LEARNERS`` on encoded training rows."""
    return LEARNERS[model](encoded, encoder.bins, len(CATEGORICAL))


def with_indexed_label(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Replace ``label`` by the rating's training-frequency index (0 = commonest).

    Test ratings never seen in training drop.  Errors are then in index units,
    not rating units; the rating itself is the default label.
    """
    labels = label_index(train).select("rating", F.col("label").alias("_indexed"))
    return rows.join(labels, "rating").withColumn("label", F.col("_indexed")).drop("_indexed")


def regression_summary(spark: SparkSession, split_rows: DataFrame, model: str,
                       label: str = "rating") -> DataFrame:
    """Fit one tree learner on train rows; (n_train, n_test, n_scored, rmse) on test rows.

    ``label='indexed'`` trains on the rating's frequency index instead of the
    rating (see ``with_indexed_label``).
    """
    if label not in ("rating", "indexed"):
        raise ValueError("label must be 'rating' or 'indexed'")
    rows = split_rows.persist()
    try:
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        counts = rows.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                          F.count_if(F.col("split") == "test").alias("n_test")).first()
        encoder = FeatureEncoder(train)
        train_x, test_x = encoder.transform(train), encoder.transform(test)
        if label == "indexed":
            train_x, test_x = with_indexed_label(train_x, train), with_indexed_label(test_x, train)
        train_x = train_x.select("codes", "label", "key").persist()
        fitted = learn(model, encoder, train_x)
        train_x.unpersist()
        scored = test_x.withColumn("prediction", category_trees.prediction(fitted))
        row = scored.agg(F.count(F.lit(1)).alias("n"), rmse("label", "prediction").alias("r")).first()
    finally:
        rows.unpersist()
    return spark.createDataFrame([(counts["n_train"], counts["n_test"], row["n"], row["r"])],
                                 "n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE")


def compare_models(spark: SparkSession, split_rows: DataFrame) -> DataFrame:
    """RMSE of ALS, item-mean baseline, forest and boosted trees on the test rows
    all four can score (reader and book seen in train, every category seen)."""
    rows = split_rows.persist()
    try:
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        n_test = test.count()
        encoder = FeatureEncoder(train)
        train_x = encoder.transform(train).select("codes", "label", "key").persist()
        trees = {model: category_trees.prediction(learn(model, encoder, train_x)) for model in LEARNERS}
        train_x.unpersist()
        codes = factorization.Codes.of(rows)
        als = factorization.fit(codes.encode(train.select("user_id", "isbn", "rating")))

        scored = encoder.transform(test).withColumns(trees)
        scored = scored.join(baseline.item_means(train).withColumnRenamed("prediction", "baseline"), "isbn")
        scored = factorization.score(als, codes.encode(scored)).withColumnRenamed("score", "als")
        result = scored.agg(F.count(F.lit(1)).alias("n_common"),
                            *[F.sqrt(F.avg(squared_error("rating", m))).alias(m)
                              for m in ["als", "baseline", "forest", "boosted"]]).first()
    finally:
        rows.unpersist()
    out = [(m, n_test, result["n_common"], result[m]) for m in ["als", "baseline", "forest", "boosted"]]
    return spark.createDataFrame(out, "model STRING, n_test BIGINT, n_common BIGINT, rmse DOUBLE")


# Expected results as DuckDB SQL -------------------------------------------------

def _train_sql():
    from .cleaning import RATING_FEATURE_TABLE_SQL
    from .splits import bucket_sql
    return f"""
        SELECT * FROM ({RATING_FEATURE_TABLE_SQL}) f
        WHERE {bucket_sql('1', 'user_id', 'isbn')} < 20 AND {bucket_sql('2', 'user_id', 'isbn')} >= 20
    """


INDEX_RATING_CATEGORIES_SQL = f"""
    WITH t AS ({_train_sql()}),
    c AS ({" UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS category, COUNT(*) AS n_train FROM t GROUP BY {c}"
        for c in CATEGORICAL)})
    SELECT column_name, category, n_train,
           CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n_train DESC, category) - 1 AS INTEGER) AS idx
    FROM c
"""

RATING_LABEL_INDEX_SQL = f"""
    WITH t AS ({_train_sql()}),
    c AS (SELECT rating, COUNT(*) AS n_train FROM t GROUP BY rating)
    SELECT rating, n_train,
           CAST(ROW_NUMBER() OVER (ORDER BY n_train DESC, CAST(rating AS VARCHAR)) - 1 AS DOUBLE) AS label
    FROM c
"""
