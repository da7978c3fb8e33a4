"""Income classification over the census.

Five modelling columns are selected and trimmed (' Male' -> 'Male'; ' ?' stays a
category), incomplete rows dropped, and rows split 70/30 by a bucket of
person_id.  Encoders are fitted on training rows only: gender and race are
numbered by training frequency (ties by value) and one-hot encoded with the last
category dropped, then age and education years follow; the label is the income
class numbered the same way, so the commonest class is 0.

People who are equal in label and features count as one row with their number as its
weight, so learners and scores cost work by the number of different people.  Only the
random forest, which draws people by chance, reads everyone.

Category numbering is a grouped count plus a distributed numbering, so no
vocabulary is collected to the driver; learners are Spark ML estimators.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..operators.ranking import frequency_index
from .splits import with_split

CATEGORICAL = ["gender", "race"]
NUMERIC = ["age", "education_years"]
TEXT_COLUMNS = ["race", "gender", "income"]
HIGH_INCOME = ">50K"
SEED = 5
PEOPLE_PER_TASK = 250_000


def load_census(spark: SparkSession, path: str) -> DataFrame:
    """Read the census with the types the file carries.

    A CSV file is read with a header and inferred column types; a Parquet file
    carries its own types.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        return spark.read.csv(path, header=True, inferSchema=True, escape='"')
    return spark.read.parquet(path)


def modelling_columns(census: DataFrame) -> DataFrame:
    """person_id and the five modelling columns, text trimmed; income may be missing."""
    return (census.select("person_id", "age", F.trim("race").alias("race"),
                          F.trim("gender").alias("gender"), "education_years",
                          F.trim("income").alias("income"))
                  .na.drop(subset=["age", "race", "gender", "education_years"]))


def model_input(census: DataFrame) -> DataFrame:
    """person_id and the five modelling columns, text trimmed, complete rows only."""
    return modelling_columns(census).where(F.col("income").isNotNull())


def split(rows: DataFrame) -> DataFrame:
    """70/30 split keyed on person_id: buckets below 70 train."""
    return with_split(rows, ["person_id"], 70, "1", test_low=False)


def train_index(split_rows: DataFrame) -> DataFrame:
    """Gender, race and income numbered by training frequency, in one pass."""
    train = split_rows.where(F.col("split") == "train")
    return frequency_index(train, CATEGORICAL + ["income"])


def category_index(split_rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(column_name, category, n_train, idx) for gender and race."""
    index = train_index(split_rows) if index is None else index
    return index.where(F.col("column_name").isin(*CATEGORICAL))


def label_index(split_rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """(income, n_train, label): the commonest training class gets label 0.0."""
    index = train_index(split_rows) if index is None else index
    return (index.where(F.col("column_name") == "income")
                 .select(F.col("category").alias("income"), "n_train",
                         F.col("idx").cast("double").alias("label")))


def encoded(split_rows: DataFrame) -> DataFrame:
    """Rows with category indices and label; rows with a value unseen in train drop."""
    index = train_index(split_rows)
    rows = with_category_indices(split_rows, index)
    return rows.join(F.broadcast(label_index(split_rows, index).select("income", "label")), "income")


def with_category_indices(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add each category column's number; rows with a value that ``index`` lacks drop.

    The few categories are sent to the people, never the other way round.
    """
    for c in CATEGORICAL:
        idx = index.where(F.col("column_name") == c).select(
            F.col("category").alias(c), F.col("idx").cast("double").alias(f"{c}_idx"))
        rows = rows.join(F.broadcast(idx), c)
    return rows


def featurize(split_rows: DataFrame, *keep: str) -> DataFrame:
    """person_id, split, label and the feature vector (one-hot blocks, then numbers), then the columns to keep."""
    return assemble(encoded(split_rows), *keep)


def assemble(rows: DataFrame, *keep: str) -> DataFrame:
    """One-hot blocks (known from the train rows) and numbers as one vector."""
    train = rows.where(F.col("split") == "train")
    one_hot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            dropLast=True).fit(train)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features")
    return assembler.transform(one_hot.transform(rows)).select("person_id", "split", "label", "features", *keep)


def features_table(split_rows: DataFrame) -> DataFrame:
    """As ``featurize`` with the vector written as an array of doubles."""
    return featurize(split_rows).select("person_id", "split", "label",
                                        vector_to_array("features").alias("features"))


def tally(features: DataFrame) -> DataFrame:
    """Each different (split, label, features) once, with the number ``n`` of people who have it."""
    return features.groupBy("split", "label", "features").agg(F.count("*").alias("n"))


LEARNERS = {
    "logistic": lambda: LogisticRegression(maxIter=100, regParam=0.0, threshold=0.5, weightCol="n"),
    "tree": lambda: DecisionTreeClassifier(maxDepth=5, impurity="gini", seed=SEED, weightCol="n"),
    "forest": lambda: RandomForestClassifier(numTrees=100, maxDepth=5, seed=SEED),
    "boosted": lambda: GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5,
                                     lossType="logistic", seed=SEED, weightCol="n"),
}


def positive_probability(scored: DataFrame, column: str = "probability") -> DataFrame:
    """Add ``score``: by default the predicted probability of label 1.0.

    ``column='rawPrediction'`` scores by the raw output instead, which for a
    single tree is its leaf's class counts and ranks rows poorly.
    """
    return scored.withColumn("score", vector_to_array(column)[1])


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact ROC AUC of ``score`` for label 1.0 over ``n`` people a row, equal scores counting one half."""
    return metrics.roc_auc(scored, label, score, weight="n").first()["auc"]


def fit_and_score(features: DataFrame, tallied: DataFrame, model: str, score_column: str = "probability"):
    """Fit one learner on train rows; return the model and its scored test rows, tallied.

    ``features`` has a row for each person, ``tallied`` is their :func:`tally`.
    """
    train = tallied.where(F.col("split") == "train")
    n_rows, n_people = train.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if model != "forest":
        train = train.coalesce(max(1, -(-n_rows // PEOPLE_PER_TASK)))  # each task answers the driver once a step
    else:
        train = features.where(F.col("split") == "train").select("label", "features")
        if n_people > PEOPLE_PER_TASK:
            train = train.repartition(-(-n_people // PEOPLE_PER_TASK))
    fitted = LEARNERS[model]().fit(train)
    scored = positive_probability(fitted.transform(tallied.where(F.col("split") == "test")), score_column)
    return fitted, scored


def classification_summary(spark: SparkSession, census: DataFrame, model: str,
                           score_column: str = "probability") -> DataFrame:
    """One row (n_train, n_test, auc) for one learner, scored by ``score_column``."""
    features = featurize(split(model_input(census)))
    tallied = tally(features).persist()
    try:
        counts = tallied.agg(*[F.coalesce(F.sum(F.when(F.col("split") == part, F.col("n"))), F.lit(0)).alias(f"n_{part}")
                               for part in ("train", "test")]).first()
        _, scored = fit_and_score(features, tallied, model, score_column)
        auc = roc_auc(scored)
    finally:
        tallied.unpersist()
    return spark.createDataFrame([(counts["n_train"], counts["n_test"], auc)],
                                 "n_train BIGINT, n_test BIGINT, auc DOUBLE")


def compare_classifiers(spark: SparkSession, census: DataFrame) -> DataFrame:
    """AUC of all four learners on one shared encoding and split."""
    features = featurize(split(model_input(census)))
    tallied = tally(features).persist()
    try:
        n_test = tallied.where(F.col("split") == "test").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        rows = []
        for name in LEARNERS:
            _, scored = fit_and_score(features, tallied, name)
            rows.append((name, n_test, roc_auc(scored)))
    finally:
        tallied.unpersist()
    return spark.createDataFrame(rows, "model STRING, n_test BIGINT, auc DOUBLE")


def logistic_scores(census: DataFrame, *keep: str) -> DataFrame:
    """Per test person: the columns to keep, margin for label 1.0, its sigmoid and the 0.5-threshold class."""
    features = featurize(split(model_input(census)), *keep)
    test = features.where(F.col("split") == "test")
    fitted = LEARNERS["logistic"]().fit(tally(features).where(F.col("split") == "train"))
    margin = vector_to_array(F.col("rawPrediction"))[1]
    scored = fitted.transform(test).select("person_id", *keep, "label", margin.alias("margin"))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return (scored.withColumn("probability", probability)
                  .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def error_rates(scored: DataFrame, groups: list[str]) -> DataFrame:
    """How often a classifier wrongly grants (false positives) or denies (false negatives) label 1.0, per group.

    ``scored`` holds label and prediction, each 0.0 or 1.0.  A rate is null in a group
    where nobody could be wrong in that way.
    """
    positive, predicted = F.col("label") == 1.0, F.col("prediction") == 1.0
    return scored.groupBy(*groups).agg(
        F.count("*").alias("n"), F.count_if(positive).alias("n_positive"), F.count_if(predicted).alias("n_predicted"),
        F.avg(F.when(~positive, predicted.cast("double"))).alias("false_positive_rate"),
        F.avg(F.when(positive, (~predicted).cast("double"))).alias("false_negative_rate"))


def predict_missing(census: DataFrame) -> DataFrame:
    """Per person of unknown income: the chance of a high income and whether it is above one half.

    A logistic model is fitted on everyone whose income is known.  People with a gender
    or race that none of those has are left out; when no income is known, nobody is scored.
    """
    people = modelling_columns(census).withColumn(
        "split", F.when(F.col("income").isNotNull(), "train").otherwise("unknown"))
    rows = with_category_indices(people, train_index(people)).withColumn(
        "label", (F.col("income") == HIGH_INCOME).cast("double"))
    known = rows.where(F.col("split") == "train")
    if known.isEmpty():
        return census.sparkSession.createDataFrame([], "person_id BIGINT, probability DOUBLE, above_50k BOOLEAN")
    features = assemble(rows)
    fitted = LEARNERS["logistic"]().fit(tally(features).where(F.col("split") == "train"))
    scored = positive_probability(fitted.transform(features.where(F.col("split") == "unknown").drop("label")))
    return scored.select("person_id", F.col("score").alias("probability"), (F.col("score") > 0.5).alias("above_50k"))


def fixed_score_auc(census: DataFrame) -> DataFrame:
    """AUC of the model-free score age + 4 * education_years for income '>50K'."""
    rows = model_input(census).select(
        (F.col("age") + 4 * F.col("education_years")).alias("score"),
        (F.col("income") == HIGH_INCOME).cast("double").alias("label"))
    return metrics.roc_auc(rows, "label", "score")


def income_rate_by_group(census: DataFrame) -> DataFrame:
    rows = census.where(F.col("income").isNotNull()).select(
        F.trim("gender").alias("gender"), F.trim("race").alias("race"), F.trim("income").alias("income"))
    return (rows.groupBy("gender", "race")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("income") == HIGH_INCOME).cast("bigint").alias("n_high"))
                .withColumn("share_high", (F.col("n_high") / F.col("n")).cast("double")))


def describe_schema(df: DataFrame) -> DataFrame:
    """(position from 1, column_name, data_type) of a DataFrame's schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")


# Expected results as DuckDB SQL -------------------------------------------------

CENSUS_MODEL_INPUT_SQL = """
    SELECT person_id, age, trim(race) AS race, trim(gender) AS gender, education_years,
           trim(income) AS income
    FROM census
    WHERE age IS NOT NULL AND race IS NOT NULL AND gender IS NOT NULL
      AND education_years IS NOT NULL AND income IS NOT NULL
"""

CENSUS_SPLIT_SQL = f"""
    SELECT person_id,
           CASE WHEN CAST(('0x' || substr(md5('1|' || CAST(person_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 70
                THEN 'train' ELSE 'test' END AS split
    FROM ({CENSUS_MODEL_INPUT_SQL}) m
"""

_TRAIN_ROWS_SQL = f"""
    SELECT m.* FROM ({CENSUS_MODEL_INPUT_SQL}) m JOIN ({CENSUS_SPLIT_SQL}) s USING (person_id)
    WHERE s.split = 'train'
"""

INDEX_CENSUS_CATEGORIES_SQL = f"""
    WITH t AS ({_TRAIN_ROWS_SQL}),
    c AS (SELECT 'gender' AS column_name, gender AS category, COUNT(*) AS n_train FROM t GROUP BY 2
          UNION ALL
          SELECT 'race', race, COUNT(*) FROM t GROUP BY 2)
    SELECT column_name, category, n_train,
           CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n_train DESC, category) - 1 AS INTEGER) AS idx
    FROM c
"""

INDEX_INCOME_LABEL_SQL = f"""
    WITH t AS ({_TRAIN_ROWS_SQL}),
    c AS (SELECT income, COUNT(*) AS n_train FROM t GROUP BY income)
    SELECT income, n_train,
           CAST(ROW_NUMBER() OVER (ORDER BY n_train DESC, income) - 1 AS DOUBLE) AS label
    FROM c
"""

ROC_AUC_FIXED_SQL = f"""
    WITH r AS (SELECT age + 4 * education_years AS score,
                      CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS pos
               FROM ({CENSUS_MODEL_INPUT_SQL}) m),
    pos AS (SELECT score FROM r WHERE pos = 1),
    neg AS (SELECT score FROM r WHERE pos = 0),
    wins AS (SELECT SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
             FROM pos p, neg n)
    SELECT (SELECT COUNT(*) FROM pos) AS n_pos, (SELECT COUNT(*) FROM neg) AS n_neg,
           CASE WHEN (SELECT COUNT(*) FROM pos) > 0 AND (SELECT COUNT(*) FROM neg) > 0
                THEN (SELECT w FROM wins) / ((SELECT COUNT(*) FROM pos) * (SELECT COUNT(*) FROM neg)) END AS auc
"""

INCOME_RATE_BY_GROUP_SQL = """
    SELECT trim(gender) AS gender, trim(race) AS race, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE trim(income) = '>50K') AS n_high,
           COUNT(*) FILTER (WHERE trim(income) = '>50K') / COUNT(*) AS share_high
    FROM census WHERE income IS NOT NULL GROUP BY 1, 2
"""
