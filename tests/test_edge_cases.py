"""Hand-written rows for the cleaning rules, metrics and ranking ties.

All rows here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import metrics, relational
from shelfwise.operators.ranking import frequency_index, smallest_free_positions, top_n_per_group
from shelfwise.plans import cleaning, income
from shelfwise.sources.tables import BOOK_RATINGS, BOOKS, READERS


def _book(isbn, publisher="p", year="1990", title="t"):
    return (isbn, title, "a", year, publisher, "s", "m", "l")


@pytest.fixture(scope="module")
def dumps(spark):
    readers = spark.createDataFrame([
        (1, "austin, texas, usa", 30),        # kept
        (2, None, 30),                         # no location
        (3, "austin, texas, usa", None),       # no age
        (4, ", texas, usa", 30),               # empty city
        (5, "9th ward, texas, usa", 30),       # digit first
        (6, "évry, texas, usa", 30),           # accented first letter
        (7, " austin, texas, usa", 30),        # space first
        (8, "austin, texas", 30),              # no country
        (9, "a, b, texas, usa", 30),           # third field is the country
        (10, "austin, texas, USA", 30),        # case matters
        (11, "dallas,  texas ,  usa ", 44),    # fields trimmed
        (12, "boston, ma, usa", 20),           # only a zero rating
    ], READERS)
    books = spark.createDataFrame([
        _book("A"), _book("B"), _book("C", publisher=None), _book("D"), _book("E", year="unknown"),
    ], BOOKS)
    ratings = spark.createDataFrame([
        (1, "A", 8), (1, "A", 8), (1, "B", 5), (1, "C", 7), (1, "E", 9), (1, "a", 4),
        (2, "D", 6), (11, "B", 10), (12, "A", 0), (1, "B", None),
    ], BOOK_RATINGS)
    return readers, books, ratings


def test_clean_tables(dumps):
    readers, books, ratings = dumps
    tables = cleaning.clean_tables(readers, books, ratings)
    assert sorted(tables["clean_readers"].collect()) == sorted([
        (1, 30, "austin", "texas", "usa"), (11, 44, "dallas", "texas", "usa")])
    assert sorted(r["isbn"] for r in tables["clean_books"].collect()) == ["A", "B", "E"]
    assert sorted(tables["clean_ratings"].collect()) == sorted([
        (1, "A", 8), (1, "A", 8), (1, "B", 5), (1, "E", 9), (11, "B", 10)])


def test_feature_table_drops_unknown_year(dumps):
    readers, books, ratings = dumps
    rows = cleaning.rating_feature_table(readers, books, ratings).collect()
    assert sorted((r["user_id"], r["isbn"]) for r in rows) == [(1, "A"), (1, "A"), (1, "B"), (11, "B")]
    assert all(r["year"] == 1990 for r in rows)


def test_whole_years(spark):
    books = spark.createDataFrame([_book(str(i), year=y) for i, y in enumerate(
        ["1998", "1998.0", " 1998 ", "0", "2035", "unknown", "Penguin", "", "1998.5", "99999999999"])], BOOKS)
    got = [r["year"] for r in cleaning.cast_book_years(books).orderBy(F.col("isbn").cast("int")).collect()]
    assert got == [1998, 1998, 1998, 0, 2035, None, None, None, None, None]


def test_location_parts_keep_text(spark):
    readers = spark.createDataFrame([(1, "n/a, n/a, n/a", 1), (2, None, 1), (3, "x,,", 1), (4, "solo", 1)], READERS)
    rows = sorted(cleaning.parse_locations(readers).collect())
    assert rows == [(1, "n/a", "n/a", "n/a"), (2, None, None, None), (3, "x", "", ""), (4, "solo", None, None)]


def test_macro_mse_and_rmse(spark):
    # Errors 1 and 1 on item A, 3 on item B.
    scored = spark.createDataFrame([("A", 5, 4.0), ("A", 5, 6.0), ("B", 7, 4.0)], "isbn STRING, rating INT, prediction DOUBLE")
    per = metrics.mse_per_group(scored, "isbn", "rating", "prediction")
    row = metrics.macro_mean(per).first()
    assert row["macro_mse"] == pytest.approx(5.0) and row["n_books"] == 2
    summary = metrics.rmse_summary(scored, "rating", "prediction").first()
    assert summary["rmse"] == pytest.approx(math.sqrt(11 / 3))


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)], "label DOUBLE, score DOUBLE")
    row = metrics.roc_auc(df, "label", "score").first()
    assert (row["n_pos"], row["n_neg"], row["auc"]) == (2, 2, 0.875)
    one_class = spark.createDataFrame([(1.0, 0.3)], "label DOUBLE, score DOUBLE")
    assert metrics.roc_auc(one_class, "label", "score").first()["auc"] is None


def test_auc_matches_spark_evaluator(spark, medium_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rows = spark.range(4000).select(
        (F.rand(7) * 20).cast("int").cast("double").alias("score"),
        (F.rand(11) < 0.3).cast("double").alias("label"))
    ours = metrics.roc_auc(rows, "label", "score").first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_frequency_index_orders_ties_as_text(spark):
    # Labels 8, 8, 8, 10, 10, 7, 7, 1: equal counts order as text, so '10' before '7'.
    df = spark.createDataFrame([(v,) for v in [8, 8, 8, 10, 10, 7, 7, 1]], "rating INT")
    rows = frequency_index(df, ["rating"]).orderBy("idx").collect()
    assert [r["category"] for r in rows] == ["8", "10", "7", "1"]


def test_one_hot_layout_and_sigmoid(spark):
    # Gender index 1 of 2, race index 1 of 5, age 17, 6 years: 7 features, set at 2, 5 and 6.
    rows = [(i, 30, "r1" if i == 0 else f"r{i % 5}", "g0" if i % 3 else "g1", 10, "<=50K") for i in range(40)]
    df = spark.createDataFrame(rows, "person_id BIGINT, age INT, race STRING, gender STRING, "
                                     "education_years INT, income STRING")
    split = df.withColumn("split", F.lit("train"))
    cats = {(r["column_name"], r["category"]): r["idx"] for r in income.category_index(split).collect()}
    assert cats[("gender", "g0")] == 0 and cats[("race", "r1")] in range(5)
    probe = spark.createDataFrame([(99, 17, [k[1] for k in cats if k[0] == "race" and cats[k] == 1][0],
                                    "g1", 6, "<=50K", "test")],
                                  "person_id BIGINT, age INT, race STRING, gender STRING, "
                                  "education_years INT, income STRING, split STRING")
    feats = income.features_table(split.unionByName(probe)).where("person_id = 99").first()["features"]
    assert len(feats) == 7 and [i for i, v in enumerate(feats) if v] == [2, 5, 6]
    assert 1 / (1 + math.exp(-5.22004251569984)) == pytest.approx(0.99462198025152, abs=1e-12)


def test_top_n_ties_go_to_smaller_key(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (1, "a", 2.0), (1, "c", 1.0)], "user_id INT, isbn STRING, score DOUBLE")
    rows = top_n_per_group(df, "user_id", [F.col("score").desc(), F.col("isbn")], 2).orderBy("rank").collect()
    assert [r["isbn"] for r in rows] == ["a", "b"]


def test_free_positions_brute_force(spark):
    import random
    rnd = random.Random(3)
    taken = {u: set(rnd.sample(range(1, 60), rnd.randint(0, 40))) for u in range(1, 30)}
    taken[99] = set(range(1, 58))           # a reader who rated nearly everything
    rows = [(u, p) for u, ps in taken.items() for p in ps]
    df = spark.createDataFrame(rows, "user_id INT, pos BIGINT")
    got = {}
    for r in smallest_free_positions(df, "user_id", "pos", 59, 5, chunk=7).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["pos"]))
    for u, ps in taken.items():
        if not ps:
            continue
        want = [p for p in range(1, 60) if p not in ps][:5]
        assert [p for _, p in sorted(got.get(u, []))] == want


def test_unseen_categories_skip_keep_error(spark):
    from shelfwise.plans import regression
    cols = "user_id BIGINT, isbn STRING, rating INT, age INT, city STRING, state STRING, country STRING, " \
           "title STRING, author STRING, year INT, publisher STRING"
    # Made-up feature rows: two titles in training, a third one only in test.
    train = spark.createDataFrame([(1, "A", 8, 30, "c", "s", "usa", "t1", "a", 1990, "p"),
                                   (2, "B", 6, 40, "c", "s", "usa", "t2", "a", 1991, "p")], cols)
    test = spark.createDataFrame([(3, "C", 7, 50, "c", "s", "usa", "t3", "a", 1992, "p"),
                                  (4, "A", 9, 20, "c", "s", "usa", "t1", "a", 1990, "p")], cols)
    assert regression.FeatureEncoder(train).transform(test).count() == 1
    kept = regression.FeatureEncoder(train, invalid="keep").transform(test).orderBy("user_id").collect()
    assert [r["codes"] for r in kept] == [[0, -1, 0, 0, 0, 1, 1], [0, 0, 0, 0, 0, 0, 0]]
    with pytest.raises(ValueError, match="1 rows"):
        regression.FeatureEncoder(train, invalid="error").transform(test)


def test_keep_and_drop_matching(spark):
    ratings = spark.createDataFrame([(1, "A", 5), (1, "A", 5), (2, "B", 3), (3, "Z", 4)], BOOK_RATINGS)
    books = spark.createDataFrame([_book("A"), _book("B")], BOOKS)
    assert relational.keep_matching(books, ratings, "isbn").count() == 2      # no duplicates from repeats
    assert relational.drop_matching(ratings, books, "isbn").count() == 1


def test_years_are_decimal_numbers(spark):
    from shelfwise.functions.columns import whole_int
    texts = ["1998", " 1998.0 ", "1998d", "0x7p1", "1.998e3", "1998.5", "unknown", "", None, "-3", "NaN", "99999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "year_raw STRING").select(whole_int("year_raw")).collect()
    assert [r[0] for r in rows] == [1998, 1998, None, None, 1998, None, None, None, None, -3, None, None]
