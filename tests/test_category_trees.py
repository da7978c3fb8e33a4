"""Trees on category numbers against Spark's own trees on real one-hot columns."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor

from shelfwise.operators import category_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up ratings that depend on a title, a city and an age."""
    draw = random.Random(4)
    data = []
    for i in range(900):
        title, city, age = int(draw.paretovariate(0.6)) % 40, draw.randrange(12), draw.randrange(20)
        label = 5 + 2.3 * (title == 1) - 1.7 * (title == 3) + 1.1 * (city == 4) * (age > 11) + 0.05 * age + draw.gauss(0, 1)
        data.append(([title, city, age], title, city, float(age), label, i))
    return spark.createDataFrame(data, "codes ARRAY<INT>, title INT, city INT, age DOUBLE, label DOUBLE, key BIGINT").repartition(5).persist()


@pytest.fixture(scope="module")
def one_hot(rows):
    encoded = OneHotEncoder(inputCols=["title", "city"], outputCols=["t", "c"], dropLast=False).fit(rows).transform(rows)
    return VectorAssembler(inputCols=["t", "c", "age"], outputCol="features").transform(encoded)


def both(one_hot, fitted, model):
    scored = fitted.transform(one_hot).withColumn("ours", category_trees.prediction(model)).select("prediction", "ours").collect()
    return np.array(scored).T


def test_one_tree_equals_sparks(rows, one_hot):
    theirs, ours = both(one_hot, DecisionTreeRegressor(maxDepth=5).fit(one_hot), category_trees.grow(rows, [19], 1, 5, 2))
    assert np.allclose(theirs, ours)


def test_boosted_trees_equal_sparks(rows, one_hot):
    fitted = GBTRegressor(maxIter=4, stepSize=0.1, maxDepth=3).fit(one_hot)
    theirs, ours = both(one_hot, fitted, category_trees.boosted(rows, [19], 2, n=4, depth=3))
    assert np.allclose(theirs, ours)


def test_forest_learns_and_repeats(rows):
    first, again = (category_trees.forest(part, [19], 2, n=30) for part in (rows, rows.repartition(3)))
    label, a, b = np.array(rows.select("label", category_trees.prediction(first), category_trees.prediction(again)).collect()).T
    assert np.allclose(a, b) and len({tuple(tree) for tree in first.col}) > 10
    assert np.mean((a - label) ** 2) < 0.8 * label.var()


def test_draws_go_on_from_those_of_the_nodes():
    codes = np.arange(-1, 50)
    whole = category_trees.scrambled(7, 12, 3, codes)
    assert np.array_equal(whole, category_trees.scrambled(3, codes, begun=category_trees.scrambled(7, 12)))


def test_rows_that_cannot_be_split(rows):
    same = rows.limit(3).selectExpr("array(1, 1, 0) AS codes", "4D AS label", "key")
    assert category_trees.boosted(same, [1], 2).predict(np.array([[1, 1, 0], [9, -1, 5]])).tolist() == [4.0, 4.0]
