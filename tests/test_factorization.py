import time

import numpy as np
import pytest
from duck_sql import assert_same, duck
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import regression


@pytest.fixture(scope="module")
def recs(spark, small_dir):
    return jobs.recommend_all_readers(spark, small_dir).collect()


def test_recommendations_exclude_rated_books(spark, small_dir, recs):
    rated = {(r["user_id"], r["isbn"]) for r in jobs.clean_ratings(spark, small_dir).collect()}
    assert recs and not any((r["user_id"], r["isbn"]) in rated for r in recs)


def test_recommendation_counts_order_and_sign(spark, small_dir, recs):
    clean = jobs.clean_ratings(spark, small_dir).collect()
    n_books = jobs.clean_books(spark, small_dir).count()
    rated = {}
    for r in clean:
        rated.setdefault(r["user_id"], set()).add(r["isbn"])
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == set(rated)
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(5, n_books - len(rated[user]))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert all(r["score"] >= 0 for r in rows)


def test_factors_reproduce_scores(spark, small_dir, recs):
    factors = {(r["kind"], r["id"]): r["factors"] for r in jobs.als_factor_export(spark, small_dir).collect()}
    clean = jobs.clean_ratings(spark, small_dir).collect()
    assert {k for k in factors if k[0] == "reader"} == {("reader", str(r["user_id"])) for r in clean}
    assert {k for k in factors if k[0] == "book"} == {("book", r["isbn"]) for r in clean}
    assert all(min(v) >= 0 and len(v) == 32 for v in factors.values())
    for r in recs[:50]:
        dot = sum(a * b for a, b in zip(factors[("reader", str(r["user_id"]))], factors[("book", r["isbn"])]))
        assert dot == pytest.approx(r["score"], rel=1e-4, abs=1e-4)


def test_roundtrip_scores_equal(spark, small_dir):
    rows = jobs.als_model_roundtrip(spark, small_dir).collect()
    pairs = jobs.clean_ratings(spark, small_dir).select("user_id", "isbn").distinct().count()
    assert len(rows) == pairs
    assert all(r["score_saved"] == r["score_loaded"] for r in rows)


@pytest.mark.parametrize("name,sql", [
    ("index_rating_categories", regression.INDEX_RATING_CATEGORIES_SQL),
    ("rating_label_index", regression.RATING_LABEL_INDEX_SQL),
])
def test_indexes_match_duckdb_sql(spark, medium_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, medium_dir), duck(medium_dir), sql)


def test_holdout_counts_are_exact(spark, small_dir):
    split = {r["split"]: r["count"] for r in jobs.rating_split(spark, small_dir).groupBy("split").count().collect()}
    row = jobs.als_holdout_rmse(spark, small_dir).first()
    assert (row["n_train"], row["n_test"]) == (split["train"], split["test"]) and row["n_scored"] <= row["n_test"]


@pytest.mark.parametrize("job", ["forest_rating_regression", "boosted_rating_regression"])
def test_tree_regressors_report_exact_counts(spark, medium_dir, job):
    split = jobs.nested_rating_split(spark, medium_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    row = getattr(jobs, job)(spark, medium_dir).first()
    assert (row["n_train"], row["n_test"]) == (counts["train"], counts["test"])
    assert 0 < row["n_scored"] <= row["n_test"]


def test_compare_rating_models_shares_rows(spark, medium_dir):
    rows = jobs.compare_rating_models(spark, medium_dir).collect()
    assert sorted(r["model"] for r in rows) == ["als", "baseline", "boosted", "forest"]
    assert len({(r["n_test"], r["n_common"]) for r in rows}) == 1
    split = jobs.rating_split(spark, medium_dir)
    features = jobs.rating_feature_table(spark, medium_dir)
    from shelfwise.plans import splits
    n_test = splits.rating_split(features).where(F.col("split") == "test").count()
    assert rows[0]["n_test"] == n_test and split is not None


def test_indexed_label_option(spark, medium_dir):
    from shelfwise.plans import splits
    split = splits.nested_split(jobs.rating_feature_table(spark, medium_dir))
    row = regression.regression_summary(spark, split, "boosted", label="indexed").first()
    assert row["n_scored"] > 0 and row["rmse"] >= 0
