"""Physical-plan checks: work stays in the JVM and filters reach the scans."""

import pytest

from shelfwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

LAZY_JOBS = [
    "parse_locations", "explicit_ratings", "cast_book_years", "clean_ratings", "clean_readers",
    "clean_books", "rating_feature_table", "row_counts", "null_counts", "distinct_counts",
    "ratings_per_reader", "most_active_readers", "book_mean_rating", "rating_distribution",
    "rating_quartiles", "first_rows", "last_rows", "blank_state_count", "readers_per_country",
    "top_books_per_country", "publisher_rating_summary", "age_band_rating_stats",
    "duplicate_rating_report", "orphan_rating_report", "sql_top_books", "rating_split",
    "nested_rating_split", "item_mean_baseline_rmse", "per_book_mse", "baseline_macro_mse",
    "baseline_top_five_unread", "cold_start_recommendations", "reading_history", "unseen_book_counts", "census_model_input",
    "census_split", "income_rate_by_group", "approx_distinct_readers_per_book",
    "approx_rating_quantiles", "late_arrival_summary", "reader_activity_bands",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_rating_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.explicit_ratings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(rating), Not(EqualTo(rating,0))]" in plan


def test_top_n_limits_before_shuffle(spark, small_dir):
    plan = jobs.top_books_per_country(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
