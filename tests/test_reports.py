import os

import pytest
from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.plans import reports

CASES = [
    ("row_counts", reports.ROW_COUNTS_SQL),
    ("null_counts", reports.NULL_COUNTS_SQL),
    ("distinct_counts", reports.DISTINCT_COUNTS_SQL),
    ("ratings_per_reader", reports.RATINGS_PER_READER_SQL),
    ("most_active_readers", reports.MOST_ACTIVE_READERS_SQL),
    ("book_mean_rating", reports.BOOK_MEAN_RATING_SQL),
    ("rating_distribution", reports.RATING_DISTRIBUTION_SQL),
    ("rating_quartiles", reports.RATING_QUARTILES_SQL),
    ("first_rows", reports.FIRST_ROWS_SQL),
    ("last_rows", reports.LAST_ROWS_SQL),
    ("blank_state_count", reports.BLANK_STATE_COUNT_SQL),
    ("readers_per_country", reports.READERS_PER_COUNTRY_SQL),
    ("top_books_per_country", reports.TOP_BOOKS_PER_COUNTRY_SQL),
    ("publisher_rating_summary", reports.PUBLISHER_RATING_SUMMARY_SQL),
    ("age_band_rating_stats", reports.AGE_BAND_RATING_STATS_SQL),
    ("duplicate_rating_report", reports.DUPLICATE_RATING_REPORT_SQL),
    ("orphan_rating_report", reports.ORPHAN_RATING_REPORT_SQL),
    ("sql_top_books", reports.SQL_TOP_BOOKS_SQL),
    ("reader_activity_bands", reports.READER_ACTIVITY_BANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_duplicate_report_deals_pairs_out_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "PAIRS_PER_TASK", 10)
    ratings = spark.createDataFrame([(i % 150, "a", i % 3) for i in range(200)], "user_id BIGINT, isbn STRING, rating INT")
    report = reports.duplicate_rating_report(ratings)
    assert report.rdd.getNumPartitions() == 20
    assert {r["user_id"] for r in report.collect()} == set(range(50))
