import os

import pytest
from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.plans import cleaning

CASES = [
    ("parse_locations", cleaning.PARSE_LOCATIONS_SQL),
    ("explicit_ratings", cleaning.EXPLICIT_RATINGS_SQL),
    ("cast_book_years", cleaning.CAST_BOOK_YEARS_SQL),
    ("clean_ratings", cleaning.CLEAN_RATINGS_SQL),
    ("clean_readers", cleaning.CLEAN_READERS_SQL),
    ("clean_books", cleaning.CLEAN_BOOKS_SQL),
    ("rating_feature_table", cleaning.RATING_FEATURE_TABLE_SQL),
    ("refresh_clean_tables", cleaning.REFRESHED_RATINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)
