import os

import pytest
from duck_sql import duck

from shelfwise import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_readers_error_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["isbn"]: r["readers_est"] for r in jobs.approx_distinct_readers_per_book(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT isbn, COUNT(DISTINCT user_id) FROM book_ratings WHERE rating <> 0 GROUP BY isbn").fetchall())
    assert set(got) == set(exact)
    within5 = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert within5 >= 0.99 * len(exact)
    for k, v in exact.items():
        # Books with fewer than 20 readers may be off by one; larger ones by 15%.
        assert abs(got[k] - v) <= (1 if v < 20 else 0.15 * v)


def test_quantiles_rank_error(spark, medium_dir):
    values = sorted(r[0] for r in duck(medium_dir).execute(
        "SELECT rating FROM book_ratings WHERE rating <> 0").fetchall())
    n = len(values)
    for r in jobs.approx_rating_quantiles(spark, medium_dir).collect():
        lo = values.index(r["value"])
        hi = n - 1 - values[::-1].index(r["value"])
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert r["value"] == int(r["value"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_books_thresholds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["isbn"]: r["est_count"] for r in jobs.approx_frequent_books(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT isbn, COUNT(*) FROM book_ratings WHERE rating <> 0 GROUP BY isbn").fetchall())
    n = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.005 * n} <= set(got)
    assert not {k for k in got if exact[k] < 0.0025 * n}
    assert all(abs(got[k] - exact[k]) <= 0.0025 * n for k in got)
