import os

import numpy as np
import pytest
from duck_sql import duck
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import cleaning, evaluation, similar


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hit_rates(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = {r["recommender"]: r for r in jobs.recommendation_hit_rates(spark, d).collect()}
    want = {row[0]: row for row in duck(d).execute(evaluation.EXACT_HIT_RATES_SQL).fetchall()}
    assert set(rows) == {"popular", "mean", "factors"}
    for name in want:
        assert tuple(rows[name]) == want[name]
    assert tuple(rows["factors"])[1:3] == want["mean"][1:3]
    assert 0 <= rows["factors"]["n_hits"] <= rows["factors"]["n_held_out"]


def test_hit_rates_without_held_out_pairs(spark):
    split = spark.createDataFrame([(1, "a", 5, "train"), (2, "b", 5, "test")],
                                  "user_id BIGINT, isbn STRING, rating INT, split STRING")
    assert {tuple(r) for r in evaluation.hit_rates(spark, split).collect()} == {
        (name, 0, 0, 0, None) for name in ["popular", "mean", "factors"]}


def test_similar_books_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(similar, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    # Three tiles of books that all have readers; one reader has rated every book.
    n_books = 2 * similar.TILE + 100
    rated = {(0, b) for b in range(n_books)} | {(1 + int(u), b) for b in range(n_books) for u in rng.integers(0, 90, 3)}
    isbn = [f"{b:05d}" for b in range(n_books)]
    clean = spark.createDataFrame([(u, isbn[b], 5) for u, b in rated], "user_id BIGINT, isbn STRING, rating INT")
    books = spark.createDataFrame([(i, f"title {i}") for i in isbn], "isbn STRING, title STRING")
    got = {}
    for r in similar.similar_books(clean, books).orderBy("isbn", "rank").collect():
        got.setdefault(r["isbn"], []).append((r["similar_isbn"], r["n_common"]))
    seen = np.zeros((91, n_books), int)
    for u, b in rated:
        seen[u, b] = 1
    common, sizes = seen.T @ seen, seen.sum(axis=0)
    for b in range(0, n_books, 7):
        near = sorted((-common[b, o] ** 2 / sizes[o], isbn[o], common[b, o])
                      for o in range(n_books) if o != b and common[b, o] >= 2)
        assert got.get(isbn[b], []) == [(i, n) for _, i, n in near[:5]]


def test_similar_books_of_active_readers(spark, monkeypatch):
    monkeypatch.setattr(similar, "MANY", 40)
    rng = np.random.default_rng(4)
    # Four active readers share most books; forty others rated a few each.
    n_books = 300
    seen = np.zeros((44, n_books), int)
    seen[:4] = rng.random((4, n_books)) < [[1.0], [0.6], [0.5], [0.3]]
    for u in range(4, 44):
        seen[u, rng.integers(0, n_books, 12)] = 1
    isbn = [f"{b:05d}" for b in range(n_books)]
    clean = spark.createDataFrame([(int(u), isbn[b], 5) for u, b in zip(*np.nonzero(seen))], "user_id BIGINT, isbn STRING, rating INT")
    books = spark.createDataFrame([(i, f"title {i}") for i in isbn], "isbn STRING, title STRING")
    got = {}
    for r in similar.similar_books(clean, books).orderBy("isbn", "rank").collect():
        got.setdefault(r["isbn"], []).append((r["similar_isbn"], r["n_common"]))
    common, sizes = seen.T @ seen, seen.sum(axis=0)
    for b in range(n_books):
        near = sorted((-common[b, o] ** 2 / sizes[o], isbn[o], common[b, o])
                      for o in range(n_books) if o != b and common[b, o] >= 2)
        assert got.get(isbn[b], []) == [(i, n) for _, i, n in near[:5]]


def test_one_active_reader_costs_no_pair_of_tiles(spark, monkeypatch):
    active = spark.createDataFrame([(b, 2, [7]) for b in range(100)], "book BIGINT, n_readers BIGINT, active ARRAY<BIGINT>")
    assert similar.shared_by_active(active, 5).count() == 0
    monkeypatch.setattr(similar, "TILE", 8)
    # A hundred books with the same two active readers: six stand for all, in one tile.
    alike = active.withColumn("active", F.array(F.lit(7), F.lit(8)).cast("array<bigint>"))
    pairs = {}
    for r in similar.shared_by_active(alike, 5).collect():
        pairs.setdefault(r["book"], set()).add(r["similar"])
    assert pairs == {b: set(range(6)) - {b} for b in range(100)}


def test_feed_replaces_dump_rows(spark):
    ratings = spark.createDataFrame([(1, "a", 3), (1, "a", 4), (2, "a", 5), (3, "a", None)],
                                    "user_id BIGINT, isbn STRING, rating INT")
    events = [(10, 1, "a", 7, 100), (11, 1, "a", 8, 100), (12, 1, "a", 0, 200), (9, 1, "a", 2, 50), (9, 1, "a", 2, 50),
              (13, 2, "a", 0, 10), (14, 4, "a", 6, 10)]
    feed = spark.createDataFrame(events, "feed_id BIGINT, user_id BIGINT, isbn STRING, rating INT, rated_at BIGINT")
    assert {tuple(r) for r in cleaning.merge_feed(ratings, feed).collect()} == {
        (1, "a", 8, "feed"), (2, "a", 5, "dump"), (3, "a", None, "dump"), (4, "a", 6, "feed")}
