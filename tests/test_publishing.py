import os

from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.plans import cleaning


def test_clean_dump_counts_and_rerun(spark, medium_dir):
    first = {r["table_name"]: r["n_rows"] for r in jobs.clean_book_dump(spark, medium_dir).collect()}
    con = duck(medium_dir)
    want = {
        "clean_ratings": con.execute(f"SELECT COUNT(*) FROM ({cleaning.CLEAN_RATINGS_SQL})").fetchall()[0][0],
        "clean_readers": con.execute(f"SELECT COUNT(*) FROM ({cleaning.CLEAN_READERS_SQL})").fetchall()[0][0],
        "clean_books": con.execute(f"SELECT COUNT(*) FROM ({cleaning.CLEAN_BOOKS_SQL})").fetchall()[0][0],
    }
    assert first == want
    again = {r["table_name"]: r["n_rows"] for r in jobs.clean_book_dump(spark, medium_dir).collect()}
    assert again == first


def test_csv_round_trip_equals_clean_books(spark, medium_dir):
    assert_same(jobs.write_clean_csv(spark, medium_dir), duck(medium_dir), cleaning.CLEAN_BOOKS_SQL)


def test_csv_round_trip_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(jobs.write_clean_csv(spark, odd), duck(odd), cleaning.CLEAN_BOOKS_SQL)
