import os

import pytest
from shelfwise.plans import editions, repair
from shelfwise.sources.tables import BOOK_RATINGS, BOOKS, READERS


def _books(spark, *rows):
    return spark.createDataFrame([(isbn, title, author, "1990", "p", "s", "m", "l") for isbn, title, author in rows], BOOKS)


def test_repair_rules(spark):
    # Made-up rows: spellings of the isbns "1X" and "2", and ratings that agree or not.
    readers = spark.createDataFrame([(1, "l", 1), (2, "l", 1)], READERS)
    books = _books(spark, ("1X", "t", "a"), ("2", "t", "a"), ("3x", "t", "a"), ("3X", "t", "a"))
    ratings = spark.createDataFrame([
        (1, "1X", 0), (1, "1x ", 7), (1, " 1X", 7), (1, "1X", None),   # settled at 7
        (2, "1X", 5), (2, "1x", 6), (2, "1X", 0),                      # explicit ratings disagree
        (1, "2", 0), (1, "2", None),                                   # implicit only
        (2, "2", None),                                                # no rating at all
        (1, "3x", 4), (1, "3X", 9),                                    # both spellings are books
        (9, "2", 3), (1, "no", 3), (9, "no", 3),
    ], BOOK_RATINGS)
    matched = repair.match_catalogue(ratings, readers, books)
    pairs = repair.settle_pairs(matched)
    assert sorted(map(tuple, repair.repaired_ratings(pairs).collect())) == [
        (1, "1X", 7, 4, 2), (1, "2", 0, 2, 0), (1, "3X", 9, 1, 0), (1, "3x", 4, 1, 0)]
    assert sorted(map(str, map(tuple, repair.quarantined_rows(matched, pairs).collect()))) == sorted(map(str, [
        (2, "1X", 5, "conflicting_ratings"), (2, "1x", 6, "conflicting_ratings"), (2, "1X", 0, "conflicting_ratings"),
        (2, "2", None, "no_rating"), (9, "2", 3, "unknown_reader"), (1, "no", 3, "unknown_book"),
        (9, "no", 3, "unknown_reader_and_book")]))


def test_edition_rules(spark):
    # Made-up titles and names.
    books = _books(spark, ("5", "Salt  &amp; Ash ", "K. Lomer"), ("4", "salt & ash", "KALO  LOMER"), ("6", "Salt & Ash", "Kalo Lomer"),
                   ("7", "Salt & Ash", "Bea Lomer"), ("8", "Salt & Ash", None), ("9", "Salt & Ash", " "),
                   ("a", " ", "Kalo Lomer"), ("b", " ", "Kalo Lomer"), ("c", "Sált & Ash", "Kalo Lomer"))
    ratings = spark.createDataFrame([(1, "4", 8), (1, "5", 4), (1, "5", 4), (2, "6", 0), (3, "6", None), (2, "7", 3)], BOOK_RATINGS)
    works = editions.works(books)
    rows = {r["work_isbn"]: tuple(r)[1:] for r in editions.pooled_ratings(works, editions.editions(books, works), ratings).collect()}
    assert rows.pop("4") == ("salt & ash", 3, 3, 1, 16 / 3)
    assert rows.pop("7") == ("Salt & Ash", 1, 1, 1, 3.0)
    assert set(rows) == set("89abc") and all(r[1:] == (1, 0, 0, None) for r in rows.values())
