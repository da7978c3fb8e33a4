"""Editions of one work: books listed under several isbns, with their ratings pooled.

Two books are editions of one work when title and author match.  Titles match whatever
their case and spacing, with ``&amp;`` read as ``&``.  Authors match when they share the last
name and the first initial, so "K. Lomer" and "KALO LOMER" are one.  A book without a
title or an author is a work of its own.  A work goes by its smallest isbn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import explicit_ratings

WORK_KEY = ["work_title", "last_name", "initial"]


def _plain(text: Column) -> Column:
    """Lower case, no spaces at the ends, single ones between words."""
    return F.trim(F.regexp_replace(F.lower(text), " +", " "))


def work_keys(books: DataFrame) -> DataFrame:
    """isbn and title with ``WORK_KEY``, equal for editions of one work and for no other books."""
    title = _plain(F.regexp_replace(F.lower("title"), "&amp;", "&"))
    author = _plain(F.col("author"))
    # A work of its own has no title in its key, but its isbn in place of the name.
    known = (title != "") & (author != "")
    return books.select("isbn", "title",
                        F.when(known, title).otherwise("").alias("work_title"),
                        F.when(known, F.substring_index(author, " ", -1)).otherwise(F.col("isbn")).alias("last_name"),
                        F.when(known, F.substring(author, 1, 1)).otherwise("").alias("initial"))


def works(books: DataFrame) -> DataFrame:
    """One row per work: ``WORK_KEY``, work_isbn, the title of that book, and n_editions."""
    return (work_keys(books).groupBy(*WORK_KEY)
            .agg(F.min(F.struct("isbn", "title")).alias("first"), F.count("*").alias("n_editions"))
            .select(*WORK_KEY, F.col("first.isbn").alias("work_isbn"), "first.title", "n_editions"))


def editions(books: DataFrame, works: DataFrame) -> DataFrame:
    """The work_isbn of every isbn."""
    return work_keys(books).drop("title").join(works, WORK_KEY).select("isbn", "work_isbn")


def pooled_ratings(works: DataFrame, editions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each work with the explicit ratings of all its editions.

    Ratings are added up per reader and book before they meet the editions, and per reader
    and work before readers are counted, so a bestseller is spread over its readers.
    """
    per_book = explicit_ratings(ratings).groupBy("isbn", "user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    per_reader = per_book.join(editions, "isbn").groupBy("work_isbn", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    pooled = per_reader.groupBy("work_isbn").agg(F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_readers"),
                                                 (F.sum("total") / F.sum("n")).alias("mean_rating"))
    return (works.join(pooled, "work_isbn", "left").na.fill(0, ["n_ratings", "n_readers"])
                 .select("work_isbn", "title", "n_editions", "n_ratings", "n_readers", "mean_rating"))


# Expected results as DuckDB SQL, over views books and book_ratings -----------------

EDITIONS_SQL = """
    WITH plain AS (
        SELECT isbn, trim(regexp_replace(replace(lower(title), '&amp;', '&'), ' +', ' ', 'g')) AS t,
               trim(regexp_replace(lower(author), ' +', ' ', 'g')) AS a
        FROM books),
    keyed AS (
        SELECT isbn, CASE WHEN t <> '' AND a <> '' THEN [t, string_split(a, ' ')[-1], substring(a, 1, 1)] ELSE [isbn] END AS work
        FROM plain)
    SELECT isbn, MIN(isbn) OVER (PARTITION BY work) AS work_isbn FROM keyed
"""

WORKS_SQL = f"""
    WITH editions AS ({EDITIONS_SQL}),
    sizes AS (SELECT work_isbn, COUNT(*) AS n_editions FROM editions GROUP BY work_isbn),
    pooled AS (
        SELECT work_isbn, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_readers, AVG(rating) AS mean_rating
        FROM book_ratings JOIN editions USING (isbn) WHERE rating <> 0 GROUP BY work_isbn)
    SELECT s.work_isbn, b.title, s.n_editions, COALESCE(p.n_ratings, 0) AS n_ratings,
           COALESCE(p.n_readers, 0) AS n_readers, p.mean_rating
    FROM sizes s JOIN books b ON b.isbn = s.work_isbn LEFT JOIN pooled p ON p.work_isbn = s.work_isbn
"""
