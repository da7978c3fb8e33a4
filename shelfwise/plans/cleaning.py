"""Cleaning of the raw reader, book and rating dumps into three consistent tables.

Rules (kept from the original workload on purpose):

* a rating is explicit when it is not null and not 0;
* a book is usable when its publisher is not null;
* a reader is usable when location and age are not null and the location,
  split at commas, has a non-empty city starting with an ASCII letter and the
  third field equal to the chosen country (case matters; the third field, not
  the last, is the country);
* clean ratings are explicit ratings of usable readers and books; clean readers
  and books are the usable ones that keep at least one clean rating.

Pruning the three tables against each other step by step takes five passes;
four semi-joins give the same tables: filter readers and books by their own
predicates, semi-join ratings to both, then semi-join each back to the
surviving ratings.  The back joins use
the *distinct* keys of the clean ratings, which map-side aggregation collapses
before the shuffle, so one reader holding a tenth of all rows costs one row per
map task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import location_parts, starts_with_ascii_letter, whole_int
from ..operators.ranking import top_n_per_group
from ..operators.relational import drop_matching, keep_matching

COUNTRY = "usa"


def parse_locations(readers: DataFrame) -> DataFrame:
    """user_id with city, state and country parsed from location; nobody dropped."""
    parts = location_parts("location")
    return readers.select("user_id", parts["city"].alias("city"),
                          parts["state"].alias("state"), parts["country"].alias("country"))


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Drop implicit (0) and missing ratings; repeated rows stay."""
    return ratings.where(F.col("rating") != 0)


def cast_book_years(books: DataFrame) -> DataFrame:
    return books.select("isbn", "year_raw", whole_int("year_raw").alias("year"))


def usable_readers(readers: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Readers passing the location and age test, with the parsed location."""
    parts = location_parts("location")
    parsed = (readers.where(F.col("location").isNotNull() & F.col("age").isNotNull())
                     .select("user_id", "age", parts["city"].alias("city"),
                             parts["state"].alias("state"), parts["country"].alias("country")))
    return parsed.where((F.col("city") != "") & starts_with_ascii_letter("city")
                        & (F.col("country") == F.lit(country)))


def usable_books(books: DataFrame) -> DataFrame:
    return books.where(F.col("publisher").isNotNull())


def clean_ratings(readers: DataFrame, books: DataFrame, ratings: DataFrame,
                  country: str = COUNTRY) -> DataFrame:
    """Explicit ratings whose reader and book are both usable (exact isbn match).

    Columns that ``ratings`` has beside user_id, isbn and rating are kept.
    """
    ok_books = usable_books(books).select("isbn")
    ok_readers = usable_readers(readers, country).select("user_id")
    return (explicit_ratings(ratings)
            .join(ok_books, "isbn", "left_semi")
            .join(ok_readers, "user_id", "left_semi")
            .select(*ratings.columns))


def latest_per_pair(events: DataFrame) -> DataFrame:
    """One event per (user_id, isbn): the latest rated_at, ties to the larger feed_id."""
    return top_n_per_group(events, ["user_id", "isbn"], [F.col("rated_at").desc(), F.col("feed_id").desc()], 1,
                           rank_col="_place").drop("_place")


def merge_feed(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """The rating dump brought up to date: (user_id, isbn, rating, source).

    The latest explicit event of a reader and book replaces all dump rows of the pair,
    or is added when there are none.  Implicit events change nothing, and the order,
    delay or repetition of events does not matter.
    """
    current = latest_per_pair(explicit_ratings(feed)).select("user_id", "isbn", "rating", F.lit("feed").alias("source"))
    kept = drop_matching(ratings.select("user_id", "isbn", "rating"), current, ["user_id", "isbn"], dedupe=False)
    return kept.withColumn("source", F.lit("dump")).unionByName(current)


def clean_readers(readers: DataFrame, clean: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Usable readers with at least one clean rating (``clean`` = clean ratings)."""
    return (keep_matching(usable_readers(readers, country), clean, "user_id")
            .select("user_id", "age", "city", "state", "country"))


def clean_books(books: DataFrame, clean: DataFrame) -> DataFrame:
    """Usable books with at least one clean rating, raw columns unchanged."""
    return keep_matching(usable_books(books), clean, "isbn").select(*books.columns)


def clean_tables(readers: DataFrame, books: DataFrame, ratings: DataFrame,
                 country: str = COUNTRY) -> dict[str, DataFrame]:
    """The three clean tables, lazily; callers that reuse them should persist or write."""
    ratings_out = clean_ratings(readers, books, ratings, country)
    return {
        "clean_readers": clean_readers(readers, ratings_out, country),
        "clean_books": clean_books(books, ratings_out),
        "clean_ratings": ratings_out,
    }


def rating_feature_table(readers: DataFrame, books: DataFrame, ratings: DataFrame,
                         country: str = COUNTRY) -> DataFrame:
    """One complete row of reader and book attributes per clean rating.

    Joining clean ratings to the usable readers and books gives the same rows as
    joining to the clean tables (every clean rating's reader and book keep that
    rating), without the two back semi-joins.
    """
    clean = clean_ratings(readers, books, ratings, country)
    people = usable_readers(readers, country)
    items = usable_books(books).select("isbn", "title", "author", "publisher",
                                       whole_int("year_raw").alias("year"))
    table = (clean.join(items, "isbn").join(people, "user_id")
                  .select("user_id", "isbn", "rating", "age", "city", "state", "country",
                          "title", "author", "year", "publisher"))
    return table.na.drop().where(F.col("city") != "")


# Expected results as DuckDB SQL, over views readers, books, book_ratings --------

USABLE_READERS_SQL = """
    SELECT user_id, age, city, state, country
    FROM (SELECT user_id, age,
                 string_split(location, ',')[1] AS city,
                 trim(string_split(location, ',')[2]) AS state,
                 trim(string_split(location, ',')[3]) AS country
          FROM readers
          WHERE location IS NOT NULL AND age IS NOT NULL) p
    WHERE city <> '' AND regexp_matches(city, '^[A-Za-z]') AND country = 'usa'
"""

CLEAN_RATINGS_SQL = f"""
    SELECT r.user_id, r.isbn, r.rating
    FROM book_ratings r
    WHERE r.rating IS NOT NULL AND r.rating <> 0
      AND r.isbn IN (SELECT isbn FROM books WHERE publisher IS NOT NULL)
      AND r.user_id IN (SELECT user_id FROM ({USABLE_READERS_SQL}) u)
"""

REFRESHED_RATINGS_SQL = f"""
    WITH events AS (
        SELECT user_id, isbn, rating,
               ROW_NUMBER() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, feed_id DESC) AS n
        FROM rating_feed WHERE rating <> 0),
    merged AS (
        SELECT user_id, isbn, rating, 'feed' AS source FROM events WHERE n = 1
        UNION ALL
        SELECT user_id, isbn, rating, 'dump' FROM book_ratings r
        WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.user_id = r.user_id AND e.isbn = r.isbn))
    SELECT user_id, isbn, rating, source FROM merged
    WHERE rating IS NOT NULL AND rating <> 0
      AND isbn IN (SELECT isbn FROM books WHERE publisher IS NOT NULL)
      AND user_id IN (SELECT user_id FROM ({USABLE_READERS_SQL}) u)
"""

CLEAN_READERS_SQL = f"""
    SELECT u.user_id, u.age, u.city, u.state, u.country
    FROM ({USABLE_READERS_SQL}) u
    WHERE u.user_id IN (SELECT user_id FROM ({CLEAN_RATINGS_SQL}) c)
"""

CLEAN_BOOKS_SQL = f"""
    SELECT b.* FROM books b
    WHERE b.publisher IS NOT NULL
      AND b.isbn IN (SELECT isbn FROM ({CLEAN_RATINGS_SQL}) c)
"""

PARSE_LOCATIONS_SQL = """
    SELECT user_id,
           string_split(location, ',')[1] AS city,
           trim(string_split(location, ',')[2]) AS state,
           trim(string_split(location, ',')[3]) AS country
    FROM readers
"""

EXPLICIT_RATINGS_SQL = """
    SELECT user_id, isbn, rating FROM book_ratings WHERE rating <> 0
"""

WHOLE_YEAR_SQL = """
    CASE WHEN try_cast(trim(year_raw) AS DOUBLE) = floor(try_cast(trim(year_raw) AS DOUBLE))
          AND try_cast(trim(year_raw) AS DOUBLE) BETWEEN -2147483648 AND 2147483647
         THEN CAST(try_cast(trim(year_raw) AS DOUBLE) AS INTEGER) END
"""

CAST_BOOK_YEARS_SQL = f"""
    SELECT isbn, year_raw, {WHOLE_YEAR_SQL} AS year FROM books
"""

RATING_FEATURE_TABLE_SQL = f"""
    SELECT * FROM (
        SELECT c.user_id, c.isbn, c.rating, u.age, u.city, u.state, u.country,
               b.title, b.author, {WHOLE_YEAR_SQL} AS year, b.publisher
        FROM ({CLEAN_RATINGS_SQL}) c
        JOIN books b ON b.isbn = c.isbn
        JOIN ({USABLE_READERS_SQL}) u ON u.user_id = c.user_id) t
    WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND rating IS NOT NULL
      AND age IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
      AND country IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL
      AND year IS NOT NULL AND publisher IS NOT NULL AND city <> ''
"""
