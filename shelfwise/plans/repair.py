"""Repair of the rating dump: misspelt isbns mended, repeated pairs settled, the rest set aside.

An isbn that the catalogue lacks is mended when the catalogue has it in upper case and
without spaces around it.  A reader's rows for one book become one rating: the explicit
one if all explicit ones agree, else 0 if only implicit ones are known.  The dump has no
order, so explicit ratings that disagree cannot be settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "repaired_isbn"]


def match_catalogue(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """All rating rows with ``repaired_isbn``, and a ``reason`` where reader or book is unknown.

    Books are grouped by their isbn in plain spelling, so one join finds both exact and mended ones.
    """
    plain = F.upper(F.trim("isbn"))
    spellings = books.groupBy(plain.alias("plain")).agg(F.collect_set("isbn").alias("spellings"))
    known_readers = readers.select("user_id").distinct().withColumn("known_reader", F.lit(True))
    rows = (ratings.select("user_id", "isbn", "rating", plain.alias("plain"))
                   .join(spellings, "plain", "left").join(known_readers, "user_id", "left"))
    repaired = (F.when(F.array_contains("spellings", F.col("isbn")), F.col("isbn"))
                 .when(F.array_contains("spellings", F.col("plain")), F.col("plain")))
    no_reader, no_book = F.col("known_reader").isNull(), F.col("repaired_isbn").isNull()
    reason = (F.when(no_reader & no_book, "unknown_reader_and_book").when(no_reader, "unknown_reader").when(no_book, "unknown_book"))
    return rows.withColumn("repaired_isbn", repaired).select("user_id", "isbn", "rating", "repaired_isbn", reason.alias("reason"))


def settle_pairs(matched: DataFrame) -> DataFrame:
    """One row per known reader and book: its rating, or the ``reason`` why it has none."""
    explicit = F.when(F.col("rating") != 0, F.col("rating"))
    pairs = matched.where("reason IS NULL").groupBy(*PAIR).agg(
        F.min(explicit).alias("lowest"), F.max(explicit).alias("highest"), F.max("rating").alias("known"),
        F.count("*").alias("n_rows"), F.count_if(F.col("isbn") != F.col("repaired_isbn")).alias("n_repaired"))
    reason = F.when(F.col("lowest") != F.col("highest"), "conflicting_ratings").when(F.col("known").isNull(), "no_rating")
    return pairs.select(*PAIR, F.coalesce("lowest", F.lit(0)).alias("rating"), "n_rows", "n_repaired", reason.alias("reason"))


def repaired_ratings(pairs: DataFrame) -> DataFrame:
    return pairs.where("reason IS NULL").select("user_id", F.col("repaired_isbn").alias("isbn"), "rating", "n_rows", "n_repaired")


def quarantined_rows(matched: DataFrame, pairs: DataFrame) -> DataFrame:
    """The dump's rows behind no repaired rating, unchanged, with the reason."""
    unsettled = pairs.where("reason IS NOT NULL").select(*PAIR, "reason")
    return (matched.where("reason IS NOT NULL").select("user_id", "isbn", "rating", "reason")
                   .union(matched.drop("reason").join(unsettled, PAIR).select("user_id", "isbn", "rating", "reason")))


# Expected results as DuckDB SQL, over views readers, books and book_ratings ---------

REPAIRED_RATINGS_SQL = """
    WITH matched AS (
        SELECT r.user_id, r.isbn AS dumped, COALESCE(b.isbn, m.isbn) AS isbn, r.rating
        FROM book_ratings r LEFT JOIN books b ON b.isbn = r.isbn LEFT JOIN books m ON m.isbn = upper(trim(r.isbn))
        WHERE r.user_id IN (SELECT user_id FROM readers))
    SELECT user_id, isbn, MAX(rating) AS rating, COUNT(*) AS n_rows, COUNT(*) FILTER (dumped <> isbn) AS n_repaired
    FROM matched WHERE isbn IS NOT NULL
    GROUP BY user_id, isbn
    HAVING COUNT(rating) > 0 AND COUNT(DISTINCT rating) FILTER (rating <> 0) <= 1
"""
