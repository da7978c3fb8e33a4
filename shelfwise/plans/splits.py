"""Repeatable train/test splits and dense integer codes for factorization.

A row's split is a function of its key alone (an md5 bucket), so it never
depends on row order, partitioning or a random generator's state, repeats of a
key share a split, and the same split can be recomputed in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import split_bucket
from ..operators.ranking import dense_codes


def with_split(df: DataFrame, keys, test_share: int, seed: str = "1",
               test_low: bool = True) -> DataFrame:
    """Add ``split``: 'test' for buckets below ``test_share`` (percent), else 'train'.

    With ``test_low=False`` the low buckets are 'train' instead (census layout,
    where the first 70 buckets train).
    """
    bucket = split_bucket(seed, *keys)
    low, high = ("test", "train") if test_low else ("train", "test")
    return df.withColumn("split", F.when(bucket < test_share, low).otherwise(high))


def rating_split(clean: DataFrame, test_share: int = 20, seed: str = "1") -> DataFrame:
    """80/20 split of clean ratings keyed on (user_id, isbn)."""
    return with_split(clean, ["user_id", "isbn"], test_share, seed)


def nested_split(df: DataFrame, sample_share: int = 20, test_share: int = 20,
                 outer_seed: str = "1", inner_seed: str = "2") -> DataFrame:
    """Keep a ``sample_share``% sample by one bucket, then split it by a second.

    Each level has its own seed, so the inner split is independent of the sample.
    """
    sampled = df.where(split_bucket(outer_seed, "user_id", "isbn") < sample_share)
    return with_split(sampled, ["user_id", "isbn"], test_share, inner_seed)


def reader_codes(clean: DataFrame) -> DataFrame:
    """One-to-one INT codes 0..n-1 for the readers of the clean ratings."""
    return dense_codes(clean, "user_id")


def isbn_codes(clean: DataFrame) -> DataFrame:
    """One-to-one INT codes 0..n-1 for the books of the clean ratings."""
    return dense_codes(clean, "isbn")


HASHED_CODES = 100_000_000


def hashed_isbn_codes(*tables: DataFrame) -> DataFrame:
    """A code below ``HASHED_CODES`` for every isbn in the tables, from its text alone.

    Unlike dense codes these never change as books are added, but isbns may share one:
    ``n_isbns`` says how many do.  So check it before such a code stands for a book.
    """
    isbns = reduce(DataFrame.union, [t.select("isbn") for t in tables]).where("isbn IS NOT NULL").distinct()
    code = F.conv(F.substring(F.md5("isbn"), 1, 8), 16, 10).cast("bigint") % HASHED_CODES
    return (isbns.withColumn("code", code.cast("int"))
                 .withColumn("n_isbns", F.count("*").over(Window.partitionBy("code"))))


# Expected results as DuckDB SQL -------------------------------------------------

def bucket_sql(seed: str, *keys: str) -> str:
    text = " || '|' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT) % 100)"


def rating_split_sql(clean_sql: str) -> str:
    return f"""
        SELECT user_id, isbn, rating,
               CASE WHEN {bucket_sql('1', 'user_id', 'isbn')} < 20 THEN 'test' ELSE 'train' END AS split
        FROM ({clean_sql}) c
    """


def nested_rating_split_sql(feature_sql: str) -> str:
    return f"""
        SELECT user_id, isbn, rating,
               CASE WHEN {bucket_sql('2', 'user_id', 'isbn')} < 20 THEN 'test' ELSE 'train' END AS split
        FROM ({feature_sql}) f
        WHERE {bucket_sql('1', 'user_id', 'isbn')} < 20
    """


def _clean_sqls():
    from .cleaning import CLEAN_RATINGS_SQL, RATING_FEATURE_TABLE_SQL
    return CLEAN_RATINGS_SQL, RATING_FEATURE_TABLE_SQL


RATING_SPLIT_SQL = rating_split_sql(_clean_sqls()[0])
NESTED_RATING_SPLIT_SQL = nested_rating_split_sql(_clean_sqls()[1])


STABLE_ISBN_CODES_SQL = f"""
    WITH i AS (SELECT isbn FROM books UNION SELECT isbn FROM book_ratings),
    c AS (SELECT isbn, CAST(CAST(('0x' || substr(md5(isbn), 1, 8)) AS BIGINT) % {HASHED_CODES} AS INTEGER) AS code
          FROM i WHERE isbn IS NOT NULL)
    SELECT isbn, code, COUNT(*) OVER (PARTITION BY code) AS n_isbns FROM c
"""
