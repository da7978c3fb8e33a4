"""Declared schemas of the raw inputs and a loader for a folder of Parquet tables.

Every job reads its inputs through ``load``, so column types never depend on
inference: ids stay 64-bit, an ISBN stays text (inference would read ``0012``
as ``12``), timestamps are instants in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

BOOKS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year_raw", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_url_s", T.StringType()),
    T.StructField("image_url_m", T.StringType()),
    T.StructField("image_url_l", T.StringType()),
])

BOOK_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

RATING_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CENSUS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_years", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()),
    T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("income", T.StringType()),
])

WANTED_READERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
])

SCHEMAS = {
    "readers": READERS,
    "books": BOOKS,
    "book_ratings": BOOK_RATINGS,
    "rating_feed": RATING_FEED,
    "census": CENSUS,
    "wanted_readers": WANTED_READERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).readers``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
