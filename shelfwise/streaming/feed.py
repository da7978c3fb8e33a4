"""Structured Streaming jobs over the rating feed.

The feed is a folder of Parquet files read with a declared schema.  Every job
runs until it has caught up with the files present (``availableNow``) and can
be started again with the same checkpoint to take new files.

What a stream remembers is Spark's own state, kept by RocksDB on the executors'
disks and saved with the checkpoint: the feed_ids seen, so that redelivered events
count once, and the totals or latest rating per key.  There is no watermark.  No event
is ever too late: files may come in any order and at any delay, and an event counts in
the hour of its rated_at.  The price is that the state grows with the distinct events.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import cleaning
from ..sources.tables import RATING_FEED

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SORTED_FEED = T.StructType(RATING_FEED.fields + [T.StructField("reason", T.StringType())])
CLEAN_FEED = T.StructType([RATING_FEED[c] for c in ["feed_id", "user_id", "isbn", "rating", "rated_at"]])


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed's files in ``source``: a folder, or a pattern that matches files or folders."""
    reader = spark.readStream.schema(RATING_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def explicit_events(feed: DataFrame) -> DataFrame:
    """Events with a rating other than 0, each once however often it was delivered."""
    return feed.where(F.col("rating") != 0).dropDuplicates(["feed_id"])


def run_until_caught_up(writer, checkpoint: str, spark: SparkSession) -> None:
    """Start a stream with its state in RocksDB and wait until no new file is left."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)  # a stream keeps the settings that it started with
    query.awaitTermination()


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written so far; nothing if it has not met a file yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_events(events: DataFrame, out_root: str) -> DataFrame:
    """Write a stream's rows to Spark's Parquet sink, which takes each batch once; returns all of them."""
    path = f"{out_root}/events"
    run_until_caught_up(events.writeStream.format("parquet").option("path", path), f"{out_root}/checkpoint", events.sparkSession)
    return read_written(events.sparkSession, path, events.schema)


def current_values(totals: DataFrame, keys: list[str], out_root: str) -> DataFrame:
    """Follow a streaming aggregation; returns the newest row of every key.

    A batch writes the keys that it changed, with its id.  A batch that runs again after a
    stop gives the same rows from the same state, so writing them twice changes nothing.
    """
    spark, path = totals.sparkSession, f"{out_root}/values"
    schema = T.StructType([*totals.schema.fields, T.StructField("batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(path)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(write), f"{out_root}/checkpoint", spark)
    values = [c for c in totals.columns if c not in keys]
    return (read_written(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
            .select(*keys, "newest.*"))


# Ingest: accepted ratings and quarantine ----------------------------------------------

def ingest(feed: DataFrame, readers: DataFrame, books: DataFrame, out_root: str) -> DataFrame:
    """Sort explicit events into accepted ones and those naming an unknown reader or book.

    All go to one table, where ``reason`` says why an event is in quarantine and is null for
    accepted ones.  Returns the accepted events.
    """
    known_readers = readers.select("user_id").distinct().withColumn("known_reader", F.lit(True))
    known_books = books.select("isbn").distinct().withColumn("known_book", F.lit(True))
    flagged = explicit_events(feed).join(known_readers, "user_id", "left").join(known_books, "isbn", "left")
    no_reader, no_book = F.col("known_reader").isNull(), F.col("known_book").isNull()
    reason = (F.when(no_reader & no_book, "unknown_reader_and_book").when(no_reader, "unknown_reader").when(no_book, "unknown_book"))
    events = append_events(flagged.select(*RATING_FEED.fieldNames(), reason.alias("reason")), out_root)
    return events.where("reason IS NULL").drop("reason")


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """Events that the ingest of this folder did not accept, with the reason."""
    return read_written(spark, f"{out_root}/events", SORTED_FEED).where("reason IS NOT NULL")


def quarantine_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantined events per reason, with the distinct readers and books named."""
    return (quarantined(spark, out_root).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("user_id").alias("n_readers"),
                 F.count_distinct("isbn").alias("n_books")))


# Clean feed -------------------------------------------------------------------------

def clean_events(feed: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Events passing the dump's row test (usable reader and book, rating not 0), each once."""
    return (explicit_events(feed).join(cleaning.usable_books(books).select("isbn"), "isbn", "left_semi")
                                 .join(cleaning.usable_readers(readers).select("user_id"), "user_id", "left_semi")
                                 .select(*CLEAN_FEED.fieldNames()))


def clean_feed(feed: DataFrame, readers: DataFrame, books: DataFrame, out_root: str) -> DataFrame:
    """Append the feed's clean events to a table."""
    return append_events(clean_events(feed, readers, books), out_root)


# Latest rating per (reader, book) -------------------------------------------------------

def latest_ratings(feed: DataFrame, out_root: str) -> DataFrame:
    """Each reader's current rating per book: the one with the latest rated_at, then the largest feed_id.

    Late, older events and redeliveries therefore change nothing.
    """
    latest = (feed.groupBy("user_id", "isbn").agg(F.max(F.struct("rated_at", "feed_id", "rating")).alias("latest"))
                  .select("user_id", "isbn", "latest.rating", "latest.rated_at", "latest.feed_id"))
    return current_values(latest, ["user_id", "isbn"], out_root)


# Running totals -------------------------------------------------------------------------

def book_running_mean(feed: DataFrame, out_root: str) -> DataFrame:
    """Per book: distinct explicit events so far and their mean rating."""
    totals = explicit_events(feed).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("mean_rating"))
    return current_values(totals, ["isbn"], out_root)


def hourly_rating_counts(feed: DataFrame, out_root: str) -> DataFrame:
    """Per UTC hour of rated_at: distinct events, explicit ones and their mean rating."""
    explicit = F.col("rating") != 0
    totals = (feed.dropDuplicates(["feed_id"]).groupBy(F.window("rated_at", "1 hour").start.alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(explicit).alias("n_explicit"),
                       F.avg(F.when(explicit, F.col("rating"))).alias("mean_explicit")))
    return current_values(totals, ["window_start"], out_root)


# Batch report -----------------------------------------------------------------------------

def late_arrival_summary(feed: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of rated_at: distinct events, those received more than an hour
    after rating, and the largest delay in seconds (fractions kept)."""
    events = feed.dropDuplicates(["feed_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("rated_at")) / F.lit(1_000_000.0)
    # Days since the epoch in UTC, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    return (events.groupBy(utc_day.alias("rated_date"))
                  .agg(F.count(F.lit(1)).alias("n_events"),
                       F.count_if(delay > late_after_s).cast("bigint").alias("n_late"),
                       F.max(delay).cast("double").alias("max_delay_s")))


# Expected final state of each stream as DuckDB SQL ------------------------------

STREAM_RATINGS_INGEST_SQL = """
    SELECT DISTINCT feed_id, user_id, isbn, rating, rated_at, received_at FROM rating_feed
    WHERE rating <> 0 AND user_id IN (SELECT user_id FROM readers) AND isbn IN (SELECT isbn FROM books)
"""

def _clean_feed_sql():
    from ..plans.cleaning import USABLE_READERS_SQL
    return f"""
        SELECT DISTINCT feed_id, user_id, isbn, rating, rated_at FROM rating_feed
        WHERE rating <> 0
          AND isbn IN (SELECT isbn FROM books WHERE publisher IS NOT NULL)
          AND user_id IN (SELECT user_id FROM ({USABLE_READERS_SQL}) u)
    """


STREAM_CLEAN_FEED_SQL = _clean_feed_sql()

STREAM_QUARANTINE_REPORT_SQL = """
    WITH e AS (
        SELECT DISTINCT feed_id, user_id, isbn,
               user_id IN (SELECT user_id FROM readers) AS known_reader,
               isbn IN (SELECT isbn FROM books) AS known_book
        FROM rating_feed WHERE rating <> 0)
    SELECT CASE WHEN NOT known_reader AND NOT known_book THEN 'unknown_reader_and_book'
                WHEN NOT known_reader THEN 'unknown_reader' ELSE 'unknown_book' END AS reason,
           COUNT(*) AS n_events, COUNT(DISTINCT user_id) AS n_readers, COUNT(DISTINCT isbn) AS n_books
    FROM e WHERE NOT (known_reader AND known_book) GROUP BY 1
"""

STREAM_LATEST_RATING_UPSERT_SQL = """
    SELECT user_id, isbn, rating, rated_at, feed_id FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, feed_id DESC) AS n
        FROM rating_feed) t
    WHERE n = 1
"""

STREAM_BOOK_RUNNING_MEAN_SQL = """
    SELECT isbn, COUNT(*) AS n_events, AVG(rating) AS mean_rating
    FROM (SELECT DISTINCT feed_id, isbn, rating FROM rating_feed WHERE rating <> 0) e
    GROUP BY isbn
"""

STREAM_HOURLY_RATING_COUNTS_SQL = """
    SELECT to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS window_start, COUNT(*) AS n_events,
           COUNT(*) FILTER (WHERE rating <> 0) AS n_explicit,
           AVG(rating) FILTER (WHERE rating <> 0) AS mean_explicit
    FROM (SELECT DISTINCT feed_id, rating, rated_at FROM rating_feed) e
    GROUP BY 1
"""

LATE_ARRIVAL_SUMMARY_SQL = """
    SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rated_date, COUNT(*) AS n_events,
           COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) AS n_late,
           MAX((epoch_us(received_at) - epoch_us(rated_at)) / 1000000.0) AS max_delay_s
    FROM (SELECT DISTINCT feed_id, rated_at, received_at FROM rating_feed) e
    GROUP BY 1
"""
