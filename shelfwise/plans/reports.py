"""Profiles and reports over the raw and clean tables.

Aggregations that feed a join are pre-aggregated to one row per join key first
(ratings per book, ratings per reader), so a bestseller or the heaviest reader
becomes one row before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import location_parts
from ..operators import profile
from ..operators.ranking import first_rows, last_rows, top_n, top_n_per_group
from ..operators.relational import drop_matching, keep_matching
from . import cleaning

PAIRS_PER_TASK = 500_000


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return profile.row_counts(tables)


def null_counts(readers: DataFrame, books: DataFrame, ratings: DataFrame) -> DataFrame:
    return profile.null_counts({"readers": readers, "books": books, "book_ratings": ratings})


def distinct_counts(readers: DataFrame, books: DataFrame, ratings: DataFrame) -> DataFrame:
    explicit = cleaning.explicit_ratings(ratings)
    return profile.distinct_counts({
        "n_readers": (readers, "user_id"),
        "n_books": (books, "isbn"),
        "n_rating_readers": (explicit, "user_id"),
        "n_rating_books": (explicit, "isbn"),
    })


def ratings_per_reader(clean: DataFrame) -> DataFrame:
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def most_active_readers(clean: DataFrame, k: int = 5) -> DataFrame:
    counts = ratings_per_reader(clean)
    return top_n(counts, [F.col("n_ratings").desc(), F.col("user_id")], k, "rank") \
        .select("rank", "user_id", "n_ratings")


def book_mean_rating(clean: DataFrame) -> DataFrame:
    return clean.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"),
                                     F.avg("rating").alias("mean_rating"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (null its own row) and the share of all rows.

    The total is a window over the aggregated rows, one per distinct rating value,
    so it stays a handful of rows whatever the input size.
    """
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", (F.col("n") / total).cast("double").alias("share"))


def rating_quartiles(ratings: DataFrame, probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact quantiles with linear interpolation of all non-null ratings, zeros included.

    Spark's exact percentile keeps one counter per distinct value, and ratings
    take at most eleven values, so this is one pass with a tiny buffer.
    """
    probs = [float(p) for p in probabilities]
    values = ratings.where(F.col("rating").isNotNull()).agg(
        F.percentile(F.col("rating").cast("double"), F.array(*[F.lit(p) for p in probs])).alias("q"))
    return (values.select(F.posexplode("q").alias("i", "value"))
                  .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                          F.col("value").cast("double").alias("value")))


PREVIEW_COLUMNS = ["isbn", "title", "author", "year_raw", "publisher"]


def book_preview_first(books: DataFrame, n: int = 5) -> DataFrame:
    return first_rows(books.select(*PREVIEW_COLUMNS), ["isbn"], n)


def book_preview_last(books: DataFrame, n: int = 5) -> DataFrame:
    return last_rows(books.select(*PREVIEW_COLUMNS), ["isbn"], n)


def blank_state_count(readers: DataFrame) -> DataFrame:
    state = location_parts("location")["state"]
    return readers.agg(F.count_if(state == "").cast("bigint").alias("n_blank"))


def readers_per_country(readers: DataFrame) -> DataFrame:
    country = location_parts("location")["country"]
    return (readers.select(country.alias("country"), "age")
                   .groupBy("country")
                   .agg(F.count(F.lit(1)).alias("n_readers"), F.count("age").alias("n_with_age")))


def top_books_per_country(readers: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k most-rated books per reader country, ties to the smaller isbn.

    Ratings are first counted per (reader, book) so that repeated rows of the
    heaviest reader collapse before the join to readers.
    """
    per_pair = (cleaning.explicit_ratings(ratings)
                .groupBy("user_id", "isbn").agg(F.count(F.lit(1)).alias("n")))
    country = readers.select("user_id", location_parts("location")["country"].alias("country")) \
                     .where(F.col("country").isNotNull())
    counts = (per_pair.join(country, "user_id")
                      .groupBy("country", "isbn").agg(F.sum("n").alias("n_ratings")))
    return top_n_per_group(counts, "country", [F.col("n_ratings").desc(), F.col("isbn")], k) \
        .select("country", "rank", "isbn", "n_ratings")


def _per_book(clean: DataFrame) -> DataFrame:
    return clean.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))


def publisher_rating_summary(books_clean: DataFrame, clean: DataFrame) -> DataFrame:
    per_book = _per_book(clean)
    joined = books_clean.select("isbn", "publisher").join(per_book, "isbn", "left")
    return (joined.groupBy("publisher")
                  .agg(F.count(F.lit(1)).alias("n_books"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                       F.when(F.sum("n") > 0, F.sum("s") / F.sum("n")).cast("double").alias("mean_rating")))


def age_band_rating_stats(readers_clean: DataFrame, clean: DataFrame) -> DataFrame:
    per_reader = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    banded = readers_clean.select("user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("band"))
    joined = banded.join(per_reader, "user_id", "left")
    return (joined.groupBy("band")
                  .agg(F.count(F.lit(1)).alias("n_readers"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"),
                       F.when(F.sum("n") > 0, F.sum("s") / F.sum("n")).cast("double").alias("mean_rating")))


def duplicate_rating_report(ratings: DataFrame) -> DataFrame:
    """Reader-book pairs with more than one raw row; null counts as a rating value.

    Nearly all pairs are single, so counting them where they are read would hold every row
    in memory.  They are dealt out first, ``PAIRS_PER_TASK`` rows to a task.
    """
    n_tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ratings.count() // PAIRS_PER_TASK))
    grouped = ratings.repartition(n_tasks, "user_id", "isbn").groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("rating") + F.max(F.col("rating").isNull().cast("int"))).alias("n_values"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))
    return grouped.where(F.col("n_rows") > 1).select(
        "user_id", "isbn", "n_rows", F.col("n_values").cast("bigint").alias("n_values"),
        "min_rating", "max_rating")


def orphan_rating_report(readers: DataFrame, books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Raw ratings naming no reader, no book, or a book only after normalizing the isbn.

    Ratings are counted per user_id and per isbn first; the membership checks then
    join those counts, not the raw rows.
    """
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # Reader ids and isbns are unique in their catalogues: no dedupe needed.
    unknown_reader = drop_matching(per_user, readers, "user_id", dedupe=False).agg(F.sum("n").alias("n_rows"))
    per_isbn = ratings.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
    catalogue = books.select("isbn")
    unknown = drop_matching(per_isbn, catalogue, "isbn", dedupe=False)
    unknown_book = unknown.agg(F.sum("n").alias("n_rows"))
    fixable = (keep_matching(unknown.withColumn("isbn", F.upper(F.trim("isbn"))), catalogue, "isbn",
                             dedupe=False)
               .agg(F.sum("n").alias("n_rows")))
    parts = [unknown_reader.select(F.lit("unknown_reader").alias("reason"), "n_rows"),
             unknown_book.select(F.lit("unknown_book").alias("reason"), "n_rows"),
             fixable.select(F.lit("book_if_normalized").alias("reason"), "n_rows")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def sql_over_tables(spark: SparkSession, query: str, **tables: DataFrame | int) -> DataFrame:
    """Run SQL in which ``{name}`` stands for a given DataFrame or number; the session's own views stay as they are."""
    return spark.sql(query, **tables)


TOP_BOOKS_SPARK_SQL = """
    WITH per_book AS (
        SELECT isbn, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
        FROM {clean_ratings} GROUP BY isbn),
    best AS (
        SELECT * FROM per_book
        ORDER BY n_ratings DESC, mean_rating DESC, isbn LIMIT {k})
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY best.n_ratings DESC, best.mean_rating DESC, best.isbn) AS INT) AS rank,
           best.isbn, b.title, best.n_ratings, best.mean_rating
    FROM best JOIN {clean_books} b ON b.isbn = best.isbn
"""


def sql_top_books(spark: SparkSession, clean: DataFrame, books_clean: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated clean books by SQL over the named clean tables."""
    return sql_over_tables(spark, TOP_BOOKS_SPARK_SQL, k=k, clean_ratings=clean, clean_books=books_clean)


# Expected results as DuckDB SQL -------------------------------------------------

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}"
    for t in ["readers", "books", "book_ratings", "rating_feed", "census", "wanted_readers"])

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"CAST(0 AS BIGINT) AS n_nan FROM {t}"
    for t, cols in [("readers", ["user_id", "location", "age"]),
                    ("books", ["isbn", "title", "author", "year_raw", "publisher",
                               "image_url_s", "image_url_m", "image_url_l"]),
                    ("book_ratings", ["user_id", "isbn", "rating"])]
    for c in cols)

DISTINCT_COUNTS_SQL = """
    SELECT (SELECT COUNT(DISTINCT user_id) FROM readers) AS n_readers,
           (SELECT COUNT(DISTINCT isbn) FROM books) AS n_books,
           (SELECT COUNT(DISTINCT user_id) FROM book_ratings WHERE rating <> 0) AS n_rating_readers,
           (SELECT COUNT(DISTINCT isbn) FROM book_ratings WHERE rating <> 0) AS n_rating_books
"""

RATINGS_PER_READER_SQL = f"""
    SELECT user_id, COUNT(*) AS n_ratings FROM ({cleaning.CLEAN_RATINGS_SQL}) c GROUP BY user_id
"""

MOST_ACTIVE_READERS_SQL = f"""
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rank, user_id, n_ratings
    FROM ({RATINGS_PER_READER_SQL}) r
    ORDER BY n_ratings DESC, user_id LIMIT 5
"""

BOOK_MEAN_RATING_SQL = f"""
    SELECT isbn, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
    FROM ({cleaning.CLEAN_RATINGS_SQL}) c GROUP BY isbn
"""

RATING_DISTRIBUTION_SQL = """
    SELECT rating, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM book_ratings) AS share
    FROM book_ratings GROUP BY rating
"""

RATING_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT CAST({p} AS DOUBLE) AS p, quantile_cont(rating, {p}) AS value FROM book_ratings "
    f"WHERE rating IS NOT NULL"
    for p in (0.25, 0.5, 0.75))

FIRST_ROWS_SQL = """
    SELECT isbn, title, author, year_raw, publisher FROM books ORDER BY isbn LIMIT 5
"""

LAST_ROWS_SQL = """
    SELECT isbn, title, author, year_raw, publisher FROM books ORDER BY isbn DESC LIMIT 5
"""

BLANK_STATE_COUNT_SQL = """
    SELECT COUNT(*) FILTER (WHERE trim(string_split(location, ',')[2]) = '') AS n_blank FROM readers
"""

READERS_PER_COUNTRY_SQL = """
    SELECT trim(string_split(location, ',')[3]) AS country, COUNT(*) AS n_readers, COUNT(age) AS n_with_age
    FROM readers GROUP BY 1
"""

TOP_BOOKS_PER_COUNTRY_SQL = """
    WITH counts AS (
        SELECT trim(string_split(u.location, ',')[3]) AS country, r.isbn, COUNT(*) AS n_ratings
        FROM book_ratings r JOIN readers u ON u.user_id = r.user_id
        WHERE r.rating <> 0 AND trim(string_split(u.location, ',')[3]) IS NOT NULL
        GROUP BY 1, 2),
    ranked AS (
        SELECT country, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY n_ratings DESC, isbn) AS INTEGER) AS rank,
               isbn, n_ratings FROM counts)
    SELECT * FROM ranked WHERE rank <= 3
"""

PUBLISHER_RATING_SUMMARY_SQL = f"""
    WITH cb AS ({cleaning.CLEAN_BOOKS_SQL}), cr AS ({cleaning.CLEAN_RATINGS_SQL}),
    nb AS (SELECT publisher, COUNT(*) AS n_books FROM cb GROUP BY publisher),
    nr AS (SELECT cb.publisher, COUNT(*) AS n_ratings, AVG(cr.rating) AS mean_rating
           FROM cr JOIN cb ON cb.isbn = cr.isbn GROUP BY cb.publisher)
    SELECT nb.publisher, nb.n_books, COALESCE(nr.n_ratings, 0) AS n_ratings, nr.mean_rating
    FROM nb LEFT JOIN nr ON nr.publisher = nb.publisher
"""

AGE_BAND_RATING_STATS_SQL = f"""
    WITH cu AS ({cleaning.CLEAN_READERS_SQL}), cr AS ({cleaning.CLEAN_RATINGS_SQL}),
    banded AS (SELECT user_id, CAST(10 * floor(age / 10) AS INTEGER) AS band FROM cu),
    nu AS (SELECT band, COUNT(*) AS n_readers FROM banded GROUP BY band),
    nr AS (SELECT b.band, COUNT(*) AS n_ratings, AVG(cr.rating) AS mean_rating
           FROM cr JOIN banded b ON b.user_id = cr.user_id GROUP BY b.band)
    SELECT nu.band, nu.n_readers, COALESCE(nr.n_ratings, 0) AS n_ratings, nr.mean_rating
    FROM nu LEFT JOIN nr ON nr.band = nu.band
"""

DUPLICATE_RATING_REPORT_SQL = """
    SELECT user_id, isbn, COUNT(*) AS n_rows,
           COUNT(DISTINCT rating) + MAX(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS n_values,
           MIN(rating) AS min_rating, MAX(rating) AS max_rating
    FROM book_ratings GROUP BY user_id, isbn HAVING COUNT(*) > 1
"""

ORPHAN_RATING_REPORT_SQL = """
    SELECT 'unknown_reader' AS reason, COUNT(*) AS n_rows FROM book_ratings
    WHERE user_id NOT IN (SELECT user_id FROM readers)
    UNION ALL
    SELECT 'unknown_book', COUNT(*) FROM book_ratings
    WHERE isbn NOT IN (SELECT isbn FROM books)
    UNION ALL
    SELECT 'book_if_normalized', COUNT(*) FROM book_ratings
    WHERE isbn NOT IN (SELECT isbn FROM books)
      AND upper(trim(isbn)) IN (SELECT isbn FROM books)
"""

SQL_TOP_BOOKS_SQL = f"""
    WITH per_book AS (
        SELECT isbn, COUNT(*) AS n_ratings, AVG(rating) AS mean_rating
        FROM ({cleaning.CLEAN_RATINGS_SQL}) c GROUP BY isbn)
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, mean_rating DESC, p.isbn) AS INTEGER) AS rank,
           p.isbn, b.title, p.n_ratings, p.mean_rating
    FROM per_book p JOIN books b ON b.isbn = p.isbn
    ORDER BY n_ratings DESC, mean_rating DESC, p.isbn LIMIT 10
"""


# Approximate summaries of explicit ratings -----------------------------------------

def approx_distinct_readers_per_book(ratings: DataFrame) -> DataFrame:
    from ..operators.sketches import approx_distinct_per_group
    return approx_distinct_per_group(cleaning.explicit_ratings(ratings), "isbn", "user_id",
                                     out="readers_est")


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    from ..operators.sketches import approx_quantiles
    return approx_quantiles(cleaning.explicit_ratings(ratings), "rating", [0.25, 0.5, 0.75, 0.9])


def approx_frequent_books(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Books with at least ``min_share`` of explicit ratings; counts are exact."""
    from ..operators.sketches import heavy_hitters
    hits = heavy_hitters(cleaning.explicit_ratings(ratings).select("isbn"), "isbn",
                         min_share, candidate_support=min_share / 2)
    return hits.select("isbn", F.col("n").cast("double").alias("est_count"))


def reader_activity_bands(clean: DataFrame) -> DataFrame:
    """Readers and clean ratings per band of history size.

    A reader's band is the smallest power of two at least their number of
    distinct rated books (1, 2, 4, 8, ...).  It shows how unevenly readers rate.
    """
    per_reader = clean.groupBy("user_id").agg(F.count_distinct("isbn").alias("n_books"),
                                              F.count(F.lit(1)).alias("n_rows"))
    band = F.when(F.col("n_books") <= 1, F.lit(1)).otherwise(
        F.pow(F.lit(2), F.ceil(F.log2(F.col("n_books").cast("double")))).cast("bigint"))
    return (per_reader.groupBy(band.cast("bigint").alias("band"))
                      .agg(F.count(F.lit(1)).alias("n_readers"),
                           F.sum("n_rows").cast("bigint").alias("n_ratings")))


READER_ACTIVITY_BANDS_SQL = f"""
    WITH r AS (SELECT user_id, COUNT(DISTINCT isbn) AS n_books, COUNT(*) AS n_rows
               FROM ({cleaning.CLEAN_RATINGS_SQL}) c GROUP BY user_id)
    SELECT CAST(CASE WHEN n_books <= 1 THEN 1 ELSE pow(2, ceil(log2(n_books))) END AS BIGINT) AS band,
           COUNT(*) AS n_readers, CAST(SUM(n_rows) AS BIGINT) AS n_ratings
    FROM r GROUP BY 1
"""
