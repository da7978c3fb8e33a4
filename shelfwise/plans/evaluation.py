"""How many held-out books do the recommenders' top fives find?

Three recommenders learn from the train rows of a split: plain popularity, the
mean rating and the factor model.  Each picks every reader's best unrated books,
and a hit is a pick that the reader rated in the test rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import dense_index, smallest_free_positions
from ..operators.relational import keep_matching
from . import factorization

# A book's score from its train rows.  The mean is a whole number of 1e-17 steps, so
# equal means tie and unequal ones do not.
SCORES = {
    "popular": "count(*)",
    "mean": "sum(cast(rating AS decimal(20, 0))) * 100000000000000000 div count(*)",
}


def held_out_pairs(split: DataFrame) -> DataFrame:
    """Distinct test pairs whose reader and book both occur in train."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("user_id", "isbn").distinct()
    return keep_matching(keep_matching(test, train, "user_id"), train, "isbn")


def best_unrated(train: DataFrame, readers: DataFrame, score: Column, n: int) -> DataFrame:
    """(user_id, isbn) of each reader's ``n`` best-scored books without a train row of theirs."""
    books = train.groupBy("isbn").agg(score.alias("score"))
    ranked = dense_index(books, [F.col("score").desc(), F.col("isbn")], "pos").select("isbn", (F.col("pos") + 1).alias("pos"))
    rated = (train.select("user_id", "isbn").join(readers, "user_id", "left_semi").distinct()
                  .join(ranked, "isbn").select("user_id", "pos"))
    picks = smallest_free_positions(rated, "user_id", "pos", ranked.count(), n)
    return picks.join(ranked, "pos").select("user_id", "isbn")


def hit_rates(spark: SparkSession, split: DataFrame, n: int = 5) -> DataFrame:
    """Per recommender: readers and pairs held out, pairs found among the picks, and their share.

    The share is null, and nothing is fitted, when no pair is held out.
    """
    codes = factorization.Codes.of(split)
    train = codes.encode(split.where(F.col("split") == "train")).persist()
    held_out = held_out_pairs(split).persist()
    try:
        readers = held_out.select("user_id").distinct()
        n_readers, n_held_out = readers.count(), held_out.count()
        hits = dict.fromkeys([*SCORES, "factors"], 0)
        if n_held_out:
            picks = {name: best_unrated(train, readers, F.expr(score), n) for name, score in SCORES.items()}
            picks["factors"] = factorization.recommend_unread(factorization.fit(train), train, readers, codes, n)
            hits = {name: held_out.join(found, ["user_id", "isbn"], "left_semi").count()
                    for name, found in picks.items()}
    finally:
        held_out.unpersist()
        train.unpersist()
    return spark.createDataFrame(
        [(name, n_readers, n_held_out, found, found / n_held_out if n_held_out else None)
         for name, found in hits.items()],
        "recommender STRING, n_readers BIGINT, n_held_out BIGINT, n_hits BIGINT, hit_rate DOUBLE")


# Expected rows of the two exact recommenders as DuckDB SQL ----------------------

def _exact_hit_rates_sql():
    from .splits import RATING_SPLIT_SQL
    return f"""
        WITH s AS ({RATING_SPLIT_SQL}),
        train AS (SELECT * FROM s WHERE split = 'train'),
        held AS (SELECT DISTINCT user_id, isbn FROM s
                 WHERE split = 'test' AND user_id IN (SELECT user_id FROM train)
                   AND isbn IN (SELECT isbn FROM train)),
        books AS (SELECT 'popular' AS recommender, isbn, COUNT(*) AS score FROM train GROUP BY isbn
                  UNION ALL SELECT 'mean', isbn, AVG(rating) FROM train GROUP BY isbn),
        ranked AS (SELECT b.recommender, u.user_id, b.isbn,
                          ROW_NUMBER() OVER (PARTITION BY b.recommender, u.user_id
                                             ORDER BY b.score DESC, b.isbn) AS place
                   FROM (SELECT DISTINCT user_id FROM held) u, books b
                   WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.isbn = b.isbn)),
        hits AS (SELECT r.recommender, COUNT(*) AS n FROM ranked r JOIN held h USING (user_id, isbn)
                 WHERE r.place <= 5 GROUP BY 1)
        SELECT k.recommender, (SELECT COUNT(DISTINCT user_id) FROM held), (SELECT COUNT(*) FROM held),
               COALESCE(h.n, 0), COALESCE(h.n, 0) / NULLIF((SELECT COUNT(*) FROM held), 0)
        FROM (VALUES ('popular'), ('mean')) k(recommender) LEFT JOIN hits h USING (recommender)
    """


EXACT_HIT_RATES_SQL = _exact_hit_rates_sql()
