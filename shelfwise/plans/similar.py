"""Books that share readers, for a 'readers also rated' list.

Two books share a reader in one of two ways.  Most readers have rated few books, so all
pairs of their books are listed and counted.  An active reader, with more than ``MANY``
books, has too many pairs for that.  Each book notes its active readers instead, and a
listed pair adds those that both books have.

That leaves pairs that only active readers share.  Books with the same active readers are
alike here, so the few of them with the fewest readers stand for all.  These are cut into
tiles of ``TILE`` books, and the task for a pair of tiles adds up their active readers in
one table of counts, which needs the same memory however many readers there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import dense_index, top_n_per_group

MANY = 1000
TILE = 1024
MIN_COMMON = 2
PAIRS_AT_ONCE = 1 << 21

SHARED = "book BIGINT, similar BIGINT, n_common BIGINT"


def similar_books(clean: DataFrame, books: DataFrame, n: int = 5) -> DataFrame:
    """Per book, the ``n`` books of highest n_common / sqrt(readers of one * readers of the other).

    Pairs with fewer than ``MIN_COMMON`` common readers do not count; equal
    similarities go to the smaller isbn.
    """
    rated = clean.select("user_id", "isbn").distinct()
    readers = rated.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_readers")).where(F.col("n_readers") >= MIN_COMMON)
    codes = dense_index(readers, ["isbn"], "book")
    coded = rated.join(codes, "isbn").select("user_id", "book").checkpoint()
    many = coded.groupBy("user_id").count().where(F.col("count") > MANY)
    active = (coded.join(many, "user_id", "left_semi").groupBy("book")
                   .agg(F.sort_array(F.collect_list("user_id")).alias("active")))
    listed_pairs = common_readers(coded.join(many, "user_id", "left_anti"), active)
    only_active = shared_by_active(active.join(codes, "book").select("book", "n_readers", "active"), n)
    # A pair of both kinds has all its readers in the first.
    shared = listed_pairs.union(only_active).groupBy("book", "similar").agg(F.max("n_common").alias("n_common"))
    others = codes.select(F.col("book").alias("similar"), F.col("isbn").alias("similar_isbn"),
                          F.col("n_readers").alias("similar_readers"))
    best = top_n_per_group(shared.join(others, "similar"), "book", [*closest_first(), F.col("similar")], n)
    titles = books.select(F.col("isbn").alias("similar_isbn"), F.col("title").alias("similar_title"))
    similarity = F.col("n_common") / F.sqrt(F.col("n_readers").cast("double") * F.col("similar_readers"))
    return (best.join(codes, "book").join(titles, "similar_isbn")
                .select("isbn", "rank", "similar_isbn", "n_common", similarity.alias("similarity"), "similar_title"))


def closest_first() -> list[Column]:
    """Order one book's partners by the exact size of n_common^2 / similar_readers, as the similarity does.

    The fraction is kept as whole part and two 31-bit digits, which tell any two fractions
    apart below 2^31 readers.
    """
    digits, rest = [], "n_common * n_common"
    for _ in range(3):
        digits.append(F.expr(f"({rest}) div similar_readers").desc())
        rest = f"shiftleft(({rest}) % similar_readers, 31)"
    return digits


def common_readers(few: DataFrame, active: DataFrame) -> DataFrame:
    """All readers that two books share, for books that a reader in ``few`` has both rated."""
    pairs = (few.join(few.withColumnRenamed("book", "similar"), "user_id").where("book < similar")
                .groupBy("book", "similar").agg(F.count(F.lit(1)).alias("n_few")))
    others = active.select(F.col("book").alias("similar"), F.col("active").alias("similar_active"))
    both = F.coalesce(F.array_size(F.array_intersect("active", "similar_active")), F.lit(0))
    pairs = (pairs.join(active, "book", "left").join(others, "similar", "left")
                  .select("book", "similar", (F.col("n_few") + both).alias("n_common")).where(F.col("n_common") >= MIN_COMMON))
    return pairs.select(F.explode(F.array(F.struct("book", "similar", "n_common"),
                                          F.struct(F.col("similar").alias("book"), F.col("book").alias("similar"), "n_common")))
                         .alias("pair")).select("pair.*")


def shared_by_active(books: DataFrame, n: int) -> DataFrame:
    """Each book's ``n`` closest books, and perhaps one more, by their ``active`` readers alone."""
    books = books.where(F.size("active") >= MIN_COMMON)
    # One more than n, as a book is no partner of its own.
    first = dense_index(top_n_per_group(books, "active", ["n_readers", "book"], n + 1), ["book"], "place")
    lists = (first.select(F.explode("active").alias("user_id"), F.floor(F.col("place") / TILE).alias("tile"),
                          F.struct(F.col("place").alias("book"), "n_readers").alias("entry"))
                  .groupBy("user_id", "tile").agg(F.collect_list("entry").alias("books")))
    left = lists.select("user_id", F.col("tile").alias("tile_a"), F.col("books").alias("books_a"))
    right = lists.select("user_id", F.col("tile").alias("tile_b"), F.col("books").alias("books_b"))
    met = left.join(right, "user_id").where(
        (F.col("tile_a") < F.col("tile_b")) | ((F.col("tile_a") == F.col("tile_b")) & (F.size("books_a") > 1)))
    found = met.drop("user_id").groupBy("tile_a", "tile_b").applyInArrow(best_in_tiles(n), SHARED)
    found = top_n_per_group(
        found.join(first.select(F.col("place").alias("similar"), F.col("book").alias("other"), F.col("n_readers").alias("similar_readers")), "similar"),
        "book", [*closest_first(), F.col("similar")], n)
    partners = (found.select(F.col("book").alias("place"), F.col("other").alias("similar"), "n_common")
                     .join(first.select("place", "active"), "place").select("active", "similar", "n_common").distinct())
    return books.join(partners, "active").where("book <> similar").select("book", "similar", "n_common")


def best_in_tiles(n: int):
    """A function that counts the common readers of two tiles' books and keeps each book's best ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros((TILE, TILE), np.int64)
        readers_a, readers_b = np.ones(TILE, np.int64), np.ones(TILE, np.int64)
        tile_a = tile_b = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tile_a, tile_b = batch["tile_a"][0].as_py(), batch["tile_b"][0].as_py()
            books_a, lengths_a = listed(batch["books_a"], readers_a)
            books_b, lengths_b = listed(batch["books_b"], readers_b)
            add_pairs(common, books_a, lengths_a, books_b, lengths_b)
        if tile_a == tile_b:
            np.fill_diagonal(common, 0)
        yield best_partners(common, readers_b, tile_a, tile_b, n)
        if tile_a != tile_b:
            yield best_partners(common.T, readers_a, tile_b, tile_a, n)

    return run


def listed(lists: pa.ListArray, readers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All listed books as places in their tile, and each list's length; notes the books' readers."""
    entries = lists.flatten()
    places = entries.field("book").to_numpy() % len(readers)
    readers[places] = entries.field("n_readers").to_numpy()
    return places, lists.value_lengths().to_numpy().astype(np.int64)


def add_pairs(common: np.ndarray, books_a: np.ndarray, lengths_a: np.ndarray,
              books_b: np.ndarray, lengths_b: np.ndarray) -> None:
    """Count, row by row, every book of one list with every book of the other."""
    starts_b = np.cumsum(lengths_b) - lengths_b
    # One entry per book of the first lists: how many partners it has and where they start.
    partners, first = np.repeat(lengths_b, lengths_a), np.repeat(starts_b, lengths_a)
    parts = np.cumsum(partners) // PAIRS_AT_ONCE
    for part in np.split(np.arange(len(books_a)), np.flatnonzero(np.diff(parts)) + 1):
        many = partners[part]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs = np.repeat(books_a[part], many) * len(common) + books_b[np.repeat(first[part], many) + within]
        common += np.bincount(pairs, minlength=common.size).reshape(common.shape)


def best_partners(common: np.ndarray, readers: np.ndarray, tile: int, other_tile: int, n: int) -> pa.RecordBatch:
    """Each row's ``n`` closest columns, by the exact size of common^2 / readers of the column.

    The digits are those of :func:`closest_first`.
    """
    book, other = np.nonzero(common >= MIN_COMMON)
    shared, size = common[book, other], readers[other]
    digits, rest = [], shared * shared
    for _ in range(3):
        digits.append(rest // size)
        rest = (rest % size) << 31
    order = np.lexsort((other, -digits[2], -digits[1], -digits[0], book))
    place = np.arange(len(order)) - np.searchsorted(book[order], book[order])
    kept = order[place < n]
    return pa.record_batch({
        "book": book[kept] + tile * len(common), "similar": other[kept] + other_tile * len(common), "n_common": shared[kept]})


# Expected result as DuckDB SQL --------------------------------------------------

def _similar_books_sql():
    from .cleaning import CLEAN_RATINGS_SQL
    return f"""
        WITH p AS (SELECT DISTINCT user_id, isbn FROM ({CLEAN_RATINGS_SQL}) c),
        r AS (SELECT isbn, COUNT(*) AS n FROM p GROUP BY isbn),
        s AS (SELECT a.isbn, b.isbn AS similar_isbn, COUNT(*) AS n_common
              FROM p a JOIN p b ON b.user_id = a.user_id AND b.isbn <> a.isbn
              GROUP BY 1, 2 HAVING COUNT(*) >= 2),
        ranked AS (SELECT s.*, s.n_common / sqrt(x.n * y.n) AS similarity,
                          CAST(ROW_NUMBER() OVER (PARTITION BY s.isbn
                               ORDER BY s.n_common * s.n_common / y.n DESC, s.similar_isbn) AS INTEGER) AS rank
                   FROM s JOIN r x ON x.isbn = s.isbn JOIN r y ON y.isbn = s.similar_isbn)
        SELECT k.isbn, k.rank, k.similar_isbn, k.n_common, k.similarity, b.title AS similar_title
        FROM ranked k JOIN books b ON b.isbn = k.similar_isbn WHERE k.rank <= 5
    """


SIMILAR_BOOKS_SQL = _similar_books_sql()
