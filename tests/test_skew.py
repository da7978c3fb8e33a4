"""Jobs stay exact when one reader and one book dominate the ratings.

The tables are the smallest given tables plus made-up rating rows: one reader
gets a third of all rating rows (spread over many books, with repeats) and one
book a third of the explicit ratings.
"""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise import jobs


@pytest.fixture(scope="module")
def skewed_dir(small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in ["readers", "books", "rating_feed", "census", "wanted_readers"]:
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    ratings = pq.read_table(os.path.join(small_dir, "book_ratings.parquet"))
    readers = pq.read_table(os.path.join(small_dir, "readers.parquet")).to_pylist()
    books = [b["isbn"] for b in pq.read_table(os.path.join(small_dir, "books.parquet")).to_pylist()]
    usable = [r["user_id"] for r in readers if r["age"] is not None and r["location"]
              and r["location"].split(",")[0][:1].isascii() and r["location"].split(",")[0][:1].isalpha()
              and len(r["location"].split(",")) > 2 and r["location"].split(",")[2].strip() == "usa"]
    heavy, hot = usable[0], books[0]
    n = ratings.num_rows
    extra = {"user_id": [], "isbn": [], "rating": []}
    for i in range(n // 2):                       # the heavy reader: a third of all rows
        extra["user_id"].append(heavy)
        extra["isbn"].append(books[i % len(books)])
        extra["rating"].append(1 + i % 10)
    for i in range(n // 2):                       # the hot book: rated by everyone, repeatedly
        extra["user_id"].append(usable[i % len(usable)])
        extra["isbn"].append(hot)
        extra["rating"].append(1 + (i * 7) % 10)
    table = pa.concat_tables([ratings, pa.table(extra, schema=ratings.schema)])
    pq.write_table(table, os.path.join(out, "book_ratings.parquet"))
    wanted = pq.read_table(os.path.join(small_dir, "wanted_readers.parquet")).to_pylist()
    wanted.append({"user_id": heavy, "asked_at": wanted[0]["asked_at"]})
    pq.write_table(pa.Table.from_pylist(wanted), os.path.join(out, "wanted_readers.parquet"))
    return out


def test_heavy_reader_gets_five_recommendations(spark, skewed_dir):
    recs = jobs.recommend_all_readers(spark, skewed_dir).collect()
    clean = jobs.clean_ratings(spark, skewed_dir).collect()
    n_books = jobs.clean_books(spark, skewed_dir).count()
    rated = {}
    for r in clean:
        rated.setdefault(r["user_id"], set()).add(r["isbn"])
    heavy = max(rated, key=lambda u: len(rated[u]))
    mine = [r for r in recs if r["user_id"] == heavy]
    assert len(mine) == min(5, n_books - len(rated[heavy]))
    assert not any(r["isbn"] in rated[heavy] for r in mine)
