"""Quoted dumps, SQL over given tables, and hashed codes."""

import os
import tempfile

import pytest
from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.plans import reports, splits

# A made-up dump: the word NULL quoted and not, separators and quotes inside fields, an accent in Latin-1.
DUMP = '''"id";"name";"n"
"1";"NULL";"7"
"2";NULL;NULL
"3";"a;NULL;""b""";"-2"
4;;"0"
"5";"";"1"
"6";"café";"3"
"7";"%s";"4"
''' % ("long; " * 3000)


def dump(text):
    folder = tempfile.mkdtemp(prefix="dump-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="latin-1", newline="") as file:
        file.write(text)
    return folder


def test_sql_leaves_the_callers_views_alone(spark, small_dir):
    spark.range(3).createOrReplaceTempView("clean_ratings")
    assert jobs.sql_top_books(spark, small_dir).count() == 10
    assert spark.table("clean_ratings").columns == ["id"] and not spark.catalog.tableExists("clean_books")
    assert reports.sql_over_tables(spark, "SELECT MAX(id) AS m FROM {t} WHERE id < {k}", t=spark.range(9), k=4).first()["m"] == 3
    spark.catalog.dropTempView("clean_ratings")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stable_codes_match_duckdb_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(jobs.stable_isbn_codes(spark, path), duck(path), splits.STABLE_ISBN_CODES_SQL)


def test_hashed_codes_stay_and_collisions_are_listed(spark, monkeypatch):
    monkeypatch.setattr(splits, "HASHED_CODES", 50)
    few, many = (spark.createDataFrame([(f"b{i}",) for i in range(n)] + [(None,), ("b1",)], "isbn STRING") for n in (20, 90))
    first, later = ({r["isbn"]: (r["code"], r["n_isbns"]) for r in splits.hashed_isbn_codes(*t).collect()} for t in ((few,), (few, many)))
    assert len(later) == 90 and all(later[k][0] == code for k, (code, _) in first.items())
    codes = [code for code, _ in later.values()]
    assert all(n == codes.count(code) for code, n in later.values()) and max(n for _, n in later.values()) > 1
