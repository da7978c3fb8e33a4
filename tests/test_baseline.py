import os

import pytest

from shelfwise import jobs


@pytest.mark.parametrize("name,key", [("encode_reader_ids", "user_id"), ("encode_isbns", "isbn")])
def test_codes_are_dense_and_one_to_one(spark, medium_dir, name, key):
    codes = getattr(jobs, name)(spark, medium_dir).collect()
    clean = jobs.clean_ratings(spark, medium_dir).select(key).distinct().collect()
    assert sorted(r[key] for r in codes) == sorted(r[key] for r in clean)
    assert sorted(r["code"] for r in codes) == list(range(len(codes)))
    again = {r[key]: r["code"] for r in getattr(jobs, name)(spark, medium_dir).collect()}
    assert again == {r[key]: r["code"] for r in codes}


def test_split_ignores_partitioning(spark, medium_dir):
    a = jobs.rating_split(spark, medium_dir)
    b = a.repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
