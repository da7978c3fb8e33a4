import os
import tempfile

import pyarrow.parquet as pq
import pytest
from duck_sql import assert_same, duck

from shelfwise import jobs
from shelfwise.session import OUTPUT_DIR_CONF, job_dir
from shelfwise.sources.tables import Tables
from shelfwise.streaming import feed

CASES = [
    ("stream_ratings_ingest", feed.STREAM_RATINGS_INGEST_SQL),
    ("stream_latest_rating_upsert", feed.STREAM_LATEST_RATING_UPSERT_SQL),
    ("stream_book_running_mean", feed.STREAM_BOOK_RUNNING_MEAN_SQL),
    ("stream_hourly_rating_counts", feed.STREAM_HOURLY_RATING_COUNTS_SQL),
    ("late_arrival_summary", feed.LATE_ARRIVAL_SUMMARY_SQL),
    ("stream_quarantine_report", feed.STREAM_QUARANTINE_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_final_state_matches_duckdb_sql(spark, medium_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, medium_dir), duck(medium_dir), sql)


def test_clean_feed_passes_row_test(spark, medium_dir):
    assert_same(jobs.stream_clean_feed(spark, medium_dir), duck(medium_dir), feed.STREAM_CLEAN_FEED_SQL)


def _feed_chunks(src_dir, n_chunks):
    """The feed cut into files in arrival order, as a feed folder would receive them."""
    table = pq.read_table(os.path.join(src_dir, "rating_feed.parquet")).sort_by("received_at")
    size = -(-table.num_rows // n_chunks)
    return [table.slice(i * size, size) for i in range(n_chunks)]


@pytest.mark.parametrize("job,sql", [
    (feed.latest_ratings, feed.STREAM_LATEST_RATING_UPSERT_SQL),
    (feed.book_running_mean, feed.STREAM_BOOK_RUNNING_MEAN_SQL),
    (feed.hourly_rating_counts, feed.STREAM_HOURLY_RATING_COUNTS_SQL),
])
def test_resume_after_stop_loses_and_repeats_nothing(spark, data_root, job, sql):
    src = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="feed-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    chunks = _feed_chunks(src, 6)
    out = os.path.join(work, "out")
    for i, chunk in enumerate(chunks[:3]):
        pq.write_table(chunk, os.path.join(inbox, f"part-{i:03d}.parquet"))
    job(feed.read_feed(spark, inbox, max_files_per_trigger=1), out)
    for i, chunk in enumerate(chunks[3:], start=3):
        pq.write_table(chunk, os.path.join(inbox, f"part-{i:03d}.parquet"))
    result = job(feed.read_feed(spark, inbox, max_files_per_trigger=1), out)
    assert_same(result, duck(src), sql)
    again = job(feed.read_feed(spark, inbox, max_files_per_trigger=1), out)
    assert_same(again, duck(src), sql)


@pytest.mark.parametrize("job,sql", [
    (feed.book_running_mean, feed.STREAM_BOOK_RUNNING_MEAN_SQL),
    (feed.hourly_rating_counts, feed.STREAM_HOURLY_RATING_COUNTS_SQL),
])
def test_newest_files_first_and_late_redeliveries(spark, small_dir, job, sql):
    work = tempfile.mkdtemp(prefix="feed-")
    inbox, out = os.path.join(work, "inbox"), os.path.join(work, "out")
    os.makedirs(inbox)
    chunks = _feed_chunks(small_dir, 3)
    for i, chunk in enumerate([chunks[2], chunks[1], chunks[0], chunks[2].slice(0, 20)]):
        pq.write_table(chunk, os.path.join(inbox, f"part-{i:03d}.parquet"))
        result = job(feed.read_feed(spark, inbox), out)
    assert_same(result, duck(small_dir), sql)


def test_feed_may_be_a_folder_of_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    Tables(spark, small_dir).rating_feed.repartition(3).write.parquet(f"{folder}/rating_feed.parquet")
    assert_same(jobs.stream_hourly_rating_counts(spark, folder), duck(small_dir), feed.STREAM_HOURLY_RATING_COUNTS_SQL)


@pytest.mark.parametrize("job", ["stream_ratings_ingest", "stream_clean_feed", "stream_latest_rating_upsert",
                                 "stream_book_running_mean", "stream_hourly_rating_counts"])
def test_a_batch_that_runs_again_changes_nothing(spark, small_dir, job):
    """Without the record that its last batch ended, as after a crash, a stream repeats that batch."""
    spark.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="again-"))
    want = sorted(getattr(jobs, job)(spark, small_dir).collect())
    commits = os.path.join(job_dir(spark, job, small_dir), "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert sorted(getattr(jobs, job)(spark, small_dir).collect()) == want and want


def test_a_feed_without_files_gives_no_rows(spark):
    inbox, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="out-")
    assert feed.hourly_rating_counts(feed.read_feed(spark, inbox), f"{out}/a").count() == 0
    assert feed.latest_ratings(feed.read_feed(spark, inbox), f"{out}/b").count() == 0
