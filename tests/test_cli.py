from shelfwise.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "clean_ratings" in out and "stream_ratings_ingest" in out
    assert len(job_names()) == len(out.strip().splitlines())


def test_runs_a_job_into_a_new_folder(tmp_path, small_dir, spark):
    target = str(tmp_path / "out")
    assert main(["most_active_readers", small_dir, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 5
