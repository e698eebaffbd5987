import os


def test_cli_runs_a_job(spark, tiny, tmp_path):
    from stancetide.__main__ import jobs, main

    assert "contest_leader" in jobs() and "stream_sentiment_snapshots" in jobs()
    out = str(tmp_path / "leaders")
    main(["contest_leader", tiny, out])
    written = spark.read.parquet(out)
    assert written.columns == ["contest_id", "favour_a", "total", "share_a", "share_b", "leader"]
    assert written.count() >= 1
    assert os.path.isdir(out)
