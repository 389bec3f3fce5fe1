"""The command line runs a job by name and writes Parquet."""

import helpers
from linkpulse.__main__ import jobs, main


def test_every_batch_job_is_listed():
    names = jobs()
    for name in ("top_links", "link_mentions", "leaderboard_history", "distinct_embeds", "approx_top_links"):
        assert name in names


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_links", helpers.data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job_is_refused():
    assert main(["no_such_job", "a", "b"]) == 2
