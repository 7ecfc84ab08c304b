"""The command-line runner."""

from __future__ import annotations

from editflow.__main__ import JOBS, main
from editflow.session import new_workspace


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_runs_a_job_into_a_new_folder(spark, small_tables):
    out = new_workspace(spark, "cli") + "/top-sites"
    assert main(["top-sites", small_tables, "--as-of", "2026-03-05 06:00:00", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["server_name", "total_bot_edits", "total_human_edits", "rank"]
    assert 0 < written.count() <= 5
