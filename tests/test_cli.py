"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import tempfile

from caremart.__main__ import main


def test_cli_runs_a_job_with_parameters(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "open")
    main(["open_episodes_without_census", sf0001, out, "--param", "as_of=2025-06-30"])
    df = spark.read.parquet(out)
    assert df.columns == ["episode_id", "last_census_day"]
