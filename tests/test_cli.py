"""The command-line runner lists and runs jobs."""

import os
import tempfile

from opslake.__main__ import main


def test_runs_a_job_to_parquet(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="opslake-cli-"), "lr")
    assert main(["logistics_readiness", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
