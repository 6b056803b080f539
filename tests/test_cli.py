"""The command-line job registry and a run that writes its result."""

from __future__ import annotations

import os

from tessera.__main__ import main


def test_run_writes_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "result")
    assert main(["category_revenue", sf_small, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
