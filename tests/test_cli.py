"""The command-line runner writes a job's rows."""

from __future__ import annotations

import os
import tempfile

from fleetstream.__main__ import main
from fleetstream.plans import usage
from tests.conftest import duck_rows, rows_of


def test_runner_writes_rows(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="fleetstream-test-"), "stats")
    main(["usage.usage_stats_table", sf_small, "--out", out])
    assert rows_of(spark.read.parquet(out)) == duck_rows(sf_small, usage.USAGE_STATS_TABLE_SQL)
