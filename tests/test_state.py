"""Per-batch stream state: two slots, the previous version always readable."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from fleetstream.streaming.state import BatchState

SCHEMA = T.StructType([T.StructField("v", T.LongType())])


def test_state_keeps_two_slots(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="fleetstream-test-"), "state")
    state = BatchState(root)
    assert state.latest_version(spark, "x") is None
    assert state.read(spark, "x", SCHEMA, 0).count() == 0
    for version in range(5):
        if version:
            assert [r.v for r in state.read(spark, "x", SCHEMA, version).collect()] == [version - 1]
        state.write(spark.createDataFrame([(version,)], SCHEMA), "x", version)
    # A replayed batch rewrites its own slot and still reads the one before it.
    state.write(spark.createDataFrame([(4,)], SCHEMA), "x", 4)
    assert [r.v for r in state.read(spark, "x", SCHEMA, 4).collect()] == [3]
    assert state.latest_version(spark, "x") == 4
    assert sorted(os.listdir(os.path.join(root, "x"))) == ["slot=0", "slot=1"]
