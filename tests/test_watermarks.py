"""Table-level watermark delays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest

from fleetstream.streaming.watermarks import (drop_watermark, register_log_table, set_watermark,
                                              stream_table, to_timedelta, watermark_delay)


def test_set_and_drop(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="fleetstream-test-")
    shutil.copy(os.path.join(sf_small, "sensor_readings.parquet"), folder)
    register_log_table(spark, "wm_sensor_log", folder)
    assert watermark_delay(spark, "wm_sensor_log") == "0 seconds"
    set_watermark(spark, "wm_sensor_log", "10 seconds")
    assert watermark_delay(spark, "wm_sensor_log") == "10 seconds"
    stream = stream_table(spark, "wm_sensor_log")
    assert stream.isStreaming
    drop_watermark(spark, "wm_sensor_log")
    assert watermark_delay(spark, "wm_sensor_log", default="5 seconds") == "5 seconds"


def test_delays_parse():
    assert to_timedelta("10 seconds") == dt.timedelta(seconds=10)
    assert to_timedelta("2 minutes") == dt.timedelta(minutes=2)
    with pytest.raises(ValueError):
        to_timedelta("soon")
