"""The topic archive: its manifest, repeated deliveries and restarts."""

from __future__ import annotations

import os

import pytest

from fleetstream.plans import archive
from tests.conftest import duck_rows, rows_of
from tests.logfiles import write_chunks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_matches_sql(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    assert rows_of(archive.topic_archive(spark, where)) == duck_rows(where, archive.TOPIC_ARCHIVE_SQL)


def test_overlapping_exports_add_each_record_once(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "SLICE_OFFSETS", 100)
    source = os.path.join(sf_small, "raw_records.parquet")
    log, kept = str(tmp_path / "log"), str(tmp_path / "archive")
    write_chunks(source, log, 3, last=1)
    archive.run_archive(spark, log, kept, max_files=1)
    again = write_chunks(source, str(tmp_path / "again"), 2)
    os.rename(again[1], os.path.join(log, "overlap.parquet"))
    got = archive.run_archive(spark, log, kept)
    assert rows_of(got) == duck_rows(sf_small, archive.TOPIC_ARCHIVE_SQL)
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    expected = spark.read.parquet(source).select(*columns).distinct()
    assert rows_of(archive.archived(spark, kept).select(*columns)) == rows_of(expected)
