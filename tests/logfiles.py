"""Test helper: split a log table into files delivered in offset order, oldest first."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_chunks(source: str, folder: str, chunks: int, first: int = 0, last: int | None = None,
                 mtime: float = 1_700_000_000.0) -> list[str]:
    """Write chunks ``first..last`` of ``source`` into ``folder``, one file each.

    Every log partition is cut into ``chunks`` consecutive offset ranges, so
    each file continues each partition where the previous file stopped, as
    a log delivers it. Copies of a record (same position) stay together.
    File times increase with the chunk number, which is the order a file
    stream reads them in.
    """
    table = pq.read_table(source)
    df = table.to_pandas()
    key = ["topic", "partition"] if "topic" in df.columns else ["partition"]
    rank = df.groupby(key)["offset"].rank(method="dense")
    top = rank.groupby([df[k] for k in key]).transform("max")
    chunk = ((rank - 1) * chunks // top).astype(int)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(first, chunks if last is None else last + 1):
        part = df[chunk == k]
        path = os.path.join(folder, f"chunk-{k:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (mtime + k, mtime + k))
        paths.append(path)
    return paths


def write_partitions(source: str, folder: str, newest_first: bool = False,
                     mtime: float = 1_700_000_000.0) -> None:
    """Write one file per log partition, in offset order; one is delivered wholly before the next."""
    table = pq.read_table(source)
    df = table.to_pandas().sort_values("offset", kind="stable")
    os.makedirs(folder, exist_ok=True)
    for k, part in enumerate(sorted(df["partition"].unique(), reverse=newest_first)):
        path = os.path.join(folder, f"partition-{part}.parquet")
        pq.write_table(pa.Table.from_pandas(df[df["partition"] == part], schema=table.schema,
                                            preserve_index=False), path)
        os.utime(path, (mtime + k, mtime + k))
