"""Column-at-a-time decoding of Avro bodies, for schemas of fixed-width and varint fields.

All bodies of one writer schema in an Arrow batch are decoded together:
every row keeps a read position into the batch's shared data buffer, and
each field is read for all rows at once with numpy (varints by gathering
up to ten bytes per row and finding the first byte without a continuation
bit). Supported: records (nested too), null, boolean, int, long, float,
double, and unions of null with one of those. Strings, bytes, enums, fixed, arrays and maps
are not column-decodable; bodies under such schemas take the per-row path
of ``fleetstream.functions.avro``.
"""

from __future__ import annotations

from typing import Any

import numpy as np

from fleetstream.functions.avro import _kind

_VARINT_BYTES = 10
_PAD = 16


def columnar(schema: Any) -> bool:
    """True when every part of ``schema`` can be decoded column-at-a-time."""
    k = _kind(schema)
    if k == "union":
        others = [b for b in schema if _kind(b) != "null"]
        return len(others) <= 1 and all(columnar(b) for b in others)
    if k in ("record", "error"):
        return all(columnar(f["type"]) for f in schema["fields"])
    return k in ("null", "boolean", "int", "long", "float", "double")


class _Batch:
    """Bodies sharing one data buffer: per-row read positions and ends, and a bad-row mask."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = np.concatenate([data, np.zeros(_PAD, dtype=np.uint8)])
        self.limit = len(data)
        self.pos = starts.astype(np.int64)
        self.end = ends.astype(np.int64)
        self.bad = np.zeros(len(starts), dtype=bool)

    def _gather(self, width: int) -> np.ndarray:
        """The next ``width`` bytes of every row (rows past their end read padding)."""
        at = np.minimum(self.pos, self.limit)[:, None] + np.arange(width)
        return self.data[np.minimum(at, self.limit + _PAD - 1)]

    def varint(self, rows: np.ndarray) -> np.ndarray:
        """Read one zigzag varint at the rows selected by ``rows``; other rows do not move."""
        raw = self._gather(_VARINT_BYTES).astype(np.uint64)
        more = (raw & 0x80) != 0
        ends_here = ~more
        length = np.where(ends_here.any(axis=1), ends_here.argmax(axis=1) + 1, _VARINT_BYTES + 1)
        keep = np.arange(_VARINT_BYTES)[None, :] < length[:, None]
        shifts = (7 * np.arange(_VARINT_BYTES, dtype=np.uint64))[None, :]
        value = np.bitwise_or.reduce(np.where(keep, (raw & 0x7F) << shifts, 0), axis=1)
        signed = (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)
        overrun = (length > _VARINT_BYTES) | (self.pos + length > self.end)
        self.bad |= rows & overrun
        self.pos = np.where(rows, self.pos + length, self.pos)
        return signed

    def fixed(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` raw bytes at the selected rows."""
        raw = self._gather(width)
        self.bad |= rows & (self.pos + width > self.end)
        self.pos = np.where(rows, self.pos + width, self.pos)
        return raw


def _read(batch: _Batch, schema: Any, rows: np.ndarray, out: dict, path: tuple) -> None:
    """Decode ``schema`` at the selected rows into ``out[path] = (values, present)``."""
    k = _kind(schema)
    n = len(rows)
    if k == "null":
        out[path] = (np.zeros(n, dtype=np.int8), np.zeros(n, dtype=bool))
    elif k in ("int", "long"):
        v = batch.varint(rows)
        if k == "int":
            batch.bad |= rows & ((v < -(1 << 31)) | (v >= (1 << 31)))
        out[path] = (v.astype(np.int32) if k == "int" else v, rows.copy())
    elif k == "boolean":
        out[path] = (batch.fixed(rows, 1)[:, 0] != 0, rows.copy())
    elif k in ("float", "double"):
        width = 4 if k == "float" else 8
        raw = np.ascontiguousarray(batch.fixed(rows, width))
        out[path] = (raw.view("<f4" if k == "float" else "<f8").reshape(n), rows.copy())
    elif k == "union":
        branch = batch.varint(rows)
        batch.bad |= rows & ((branch < 0) | (branch >= len(schema)))
        for i, b in enumerate(schema):
            if _kind(b) == "null":
                continue
            pick = rows & (branch == i)
            sub: dict = {}
            _read(batch, b, pick, sub, path)
            for key, (values, present) in sub.items():
                out[key] = (values, present & pick)
        if path not in out:
            out[path] = (np.zeros(n, dtype=np.int8), np.zeros(n, dtype=bool))
    elif k in ("record", "error"):
        out[path] = (np.zeros(n, dtype=np.int8), rows.copy())
        for f in schema["fields"]:
            _read(batch, f["type"], rows, out, path + (f["name"],))
    else:
        raise ValueError(f"not column-decodable: {k}")


def decode_columns(schema: Any, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Decode bodies ``data[starts[i]:ends[i]]`` written under ``schema``.

    Returns (fields, bad): ``fields`` maps a field path (names from the
    top record down) to (values, present); ``bad`` marks bodies that end
    early or leave bytes unread.
    """
    batch = _Batch(data, starts, ends)
    rows = np.ones(len(starts), dtype=bool)
    fields: dict = {}
    _read(batch, schema, rows, fields, ())
    bad = batch.bad | (batch.pos != batch.end)
    return fields, bad
