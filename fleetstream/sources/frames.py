"""Decoding framed Avro log records.

A framed value is a zero byte, a 4-byte big-endian schema id, then the
Avro body written under that registry schema. The frame is checked with
Spark expressions and the registry is joined in the JVM; only the schema id
and body of a well-framed record go to Python, in Arrow batches, where the
writer schema of that id decodes it and the reader schema picks fields by
name. The schemas themselves travel once, with the task's code. A record failing a check gets the first failing reason:

``null_value``, ``too_short`` (under 5 bytes), ``bad_magic`` (first byte not
zero), ``unknown_schema`` (id not in the registry, or registered under a
subject other than ``<topic>-value``), ``bad_body`` (the body ends before the
schema's fields are read, or bytes remain after them).
"""

from __future__ import annotations

import json
import sys
from typing import Any, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions import avro
from fleetstream.functions.avro_columns import columnar, decode_columns

NULL_VALUE, TOO_SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY = (
    "null_value", "too_short", "bad_magic", "unknown_schema", "bad_body")

#: Reader schema of a sensor reading (the fields every sensor schema version has).
SENSOR_READER_SCHEMA = json.dumps({
    "type": "record", "name": "sensor_reading", "namespace": "fleet.telemetry",
    "fields": [{"name": "vehicle_id", "type": "int"},
               {"name": "engine_temperature", "type": "int"},
               {"name": "average_rpm", "type": "int"}]})

#: Reader schema of a location record: a nested position and a device time.
LOCATION_READER_SCHEMA = json.dumps({
    "type": "record", "name": "vehicle_location", "namespace": "fleet.telemetry",
    "fields": [{"name": "vehicle_id", "type": "int"},
               {"name": "location", "type": {"type": "record", "name": "position", "fields": [
                   {"name": "latitude", "type": "double"},
                   {"name": "longitude", "type": "double"}]}},
               {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})

_PASS = ["topic", "partition", "offset", "timestamp"]


def checked_frames(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw records with ``reason`` for frame failures, ``schema_id`` and ``body``."""
    value = F.col("value")
    size = F.octet_length(value)
    well_framed = value.isNotNull() & (size >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    schema_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    framed = raw.select(*_PASS, "value", F.when(well_framed, schema_id).alias("schema_id"))
    joined = framed.join(registry.select("schema_id", "subject"), "schema_id", "left")
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
               .when(size < 5, F.lit(TOO_SHORT))
               .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit(BAD_MAGIC))
               .when(F.col("subject").isNull()
                     | (F.col("subject") != F.concat(F.col("topic"), F.lit("-value"))),
                     F.lit(UNKNOWN_SCHEMA)))
    return joined.select(*_PASS, reason.alias("reason"),
                         F.when(reason.isNull(), F.col("schema_id")).alias("schema_id"),
                         F.when(reason.isNull(), F.expr("substring(value, 6)")).alias("body"))


def _arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in t.fields])
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.DoubleType: pa.float64(),
            T.FloatType: pa.float32(), T.StringType: pa.string(), T.BinaryType: pa.binary(),
            T.BooleanType: pa.bool_()}[type(t)]


_NUMPY = {T.IntegerType: np.int32, T.LongType: np.int64, T.DoubleType: np.float64,
          T.FloatType: np.float32, T.BooleanType: np.bool_}


def _leaves(t: T.DataType, path: tuple = ()) -> list[tuple[tuple, T.DataType]]:
    if isinstance(t, T.StructType):
        return [leaf for f in t.fields for leaf in _leaves(f.dataType, path + (f.name,))]
    return [(path, t)]


class _Columns:
    """Output columns of one batch, filled row subset by row subset, then built as Arrow arrays."""

    def __init__(self, fields: list[T.StructField], n: int):
        self.fields = fields
        self.n = n
        self.values: dict[tuple, np.ndarray] = {}
        self.present: dict[tuple, np.ndarray] = {}
        for f in fields:
            self._init(f.dataType, (f.name,))

    def _init(self, t: T.DataType, path: tuple) -> None:
        self.present[path] = np.zeros(self.n, dtype=bool)
        if isinstance(t, T.StructType):
            for f in t.fields:
                self._init(f.dataType, path + (f.name,))
        else:
            self.values[path] = np.zeros(self.n, dtype=_NUMPY.get(type(t), object))

    def fill_columns(self, rows: np.ndarray, decoded: dict, defaults: dict) -> None:
        """Copy column-decoded writer fields whose paths the reader shares (fields match by name).

        A top-level reader field the writer lacks takes its default from ``defaults``.
        """
        for path, present in self.present.items():
            if path not in decoded:
                if path in defaults and path in self.values:
                    self.values[path][rows] = defaults[path]
                    present[rows] = True
                continue
            values, there = decoded[path]
            present[rows] = there
            if path in self.values:
                self.values[path][rows] = values.astype(self.values[path].dtype, copy=False)

    def fill_row(self, i: int, row: dict) -> None:
        """Copy one row decoded (and resolved) by the per-row reader."""
        def put(value: Any, path: tuple) -> None:
            if value is None:
                return
            self.present[path][i] = True
            if isinstance(value, dict):
                for name, v in value.items():
                    if path + (name,) in self.present:
                        put(v, path + (name,))
            else:
                self.values[path][i] = value
        for f in self.fields:
            put(row.get(f.name), (f.name,))

    def arrays(self, usable: np.ndarray) -> list[pa.Array]:
        def build(t: T.DataType, path: tuple) -> pa.Array:
            valid = self.present[path] & usable
            if isinstance(t, T.StructType):
                children = [build(f.dataType, path + (f.name,)) for f in t.fields]
                return pa.StructArray.from_arrays(children, fields=list(_arrow_type(t)),
                                                  mask=pa.array(~valid))
            values = self.values[path]
            if values.dtype == object:
                return pa.array([v if ok else None for v, ok in zip(values, valid)], _arrow_type(t))
            return pa.array(values, _arrow_type(t), mask=~valid)
        return [build(f.dataType, (f.name,)) for f in self.fields]


def _bodies(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data buffer and per-row start/end offsets of a binary Arrow column."""
    column = column.cast(pa.large_binary()) if pa.types.is_binary(column.type) else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data_buffer = column.buffers()[2]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    return data, offsets[:-1], offsets[1:]


def _decoder(schemas: dict[int, str], reader_json: str | None, out_fields: list[T.StructField]):
    reader = avro.parse_schema(reader_json) if reader_json else None
    arrow_fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields]
    defaults = {(f["name"],): f["default"] for f in (reader or {}).get("fields", [])
                if f.get("default") is not None}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed: dict[int, Any] = {}
        readers: dict[int, Any] = {}
        for batch in batches:
            n = batch.num_rows
            reason = batch.column("reason")
            framed = reason.is_null().to_numpy(zero_copy_only=False)
            ids = pc.fill_null(batch.column("schema_id"), -1).to_numpy()
            damaged = np.zeros(n, dtype=bool)
            data, starts, ends = _bodies(batch.column("body"))
            columns = _Columns(out_fields, n)
            for schema_id in np.unique(ids[framed]).tolist():
                rows = np.flatnonzero(framed & (ids == schema_id))
                writer = parsed.get(schema_id)
                if writer is None:
                    writer = parsed[schema_id] = avro.parse_schema(schemas[schema_id])
                if columnar(writer):
                    decoded, bad = decode_columns(writer, data, starts[rows], ends[rows])
                    damaged[rows[bad]] = True
                    if reader is not None:
                        columns.fill_columns(rows, decoded, defaults)
                    continue
                read = readers.get(schema_id)
                if read is None:
                    read = readers[schema_id] = avro.compile_reader(writer)
                for i in rows.tolist():
                    try:
                        value = avro.decode_body(read, data[starts[i]:ends[i]].tobytes())
                    except avro.BodyError:
                        damaged[i] = True
                        continue
                    if reader is not None:
                        columns.fill_row(i, avro.resolve(value, reader))
            reason = pc.if_else(pa.array(damaged), BAD_BODY, reason.cast(pa.string()))
            arrays = [batch.column(c) for c in _PASS] + [reason]
            arrays += columns.arrays(framed & ~damaged)
            yield pa.RecordBatch.from_arrays(
                arrays, schema=pa.schema([batch.schema.field(c) for c in _PASS]
                                         + [pa.field("reason", pa.string())] + arrow_fields))
    return decode


def _ship_codec() -> None:
    """Send the decoder's code with each task, so executors need not have this package installed."""
    cloudpickle.register_pickle_by_value(avro)
    cloudpickle.register_pickle_by_value(sys.modules["fleetstream.functions.avro_columns"])
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_frames(raw: DataFrame, registry: DataFrame, reader_json: str | None) -> DataFrame:
    """Check and decode framed records.

    Returns topic, partition, offset, timestamp, reason (null when the
    record decodes) and the reader schema's top-level fields. With no reader
    schema, bodies are only validated. The registry, one row per schema version,
    is read when this is called.
    """
    out_fields: list[T.StructField] = []
    if reader_json:
        reader_type = avro.spark_type(avro.parse_schema(reader_json))
        out_fields = list(reader_type.fields)
    checked = checked_frames(raw, registry)
    _ship_codec()
    pass_types = {f.name: f for f in checked.schema.fields}
    schema = T.StructType([pass_types[c] for c in _PASS]
                          + [T.StructField("reason", T.StringType())] + out_fields)
    schemas = {r.schema_id: r.schema_json
               for r in registry.select("schema_id", "schema_json").collect()}
    return checked.mapInArrow(_decoder(schemas, reader_json, out_fields), schema)
