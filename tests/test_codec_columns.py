"""The column-at-a-time decoder agrees with the per-row decoder on any bytes."""

from __future__ import annotations

import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetstream.functions import avro
from fleetstream.functions.avro_columns import columnar, decode_columns

SCHEMAS = [
    {"type": "record", "name": "s", "fields": [
        {"name": "a", "type": "int"}, {"name": "b", "type": "long"},
        {"name": "c", "type": ["null", "int"], "default": None}]},
    {"type": "record", "name": "l", "fields": [
        {"name": "id", "type": "int"},
        {"name": "p", "type": {"type": "record", "name": "q", "fields": [
            {"name": "x", "type": "double"}, {"name": "y", "type": "float"}]}},
        {"name": "t", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "f", "type": ["boolean", "null"]}]},
]


def _get(value, path):
    for name in path:
        value = None if value is None else value.get(name)
    return value


@settings(max_examples=200, deadline=None)
@given(st.sampled_from(range(len(SCHEMAS))), st.lists(st.binary(max_size=24), min_size=1, max_size=30))
def test_columns_equal_rows(which, bodies):
    schema = avro.parse_schema(json.dumps(SCHEMAS[which]))
    assert columnar(schema)
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    lengths = np.array([len(b) for b in bodies], dtype=np.int64)
    ends = np.cumsum(lengths)
    fields, bad = decode_columns(schema, data, ends - lengths, ends)
    read = avro.compile_reader(schema)
    for i, body in enumerate(bodies):
        try:
            value = avro.decode_body(read, body)
        except avro.BodyError:
            assert bad[i]
            continue
        assert not bad[i]
        for path, (values, present) in fields.items():
            expected = _get(value, path) if path else value
            if isinstance(expected, dict):
                continue
            got = values[i].item() if present[i] else None
            if isinstance(expected, float) and expected != expected:
                assert got != got
            else:
                assert got == expected, (path, got, expected)
