"""Avro binary encoding for framed log records.

Only what the fleet records use: records, unions, null, boolean, int, long,
float, double, string, bytes, enum and fixed, with the timestamp-millis
logical type on long. Decoding runs inside Arrow-batched tasks (see
``fleetstream.sources.frames``); encoding is written as Spark expressions so
it runs in the JVM.

Binary layout (Avro specification): int and long are zigzag varints; float
and double are little-endian IEEE 754; string and bytes are a long length
then the bytes; a union is a long branch index then the value; a record is
its fields in order.
"""

from __future__ import annotations

import json
import struct
from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BodyError(ValueError):
    """The body ended early, or had bytes left after the last field."""


# --- schemas -----------------------------------------------------------------

def parse_schema(schema_json: str) -> Any:
    """Parse schema JSON and resolve named-type references."""
    names: dict[str, Any] = {}

    def walk(s: Any, namespace: str | None) -> Any:
        if isinstance(s, str):
            if s in names:
                return names[s]
            full = f"{namespace}.{s}" if namespace and "." not in s else s
            return names.get(full, s)
        if isinstance(s, list):
            return [walk(b, namespace) for b in s]
        kind = s.get("type")
        if kind in ("record", "error", "enum", "fixed"):
            ns = s.get("namespace", namespace)
            name = s["name"]
            full = name if "." in name or not ns else f"{ns}.{name}"
            out = dict(s)
            names[name] = out
            names[full] = out
            if kind in ("record", "error"):
                out["fields"] = [dict(f, type=walk(f["type"], ns)) for f in s["fields"]]
            return out
        if isinstance(kind, (dict, list)) or (isinstance(kind, str) and kind in names):
            return walk(kind, namespace)
        return s

    return walk(json.loads(schema_json), None)


def _kind(s: Any) -> str:
    if isinstance(s, str):
        return s
    if isinstance(s, list):
        return "union"
    return s["type"] if isinstance(s["type"], str) else _kind(s["type"])


def spark_type(s: Any) -> T.DataType:
    """Spark type of an Avro schema (timestamp-millis stays a long)."""
    k = _kind(s)
    if k == "union":
        branches = [b for b in s if _kind(b) != "null"]
        return spark_type(branches[0]) if len(branches) == 1 else T.StringType()
    simple = {"boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
              "float": T.FloatType(), "double": T.DoubleType(), "string": T.StringType(),
              "bytes": T.BinaryType(), "enum": T.StringType(), "fixed": T.BinaryType(),
              "null": T.NullType()}
    if k in simple:
        return simple[k]
    if k in ("record", "error"):
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), True)
                             for f in s["fields"]])
    raise ValueError(f"unsupported Avro type: {k}")


def schema_from_spark(struct_type: T.StructType, name: str, namespace: str | None = None) -> dict:
    """An Avro record schema for a row type: nullable columns become null-first unions."""
    names = {T.StringType: "string", T.LongType: "long", T.IntegerType: "int",
             T.BooleanType: "boolean", T.DoubleType: "double", T.FloatType: "float",
             T.BinaryType: "bytes"}
    fields = []
    for f in struct_type.fields:
        base = names.get(type(f.dataType))
        if base is None:
            raise ValueError(f"no Avro type for column {f.name}: {f.dataType}")
        if f.nullable:
            fields.append({"name": f.name, "type": ["null", base], "default": None})
        else:
            fields.append({"name": f.name, "type": base})
    out = {"type": "record", "name": name}
    if namespace:
        out["namespace"] = namespace
    out["fields"] = fields
    return out


def same_schema(a: Any, b: Any) -> bool:
    """Structural equality of two schemas, ignoring names, namespaces and docs."""
    def canon(s: Any) -> Any:
        if isinstance(s, list):
            return [canon(x) for x in s]
        if isinstance(s, str):
            return s
        k = s["type"]
        if k in ("record", "error"):
            return ("record", tuple((f["name"], json.dumps(canon(f["type"])),
                                     json.dumps(f.get("default", "<none>")))
                                    for f in s["fields"]))
        if isinstance(k, str) and k in ("enum",):
            return ("enum", tuple(s["symbols"]))
        if isinstance(k, str) and k == "fixed":
            return ("fixed", s["size"])
        if isinstance(k, str) and "logicalType" in s:
            return (k, s["logicalType"])
        return canon(k)
    return canon(a) == canon(b)


# --- decoding ----------------------------------------------------------------

Reader = Callable[[bytes, int], tuple[Any, int]]


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise BodyError("varint runs past the end")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise BodyError("varint longer than 10 bytes")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise BodyError("value runs past the end")
    return buf[pos:pos + n], pos + n


def compile_reader(s: Any) -> Reader:
    """A function reading one value of schema ``s`` at a position."""
    k = _kind(s)
    if k == "null":
        return lambda buf, pos: (None, pos)
    if k == "boolean":
        def read_bool(buf, pos):
            raw, pos = _take(buf, pos, 1)
            return raw[0] != 0, pos
        return read_bool
    if k == "int":
        def read_int(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -(1 << 31) <= v < (1 << 31):
                raise BodyError("int out of range")
            return v, pos
        return read_int
    if k == "long":
        return _read_long
    if k == "float":
        def read_float(buf, pos):
            raw, pos = _take(buf, pos, 4)
            return struct.unpack("<f", raw)[0], pos
        return read_float
    if k == "double":
        def read_double(buf, pos):
            raw, pos = _take(buf, pos, 8)
            return struct.unpack("<d", raw)[0], pos
        return read_double
    if k in ("string", "bytes"):
        as_text = k == "string"

        def read_bytes(buf, pos):
            n, pos = _read_long(buf, pos)
            raw, pos = _take(buf, pos, n)
            if as_text:
                try:
                    return raw.decode("utf-8"), pos
                except UnicodeDecodeError as exc:
                    raise BodyError("string is not UTF-8") from exc
            return bytes(raw), pos
        return read_bytes
    if k == "enum":
        symbols = s["symbols"]

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(symbols):
                raise BodyError("enum index out of range")
            return symbols[i], pos
        return read_enum
    if k == "fixed":
        size = s["size"]
        return lambda buf, pos: _take(buf, pos, size)
    if k == "union":
        branches = [compile_reader(b) for b in s]

        def read_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(branches):
                raise BodyError("union branch out of range")
            return branches[i](buf, pos)
        return read_union
    if k in ("record", "error"):
        fields = [(f["name"], compile_reader(f["type"])) for f in s["fields"]]

        def read_record(buf, pos):
            out = {}
            for name, read in fields:
                out[name], pos = read(buf, pos)
            return out, pos
        return read_record
    raise ValueError(f"unsupported Avro type: {k}")


def decode_body(read: Reader, body: bytes) -> Any:
    """Decode a whole body; every byte must belong to the value."""
    value, pos = read(body, 0)
    if pos != len(body):
        raise BodyError("bytes left after the value")
    return value


def resolve(value: Any, reader: Any) -> Any:
    """Project a decoded writer value onto a reader schema, matching record fields by name.

    A reader field missing from the writer takes the reader's default
    (null when none is given); writer fields the reader lacks are dropped.
    """
    k = _kind(reader)
    if k == "union":
        if value is None:
            return None
        branches = [b for b in reader if _kind(b) != "null"]
        return resolve(value, branches[0]) if len(branches) == 1 else value
    if k in ("record", "error"):
        if value is None:
            return None
        return {f["name"]: (resolve(value[f["name"]], f["type"]) if f["name"] in value
                            else f.get("default"))
                for f in reader["fields"]}
    if k in ("float", "double") and isinstance(value, int):
        return float(value)
    return value


# --- encoding (Spark expressions) ---------------------------------------------

def _bytes_to_binary(byte_values: Column) -> Column:
    """array<int> of byte values to BINARY."""
    return F.unhex(F.array_join(F.transform(byte_values, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def varint_bytes(n: int) -> bytes:
    """Zigzag varint bytes of a Python int."""
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def _binary_literal(raw: bytes) -> Column:
    return F.unhex(F.lit(raw.hex()))


def varint(n: Column | int) -> Column:
    """Zigzag varint bytes of a long, as BINARY."""
    if isinstance(n, int):
        return _binary_literal(varint_bytes(n))
    n = n.cast("bigint")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    # Number of 7-bit groups: one more than the highest group holding a set bit.
    def shifted(i: Column) -> Column:
        return F.call_function("shiftrightunsigned", z, i * 7)

    size = F.aggregate(F.sequence(F.lit(1), F.lit(9)), F.lit(1),
                       lambda acc, i: F.when(shifted(i) != 0, i + 1).otherwise(acc))
    byte_values = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: (shifted(i).bitwiseAND(0x7F)
                   .bitwiseOR(F.when(i < size - 1, 0x80).otherwise(0))).cast("int"))
    return _bytes_to_binary(byte_values)


def _encode_value(kind: str, c: Column) -> Column:
    if kind in ("int", "long"):
        return varint(c)
    if kind == "string":
        raw = F.encode(c, "UTF-8")
        return F.concat(varint(F.octet_length(raw)), raw)
    if kind == "bytes":
        return F.concat(varint(F.octet_length(c)), c)
    if kind == "boolean":
        return F.when(c, _binary_literal(b"\x01")).otherwise(_binary_literal(b"\x00"))
    raise ValueError(f"no expression encoder for Avro type {kind}")


def encode_record(schema: Any, row: Column | None = None) -> Column:
    """Avro body of each row under a flat record schema, as BINARY.

    Fields are read by name from ``row`` (a struct) or from the columns.
    """
    parts = []
    for f in schema["fields"]:
        c = row.getField(f["name"]) if row is not None else F.col(f["name"])
        t = f["type"]
        if isinstance(t, list):
            null_index = [i for i, b in enumerate(t) if _kind(b) == "null"]
            other = [(i, b) for i, b in enumerate(t) if _kind(b) != "null"]
            if len(other) != 1:
                raise ValueError("only unions of null and one type are supported")
            i, b = other[0]
            present = F.concat(varint(i), _encode_value(_kind(b), c))
            if null_index:
                absent = varint(null_index[0])
                parts.append(F.when(c.isNull(), absent).otherwise(present))
            else:
                parts.append(present)
        else:
            parts.append(_encode_value(_kind(t), c))
    return F.concat(*parts)


def frame(schema_id: int, body: Column) -> Column:
    """A framed value: a zero byte, the schema id as 4 bytes big-endian, then the body."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    return F.concat(_binary_literal(header), body)
