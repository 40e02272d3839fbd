"""Avro binary encoding as Spark expressions, and decoding through JSON.

Encoding builds the Avro binary form of a column with built-in expressions,
so it runs in the JVM: every value becomes hexadecimal text, arrays and maps
are joined with ``array_join`` (linear in the payload size), and one
``unhex`` turns the text into bytes. Supported: records, arrays, maps,
strings, longs, ints, booleans and unions of null with one other type.

Decoding reads a payload with its writer schema in a small Python UDF, which
gets few payloads at a time, and emits JSON text; ``from_json`` with the reader's Spark type
then does schema resolution (reader fields missing from the writer become
NULL, writer fields unknown to the reader are skipped) in the JVM.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The decoder runs in Python workers, which may not have this package on their
# path; ship this module's code with the UDF instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_VARINT_BYTES = 5  # enough for lengths and counts below 2**34


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once and named, keeping the expression tree small."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _varint_hex(n: Column) -> Column:
    """Hex of the base-128 varint of a non-negative long (already zigzag-encoded)."""
    def build(x: Column) -> Column:
        parts = []
        for i in range(MAX_VARINT_BYTES):
            shifted = F.shiftright(x, 7 * i)
            low = shifted.bitwiseAND(0x7F)
            more = F.shiftright(x, 7 * (i + 1)) > 0
            byte = F.when(more, low.bitwiseOR(0x80)).otherwise(low)
            hexbyte = F.lpad(F.hex(byte), 2, "0")
            parts.append(hexbyte if i == 0 else F.when(shifted > 0, hexbyte).otherwise(F.lit("")))
        return F.concat(*parts)
    return _let(n, build)


def _count_hex(n: Column) -> Column:
    """Zigzag varint of a count or length (never negative); most take one byte."""
    return F.when(n < 64, F.lpad(F.hex(n * 2), 2, "0")).otherwise(_varint_hex(n.cast("long") * 2))


def _long_hex(v: Column) -> Column:
    return _let(v.cast("long"), lambda x: _varint_hex(F.when(x >= 0, x * 2).otherwise(-x * 2 - 1)))


def _string_hex(s: Column) -> Column:
    return F.concat(_count_hex(F.octet_length(s)), F.hex(s))


def _simple(schema) -> bool:
    """Strings, numbers, booleans and their nullable unions."""
    if isinstance(schema, list):
        return all(_simple(b) for b in schema)
    return isinstance(schema, str)


def encode_hex(col: Column, schema) -> Column:
    """Hex text of the Avro binary encoding of ``col`` under ``schema`` (parsed JSON)."""
    if isinstance(schema, list):
        if len(schema) != 2 or "null" not in schema:
            raise ValueError("only unions of null and one other type are supported")
        idx = schema.index("null")
        other = schema[1 - idx]
        null_hex = F.lit(format(idx * 2, "02X"))
        other_hex = F.lit(format((1 - idx) * 2, "02X"))
        return F.when(col.isNull(), null_hex).otherwise(F.concat(other_hex, encode_hex(col, other)))
    if isinstance(schema, str):
        if schema == "string":
            return _string_hex(col)
        if schema in ("long", "int"):
            return _long_hex(col)
        if schema == "boolean":
            return F.when(col, F.lit("01")).otherwise(F.lit("00"))
        if schema == "null":
            return F.lit("")
        raise ValueError(f"unsupported Avro type {schema!r}")
    kind = schema["type"]
    if kind == "record":
        # Consecutive fields of one simple type share a single encoder over an
        # array of the fields, so the expression holds each encoder once.
        parts, run, run_type = [], [], None
        for f in schema["fields"] + [None]:
            ftype = None if f is None else f["type"]
            if run and (f is None or ftype != run_type or not _simple(ftype)):
                if len(run) == 1:
                    parts.append(encode_hex(run[0], run_type))
                else:
                    parts.append(F.array_join(F.transform(
                        F.array(*run), lambda e: encode_hex(e, run_type)), ""))
                run = []
            if f is not None:
                run.append(col[f["name"]])
                run_type = ftype
        return F.concat(*parts)
    if kind == "array":
        items = schema["items"]
        body = F.array_join(F.transform(col, lambda e: encode_hex(e, items)), "")
        return F.when(F.size(col) > 0, F.concat(_count_hex(F.size(col)), body, F.lit("00"))
                      ).otherwise(F.lit("00"))
    if kind == "map":
        values = schema["values"]
        # sorted, so that equal maps have equal bytes
        body = F.array_join(F.transform(F.sort_array(F.map_entries(col)), lambda e: F.concat(
            _string_hex(e["key"]), encode_hex(e["value"], values))), "")
        return F.when(F.size(col) > 0, F.concat(_count_hex(F.size(col)), body, F.lit("00"))
                      ).otherwise(F.lit("00"))
    return encode_hex(col, kind)


def framed(col: Column, schema, schema_id: int) -> Column:
    """Framed payload: byte 0x00, the 4-byte big-endian schema id, then the Avro binary."""
    if isinstance(schema, str):
        schema = json.loads(schema)
    head = F.lit("00" + format(schema_id & 0xFFFFFFFF, "08X"))
    return F.unhex(F.concat(head, encode_hex(col, schema)))


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    """A zigzag varint at ``pos``: its value and the position after it."""
    b = buf[pos]
    pos += 1
    if b < 0x80:
        return (b >> 1) ^ -(b & 1), pos
    result, shift = b & 0x7F, 7
    while True:
        if shift > 63:
            raise ValueError("bad varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7


def _string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _long(buf, pos)
    end = pos + n
    if n < 0 or end > len(buf):
        raise ValueError("bad length")
    return buf[pos:end].decode("utf-8"), end


def _blocks(buf: bytes, pos: int, read_item, out: list) -> int:
    """Append the items of an array or map body to ``out``; return the position after it."""
    while True:
        count, pos = _long(buf, pos)
        if count == 0:
            return pos
        if count < 0:
            count = -count
            _, pos = _long(buf, pos)
        for _ in range(count):
            item, pos = read_item(buf, pos)
            out.append(item)


def compile_reader(schema):
    """A function ``(buf, pos) -> (value, pos)`` reading one value of ``schema``.

    The schema is walked once here, so reading does no type dispatch.
    Malformed input raises ValueError, IndexError or UnicodeDecodeError.
    """
    if isinstance(schema, list):
        branches = [compile_reader(b) for b in schema]

        def read_union(buf, pos):
            idx, pos = _long(buf, pos)
            if not 0 <= idx < len(branches):
                raise ValueError("bad union index")
            return branches[idx](buf, pos)
        return read_union
    kind = schema if isinstance(schema, str) else schema["type"]
    if kind == "null":
        return lambda buf, pos: (None, pos)
    if kind == "string":
        return _string
    if kind in ("long", "int"):
        return _long
    if kind == "boolean":
        def read_boolean(buf, pos):
            return buf[pos] != 0, pos + 1
        return read_boolean
    if kind == "record":
        fields = [(f["name"], compile_reader(f["type"])) for f in schema["fields"]]

        def read_record(buf, pos):
            out = {}
            for name, read in fields:
                out[name], pos = read(buf, pos)
            return out, pos
        return read_record
    if kind == "array":
        items = compile_reader(schema["items"])

        def read_array(buf, pos):
            out = []
            return out, _blocks(buf, pos, items, out)
        return read_array
    if kind == "map":
        values = compile_reader(schema["values"])

        def entry(buf, pos):
            k, pos = _string(buf, pos)
            v, pos = values(buf, pos)
            return (k, v), pos

        def read_map(buf, pos):
            out = []
            pos = _blocks(buf, pos, entry, out)
            return dict(out), pos
        return read_map
    if isinstance(schema, dict):
        return compile_reader(kind)
    raise ValueError(f"unsupported Avro type {kind!r}")


def decode_to_json(payload: bytes | None, schema) -> str | None:
    """JSON text of one payload read with ``schema`` (parsed JSON or a compiled reader).

    None unless the payload decodes exactly, with no bytes left over.
    """
    if payload is None or schema is None:
        return None
    read = schema if callable(schema) else compile_reader(schema)
    buf = bytes(payload)
    try:
        value, pos = read(buf, 0)
    except (ValueError, IndexError, UnicodeDecodeError, RecursionError):
        return None
    if pos != len(buf):
        return None
    return json.dumps(value, ensure_ascii=False)


def json_decoder(writer_schemas: dict[int, str]):
    """A UDF ``(payload, schema_id) -> JSON text`` over a fixed set of writer schemas.

    Rows go to Python in small batches. Arrow's batches hold thousands of rows,
    and that many full messages with their JSON text would fill a worker's memory.

    ``writer_schemas`` is the schema registry's content (a handful of
    schemas); it travels inside the UDF, not the data.
    """
    readers = {int(k): compile_reader(json.loads(v)) for k, v in writer_schemas.items()}

    @F.udf(returnType="string", useArrow=False)
    def decode(payload: bytes | None, schema_id: int | None) -> str | None:
        return decode_to_json(payload, readers.get(schema_id))

    return decode
