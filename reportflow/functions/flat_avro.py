"""Decode flat Avro records with Spark's array functions, without leaving the JVM.

A flat record holds texts and maps of texts, each of which may be nullable; the
summary messages are of this kind. Its values follow one another and each tells
its own length, so a fold over the fields carries the place of the next one.
Places count from 1; a place of NULL means that the payload is broken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENTRIES = "array<struct<key:string,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _byte(data: Column, at: Column) -> Column:
    return F.conv(F.hex(F.substring(data, at.cast("int"), F.lit(1))), 16, 10).cast("long")


def _long(data: Column, at: Column) -> Column:
    """The number (``n``) at a place and the place after it (``next``)."""
    def result(n: Column, after: Column) -> Column:
        return F.struct(F.shiftrightunsigned(n, 1).bitwiseXOR(-n.bitwiseAND(1)).alias("n"), after.alias("next"))

    def longer(first: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            def add(byte: Column) -> Column:
                part = F.call_function("shiftleft", byte.bitwiseAND(127), i * 7)
                return F.struct(done["n"].bitwiseOR(part).alias("n"), (done["next"] + 1).alias("next"), (byte >= 128).alias("more"))
            return F.when(done["more"], _let(_byte(data, done["next"]), add)).otherwise(done)
        start = F.struct(first.bitwiseAND(127).alias("n"), (at + 1).alias("next"), F.lit(True).alias("more"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(9)), start, step, lambda done: result(F.when(~done["more"], done["n"]), done["next"]))

    return _let(_byte(data, at), lambda byte: F.when(byte < 128, result(byte, at + 1)).otherwise(longer(byte)))


def _text(data: Column, at: Column) -> Column:
    """The text at a place and the place after it, both NULL if it is cut short or not UTF-8."""
    def cut(size: Column) -> Column:
        whole = (size["n"] >= 0) & (size["next"] + size["n"] <= F.octet_length(data) + 1)
        text = F.when(whole, F.try_validate_utf8(F.substring(data, size["next"].cast("int"), size["n"].cast("int")).cast("string")))
        return _let(text, lambda t: F.struct(t.alias("text"), F.when(t.isNotNull(), size["next"] + size["n"]).alias("next")))
    return _let(_long(data, at), cut)


def _branch(schema: object) -> tuple[object, int, int]:
    """The type of a field, and the bytes that announce NULL and a value (-1: it is never NULL and nothing is announced)."""
    if not isinstance(schema, list):
        return schema, -1, -1
    if len(schema) != 2 or "null" not in schema:
        raise ValueError("only unions of null and one other type are supported")
    null = schema.index("null")
    return schema[1 - null], 2 * null, 2 * (1 - null)


def _entries(data: Column, start: Column) -> Column:
    """The entries of a map of texts and the place after it; a block of entries starts with their number, and 0 ends the map."""
    def state(entries: Column, place: Column, left: Column) -> Column:
        return F.struct(entries.alias("entries"), place.alias("next"), left.cast("long").alias("left"))

    def block(done: Column) -> Column:
        def begin(n: Column) -> Column:  # a negative number is followed by the block's size in bytes
            after = F.when(n["n"] < 0, _long(data, n["next"])["next"]).otherwise(n["next"])
            return state(done["entries"], F.when(n["n"].isNotNull(), after), F.when(n["n"] == 0, -1).otherwise(F.abs(n["n"])))
        return _let(_long(data, done["next"]), begin)

    def entry(done: Column) -> Column:
        def add(key: Column) -> Column:
            return _let(_text(data, key["next"]), lambda v: state(
                F.concat(done["entries"], F.array(F.struct(key["text"].alias("key"), v["text"].alias("value")))), v["next"], done["left"] - 1))
        return _let(_text(data, done["next"]), add)

    def step(done: Column, _: Column) -> Column:
        over = done["next"].isNull() | (done["left"] < 0)
        return F.when(over, done).when(done["left"] == 0, block(done)).otherwise(entry(done))

    # every step but the last takes a byte or more
    steps = F.sequence(F.lit(0), F.greatest(F.lit(0), F.octet_length(data) + 1 - start.cast("int")))
    return F.aggregate(steps, state(F.array().cast(ENTRIES), start, F.lit(0)), step,
                       lambda done: F.struct(F.lit(None).cast("string").alias("text"), done["entries"].alias("entries"), F.when(done["left"] < 0, done["next"]).alias("next")))


def _as_map(entries: Column) -> Column:
    """A map of the entries; of equal keys the last counts."""
    def build(e: Column) -> Column:
        keys = F.transform(e, lambda x: x["key"])
        last = F.filter(e, lambda x, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), x["key"]))
        return F.map_from_entries(F.when(F.size(F.array_distinct(keys)) == F.size(e), e).otherwise(last))
    return _let(entries, build)


def is_flat(schema: dict) -> bool:
    """Whether :func:`decode` can read records of a schema (parsed JSON)."""
    kinds = [_branch(f["type"])[0] for f in schema["fields"]]
    return all(k == "string" or (isinstance(k, dict) and k["type"] == "map" and k["values"] == "string") for k in kinds)


def decode(payload: Column, schema_id: Column, writers: dict[int, dict], reader: T.StructType) -> Column:
    """A payload written under the schema ``writers[schema_id]`` (parsed JSON) as a struct of type ``reader``.

    NULL unless the payload decodes exactly. Fields are matched by name: those
    that the writer lacks are NULL. One fold serves all schemas, as they only
    differ in the list of fields that it goes through.
    """
    def by_schema(value: Callable[[dict], Column]) -> Column:
        chosen = F.lit(None)
        for i, writer in writers.items():
            chosen = F.when(schema_id == i, value(writer)).otherwise(chosen)
        return chosen

    def kinds(writer: dict) -> Column:
        types = [_branch(f["type"]) for f in writer["fields"]]
        return F.array(*(F.struct(F.lit(kind != "string").alias("map"), F.lit(null).alias("null"), F.lit(value).alias("value")) for kind, null, value in types))

    def places(writer: dict) -> Column:
        names = [f["name"] for f in writer["fields"]]
        return F.array(*(F.lit(names.index(f.name) if f.name in names else -1) for f in reader.fields))

    return _let(payload, lambda data: _record(data, by_schema(kinds), by_schema(places), reader))


def _record(payload: Column, fields: Column, places: Column, reader: T.StructType) -> Column:
    nothing = F.lit(None).cast(ENTRIES).alias("entries")

    def step(done: Column, field: Column) -> Column:
        def read(byte: Column) -> Column:
            start = F.when(field["null"] < 0, done["next"]).when(byte == field["value"], done["next"] + 1)
            text = _let(_text(payload, start), lambda t: F.struct(t["text"].alias("text"), nothing, t["next"].alias("next")))
            absent = F.struct(F.lit(None).cast("string").alias("text"), nothing, (done["next"] + 1).alias("next"))
            return F.when(byte == field["null"], absent).when(start.isNotNull(), F.when(field["map"], _entries(payload, start)).otherwise(text))
        return _let(_let(_byte(payload, done["next"]), read),
                    lambda v: F.struct(F.concat(done["values"], F.array(v)).alias("values"), v["next"].alias("next")))

    def resolve(done: Column) -> Column:
        def value(found: Column, field: T.StructField) -> Column:
            return _as_map(found["entries"]) if isinstance(field.dataType, T.MapType) else found["text"]
        found = F.transform(places, lambda i: F.when(i >= 0, F.get(done["values"], i)))
        whole = _let(found, lambda v: F.struct(*(value(v[i], f).alias(f.name) for i, f in enumerate(reader.fields))))
        return F.when(done["next"] == F.octet_length(payload) + 1, whole)

    start = F.struct(F.array().cast(f"array<struct<text:string,entries:{ENTRIES},next:bigint>>").alias("values"), F.lit(1).cast("long").alias("next"))
    return F.aggregate(fields, start, step, resolve)
