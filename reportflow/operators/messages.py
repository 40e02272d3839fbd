"""Summary and full messages of parsed reports, with all measurements of many reports encoded together.

A report has dozens of measurements with up to 23 texts each. Encoding them one
by one costs far more than parsing the report, so Arrow's functions work on
whole columns of fields here. The result is the same, byte for byte, as
:func:`reportflow.functions.avro.framed` makes of MASTER and DETAIL.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.functions import avro
from reportflow.functions.text import WHITESPACE
from reportflow.schemas import CSV_FIELDS, RECORD_ID, RF_PARTS

# Python workers may not have this package on their path; ship this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Measurements that are encoded together; a report is never divided.
LINES = 1 << 16
BYTES = pa.large_binary()


def _join(*parts: pa.Array | bytes) -> pa.Array:
    """The parts of each row one after the other; NULL where one is NULL."""
    return pc.binary_join_element_wise(*(pa.scalar(p, BYTES) if isinstance(p, bytes) else p for p in parts), pa.scalar(b"", BYTES))


def _varint(n: int) -> bytes:
    n, out = 2 * n, []
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _counts(n: pa.Array) -> pa.Array:
    """Zigzag varints of lengths and counts; each different number is encoded once."""
    found = n.dictionary_encode()
    return pa.array([_varint(v) for v in found.dictionary.to_pylist()], BYTES).take(found.indices)


def _text(texts: pa.Array) -> pa.Array:
    texts = texts.cast(BYTES)
    return _join(_counts(pc.binary_length(texts)), texts)


def _union(values: pa.Array, avro_type: list | str | dict) -> pa.Array:
    """Encoded values of a field, which may be NULL if its type is a union."""
    if not isinstance(avro_type, list):
        return values
    null = avro_type.index("null")
    return pc.fill_null(_join(_varint(1 - null), values), pa.scalar(_varint(null), BYTES))


def _lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """All elements of a column of lists, and where each list begins among them."""
    starts = column.offsets.to_numpy().astype(np.int64)
    return column.values.slice(starts[0], starts[-1] - starts[0]), starts - starts[0]


def _element(values: pa.Array, starts: np.ndarray, k: int) -> pa.Array:
    """Element ``k`` of each list, NULL where the list is shorter."""
    return values.take(pa.array(starts[:-1] + k, mask=np.diff(starts) <= k))


def _joined_lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    """The encoded elements of each list one after the other, as they already lie in memory."""
    if not len(values):
        return pa.array([b""] * (len(starts) - 1), BYTES)
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int64)[values.offset:][starts]
    return pa.Array.from_buffers(BYTES, len(starts) - 1, [None, pa.py_buffer(places), data])


def _rf_info(names: pa.Array) -> pa.Array:
    """Encoded RF_INFO maps of test names, see :func:`reportflow.operators.measurements.rf_info`."""
    values, starts = _lists(pc.split_pattern(names, "_", max_splits=len(RF_PARTS) - 1))
    n = np.diff(starts)
    radio = pc.is_in(pc.utf8_upper(_element(values, starts, 2)), pa.array(["RX", "TX"])).to_numpy(zero_copy_only=False)
    values = _text(pc.utf8_trim(values, characters=WHITESPACE))
    entries = []
    for key in sorted(RF_PARTS):
        part = _element(values, starts, RF_PARTS.index(key))
        entries.append(pc.fill_null(_join(_varint(len(key)) + key.encode(), part), pa.scalar(b"", BYTES)))
    return _join(_counts(pa.array(n, mask=~(radio & (n >= 4)))), *entries, b"\0")


def _last(names: pa.Array, reports: np.ndarray) -> np.ndarray:
    """For each measurement, whether its report has no later one of that name."""
    found = names.dictionary_encode()
    keys = reports * (len(found.dictionary) + 1) + found.indices.to_numpy()
    last = np.zeros(len(keys), bool)
    last[len(keys) - 1 - np.unique(keys[::-1], return_index=True)[1]] = True
    return last


def _measurements(section: str, lines: pa.ListArray, rf: np.ndarray, item: dict) -> pa.Array:
    """The encoded measurements of each report's section, without their count."""
    lines, starts = _lists(lines)
    n = np.diff(starts)
    fields, begins = _lists(pc.split_pattern(lines, ","))
    fields = pc.utf8_trim(fields, characters=WHITESPACE)
    names = _element(fields, begins, 0)
    fields = _text(fields)
    found = {name: _element(fields, begins, k) for k, name in enumerate(CSV_FIELDS)}
    place = np.arange(len(lines)) - np.repeat(starts[:-1], n) + 1
    found["INSP_DTL_SEQ"] = _text(pa.array(place if section == "body" else place * 0).cast(pa.string()))
    found["IS_FINAL"] = _text(pc.if_else(pa.array(_last(names, np.repeat(np.arange(len(n)), n))), "Y", "N"))
    radio = np.repeat(rf, n)
    found["RF_INFO"] = _rf_info(names.filter(pa.array(radio))).take(pa.array(np.cumsum(radio) - 1, mask=~radio))
    return _joined_lists(_join(*(_union(found[f["name"]], f["type"]) for f in item["fields"])), starts)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of reports with up to ``LINES`` measurements."""
    total = sum(pc.list_value_length(batch[f"{s}_lines"]).to_numpy() for s in ("boot", "body")).cumsum()
    start = 0
    while start < len(total):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + LINES, "right")))
        yield batch.slice(start, end - start)
        start = end


def messages(reports: DataFrame, summary: tuple[int, str], full: tuple[int, str]) -> DataFrame:
    """Both framed messages of accepted reports: topic, partition, offset, ``summary`` and ``full``.

    ``reports`` comes from :func:`reportflow.plans.parse.accepted_reports`;
    ``summary`` and ``full`` are the id and the text of their schemas.
    """
    master, detail = (f["type"] for f in json.loads(full[1])["fields"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in _pieces(b)):
            rf = piece["rf"].to_numpy(zero_copy_only=False)
            n = pc.add(*(pc.list_value_length(piece[f"{s}_lines"]) for s in ("boot", "body")))
            rows = [_measurements(s, piece[f"{s}_lines"], rf, detail["items"]) for s in ("boot", "body")]
            end = pc.if_else(pc.greater(n, 0), pa.scalar(b"\0", BYTES), pa.scalar(b"", BYTES))
            value = _join(piece["master"].cast(BYTES), _counts(n), *rows, end).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in [*RECORD_ID, "summary"]), value], [*RECORD_ID, "summary", "full"])

    df = reports.select(*RECORD_ID, F.col("MASTER").alias("_master"), avro.framed(F.col("MASTER"), *reversed(summary)).alias("summary"),
                        "boot_lines", "body_lines", (F.col("layout") == "rf").alias("rf"))
    head = F.unhex(F.lit(f"00{full[0] & 0xFFFFFFFF:08X}"))
    if json.loads(summary[1])["fields"] == master["fields"]:  # then MASTER is encoded alike in both
        payload = F.substring("summary", 6, 2**31 - 1)
    else:
        payload = F.unhex(avro.encode_hex(F.col("_master"), master))
    df = df.withColumn("master", F.concat(head, payload)).drop("_master")
    return df.mapInArrow(encode, "topic string, partition int, offset long, summary binary, full binary")
