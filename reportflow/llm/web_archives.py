"""Convert legacy ARC archives of web pages to WARC archives, and read WARC archives.

An ARC record is a header line, whose fields depend on the archive's version,
and as many bytes as it declares. It becomes a WARC record whose identifier
follows from its place, so that converting again gives the same one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.llm.storage import keep

#: Fields of a record's header line by the archive's version; an URL may hold spaces, so they count from the right.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 1 << 23
PLACES = "digest string, rank long, id string, url string, date string"
RECORDS = "id string, date string, url string, ip string, type string, headers int, content binary"


class ArcRecord(NamedTuple):
    """A record of an ARC archive: its place in the unpacked bytes, header fields and content."""

    place: int
    fields: dict[str, str]
    content: bytes

    @property
    def payload(self) -> bytes:
        """The content after its HTTP headers, if it has any."""
        return self.content[self.headers:]

    @property
    def headers(self) -> int:
        """Length of the HTTP headers with their closing empty line."""
        end = self.content.find(b"\r\n\r\n") if self.content.startswith(b"HTTP/") else -4
        return len(self.content) if end == -1 else end + 4


def unpack(data: bytes) -> bytes:
    """Unpack an archive of one or more gzip members; other data stay as they are."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an unpacked ARC archive, without its version block; a cut last record is left out."""
    at, names = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            return
        line = data[at:end].strip()
        if line:
            if line.startswith(b"filedesc://"):  # its content's first line begins with the version
                names = ARC_FIELDS.get(data[end + 1:end + 2], names)
                size = int(line.rsplit(b" ", 1)[1])
            else:
                fields = dict(zip(names, line.decode(errors="replace").rsplit(" ", len(names) - 1), strict=True))
                size = int(fields["length"])
                if end + 1 + size > len(data):
                    return
                yield ArcRecord(at, fields, data[end + 1:end + 1 + size])
            end += size
        at = end + 1


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _identify(path: str, record: ArcRecord) -> tuple[str, str]:
    """WARC identifier and timestamp of a record; an ARC date may lack its last digits."""
    digits = (record.fields["date"] + "19700101000000"[len(record.fields["date"]):])[:14]
    date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"
    name = f"{path.rsplit('/', 1)[-1]}#{record.place}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", date


def _rank(record: ArcRecord, header: bytes) -> int:
    """Value of the HTTP header that says which of equal payloads is the original."""
    for line in record.content[:record.headers].split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == header.lower():
            return int(value)
    return -1


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def write_warc(archives: DataFrame, folder: str, rank_header: str = "X-Record-Number", least_payload: int = 0) -> None:
    """Convert ARC archives to gzipped WARC archives in ``folder``, which must not exist.

    ``archives`` has the columns path and content, as Spark's binaryFile source
    gives them; names of archives are unique, and null contents hold no records.
    Of records with equal payloads of at least ``least_payload`` bytes, the one
    with the largest value of the HTTP header ``rank_header`` is written whole
    (the largest identifier, if tied) and the others as revisits of it. Archives
    are split into records where they are read, so a task holds one archive at
    a time, and only records and their digests are shuffled.
    """
    archives = archives.select("path", F.coalesce("content", F.lit(b"")).alias("content"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = []
                for r in read_arc(unpack(content.as_py())):
                    payload = r.payload
                    if len(payload) >= least_payload:
                        name, date = _identify(path, r)
                        rows.append((payload_digest(payload), _rank(r, rank_header.encode()), name, r.fields["url"], date))
                yield _batch(rows, PLACES)

    found = keep(archives.mapInArrow(places, PLACES), "records")
    original = F.max(F.struct("rank", "id", "url", "date")).alias("original")
    originals = keep(found.groupBy("digest").agg(original, F.count("*").alias("n")).where("n > 1"), "originals")
    revisits = found.join(originals, "digest").where("id <> original.id").select("id", F.col("original").alias("first"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for r in read_arc(unpack(content.as_py())):
                    rows.append((*_identify(path, r), r.fields["url"], r.fields["ip"], r.fields["type"], r.headers, r.content))
                    size += len(r.content)
                    if size >= BATCH_BYTES:
                        yield _batch(rows, RECORDS)
                        rows, size = [], 0
                yield _batch(rows, RECORDS)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*batch.columns, strict=True):
                name, date, url, ip, kind, http, content, first = (v.as_py() for v in row)
                block = content[:http] if first else content
                headers = [("WARC-Type", "revisit" if first else "response" if http else "resource"), ("WARC-Record-ID", name), ("WARC-Date", date),
                           ("WARC-Target-URI", url), ("WARC-IP-Address", ip), ("WARC-Payload-Digest", f"sha1:{payload_digest(content[http:])}"),
                           ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
                if first:
                    headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", first["id"]),
                                ("WARC-Refers-To-Target-URI", first["url"]), ("WARC-Refers-To-Date", first["date"])]
                headers += [("Content-Type", "application/http;msgtype=response" if http else kind), ("Content-Length", str(len(block)))]
                head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
                out.append(head.encode() + block + b"\r\n")
                size += len(block)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})
                    out, size = [], 0
            yield pa.RecordBatch.from_pydict({"record": pa.array(out, pa.binary())})

    records = (archives.mapInArrow(split, RECORDS).join(revisits, "id", "left")
               .select(*(c.split()[0] for c in RECORDS.split(", ")), "first").mapInArrow(convert, "record binary"))
    # the text writer puts bytes out as they are; its line end closes the record
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def read_warc(archives: DataFrame) -> DataFrame:
    """Records of WARC archives: their named fields, by lower-case name, and blocks.

    ``archives`` has the columns path and content; null contents hold no records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for content in batch.column("content"):
                data, at, fields, blocks = unpack(content.as_py() or b""), 0, [], []
                while (end := data.find(b"\r\n\r\n", at)) >= 0:
                    lines = data[at:end].decode(errors="replace").split("\r\n")[1:]
                    fields.append([(k.lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)])
                    size = int(dict(fields[-1])["content-length"])
                    blocks.append(data[end + 4:end + 4 + size])
                    at = end + 8 + size
                    if len(blocks) == 256:
                        yield pa.RecordBatch.from_pydict({"fields": pa.array(fields, kind), "block": pa.array(blocks, pa.binary())})
                        fields, blocks = [], []
                yield pa.RecordBatch.from_pydict({"fields": pa.array(fields, kind), "block": pa.array(blocks, pa.binary())})

    return archives.select("content").mapInArrow(read, "fields map<string,string>, block binary")
