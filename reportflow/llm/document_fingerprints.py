"""Fingerprint versions of documents by invertible Bloom lookup tables of their paragraphs.

A paragraph, or a part of a long one, is known by a digest. A table adds each
digest to three cells. Subtracting the tables of two versions leaves only what
differs, and peeling cells that hold one digest recovers it; when that stops
too early, both tables are built anew with twice the cells.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.hashing import Texts, mix, pieces, prefix_sums, run_hash, split_words

#: Cells in each of a fingerprint's three parts; comparing starts with as many.
CELLS = 8
#: A long paragraph is cut after words whose hash is divisible by this, so that an edit leaves other parts alone.
PART_WORDS = 12
#: Texts are compared in batches of so many rows or characters, whichever is reached first.
BATCH_ROWS, BATCH_CHARS = 400, 1 << 22


def paragraph_digests(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and digest of every distinct paragraph part, by text."""
    words = split_words(texts)
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = np.append(0, np.cumsum(texts.data == 10))
    cut = words.hashes % np.uint64(PART_WORDS) == 0
    cut[:-1] |= lines[words.start[1:]] > lines[words.end[:-1]]
    cut[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
    end = np.flatnonzero(cut) + 1
    start = np.append(0, end[:-1])
    digest = run_hash(prefix_sums(words.hashes), start, end)
    text = np.searchsorted(words.bounds, start, "right") - 1
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    new = np.append(True, (text[1:] != text[:-1]) | (digest[1:] != digest[:-1]))
    return text[new], digest[new]


def _cells(row: np.ndarray, digest: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest in the table of its row."""
    parts = np.stack([mix(digest + np.uint64(k)) % np.uint64(cells) for k in (1, 2, 3)]).astype(np.int64)
    return (row * 3 + np.arange(3)[:, None]) * cells + parts


def build(row: np.ndarray, digest: np.ndarray, sign: np.ndarray, rows: int, cells: int) -> tuple[np.ndarray, ...]:
    """Count, sum of digests and sum of their checks in every cell of ``rows`` tables."""
    at = _cells(row, digest, cells)
    count, total, check = np.zeros(rows * 3 * cells, np.int64), *np.zeros((2, rows * 3 * cells), np.uint64)
    for part in at:
        np.add.at(count, part, sign)
        np.add.at(total, part, digest * sign.astype(np.uint64))
        np.add.at(check, part, mix(~digest) * sign.astype(np.uint64))
    return count, total, check


def differences(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """How many digests each row of ``one`` and ``two`` (row, digest) does not share, by subtracting and peeling."""
    row, digest = np.append(one[0], two[0]), np.append(one[1], two[1])
    sign = np.repeat(np.array([1, -1]), [len(one[0]), len(two[0])])
    out, cells, left = np.zeros(rows, np.int64), CELLS, np.arange(rows)
    while len(left):
        number = np.full(rows, -1)
        number[left] = np.arange(len(left))
        own = number[row] >= 0
        row, digest, sign = row[own], digest[own], sign[own]
        count, total, check = build(number[row], digest, sign, len(left), cells)
        found, some = np.zeros(len(left), np.int64), np.arange(len(count))
        while len(some):
            some = some[np.abs(count[some]) == 1]
            key = total[some] * count[some].astype(np.uint64)
            pure = check[some] == mix(~key) * count[some].astype(np.uint64)
            pairs = np.unique(np.stack([some[pure] // (3 * cells), key[pure].view(np.int64), count[some[pure]]]), axis=1)
            key, by = pairs[1].view(np.uint64), -pairs[2]
            np.add.at(found, pairs[0], 1)
            some = _cells(pairs[0], key, cells)
            for part in some:
                np.add.at(count, part, by)
                np.add.at(total, part, key * by.astype(np.uint64))
                np.add.at(check, part, mix(~key) * by.astype(np.uint64))
            some = np.unique(some)
        failed = ((count != 0) | (total != 0)).reshape(len(left), -1).any(1)
        out[left[~failed]] = found[~failed]
        left, cells = left[failed], cells * 2
    return out


def fingerprints(digests: tuple[np.ndarray, np.ndarray], rows: int) -> list[str]:
    """Each row's table with CELLS cells a part, as text."""
    count, total, check = build(*digests, np.ones(len(digests[0]), np.int64), rows, CELLS)
    flat = np.concatenate([count.astype(np.int32).view(np.uint8).reshape(rows, -1), total.view(np.uint8).reshape(rows, -1),
                           check.astype(np.uint32).view(np.uint8).reshape(rows, -1)], axis=1)
    return [base64.b64encode(f.tobytes()).decode() for f in flat]


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Shared over all digests of each row's two versions; 1 if neither has any."""
    both = np.bincount(one[0], minlength=rows) + np.bincount(two[0], minlength=rows)
    apart = differences(one, two, rows)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    """Fingerprint texts, each with the text that follows it, and their edited versions."""
    ids, texts, following = zip(*rows, strict=True)
    edited = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(texts, following, strict=True)]
    own, new, after = (paragraph_digests(next(pieces(pa.array(t, pa.string()), 1 << 62))) for t in (texts, edited, following))
    n = len(rows)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), pa.array(fingerprints(own, n)), pa.array(fingerprints(new, n)),
        pa.array(likeness(own, new, n)), pa.array(likeness(own, after, n))], [c.split()[0] for c in SCHEMA.split(", ")])


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version that ends in the beginning of the next document.

    Documents follow one another by falling doc_id (null last, equal ones by
    text), and the first follows the last. The last half of a text's
    characters, rounded down, gives way to as many first ones of the next text.
    A null text counts as empty. Only doc_id and text are read.

    The ids are cut into ranges, each sorted by one task, which also gets the
    document that follows its range; the driver sees two ids of each range.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (texts.select("place").repartitionByRange(ranges, "place").groupBy(F.spark_partition_id().alias("range"))
             .agg(F.min("place").alias("low"), F.max("place").alias("high")).orderBy("low").collect())
    if not found:
        return spark.createDataFrame([], SCHEMA)
    splits = [float("-inf"), *(r.low for r in found[1:]), float("inf")]
    if len(found) > 1:
        texts = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(texts)
    else:
        texts = texts.withColumn("range", F.lit(0.0))
    lent = F.when(F.col("place").isin([r.high for r in found]), F.array(F.struct(F.col("range"), F.lit(0).alias("lent")),
                  F.struct(((F.col("range") + 1) % len(found)).alias("range"), F.lit(1).alias("lent"))))
    own = F.array(F.struct(F.col("range"), F.lit(0).alias("lent")))
    rows = (texts.select("doc_id", "text", F.explode(F.coalesce(lent, own)).alias("to")).select("doc_id", "text", "to.*")
            .repartition("range").sortWithinPartitions("range", "lent", F.desc_nulls_last("doc_id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, before = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if before is not None and not before[3] and before[2] == row[2]:
                    waiting.append((before[0], before[1], row[1]))
                    size += len(before[1]) + len(row[1])
                    if len(waiting) == BATCH_ROWS or size >= BATCH_CHARS:
                        yield _compare(waiting)
                        waiting, size = [], 0
                before = row
        if waiting:
            yield _compare(waiting)

    return rows.mapInArrow(compare, SCHEMA)


def fingerprinted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and its edited version, and how alike they are."""
    return fingerprint_versions(spark.read.parquet(f"{tables_dir}/documents.parquet"))
