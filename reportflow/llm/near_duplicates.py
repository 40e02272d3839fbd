"""Near-duplicate documents by MinHash, banding and exact confirmation.

A document's set holds the hashes of its distinct runs of some words (four by default). Every
document gets many universal hash minima of its set; documents that agree on
all minima of a band share a bucket. Pairs from the buckets are compared by
their signatures, then on the full sets, and links that hold are joined into
components. A pair at the threshold escapes all bands about once in 200,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.components import connected_components
from reportflow.llm.hashing import Texts, mix, pieces, prefix_sums, run_hash, split_words
from reportflow.llm.storage import keep

BANDS, ROWS = 40, 6
#: A signature holds one bit of each minimum, taken after mixing, as the lowest bits of all hashes of a shingle
#: depend on each other. At likeness 0.8 a tenth of the 240 bits differ
#: (24, deviation 4.6); more than 48 differ about once in 10^7.
MAX_BITS_APART = 48
SHINGLE_WORDS = 4
LIKENESS_PERCENT = 80

_random = np.random.default_rng(4711)
_FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: Texts, n_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a text with fewer words has its whole sequence."""
    words = split_words(texts, lower=True)
    sums = prefix_sums(words.hashes)
    full = run_hash(sums, np.arange(max(0, len(words.hashes) - n_words + 1)), np.arange(n_words, len(words.hashes) + 1))
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= n_words:
            h = np.sort(full[a:b - n_words + 1])
            out.append(h[np.append(True, h[1:] != h[:-1])])
        elif b > a:
            out.append(mix(run_hash(sums, np.array([a]), np.array([b])) + np.uint64(b - a)))
        else:
            out.append(full[:0])
    return out


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of every universal hash over each set (none is empty): one row per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out, hashed = np.empty((len(_FACTORS), len(sets)), np.uint32), np.empty_like(x)
    for i, (a, b) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        np.multiply(x, a, out=hashed)
        np.add(hashed, b, out=hashed)
        np.minimum.reduceat(hashed, starts, out=out[i])
    return out.T


SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>"


def _sign(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for texts in pieces(batch.column("text")):
            sets = shingle_sets(texts, n_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            digests = np.zeros((2, len(sets)), np.uint64)
            bands, bits = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), 4), np.uint64)
            if len(full):
                some = [sets[i] for i in full]
                flat, starts = np.concatenate(some), np.cumsum([0, *map(len, some[:-1])])
                digests[0, full] = np.add.reduceat(mix(flat), starts)
                digests[1, full] = np.add.reduceat(mix(flat ^ np.uint64(0x5851F42D4C957F2D)), starts)
                minima = _minima(some)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS)).copy()
                for row in range(ROWS):
                    key = mix(key * np.uint64(0x9FB21C651E98DF25) + minima[:, row::ROWS])
                bands[full] = key
                mixed = np.zeros((len(some), 256), np.uint8)
                mixed[:, :minima.shape[1]] = mix(minima.astype(np.uint64)) & np.uint64(1)
                bits[full] = np.packbits(mixed, axis=1).view(np.uint64)
            yield pa.RecordBatch.from_arrays([
                ids.slice(texts.first, len(texts)), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                *(pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.view(np.int64).ravel()))
                  for x in (bands, bits))], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"])


def _list_sets(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in pieces(batch.column("text")):
            sets = shingle_sets(texts, n_words)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(texts.first, len(texts)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))], ["doc_id", "shingles"])


def _apart(a: str, b: str) -> Column:
    """Bits in which two signatures differ."""
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(4)))


def _side(table: DataFrame, key: str, *columns: str) -> DataFrame:
    """``table`` with doc_id as ``key`` and the other columns marked with it."""
    return table.select(F.col("doc_id").alias(key), *(F.col(c).alias(f"{c}_{key}") for c in columns))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the size of b's set, of the common part, and whether they reach the threshold."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    sized = (pairs.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
             .select("a", "b", F.size("shingles_a").alias("n_a"), F.size("shingles_b").alias("n"), both.alias("both")))
    return sized.select("a", "b", "n", "both", (100 * F.col("both") >= LIKENESS_PERCENT * (F.col("n_a") + F.col("n") - F.col("both"))).alias("linked"))


def _traits(compared: DataFrame, sets: DataFrame) -> DataFrame:
    """What bounds a document's overlap with others: its set's size, the part it has in common with its leader,
    and the rest that any other document has too.

    Ids that stand for several texts are left out, so nothing is ruled out for them.
    """
    alone = (sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
             .groupBy("doc_id").agg(F.count("*").alias("alone")))
    once = (compared.groupBy(F.col("b").alias("doc_id")).agg(F.count("*").alias("times"), *(F.min(c).alias(c) for c in ("a", "n", "both")))
            .where("times = 1"))
    return once.join(alone, "doc_id", "left").select(
        "doc_id", F.col("a").alias("pivot"), "n", "both", (F.col("n") - F.coalesce("alone", F.lit(0)) - F.col("both")).alias("rest"))


def _can_link() -> Column:
    """Whether two documents, a and b, can reach the threshold by what their traits tell.

    Both hold at most the smaller of their common parts with one leader, and
    outside of it at most the smaller rest. With different leaders only the
    sums count. Unknown traits rule out nothing.
    """
    most = F.when(F.col("pivot_a") == F.col("pivot_b"), F.least("both_a", "both_b") + F.least("rest_a", "rest_b")).otherwise(
        F.least(F.col("both_a") + F.col("rest_a"), F.col("both_b") + F.col("rest_b")))
    return F.coalesce(100 * most >= LIKENESS_PERCENT * (F.col("n_a") + F.col("n_b") - most), F.lit(True))


def near_duplicates(documents: DataFrame, n_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of shingles of ``n_words`` words have a likeness of at least 0.8.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id =
    component_id). Null and wordless texts have an empty set and no links.
    Rows that share a doc_id count as one document with the links of all of
    them; rows with a null doc_id are linked with nothing, have a null
    component_id and are kept. Columns other than doc_id and text are ignored.

    Documents with equal sets are first joined to the smallest of them. Then
    each is compared with the leader of its buckets, the member that meets most
    others, which settles large groups with few pairs. Pairs of a bucket that
    this leaves in different components are compared next, unless their
    overlaps with the leader prove them too unlike. No bucket is capped or dropped.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = keep(texts.mapInArrow(lambda batches: _sign(batches, n_words), SIGNATURES), "signatures")
    nodes = signed.where("n_shingles > 0 and doc_id is not null")
    equal = keep(nodes.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    # a doc_id may stand for several texts; it then keeps each text's sets apart by the first_id links
    unique = keep(nodes.join(equal.withColumnRenamed("first_id", "doc_id"), ["set_a", "set_b", "doc_id"])
                  .dropDuplicates(["set_a", "set_b"]).select("doc_id", "bands", "bits"), "unique-sets")

    rows = unique.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keep(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = keep(rows.join(shared, "bucket"), "members")
    # the text that others were edited from meets more of them than they meet one another, so it leads its buckets
    weights = keep(members.groupBy("doc_id").agg(F.sum("n").alias("weight")), "weights")
    leader = F.max(F.struct("weight", (-F.col("doc_id")).alias("id")))
    leaders = members.join(weights, "doc_id").groupBy("bucket").agg(leader.alias("first"))
    leaders = leaders.select("bucket", (-F.col("first.id")).alias("leader"), F.col("first.weight").alias("weight"))
    members = keep(members.drop("n").join(keep(leaders, "leaders"), "bucket"), "members")
    wanted = keep(members.select("doc_id").distinct(), "wanted")
    sets = keep(texts.join(wanted, "doc_id", "left_semi").mapInArrow(lambda batches: _list_sets(batches, n_words), "doc_id long, shingles array<long>"), "sets")
    signatures = unique.join(wanted, "doc_id", "left_semi")

    def placed(table: DataFrame, parts: DataFrame, column: str, name: str) -> DataFrame:
        parts = parts.select(F.col("node").alias(column), F.col("component").alias(name))
        return table.join(parts, column, "left").withColumn(name, F.coalesce(name, column))

    led = (members.where("doc_id <> leader").groupBy("doc_id").agg(F.max_by("leader", F.struct("weight", "leader")).alias("a"))
           .select("a", F.col("doc_id").alias("b")))
    compared = keep(_overlaps(led, sets), "compared")
    links = compared.where("linked").select("a", "b")
    found = connected_components(links)

    about = keep(signatures.join(_traits(compared, sets), "doc_id", "left"), "traits")
    grouped = keep(placed(placed(members, found, "doc_id", "part"), found, "leader", "leader_part")
                   .select("bucket", "doc_id", "part", (F.col("part") == F.col("leader_part")).alias("settled")), "grouped")
    unsettled = grouped.where("not settled").select("bucket").distinct()
    rows = keep(grouped.join(unsettled, "bucket", "left_semi").join(about, "doc_id"), "unsettled")
    columns = ("bucket", "part", "settled", "bands", "bits", "pivot", "n", "both", "rest")
    first, second = _side(rows.where("not settled"), "a", *columns), _side(rows, "b", *columns)
    met = (F.col("pivot_a") == F.col("b")) | (F.col("pivot_b") == F.col("a"))
    # a pair shares several buckets; it is taken once, from the first of them
    once = (F.col("settled_b") | (F.col("a") < F.col("b"))) & (F.array_intersect("bands_a", "bands_b")[0] == F.col("bucket_a"))
    pairs = (first.join(second, (F.col("bucket_a") == F.col("bucket_b")) & (F.col("part_a") != F.col("part_b")) & _can_link()
                        & ~F.coalesce(met, F.lit(False)) & (_apart("bits_a", "bits_b") <= MAX_BITS_APART) & once)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = links.union(keep(_overlaps(pairs, sets).where("linked").select("a", "b"), "links"))

    same = nodes.join(equal, ["set_a", "set_b"]).where("doc_id <> first_id").select("doc_id", "first_id")
    repeated = nodes.groupBy("doc_id").agg(F.countDistinct("set_a", "set_b").alias("n")).where("n > 1").select("doc_id")
    bridges = same.join(repeated, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = connected_components(links.union(bridges))
    groups = keep(placed(equal, found, "first_id", "component_id"), "groups")
    return (signed.join(groups, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component and representative of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
