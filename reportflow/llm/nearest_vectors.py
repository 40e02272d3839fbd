"""Approximate nearest neighbours by inner product, from posting lists around centroids.

Centroids are fitted on a bounded sample and linked into a graph that fits in
memory. Every vector goes to the list of its nearest centroid, and to others
that are almost as near. A query walks the graph to its nearest centroids and
reads the lists within a ratio of the nearest distance, and further ones until
they hold enough vectors. Long lists are cut into parts of bounded size that
are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.llm.storage import keep

NEAREST = 20
LIST_ROWS = 128
MOST_CENTROIDS = 4096
SAMPLE_PER_CENTROID = 16
LINKS, BEAM = 24, 64
#: A query reads up to BEAM lists and one more for each so many centroids: neighbours of vectors without clusters
#: are spread over a share of all lists.
CENTROIDS_PER_READ = 12
#: Lists that a vector joins and a query reads: squared distance at most this much of the nearest centroid's.
JOIN_RATIO, MOST_COPIES = 1.1, 4
READ_RATIO = 1.6
PART_ROWS = 4096


def _lift(vectors: np.ndarray, norm: float, query: bool) -> np.ndarray:
    """Unit vectors with one more component, nearer to a lifted query the larger the inner product with it."""
    if query:
        scaled = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32)
    scaled = vectors / norm
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def link(centres: np.ndarray, seed: int = 0) -> np.ndarray:
    """For each centroid the LINKS nearest others and a few random ones."""
    apart = (centres ** 2).sum(1) - 2 * centres @ centres.T
    near = np.argsort(apart, axis=1)[:, :LINKS]
    return np.hstack([near, np.random.default_rng(seed).integers(0, len(centres), (len(centres), 4))])


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centroids by k-means."""
    rnd = np.random.default_rng(seed)
    centres = sample[rnd.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        near = np.concatenate([np.argmax(part @ centres.T - (centres ** 2).sum(1) / 2, axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        size = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], sample[rnd.integers(0, len(sample), count)]).astype(np.float32)
    return centres


def walk(centres: np.ndarray, graph: np.ndarray, points: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids that a best-first walk over the graph finds, and their squared distances, nearest first."""
    rows = np.arange(len(points))[:, None]
    width = min(width, len(centres))
    stride = -(-width // BEAM)  # a wide walk follows several centroids at a time
    seen = np.zeros((len(points), len(centres)), bool)

    def distance(ids: np.ndarray) -> np.ndarray:
        return ((centres[ids] - points[:, None]) ** 2).sum(2)

    ids = np.broadcast_to(np.linspace(0, len(centres) - 1, width).astype(int), (len(points), width)).copy()
    seen[rows, ids] = True
    far, done = distance(ids), np.zeros(ids.shape, bool)
    while not done.all():
        best = np.argpartition(np.where(done, np.inf, far), stride - 1, axis=1)[:, :stride]
        done[rows, best] = True
        new = graph[ids[rows, best]].reshape(len(points), -1)
        known = seen[rows, new]
        seen[rows, new] = True
        first = np.sort(new, axis=1)  # a centroid that stands twice among the links counts once
        known |= np.take_along_axis(np.pad(first[:, 1:] == first[:, :-1], ((0, 0), (1, 0))), np.argsort(np.argsort(new, axis=1, kind="stable"), axis=1), axis=1)
        ids, far = np.hstack([ids, new]), np.hstack([far, np.where(known, np.inf, distance(new))])
        done = np.hstack([done, known])
        keep_ids = np.argsort(far, axis=1, kind="stable")[:, :width]
        ids, far, done = (np.take_along_axis(x, keep_ids, axis=1) for x in (ids, far, done))
        done |= np.isinf(far)
    return ids, far


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str) -> DataFrame:
    """For each row where ``is_query`` holds, the 20 other rows with the largest inner products.

    ``vectors`` has vec_id and embedding (numbers, all of the most common
    length). Rows with a null vec_id, and vectors that are null, zero, of
    another length or hold null or non-finite parts take no part. Returns
    query_id, rank from 1, vec_id and score (in double precision); ties go to
    the smaller vec_id, and rows that share a vec_id count once for each
    distinct vector. Of equal vectors only the first 21 can be among the 20
    nearest, so later ones are not indexed.
    """
    number = F.col("embedding").cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = (vectors.select(F.col("vec_id").cast("long"), number.alias("v"), F.expr(is_query).alias("asks"))
             .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0)))
    common = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    clean = clean.where(F.size("v") == common.n)
    first = keep(clean.select("vec_id", "v").withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("vec_id")))
                 .where(F.col("copy") <= NEAREST + 1), "vectors")
    leaders = first.where("copy = 1").select("v", F.col("vec_id").alias("leader"))
    asked = keep(clean.where("asks").select("vec_id", "v").join(leaders, "v").select("vec_id", "leader").distinct(), "queries")
    questions = leaders.join(asked.select("leader").distinct(), "leader", "left_semi")

    rows, norm = first.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    count = int(np.clip(rows // LIST_ROWS, 1, MOST_CENTROIDS))
    sample = first.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(count * SAMPLE_PER_CENTROID).toArrow()
    centres = fit_centroids(_lift(_matrix(sample.column("v").combine_chunks()), norm, False), min(count, len(sample)))

    def deal(column: str, names: np.ndarray, held: np.ndarray | None = None):
        """Lists for vectors, or for queries if ``held`` tells how many different vectors each list has."""
        query = held is not None
        index = vectors.sparkSession.sparkContext.broadcast((centres[names], link(centres[names])))
        width = BEAM + len(names) // CENTROIDS_PER_READ if query else BEAM
        step = max(1, 512 * BEAM // width)

        def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, len(whole), step):
                    batch = whole.slice(i, step)
                    ids, far = walk(*index.value, _lift(_matrix(batch.column("v")), norm, query), width)
                    near = far <= far[:, :1] * (READ_RATIO if query else JOIN_RATIO) + 1e-9
                    if query:
                        near |= np.cumsum(held[ids], axis=1) - held[ids] <= NEAREST
                    else:
                        near[:, MOST_COPIES:] = False
                    row, place = np.nonzero(near)
                    yield pa.RecordBatch.from_arrays([pa.array(names[ids[row, place]], pa.int32()), pa.array(place == 0), batch.column(column).take(pa.array(row)), batch.column("v").take(pa.array(row))], ["list", "nearest", column, "v"])
        return lists

    posted = keep(first.select("vec_id", "v").mapInArrow(deal("vec_id", np.arange(len(centres))), "list int, nearest boolean, vec_id long, v array<double>"), "lists")
    # queries walk only over lists that are some vector's nearest: the fewest a walk ends with, BEAM or all, then hold enough
    filled = posted.where("nearest").groupBy("list").agg(F.count_distinct(F.xxhash64("v")).alias("n")).orderBy("list").toArrow()
    names, held = (filled.column(c).to_numpy() for c in ("list", "n"))
    asking = keep(questions.select("leader", "v").mapInArrow(deal("leader", names, held), "list int, nearest boolean, leader long, v array<double>"), "asked-lists")

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    sizes = keep(parts(posted, "parts").join(parts(asking, "asking_parts"), "list"), "list-sizes")

    def spread(table: DataFrame, key: str, own: str, other: str, keys: list[str]) -> DataFrame:
        """Put a row into its own part, once for each part of the other side."""
        return (table.join(F.broadcast(sizes), "list").withColumn(keys[0], F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
                .withColumn(keys[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("list", "part", "asking_part", key, "v"))

    def search(asking: pa.Table, posted: pa.Table) -> pa.Table:
        if not len(asking) or not len(posted):
            return pa.table({"leader": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        posted = posted.sort_by("vec_id")
        ids, leader = posted.column("vec_id").to_numpy(), asking.column("leader").to_numpy()
        a, b = (_matrix(t.column("v").combine_chunks()) for t in (asking, posted))
        found = []
        for i in range(0, len(a), 256):
            score = a[i:i + 256] @ b.T
            best = np.argsort(-score, axis=1, kind="stable")[:, :NEAREST + 1]
            found.append((np.repeat(leader[i:i + 256], best.shape[1]), ids[best].ravel(), np.take_along_axis(score, best, axis=1).ravel()))
        return pa.table(dict(zip(("leader", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ["list", "part", "asking_part"]
    found = (spread(asking, "leader", "asking_parts", "parts", ["asking_part", "part"]).groupBy(*keys)
             .cogroup(spread(posted, "vec_id", "parts", "asking_parts", ["part", "asking_part"]).groupBy(*keys))
             .applyInArrow(search, "leader long, vec_id long, score double").groupBy("leader", "vec_id").agg(F.max("score").alias("score")))
    order = (F.desc("score"), "vec_id")
    best = keep(found.withColumn("rank", F.row_number().over(Window.partitionBy("leader").orderBy(*order))).where(F.col("rank") <= NEAREST + 1).drop("rank"), "found")
    answers = asked.withColumnRenamed("vec_id", "query_id").join(best, "leader").where("vec_id <> query_id")
    return (answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
