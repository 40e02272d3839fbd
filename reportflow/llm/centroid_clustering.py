"""Group vectors around centroids with built-in expressions and exact integers.

Components are scaled to integers, so every sum is exact and a run gives the
same clusters however the rows are dealt out. The centroids are literals in
the plan. Each round is one pass over the vectors: distances and the nearest
centroid are worked out row by row, and sums per cluster are combined before
the shuffle, so only one row per cluster and partition moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm.storage import keep

MOST = float(1 << 21)  # larger components could bring squared distances out of a long's range


def scaled(vectors: DataFrame, n_parts: int, scale: int) -> DataFrame:
    """(vec_id, parts) of the usable vectors, with parts the integers floor(scale * x).

    Left out are null vectors, those of another length than ``n_parts``, and
    those with a component that is null, not finite or 2^21 or more in size.
    """
    usable = (F.size("embedding") == n_parts) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < MOST, F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"))


def nearest(parts: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; of equals the first."""
    def squared(centroid: Column) -> Column:
        return F.aggregate(F.zip_with(parts, centroid, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda total, x: total + x)
    table = F.array(*(F.array(*map(F.lit, c)).cast("array<long>") for c in centroids))
    return F.array_min(F.transform(table, lambda c, i: F.struct(squared(c).alias("distance"), i.alias("cluster"))))


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, n_parts: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Each usable vector's (vec_id, cluster, distance), and the final centroids.

    Centroids start as the ``k`` vectors whose hashes of seed and vec_id are
    smallest (equal ones by their components), or all if there are fewer. In
    each round every centroid becomes the floor of its vectors' mean; one
    without vectors stays. Rows that repeat count as often as they occur. See
    :func:`scaled` for the vectors left out. ``k`` rows come to the driver.
    """
    parts = keep(scaled(vectors, n_parts, scale), "scaled-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [r.parts for r in parts.select(order.alias("order"), "parts").orderBy("order", "parts").limit(k).collect()]
    if not centroids:
        return parts.selectExpr("vec_id", "0 as cluster", "0L as distance"), []
    sums = [F.sum(F.col("parts")[i]).alias(f"sum_{i}") for i in range(n_parts)]
    for _ in range(rounds):
        placed = parts.select("parts", nearest(F.col("parts"), centroids)["cluster"].alias("cluster"))
        for r in placed.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            centroids[r.cluster] = [r[f"sum_{i}"] // r.n for i in range(n_parts)]
    placed = parts.select("vec_id", nearest(F.col("parts"), centroids).alias("nearest"))
    return placed.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def embeddings_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` in 16 clusters, with the summed distances and a digest of each centroid."""
    placed, centroids = cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    placed = keep(placed, "clustered-vectors")
    texts = F.array(*(F.lit(",".join(map(str, c))) for c in centroids)).cast("array<string>")
    per_cluster = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = {r.cluster: r.cluster_inertia for r in per_cluster.collect()}
    sums = F.array(*(F.lit(inertia.get(i, 0)) for i in range(len(centroids)))).cast("array<long>")
    return placed.select("vec_id", "cluster", "distance", F.get(sums, F.col("cluster")).alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.sha2(F.get(texts, F.col("cluster")).cast("binary"), 256).alias("centroid_sha256"))
