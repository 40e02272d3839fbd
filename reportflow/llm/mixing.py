"""Pick documents so that their tokens meet target weights in a tree of domains, languages and sources.

The budget flows down the tree: each node splits its share among its children
by their weights. A child that has fewer tokens than its share gives what is
missing to its siblings, and only when a whole family is short does the rest go
to its parent's siblings. A leaf then takes the first documents, up to its
share of tokens, of a seeded random order of its texts; when its share exceeds
what it has, it goes through them again in another order, an epoch each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.llm.storage import keep

LEVELS = ("domain", "lang", "source")
#: The share of a parent's tokens for each child, relative to its siblings; those not listed weigh 1.
WEIGHTS = {("article",): 3.0, ("book",): 2.0, ("note",): 1.0, ("article", "en"): 3.0, ("book", "en"): 3.0, ("note", "en"): 3.0}
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def domain(text: Column) -> Column:
    """A text's kind by its length in characters: note (under 1,000), article, or book (from 10,000)."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book")


def share_out(supply: DataFrame, levels: list[str], weights: dict[tuple, float], share: float) -> DataFrame:
    """Split ``share`` of all tokens over the leaves of the tree; returns the leaves with a column ``quota``.

    ``supply`` has one row per leaf: the columns ``levels`` (no nulls) and
    ``supply``, the tokens it can give. A family is settled in one step: by
    rising supply per weight, children are exhausted as long as the budget
    could give every later sibling as much per weight.
    """
    budgets = supply.agg((F.coalesce(F.sum("supply"), F.lit(0)) * share).cast("double").alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        listed = [(F.lit(w), reduce(lambda a, b: a & b, (F.col(c) == v for c, v in zip(path, key, strict=True)))) for key, w in weights.items() if len(key) == depth]
        weight = F.coalesce(*(F.when(match, w) for w, match in listed), F.lit(1.0)).cast("double")
        nodes = supply.groupBy(*path).agg(F.sum("supply").cast("double").alias("supply")).withColumn("weight", weight)
        nodes = nodes.join(budgets, parent) if parent else nodes.crossJoin(F.broadcast(budgets))
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        ordered = family.orderBy((F.col("supply") / F.col("weight")).asc_nulls_last(), *path)
        later = F.sum("weight").over(family) - F.sum("weight").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        before = F.coalesce(F.sum("supply").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        spent = nodes.withColumn("short", before + F.col("supply") + F.col("supply") / F.nullif("weight", F.lit(0.0)) * later <= F.col("budget") * (1 + 1e-12))
        given = F.coalesce(F.sum(F.when(F.col("short"), F.col("supply"))).over(family), F.lit(0.0))
        rest = F.sum(F.when(~F.coalesce("short", F.lit(False)), F.col("weight"))).over(family)
        quota = F.when(F.col("short"), F.col("supply")).otherwise((F.col("budget") - given) * F.col("weight") / F.nullif(rest, F.lit(0.0)))
        budgets = keep(spent.select(*path, F.least(F.coalesce(quota, F.lit(0.0)), "supply").alias("budget")), "budgets")
    return budgets.withColumnRenamed("budget", "quota")


def mix(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], share: float, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Documents whose words follow the target weights, with ``share`` of all words times ``max_epochs`` as the budget.

    ``levels`` names the tree's levels from the top and gives each document's
    node; a null counts as ''. ``weights`` maps paths from the top to weights
    among siblings. Returns a document once for each epoch that takes it, with
    the number of the epoch, from 0, in a column ``epoch`` (one of that name is
    replaced); all other columns pass through. Texts that are null or have no
    words cost nothing. Rows equal in doc_id and text are taken together or
    not at all.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    leaf = F.struct(*(F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(levels.values(), names, strict=True)))
    text = F.coalesce("text", F.lit(""))
    own = documents.select(leaf.alias("leaf"), F.xxhash64("doc_id", text).alias("key"), F.struct(*(c for c in documents.columns if c != "epoch")).alias("row"))
    sizes = keep(own.select("leaf.*", "key", F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(WORD)).cast("long").alias("tokens")), "sizes")
    supply = keep(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "supply")
    quotas = share_out(supply.withColumn("supply", F.col("tokens") * max_epochs), names, weights, share)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("quota") / F.col("tokens"))).otherwise(1).cast("int")
    plan = keep(supply.join(quotas, names).withColumn("whole", whole)
                .withColumn("part", F.floor(F.col("quota") - F.col("whole") * F.col("tokens"))), "plan")

    # the last epoch's cut: first the bucket of the order in which the tokens run out, then the place in it
    order = F.xxhash64(F.lit(seed), "whole", "key")
    bucket = F.pmod(F.shiftright(order, 20), F.lit(BUCKETS))
    placed = sizes.join(plan.select(*names, "whole", "part"), names).select(*names, "part", "tokens", order.alias("order"), bucket.alias("bucket"))
    sums = placed.groupBy(*names, "bucket", "part").agg(F.sum("tokens").alias("tokens"))
    until = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bucket"))
    cuts = keep(sums.withColumn("until", until).where("until > part")
                .groupBy(*names).agg(F.min_by(F.struct("bucket", (F.col("until") - F.col("tokens")).alias("before")), "bucket").alias("cut"))
                .select(*names, F.col("cut.bucket").alias("bucket"), F.col("cut.before").alias("before")), "cuts")
    inside = placed.join(cuts, [*names, "bucket"]).withColumn("until", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "bucket").orderBy("order")))
    last = inside.where("until <= part").groupBy(*names).agg(F.max("order").alias("last"))
    plan = keep(plan.select(*names, "whole").join(cuts.select(*names, "bucket"), names, "left").join(last, names, "left"), "plan")

    rows = own.select("leaf.*", "key", "row").join(plan, names)
    taken = (F.col("whole") < max_epochs) & (F.col("bucket").isNull() | (bucket < F.col("bucket")) | ((bucket == F.col("bucket")) & (order <= F.col("last"))))
    epochs = F.when(F.coalesce(taken, F.lit(False)), F.col("whole") + 1).otherwise(F.col("whole"))
    return rows.where(epochs > 0).select("row.*", F.explode(F.sequence(F.lit(0), epochs - 1)).alias("epoch"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two thirds of two epochs of ``documents``, mixed by kind of text, language and source."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    levels = {"domain": domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix(documents, levels, WEIGHTS, share=2 / 3, max_epochs=2).select("doc_id", domain(F.col("text")).alias("domain"), "lang", "source", "epoch")
