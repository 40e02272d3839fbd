"""Ordered numbering inside groups that stays balanced when one group is huge.

A window partitioned by the group puts every row of a group into one task, so
a station that sends a third of all reports would sort a third of the data in
one task. Here each row falls into a bucket that rises with the order, such as
the hour of a test. Rows are numbered within group and bucket, and the group's
counts in earlier buckets are added from a small summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the session's checkpoint folder when one is configured; else the plan stays as it is."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        conf_dir = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            return df
        sc.setCheckpointDir(conf_dir)
    return df.checkpoint(eager=True)


def _with_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``_bucket``, which rises with the column: a timestamp's hour, any other type's value."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, TimestampType):
        value = F.floor(F.unix_seconds(value) / 3600)
    return df.withColumn("_bucket", value)


def _same_bucket(groups: list[str]) -> Column:
    """Join condition of rows and a summary whose group columns and bucket begin with ``_g_``."""
    cond = F.lit(True)
    for g in [*groups, "_bucket"]:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return cond


def number_within_groups(df: DataFrame, groups: list[str], order: list[str],
                         out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within its group by ``order``.

    ``groups + order`` must identify a row. NULL group values form a group of
    their own, and NULLs come first in the order. The first column of ``order``
    gives the bucket: a timestamp its hour, any other type its value. Nothing
    is sampled, so the ranks are right on any session.
    """
    rows = _with_bucket(df, order[0])
    sizes = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*(F.col(g).alias(f"_g_{g}") for g in groups), F.col("_bucket").alias("_g__bucket"),
                         F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    ranked = rows.withColumn("_own", own).join(sizes, _same_bucket(groups)).withColumn(out, (F.col("_before") + F.col("_own")).cast("int"))
    return ranked.drop("_bucket", "_own", "_before", "_g__bucket", *[f"_g_{g}" for g in groups])


def next_within_groups(df: DataFrame, groups: list[str], order: list[str], columns: list[str],
                       out: str = "next") -> DataFrame:
    """Add ``out``: ``columns`` of the row that follows within the group by ``order``, as a struct; NULL for the last.

    Groups, order and buckets are those of :func:`number_within_groups`. The
    last row of a bucket is followed by the first one of the group's next
    bucket, which comes from a summary with one row per group and bucket.
    """
    rows = _with_bucket(df, order[0]).withColumn("_row", F.struct(*columns))
    firsts = rows.groupBy(*groups, "_bucket").agg(F.min_by("_row", F.struct(*order)).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*groups).orderBy("_bucket"))
    firsts = firsts.select(*(F.col(g).alias(f"_g_{g}") for g in [*groups, "_bucket"]), later.alias("_later"))
    own = F.lead("_row").over(Window.partitionBy(*groups, "_bucket").orderBy(*order))
    found = rows.withColumn("_own", own).join(firsts, _same_bucket(groups)).withColumn(out, F.coalesce("_own", "_later"))
    return found.drop("_bucket", "_row", "_own", "_later", *[f"_g_{g}" for g in [*groups, "_bucket"]])
