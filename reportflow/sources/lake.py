"""A day-partitioned Parquet lake of records keyed by their log position.

Records land under ``year=YYYY/month=MM/day=DD`` folders (zero-padded, the
UTC date of a time column), with at most ``max_records`` records per file.
Landing is an idempotent append: records whose position is already in the
lake are skipped, so landing the same input again changes nothing and
nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.schemas import RECORD_ID

PARTITION_COLUMNS = ["year", "month", "day"]
MAX_RECORDS_PER_FILE = 10_000


def output_base(spark: SparkSession) -> str:
    """Shared folder for job outputs: the checkpoint folder, else the warehouse folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def default_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A job's output folder for one input folder, unique to this Spark application."""
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return f"{output_base(spark)}/reportflow-out/{app}/{job}-{digest}"


def with_day_columns(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add ``year``, ``month`` and ``day`` of the UTC date of ``time_col``, zero-padded text.

    They name the folders (``month=03``); :func:`read` turns them back into integers.
    """
    d = tx.utc_date(F.col(time_col))
    return df.withColumns({"year": F.lpad(F.year(d).cast("string"), 4, "0"),
                           "month": F.lpad(F.month(d).cast("string"), 2, "0"),
                           "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0")})


def _read_all(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(root)
    return df.withColumns({c: F.col(c).cast("int") for c in PARTITION_COLUMNS})


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds anything besides hidden and marker files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` has run to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str, save: Callable[[DataFrame, str], None] = lambda df, path: df.write.parquet(path)) -> str:
    """Write ``df`` below ``path`` unless an earlier try ended well; returns the folder of the try that did.

    Each try has a folder of its own, so one that was cut off is neither
    taken for a result nor removed.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tries = sorted(st.getPath().toString() for st in fs.listStatus(p)) if fs.exists(p) else []
    for done in tries:
        if complete(spark, done):
            return done
    new = f"{path}/try={uuid.uuid4().hex}"
    save(df, new)
    return new


def finished(spark: SparkSession, path: str) -> dict[int, str]:
    """The results of numbered runs that :func:`write_once` wrote to ``path``/run=N: number and folder of each that ended well."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/try=*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker) or []
    folders = [st.getPath().getParent() for st in found]
    return {int(f.getParent().getName().removeprefix("run=")): f.toString() for f in folders}


def land(df: DataFrame, root: str, time_col: str = "timestamp",
         max_records: int = MAX_RECORDS_PER_FILE, keys: list[str] = RECORD_ID,
         source: DataFrame | None = None) -> None:
    """Append the records of ``df`` not yet in the lake, partitioned by UTC day.

    A record's copies have its timestamp, so only the days of the new records
    are searched for them, and only by the key columns. The days come from
    ``source``, if given: the records that ``df`` was derived from at some cost, with
    the same time column. No shuffle is added
    for the write: each task sorts its rows by day and writes one file at a
    time per folder, closing it at ``max_records``.
    """
    spark = df.sparkSession
    out = with_day_columns(df, time_col)
    if has_data(spark, root):
        days = (out if source is None else with_day_columns(source, time_col)).select(*(F.col(c).cast("int") for c in PARTITION_COLUMNS)).distinct().collect()
        known = [dt.date(*d) for d in days if d.year is not None]
        landed = _read_all(spark, root).where(F.make_date(*PARTITION_COLUMNS).isin(known) | F.col("year").isNull()).select(*keys)
        out = out.join(landed, keys, "left_anti")
    (out.write.mode("append").option("maxRecordsPerFile", max_records)
        .option("compression", "snappy")
        .partitionBy(*PARTITION_COLUMNS).parquet(root))


def read(spark: SparkSession, root: str, first: dt.date | None = None,
         last: dt.date | None = None) -> DataFrame:
    """The lake, optionally only the day folders from ``first`` to ``last`` (inclusive).

    The range is a predicate on the partition columns alone, so Spark lists
    and reads only the matching folders.
    """
    df = _read_all(spark, root)
    day = F.make_date("year", "month", "day")
    if first is not None:
        df = df.where(day >= F.lit(first))
    if last is not None:
        df = df.where(day <= F.lit(last))
    return df


def files(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file: its day folder, path and record count."""
    df = _read_all(spark, root).select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"))
    return df.groupBy(*PARTITION_COLUMNS, "file").agg(F.count(F.lit(1)).alias("records"))


def _contents(spark: SparkSession, root: str) -> dict[tuple, tuple]:
    """What each day folder holds, whatever the order of its rows: their number and the sum of their hashes."""
    df = _read_all(spark, root)
    row = F.xxhash64(F.to_json(F.struct(*sorted(df.columns))))
    days = df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("hashes"))
    return {(d.year, d.month, d.day): (d.n, d.hashes) for d in days.collect()}


def compact(spark: SparkSession, root: str, target: str, max_records: int = MAX_RECORDS_PER_FILE) -> str:
    """Write the lake anew with as few files a day as ``max_records`` allows; returns the folder to use from then on.

    The new lake lies below ``target``, and ``root`` stays as it is, so a run
    that is cut off does no harm: its folder is never returned. A lake that
    has no file too many is not written again, and ``root`` is returned.

    A row's file follows from its place in the old files and the number of
    rows in those before, so rows are shuffled once and never ranked.
    """
    old = files(spark, root)
    needed = F.ceil(F.sum("records") / max_records)
    if old.groupBy(*PARTITION_COLUMNS).agg(F.count("file").alias("n"), needed.alias("needed")).where("n > needed").isEmpty():
        return root
    earlier = Window.partitionBy(*PARTITION_COLUMNS).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = old.select(F.col("file").alias("_file"), F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("_start"))
    df = _read_all(spark, root)
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")).join(starts, "_file")
    padded = {c: F.lpad(F.col(c).cast("string"), 4 if c == "year" else 2, "0") for c in PARTITION_COLUMNS}
    rows = (rows.withColumn("_part", F.floor((F.col("_start") + F.col("_row")) / max_records))
            .repartition(*PARTITION_COLUMNS, "_part").select(*df.columns).withColumns(padded))
    new = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    (rows.write.option("maxRecordsPerFile", max_records).option("compression", "snappy")
     .partitionBy(*PARTITION_COLUMNS).parquet(new))
    if _contents(spark, new) != _contents(spark, root):
        raise RuntimeError(f"{new} does not hold the rows of {root}, which may have changed meanwhile; go on using {root}")
    return new
