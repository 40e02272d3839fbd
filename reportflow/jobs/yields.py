"""A stored table of test results per day that grows with arriving reports.

The store holds one narrow row per report, in folders by day of the test, and
the results of each refresh in a folder of their own with only the days that it
touched. A day's valid results are those of the last refresh that touched it,
so nothing is overwritten and readers never see half a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.jobs.quality import REPORT_GROUP
from reportflow.operators.ordering import cut_lineage
from reportflow.plans import parse as pp
from reportflow.schemas import RECORD_ID
from reportflow.sources import lake
from reportflow.sources import offsets as off
from reportflow.sources import tables as tb

SCHEMA = "test_day date, MODEL string, TESTCODE string, reports long, passed long, units long, added long"


def daily_yield(spark: SparkSession, root: str) -> DataFrame:
    """The stored table: reports, passes and distinct units per test day, model and test code.

    ``added`` counts the reports that the last refresh brought; those of the
    very first one, which fills the table, do not count.
    """
    runs = lake.finished(spark, f"{root}/results")
    if not runs:
        return spark.createDataFrame([], SCHEMA)
    rows = spark.read.option("basePath", f"{root}/results").parquet(*runs.values())
    valid = rows.groupBy("test_day").agg(F.max("run").alias("run"))
    added = F.when((F.col("run") == max(runs)) & (F.col("run") > 1), F.col("added")).otherwise(F.lit(0).cast("long"))
    return rows.join(valid, ["test_day", "run"], "left_semi").withColumn("added", added).select(*(c.split()[0] for c in SCHEMA.split(", ")))


def refresh(masters: DataFrame, root: str) -> None:
    """Add reports (as :func:`reportflow.plans.parse.master_rows` gives them) to the table stored in ``root``.

    Reports without a readable test time are left out, and those that the
    store holds already are not counted again. A refresh that was cut off is
    made up for by the next one, which also counts the reports that the other
    had stored. Only days with new reports are read and counted anew.
    """
    spark = masters.sparkSession
    run = max(lake.finished(spark, f"{root}/results"), default=0) + 1
    facts = masters.select(*RECORD_ID, tx.test_time(F.col("DATE"), F.col("TIME")).alias("test_time"), "MODEL", "TESTCODE",
                           F.col("RESULT").eqNullSafe("PASS").alias("passed"), F.nullif("OCTA_CELL_ID", F.lit("")).alias("unit"), F.lit(run).alias("run"))
    store = f"{root}/reports"
    lake.land(cut_lineage(facts.where(F.col("test_time").isNotNull())), store, "test_time")
    if not lake.has_data(spark, store):
        return
    day = F.make_date(*lake.PARTITION_COLUMNS)
    known = lake.read(spark, store)
    days = [r.day for r in known.where(F.col("run") == run).select(day.alias("day")).distinct().collect()]
    if days:
        counted = known.where(day.isin(days)).groupBy(day.alias("test_day"), "MODEL", "TESTCODE").agg(
            F.count(F.lit(1)).alias("reports"), F.count_if("passed").alias("passed"),
            F.count_distinct("unit").alias("units"), F.count_if(F.col("run") == run).alias("added"))
        lake.write_once(counted, f"{root}/results/run={run}")


def refresh_daily_yield(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The daily table after two refreshes: with the reports that the parser's group has read, then with the others."""
    root = root or lake.default_root(spark, "daily-yield", tables_dir)
    log, routes = tb.read_log(spark, tables_dir), tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    placed = off.with_position(log, tb.read_table(spark, tables_dir, tb.OFFSETS_TABLE), REPORT_GROUP)
    read = F.coalesce(F.col("offset") < F.col("position"), F.lit(False))
    for batch in (placed.where(read), placed.where(~read)):
        refresh(pp.master_rows(batch.drop("position"), routes), root)
    return daily_yield(spark, root)
