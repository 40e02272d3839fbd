"""Analysis jobs over parsed reports: yields, retests, failures, SPC and drift.

Every job parses the raw log (each record once, see
:mod:`reportflow.operators.records`) with the same narrow plan, keeps only the
columns it needs and then aggregates. Aggregations run map-side first, so hot
groups (one station or one model holding a large share of the reports) are
combined before the shuffle. Rankings inside groups use :mod:`reportflow.operators.ordering`
instead of windows partitioned by the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.jobs.quality import duplicate_resends
from reportflow.operators.ordering import cut_lineage, next_within_groups, number_within_groups
from reportflow.plans import parse as pp
from reportflow.schemas import RECORD_ID, SUMMARY_FIELDS
from reportflow.sources import tables as tb


def _inputs(spark: SparkSession, tables_dir: str):
    return tb.read_log(spark, tables_dir), tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)


def _master(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Chosen MASTER columns (and the record's timestamp) of each accepted record, once."""
    raw, routes = _inputs(spark, tables_dir)
    return pp.master_rows(raw, routes).select(*RECORD_ID, "timestamp", *columns)


def _with_test_time(df: DataFrame) -> DataFrame:
    return df.withColumn("test_time", tx.test_time(F.col("DATE"), F.col("TIME")))


def _final_body_rows(spark: SparkSession, tables_dir: str, master_cols: list[str],
                     numeric: bool = True, more: tuple[str, ...] = ()) -> DataFrame:
    """Final body measurements (IS_FINAL 'Y', INSP_DTL_SEQ not '0') with MASTER columns, once.

    With ``numeric`` only rows whose Measured_Value reads as a number are kept,
    with that number in ``value``. ``more`` names further measurement columns.
    """
    raw, routes = _inputs(spark, tables_dir)
    df = pp.measurements_with_master(raw, routes, master_cols)
    df = df.where((F.col("IS_FINAL") == "Y") & (F.col("INSP_DTL_SEQ") != "0"))
    df = df.withColumn("value", tx.as_number(F.col("Measured_Value")))
    if numeric:
        df = df.where(F.col("value").isNotNull())
    return df.select(*RECORD_ID, "detail_pos", *master_cols, "Test_Conditions",
                     "Measured_Value", "P_F", "value", *more)


def pass_rate_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted reports, passes, failures and pass rate per model and test code."""
    m = _master(spark, tables_dir, ["MODEL", "TESTCODE", "RESULT"])
    return (m.groupBy("MODEL", "TESTCODE")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("RESULT") == "PASS").alias("passed"),
                 F.count_if(F.col("RESULT") == "FAIL").alias("failed"))
            .withColumn("pass_rate", F.col("passed") / F.col("reports")))


def _unit_reports(spark: SparkSession, tables_dir: str, extra: list[str]) -> DataFrame:
    m = _with_test_time(_master(spark, tables_dir, ["OCTA_CELL_ID", "DATE", "TIME", *extra]))
    return m.where(F.col("OCTA_CELL_ID").isNotNull() & F.col("test_time").isNotNull())


def unit_first_pass_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model of a unit's first report: units, first-test passes, final passes and yield."""
    m = _unit_reports(spark, tables_dir, ["MODEL", "RESULT"])
    order = ["test_time", "partition", "offset"]
    units = m.groupBy("OCTA_CELL_ID").agg(
        F.min(F.struct(*order, "MODEL", "RESULT")).alias("first"),
        F.max(F.struct(*order, "RESULT")).alias("last"))
    return (units.groupBy(F.col("first.MODEL").alias("MODEL"))
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count_if(F.col("first.RESULT") == "PASS").alias("first_pass"),
                 F.count_if(F.col("last.RESULT") == "PASS").alias("final_pass"))
            .withColumn("first_pass_yield", F.col("first_pass") / F.col("units")))


def unit_latest_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's report count and its latest result, station and test time."""
    m = _unit_reports(spark, tables_dir, ["MODEL", "RESULT", "LOG_EQUIP_CODE"])
    latest = F.max(F.struct("test_time", "partition", "offset", "MODEL", "RESULT", "LOG_EQUIP_CODE"))
    return (m.groupBy("OCTA_CELL_ID")
            .agg(F.count(F.lit(1)).alias("reports"), latest.alias("l"))
            .select("OCTA_CELL_ID", "reports", "l.MODEL", "l.RESULT", "l.LOG_EQUIP_CODE",
                    F.col("l.test_time").alias("test_time"),
                    (F.col("reports") > 1).alias("retested")))


def retest_rate_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test code and item: attempts, reports testing it, reports retesting it, and the rate."""
    raw, routes = _inputs(spark, tables_dir)
    df = pp.measurements_with_master(raw, routes, ["TESTCODE"]).where(F.col("INSP_DTL_SEQ") != "0")
    df = df.select(*RECORD_ID, "detail_pos", "TESTCODE", "Test_Conditions")
    per_report = df.groupBy(*RECORD_ID, "TESTCODE", "Test_Conditions").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_report.groupBy("TESTCODE", "Test_Conditions")
            .agg(F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("tested"),
                 F.count_if(F.col("n") > 1).alias("retested"))
            .withColumn("retest_rate", F.col("retested") / F.col("tested")))


def top_failing_items(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """For each test code, the items with the most final failures (at most ``top``)."""
    df = _final_body_rows(spark, tables_dir, ["TESTCODE"], numeric=False)
    fails = (df.where(F.col("P_F") == "F").groupBy("TESTCODE", "Test_Conditions")
             .agg(F.count(F.lit(1)).alias("failures")))
    # The ranking runs over per-item totals, one row per (code, item).
    w = Window.partitionBy("TESTCODE").orderBy(F.col("failures").desc(), F.col("Test_Conditions"))
    return (fails.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("TESTCODE", "rank", "Test_Conditions", "failures"))


def rf_band_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final radio measurements per technology, band and direction: counts and value range."""
    raw, routes = _inputs(spark, tables_dir)
    df = pp.measurement_rows_long(raw, routes)
    df = df.where((F.col("IS_FINAL") == "Y") & F.col("RF_INFO").isNotNull())
    df = df.select(*RECORD_ID, "detail_pos",
                   F.col("RF_INFO")["tech"].alias("tech"),
                   F.col("RF_INFO")["band"].alias("band"),
                   F.upper(F.col("RF_INFO")["direction"]).alias("direction"),
                   tx.as_number(F.col("Measured_Value")).alias("value"))
    return (df.groupBy("tech", "band", "direction")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("numeric"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("avg_value")))


def limit_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final measurements whose P/F mark disagrees with their own numeric limits."""
    raw, routes = _inputs(spark, tables_dir)
    df = pp.measurements_with_master(raw, routes, ["LOG_EQUIP_CODE"]).where(F.col("IS_FINAL") == "Y")
    # else the filters below would split each line anew for every field they read
    df = pp.computed_once(df, [*RECORD_ID, "detail_pos"], [
        "Test_Conditions",
        tx.as_number(F.col("Measured_Value")).alias("measured"),
        tx.as_number(F.col("Lower_Limit")).alias("lower"),
        tx.as_number(F.col("Upper_Limit")).alias("upper"), "P_F", "LOG_EQUIP_CODE"])
    inside = (F.col("lower") <= F.col("measured")) & (F.col("measured") <= F.col("upper"))
    return df.where(F.col("measured").isNotNull() & F.col("lower").isNotNull()
                    & F.col("upper").isNotNull()
                    & (((F.col("P_F") == "P") & ~inside) | ((F.col("P_F") == "F") & inside)))


def station_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and failed reports per station and UTC hour of arrival."""
    m = _master(spark, tables_dir, ["LOG_EQUIP_CODE", "RESULT"])
    return (m.groupBy("LOG_EQUIP_CODE", tx.utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("RESULT") == "FAIL").alias("failed")))


# Most control limits (test code and item pairs) broadcast to every task:
# some 100 bytes each, so about 100 MB at the bound.
MAX_BROADCAST_ITEMS = 1_000_000


def _spread(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Number, mean and sample standard deviation of ``value`` per group."""
    # sums of equal values round; such a group has that value as its mean and no spread
    constant = F.min("value") == F.max("value")
    mean = F.when(constant, F.min("value")).otherwise(F.avg("value"))
    sd = F.when(constant & (F.count("value") > 1), 0.0).otherwise(F.stddev_samp("value"))
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), mean.alias("mean"), sd.alias("sd"))


def _limits(rows: DataFrame) -> DataFrame:
    return (_spread(rows, ["TESTCODE", "Test_Conditions"])
            .withColumn("lcl", F.col("mean") - 3 * F.col("sd"))
            .withColumn("ucl", F.col("mean") + 3 * F.col("sd")))


def spc_control_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-sigma control limits per test code and item from final numeric values."""
    return _limits(_final_body_rows(spark, tables_dir, ["TESTCODE"]))


def process_capability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each item's values fit between its specification limits (Cp) and around their middle (Cpk).

    An item whose limits changed has a row for each pair of limits. Both
    figures are NULL where the values have no spread.
    """
    rows = _final_body_rows(spark, tables_dir, ["TESTCODE"], more=("Lower_Limit", "Upper_Limit"))
    rows = rows.select("TESTCODE", "Test_Conditions", "value", tx.as_number(F.col("Lower_Limit")).alias("lower"),
                       tx.as_number(F.col("Upper_Limit")).alias("upper")).where("lower is not null and upper is not null")
    sd = F.nullif("sd", F.lit(0.0))
    return _spread(rows, ["TESTCODE", "Test_Conditions", "lower", "upper"]).withColumns({
        "cp": (F.col("upper") - F.col("lower")) / (6 * sd),
        "cpk": F.least(F.col("upper") - F.col("mean"), F.col("mean") - F.col("lower")) / (3 * sd)})


def out_of_control_measurements(spark: SparkSession, tables_dir: str,
                                max_broadcast: int = MAX_BROADCAST_ITEMS) -> DataFrame:
    """Final numeric measurements outside their item's three-sigma control limits.

    The limits (one row per test code and item, aggregated map-side) are
    written to the checkpoint folder and counted. Up to ``max_broadcast`` of
    them are broadcast, so the measurements are compared where they are
    parsed and never shuffled; a hot item costs no single task more than its
    share of the scan. Past the bound the measurements are shuffled by item
    and adaptive execution splits skewed items.
    """
    rows = cut_lineage(_final_body_rows(spark, tables_dir, ["TESTCODE", "LOG_EQUIP_CODE"]))  # the log is parsed once for both uses
    lim = _limits(rows).where(F.col("lcl").isNotNull()).select(
        F.col("TESTCODE").alias("_code"), F.col("Test_Conditions").alias("_item"), "lcl", "ucl")
    lim = cut_lineage(lim)
    if lim.limit(max_broadcast + 1).count() <= max_broadcast:
        lim = F.broadcast(lim)
    cond = rows["TESTCODE"].eqNullSafe(lim["_code"]) & (rows["Test_Conditions"] == lim["_item"])
    out = rows.join(lim, cond, "inner").where((F.col("value") < F.col("lcl"))
                                             | (F.col("value") > F.col("ucl")))
    return out.select(*RECORD_ID, "detail_pos", "TESTCODE", "Test_Conditions", "value", "lcl", "ucl",
                      "LOG_EQUIP_CODE")


def station_item_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's mean per item against the mean and spread of all stations.

    Fleet figures are merged from the per-station aggregates (count, mean and
    sum of squared deviations), so the rows are aggregated only once.
    """
    rows = _final_body_rows(spark, tables_dir, ["TESTCODE", "LOG_EQUIP_CODE"])
    st = rows.groupBy("TESTCODE", "Test_Conditions", "LOG_EQUIP_CODE").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("_low"), F.max("value").alias("_high"),
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value")).alias("station_mean"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("m2"))
    item = Window.partitionBy("TESTCODE", "Test_Conditions")
    fleet_n = F.sum("n").over(item)
    constant = F.min("_low").over(item) == F.max("_high").over(item)
    st = st.withColumn("fleet_mean", F.when(constant, F.min("_low").over(item))
                       .otherwise(F.sum(F.col("n") * F.col("station_mean")).over(item) / fleet_n))
    st = st.withColumn("_fleet_m2", F.sum(F.col("m2") + F.col("n") * F.pow(
        F.col("station_mean") - F.col("fleet_mean"), 2)).over(item))
    fleet_sd = F.when(fleet_n > 1, F.sqrt(F.greatest(F.col("_fleet_m2"), F.lit(0.0)) / (fleet_n - 1)))
    st = st.withColumn("_fleet_sd", F.when(~constant, fleet_sd))
    off = F.col("station_mean") - F.col("fleet_mean")
    return st.select("TESTCODE", "Test_Conditions", "LOG_EQUIP_CODE", "n", "station_mean",
                     "fleet_mean", off.alias("offset"),
                     F.when(F.col("_fleet_sd") != 0, off / F.col("_fleet_sd")).alias("z"))


def test_time_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the numeric test duration per model."""
    m = _master(spark, tables_dir, ["MODEL", "TEST_TIME"])
    m = m.withColumn("t", tx.as_number(F.col("TEST_TIME"))).where(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("MODEL").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("MODEL", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_units_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct units per test DATE (HyperLogLog++, relative error ``rsd``)."""
    m = _master(spark, tables_dir, ["DATE", "OCTA_CELL_ID"]).where(F.col("OCTA_CELL_ID").isNotNull())
    return m.groupBy("DATE").agg(F.approx_count_distinct("OCTA_CELL_ID", rsd).alias("units"))


def overflow_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overflow key: reports holding it, distinct values and most frequent value."""
    m = _master(spark, tables_dir, ["ADDITIONAL_INFO"])
    kv = m.select(*RECORD_ID, F.explode("ADDITIONAL_INFO").alias("key", "value"))
    counts = kv.groupBy("key", "value").agg(F.count(F.lit(1)).alias("c"))
    return (counts.groupBy("key")
            .agg(F.sum("c").alias("reports"), F.count(F.lit(1)).alias("distinct_values"),
                 F.min(F.struct((-F.col("c")).alias("nc"), F.col("value"))).alias("top"))
            .select("key", "reports", "distinct_values", F.col("top.value").alias("top_value")))


def promote_overflow_keys(spark: SparkSession, tables_dir: str,
                          extra: tuple[str, ...] = ("Line_Temp_C_", "Fixture_S_N")) -> DataFrame:
    """Summary records with chosen overflow keys moved into their own columns."""
    m = _master(spark, tables_dir, SUMMARY_FIELDS + ["ADDITIONAL_INFO"])
    names = F.array(*[F.lit(e) for e in extra])
    info = F.col("ADDITIONAL_INFO")
    return m.select(*RECORD_ID, *SUMMARY_FIELDS,
                    *[F.try_element_at(info, F.lit(e)).alias(e) for e in extra],
                    F.map_filter(info, lambda k, v: ~F.array_contains(names, k)).alias("ADDITIONAL_INFO"))


def late_reports(spark: SparkSession, tables_dir: str, threshold: int = 3600) -> DataFrame:
    """Accepted reports that arrived more than ``threshold`` seconds after their test time."""
    m = _with_test_time(_master(spark, tables_dir, ["LOG_EQUIP_CODE", "DATE", "TIME"]))
    late = ((F.unix_micros("timestamp") - F.unix_micros("test_time")) / F.lit(1_000_000)).cast("long")
    return (m.where(F.col("test_time").isNotNull()).withColumn("lateness_seconds", late)
            .where(F.col("lateness_seconds") > threshold)
            .select(*RECORD_ID, "LOG_EQUIP_CODE", "test_time", "timestamp", "lateness_seconds"))


def station_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's longest run of consecutive FAIL reports in test order.

    Classic gaps and islands: a report's rank among all the station's reports
    minus its rank among the station's failed reports is constant along a run
    of failures. Both ranks come from the skew-safe numbering, and runs are
    then plain aggregations.
    """
    m = _with_test_time(_master(spark, tables_dir, ["LOG_EQUIP_CODE", "RESULT", "DATE", "TIME"]))
    m = m.where(F.col("test_time").isNotNull()).select(
        "LOG_EQUIP_CODE", "test_time", "partition", "offset",
        (F.col("RESULT") == "FAIL").alias("failed"))
    m = cut_lineage(m)  # the rankings and totals read these few columns several times
    order = ["test_time", "partition", "offset"]
    ranked = number_within_groups(m, ["LOG_EQUIP_CODE"], order, "rn")
    fails = number_within_groups(ranked.where(F.col("failed")), ["LOG_EQUIP_CODE"], order, "rf")
    runs = (fails.groupBy("LOG_EQUIP_CODE", (F.col("rn") - F.col("rf")).alias("island"))
            .agg(F.count(F.lit(1)).alias("length"),
                 F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last")))
    best = runs.groupBy("LOG_EQUIP_CODE").agg(
        F.min(F.struct((-F.col("length")).alias("neg"), "first", "last")).alias("b"))
    totals = m.groupBy("LOG_EQUIP_CODE").agg(F.count(F.lit(1)).alias("reports"))
    out = totals.join(best, totals["LOG_EQUIP_CODE"].eqNullSafe(best["LOG_EQUIP_CODE"]), "left")
    return out.select(totals["LOG_EQUIP_CODE"], "reports",
                      F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("longest_streak"),
                      F.col("b.first.test_time").alias("streak_start"),
                      F.col("b.last.test_time").alias("streak_end"))


def station_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Each station's working sessions: runs of reports at most ``gap`` seconds apart by test time.

    Reports in the same ``gap`` seconds of the clock are always of one session.
    They are combined first, before the shuffle, so what is ordered per
    station grows with the time that it ran and not with its reports.
    """
    m = _with_test_time(_master(spark, tables_dir, ["LOG_EQUIP_CODE", "RESULT", "DATE", "TIME"]))
    m = m.where(F.col("test_time").isNotNull())
    spans = (m.groupBy("LOG_EQUIP_CODE", F.floor(F.unix_seconds("test_time") / max(gap, 1)).alias("span"))
             .agg(F.min("test_time").alias("start"), F.max("test_time").alias("end"),
                  F.count(F.lit(1)).alias("reports"), F.count_if(F.col("RESULT") == "FAIL").alias("failed")))
    by_time = Window.partitionBy("LOG_EQUIP_CODE").orderBy("span")
    idle = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(by_time))
    spans = spans.withColumn("idle", idle).withColumn("idle", F.when(F.col("idle") > gap, F.col("idle")))
    return (spans.withColumn("session", F.count("idle").over(by_time)).groupBy("LOG_EQUIP_CODE", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("reports").alias("reports"),
                 F.sum("failed").alias("failed"), F.max("idle").alias("idle_seconds")).drop("session"))


def overturned_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how many failed phones passed their next test, there or at another station.

    Many overturned failures point to a faulty fixture, not to faulty phones.
    Resent copies of a report are no tests of their own and are left out.
    """
    m = _with_test_time(_master(spark, tables_dir, ["OCTA_CELL_ID", "TESTCODE", "LOG_EQUIP_CODE", "RESULT", "DATE", "TIME"]))
    m = m.where(F.col("test_time").isNotNull() & (F.col("OCTA_CELL_ID") != ""))
    m = m.join(duplicate_resends(spark, tables_dir).select(*RECORD_ID), RECORD_ID, "left_anti")
    m = cut_lineage(m.drop("timestamp", "DATE", "TIME"))  # read twice to find the next reports
    m = next_within_groups(m, ["OCTA_CELL_ID", "TESTCODE"], ["test_time", *RECORD_ID], ["LOG_EQUIP_CODE", "RESULT"])
    passed = F.col("next.RESULT").eqNullSafe("PASS")
    elsewhere = passed & ~F.col("LOG_EQUIP_CODE").eqNullSafe(F.col("next.LOG_EQUIP_CODE"))
    return (m.where(F.col("RESULT") == "FAIL").groupBy("LOG_EQUIP_CODE")
            .agg(F.count(F.lit(1)).alias("failures"), F.count("next").alias("retested"),
                 F.count_if(passed).alias("overturned"), F.count_if(elsewhere).alias("overturned_elsewhere"))
            .withColumn("overturned_rate", F.col("overturned") / F.nullif("retested", F.lit(0))))


def unit_measurement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final body measurements of retested units, each with the report's attempt number."""
    m = _unit_reports(spark, tables_dir, ["LOG_EQUIP_CODE"]).select("OCTA_CELL_ID", *RECORD_ID, "test_time", "LOG_EQUIP_CODE")
    m = cut_lineage(m)  # read several times to count and number each unit's reports
    order = ["test_time", "partition", "offset"]
    counts = m.groupBy("OCTA_CELL_ID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    retested = m.join(counts, "OCTA_CELL_ID", "left_semi")
    attempts = number_within_groups(retested, ["OCTA_CELL_ID"], order, "attempt_no")
    rows = _final_body_rows(spark, tables_dir, [], numeric=False)
    out = rows.join(attempts, RECORD_ID, "inner")
    return out.select("OCTA_CELL_ID", "Test_Conditions", *RECORD_ID, "test_time", "LOG_EQUIP_CODE",
                      "Measured_Value", "P_F", "attempt_no")
