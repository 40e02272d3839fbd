"""Measurement rows of a report: CSV fields, final attempts, sequence and RF parts.

Everything here works on the arrays of one report, with higher-order array
functions. No window, shuffle or state is needed, so the same plan runs in
batch and in a stream (where ``row_number`` is not allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions import text as tx
from reportflow.schemas import CSV_FIELDS, RF_PARTS, STRING_MAP


def with_last_flags(df: DataFrame, keys: Column, out: str) -> DataFrame:
    """Add ``out``: for an array of keys, True at each position whose key does not occur later.

    Sorting ``(key, position)`` puts every key's occurrences side by side; an
    entry is the last one when its successor has another key. Sorting back by
    position restores the original order. This is O(n log n), which matters for
    reports with tens of thousands of lines.

    No lambda here reads another array column: each entry is zipped with its
    successor first. A lambda that indexed into a column would let the
    optimizer inline that column's whole expression (the sort included) into
    the lambda body, evaluating it once per element.
    """
    tmp = f"_{out}_sorted"
    df = df.withColumn(tmp, F.sort_array(
        F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i")))))
    s = F.col(tmp)
    pairs = F.arrays_zip(s.alias("cur"), F.slice(s, 2, F.size(s)).alias("nxt"))
    flagged = F.transform(pairs, lambda z: F.struct(
        z["cur"]["i"].alias("i"),
        (z["nxt"].isNull() | ~z["nxt"]["k"].eqNullSafe(z["cur"]["k"])).alias("last")))
    return df.withColumn(out, F.transform(F.sort_array(flagged), lambda e: e["last"])).drop(tmp)


def csv_rows(lines: Column) -> Column:
    """Map each line's comma fields by position onto the nine measurement columns.

    Fields are trimmed of white space; missing fields are NULL, an empty field
    is '', fields past the ninth are dropped. Quotes mean nothing.
    """
    split = F.transform(lines, lambda line: F.transform(F.split(line, ",", -1), tx.ws_trim))
    return F.transform(
        split,
        lambda fs, i: F.struct(
            (i + 1).alias("pos"),
            *[F.get(fs, k).alias(name) for k, name in enumerate(CSV_FIELDS)],
        ),
    )


def rf_info(name: Column) -> Column:
    """RF_INFO of a test name, or NULL when it is not a radio test name.

    The name is split on '_' into at most six parts (the sixth keeps further
    underscores). It qualifies with four parts or more whose third part,
    untrimmed and upper-cased, is RX or TX. Parts are trimmed and keep case.
    """
    parts = F.split(name, "_", len(RF_PARTS))
    n = F.size(parts)
    keys = F.array(*[F.lit(k) for k in RF_PARTS])
    qualifies = (n >= 4) & F.upper(F.get(parts, 2)).isin("RX", "TX")
    return F.when(qualifies, F.map_from_arrays(F.slice(keys, 1, n), F.transform(parts, tx.ws_trim)))


def with_name_flags(df: DataFrame) -> DataFrame:
    """Add ``boot_final`` and ``body_final``: for each line, whether no later line of its section has its name."""
    for s in ("boot", "body"):
        names = F.transform(F.transform(f"{s}_lines", lambda line: F.substring_index(line, ",", 1)), tx.ws_trim)
        df = with_last_flags(df, names, f"{s}_final")
    return df


def _final(last: Column) -> Column:
    return F.when(last, F.lit("Y")).otherwise(F.lit("N"))


def measurement_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per measurement beside the ``keep`` columns: boot rows, then body rows.

    Needs the columns of :func:`with_name_flags` and ``layout``. Adds ``section``,
    ``pos``, ``detail_pos``, the nine CSV fields, ``INSP_DTL_SEQ``, ``IS_FINAL`` and
    (for the RF layout) ``RF_INFO``. Lines become rows before they are split,
    so only the fields that a query reads are cut out and trimmed.
    """
    def entries(section: str) -> Column:
        zipped = F.arrays_zip(F.col(f"{section}_lines").alias("line"), F.col(f"{section}_final").alias("last"))
        return F.transform(zipped, lambda z, i: F.struct(
            F.lit(section).alias("section"), (i + 1).alias("pos"), z["line"].alias("_line"), z["last"].alias("_last")))

    rows = df.select(*keep, F.col("layout").alias("_layout"), F.size("boot_lines").alias("_n_boot"),
                     F.inline_outer(F.concat(entries("boot"), entries("body"))))
    rows = rows.where(F.col("pos").isNotNull()).withColumn("_fields", F.split("_line", ",", -1))
    boot = F.col("section") == "boot"
    rows = rows.select(
        *keep, "section", "pos", F.when(boot, F.col("pos")).otherwise(F.col("_n_boot") + F.col("pos")).alias("detail_pos"),
        *[tx.ws_trim(F.get("_fields", k)).alias(name) for k, name in enumerate(CSV_FIELDS)],
        F.when(boot, F.lit("0")).otherwise(F.col("pos").cast("string")).alias("INSP_DTL_SEQ"),
        _final(F.col("_last")).alias("IS_FINAL"), "_layout")
    rf = F.when(F.col("_layout") == "rf", rf_info(F.col("Test_Conditions")))
    return rows.withColumn("RF_INFO", rf).drop("_layout")


def with_detail(df: DataFrame) -> DataFrame:
    """Add ``DETAIL`` as the message schema carries it: the fields of all measurements, in order.

    Needs the columns of :func:`with_name_flags` and ``layout``.
    """
    df = df.withColumns({f"_{s}_rows": csv_rows(F.col(f"{s}_lines")) for s in ("boot", "body")})
    # RF_INFO per row, computed outside the row lambda so the layout test
    # (which reads the raw bytes) is evaluated once per report.
    no_rf = F.array().cast(T.ArrayType(STRING_MAP))
    is_rf = F.col("layout") == F.lit("rf")
    df = df.withColumns({
        f"_{s}_rf": F.when(is_rf, F.transform(f"_{s}_rows", lambda r: rf_info(r["Test_Conditions"])))
                     .otherwise(no_rf)
        for s in ("boot", "body")})

    def entries(section: str) -> Column:
        zipped = F.arrays_zip(F.col(f"_{section}_rows").alias("r"), F.col(f"{section}_final").alias("last"),
                              F.col(f"_{section}_rf").alias("rf"))
        return F.transform(zipped, lambda z, i: F.struct(
            *[z["r"][c].alias(c) for c in CSV_FIELDS],
            (F.lit("0") if section == "boot" else (i + 1).cast("string")).alias("INSP_DTL_SEQ"),
            _final(z["last"]).alias("IS_FINAL"), z["rf"].alias("RF_INFO")))

    return df.withColumn("DETAIL", F.concat(entries("boot"), entries("body"))).drop("_boot_rows", "_body_rows", "_boot_rf", "_body_rf")
