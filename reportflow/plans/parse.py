"""The report-parsing job as one narrow plan.

``raw log -> classify -> sections -> lines -> layout -> measurements, pairs ->
MASTER and DETAIL``. No step shuffles: each record is handled alone, so the
plan runs in one stage per input split, in batch and in a stream alike.
Record copies (the same log record landed twice) are removed when the log is
read (:func:`reportflow.sources.tables.read_log`), before any parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.operators import measurements as ms
from reportflow.operators import reports as rp
from reportflow.operators import summary as sm
from reportflow.schemas import RECORD_ID, SUMMARY_FIELDS

CARRIED = RECORD_ID + ["key", "timestamp"]


def _all_markers():
    return (F.col("i_init") > 0) & (F.col("i_test") > 0) & (F.col("i_end") > 0)


def explode_entries(df: DataFrame, array_col: str, keep: list[str], marker: str) -> DataFrame:
    """One row per element of an array-of-struct column, beside the ``keep`` columns.

    ``inline_outer`` plus a filter on a never-NULL element field (``marker``)
    is used instead of ``inline``: for ``inline`` the optimizer infers a
    ``size(array) > 0`` filter and pushes it below the projections that build
    the array, which would build every array twice.
    """
    return (df.select(*keep, F.inline_outer(array_col))
              .where(F.col(marker).isNotNull()))


def computed_once(df: DataFrame, keep: list[str], fields: list) -> DataFrame:
    """``keep`` beside ``fields`` (columns), each field evaluated once per row.

    A filter on a derived column is pushed below the projection that derives
    it, with the derivation copied into the filter once per reference, so a
    filter reading two summary fields would build the summary pivot three
    times. Emitting the fields through a one-element ``inline_outer`` keeps
    filters on them above the generator, which evaluates its input once.
    """
    return df.select(*keep, F.inline_outer(F.array(F.struct(*fields))))


def classified(raw: DataFrame) -> DataFrame:
    """Every non-tombstone record with its test code, text, clean text and reject reason.

    Records that :func:`classified_for_storage` has classified pass as they are.
    """
    return raw if "i_init" in raw.columns else rp.classify(raw)


def classified_for_storage(raw: DataFrame) -> DataFrame:
    """Classified records to store once and give to both :func:`rejected` and :func:`accepted_reports`.

    Accepted records keep only their clean text and rejected ones only their
    raw bytes, so they take no more room than the raw records.
    """
    accepted = F.col("reason").isNull()
    return classified(raw).select(*CARRIED, "test_code", "i_init", "i_test", "i_end", "reason", "detail",
                                  F.when(accepted, F.col("clean")).alias("clean"), F.when(~accepted, F.col("value")).alias("value"))


def sectioned(raw: DataFrame) -> DataFrame:
    """Decodable records whose clean text holds all three markers, cut into sections.

    Includes records without a test code (they are rejected, but their text
    still has sections). Adds ``boot``/``header``/``body``/``tail`` and the
    ``*_lines`` arrays of kept content lines.
    """
    df = classified(raw).select(*CARRIED, "test_code", "clean", "i_init", "i_test", "i_end", "reason")
    df = rp.keep_rows(df, F.col("clean").isNotNull() & _all_markers())
    return rp.with_lines(rp.sections(df))


def accepted_reports(raw: DataFrame, routes=None, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """One row per accepted record with every parse product.

    Columns: topic, partition, offset, key, timestamp, test_code, layout,
    clean, boot/header/body/tail, their ``*_lines`` arrays, ``boot_final``,
    ``body_final``, ``pairs``, ``warnings``, ``MASTER`` and ``DETAIL``. Unused columns are
    pruned by Spark, so a summary-only query never builds the measurements.
    """
    df = classified(raw).select(*CARRIED, "test_code", "clean", "i_init", "i_test", "i_end", "reason")
    df = rp.keep_rows(df, F.col("reason").isNull()).drop("reason")
    df = rp.with_lines(rp.sections(df))
    df = rp.with_layout(df, routes)
    df = ms.with_name_flags(df)
    df = sm.with_master(sm.with_pairs(df, fields), fields)
    return ms.with_detail(df)


def rejected(raw: DataFrame) -> DataFrame:
    """Every record that cannot be parsed, with its first failure reason and raw bytes."""
    df = classified(raw).select(*RECORD_ID, "timestamp", "test_code", "reason", "detail", "value")
    return rp.keep_rows(df, F.col("reason").isNotNull())


def full_messages(raw: DataFrame, routes=None, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """One row per accepted record: its identity, key, timestamp, test code, MASTER and DETAIL."""
    return accepted_reports(raw, routes, fields).select(*CARRIED, "test_code", "MASTER", "DETAIL")


def master_rows(raw: DataFrame, routes=None, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """Accepted records: identity, key, timestamp, fixed fields and ADDITIONAL_INFO."""
    return computed_once(accepted_reports(raw, routes, fields), CARRIED, ["MASTER.*"])


def master_records(raw: DataFrame, routes=None, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """One row per accepted record: identity, key, timestamp, fixed fields and ADDITIONAL_INFO."""
    return master_rows(raw, routes, fields)


def measurement_rows_long(raw: DataFrame, routes=None) -> DataFrame:
    """Long table of measurements of accepted records (one row per entry).

    Columns: topic, partition, offset, section, pos, detail_pos, the nine CSV
    fields, INSP_DTL_SEQ, IS_FINAL and RF_INFO.
    """
    return ms.measurement_rows(accepted_reports(raw, routes), RECORD_ID)


def measurement_detail(raw: DataFrame, routes=None) -> DataFrame:
    """One row per measurement of an accepted record."""
    return measurement_rows_long(raw, routes)


def measurements_with_master(raw: DataFrame, routes, columns: list[str], carried: list[str] = RECORD_ID) -> DataFrame:
    """Measurement rows of accepted records with chosen MASTER fields and ``carried`` record columns beside them.

    Both come from the same parse of the same row, so no join is needed.
    """
    lines = ["layout", "boot_lines", "body_lines", "boot_final", "body_final"]
    df = computed_once(accepted_reports(raw, routes), carried, [*[F.col("MASTER")[c].alias(c) for c in columns], *lines])
    return ms.measurement_rows(df, carried + columns)
