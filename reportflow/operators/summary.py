"""Summary lines of a report: key/value pairs, warnings and the MASTER record.

A summary line is split on every ':' and each part is trimmed. Two parts give
a normalized key and a value. Three or more parts are a time or lot value
with colons when the first part is TIME, RDM_LOT or RDMLOT; otherwise only the
last two parts are kept, as an overflow entry, and the line is flagged. A line
without a colon is flagged and gives no pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.operators.measurements import with_last_flags
from reportflow.schemas import OVERFLOW_FIELD, SUMMARY_FIELDS

# First parts that keep their colons in the value (RDMLOT is renamed RDM_LOT).
COLON_VALUE_KEYS = ["TIME", "RDM_LOT"]
COLON_VALUE_RENAMED = {"RDMLOT": "RDM_LOT"}


def summary_lines(df: DataFrame) -> Column:
    """Header then tail lines, each with its section and 1-based position."""
    def tag(col: str, section: str) -> Column:
        return F.transform(F.col(col), lambda l, i: F.struct(
            F.lit(section).alias("section"), (i + 1).alias("pos"), l.alias("line")))
    return F.concat(tag("header_lines", "header"), tag("tail_lines", "tail"))


def with_pairs(df: DataFrame, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """Add ``summary_lines`` (with split parts), ``pairs`` and ``warnings``.

    ``pairs`` holds ``seq`` (1-based, in line order), ``key``, ``value`` and
    ``kind`` ('field' for the schema's fields and the overflow-map name, else
    'overflow'). ``warnings`` holds ``section``, ``pos``, ``kind`` ('no_colon'
    or 'extra_colons') and ``line``.
    """
    known = F.array(*[F.lit(f) for f in list(fields) + [OVERFLOW_FIELD]])
    df = df.withColumn("_slines", F.transform(summary_lines(df), lambda s: F.struct(
        s["section"].alias("section"), s["pos"].alias("pos"), s["line"].alias("line"),
        F.transform(F.split(s["line"], ":", -1), tx.ws_trim).alias("parts"))))

    def judge(s: Column) -> Column:
        parts = s["parts"]
        n = F.size(parts)
        first = F.get(parts, 0)
        colon_value = F.array_join(F.slice(parts, 2, n - 1), ":")
        two_key = tx.normalize_key(first)
        kept_key = (F.when(first.isin(*COLON_VALUE_KEYS), first)
                    .when(first.isin(*COLON_VALUE_RENAMED), F.lit(COLON_VALUE_RENAMED["RDMLOT"])))
        key = (F.when(n == 2, two_key)
               .when(n >= 3, F.coalesce(kept_key, tx.normalize_key(F.element_at(parts, -2)))))
        value = (F.when(n == 2, F.get(parts, 1))
                 .when(kept_key.isNotNull(), colon_value)
                 .when(n >= 3, F.element_at(parts, -1)))
        extra = (n >= 3) & kept_key.isNull()
        kind = F.when(~extra & F.array_contains(known, key), F.lit("field")).otherwise(F.lit("overflow"))
        warning = F.when(n == 1, F.lit("no_colon")).when(extra, F.lit("extra_colons"))
        return F.struct(s["section"].alias("section"), s["pos"].alias("pos"), s["line"].alias("line"),
                        key.alias("key"), value.alias("value"), kind.alias("kind"),
                        warning.alias("warning"))

    df = df.withColumn("_judged", F.transform("_slines", judge))
    pairs = F.transform(F.filter("_judged", lambda p: p["key"].isNotNull()),
                        lambda p, i: F.struct((i + 1).alias("seq"), p["key"].alias("key"),
                                              p["value"].alias("value"), p["kind"].alias("kind")))
    warnings = F.transform(F.filter("_judged", lambda p: p["warning"].isNotNull()),
                           lambda p: F.struct(p["section"].alias("section"), p["pos"].alias("pos"),
                                              p["warning"].alias("kind"), p["line"].alias("line")))
    return df.withColumns({"pairs": pairs, "warnings": warnings}).drop("_slines", "_judged")


def with_master(df: DataFrame, fields: list[str] = SUMMARY_FIELDS) -> DataFrame:
    """Add ``MASTER``: the fixed fields plus the ``ADDITIONAL_INFO`` overflow map.

    Each field takes the value of its last 'field' pair, so a tail value
    overrides the header. The map takes every 'overflow' key's last value; it
    is never NULL. Keys compare exactly (case matters).
    """
    df = with_last_flags(df, F.transform("pairs", lambda p: F.struct(p["kind"], p["key"])), "_last")

    df = df.withColumn("_zipped", F.arrays_zip(F.col("pairs").alias("p"), F.col("_last").alias("last")))

    def entries(kind: str) -> Column:
        kept = F.filter("_zipped", lambda z: z["last"] & (z["p"]["kind"] == F.lit(kind)))
        return F.map_from_entries(F.transform(kept, lambda z: F.struct(z["p"]["key"].alias("key"),
                                                                        z["p"]["value"].alias("value"))))

    df = df.withColumns({"_fields": entries("field"), "_overflow": entries("overflow")})
    master = F.struct(*[F.try_element_at(F.col("_fields"), F.lit(f)).alias(f) for f in fields],
                      F.col("_overflow").alias(OVERFLOW_FIELD))
    return df.withColumn("MASTER", master).drop("_last", "_zipped", "_fields", "_overflow")
