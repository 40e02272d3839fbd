"""Record-level steps: tombstones, test code, decoding, comments, sections.

All steps are narrow (one row in, at most one row out); landed copies are
removed before them, when the log is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.functions import text as tx

MARKERS = ["#INIT", "#TEST", "#END"]
SECTIONS = ["boot", "header", "body", "tail"]

# Routes above this many rows are joined instead of inlined as a literal map.
MAX_INLINE_ROUTES = 10_000

REJECT_REASONS = ["missing_test_code", "invalid_utf8", "missing_marker"]


def drop_tombstones(raw: DataFrame) -> DataFrame:
    """Drop records whose value is NULL; empty values stay (they are rejected later)."""
    return raw.where(F.col("value").isNotNull())


def with_test_code(df: DataFrame) -> DataFrame:
    """Add ``test_code``, read from the raw bytes before decoding or comment removal."""
    return df.withColumn("test_code", tx.test_code(F.col("value")))


def with_text(df: DataFrame) -> DataFrame:
    """Add ``text``: the value as strict UTF-8, NULL when it does not decode."""
    return df.withColumn("text", tx.strict_utf8(F.col("value")))


def with_clean(df: DataFrame, source: str = "text") -> DataFrame:
    """Add ``clean``: the text with its comments removed."""
    return df.withColumn("clean", tx.strip_comments(F.col(source)))


def marker_positions(clean: Column) -> list[Column]:
    """1-based positions of the first #INIT, #TEST and #END (0 when absent)."""
    return [F.instr(clean, m) for m in MARKERS]


def classify(raw: DataFrame) -> DataFrame:
    """Tag each non-tombstone record with its test code, clean text and reject reason.

    Adds ``test_code``, ``text``, ``clean``, ``i_init``, ``i_test``, ``i_end``,
    ``reason`` (NULL for accepted records) and ``detail``. The first failure
    wins: no test code, then invalid UTF-8, then a missing marker. ``clean``
    is NULL exactly when ``text`` is.
    """
    df = with_text(with_test_code(drop_tombstones(raw)))
    df = df.withColumn("clean", tx.strip_comments(F.col("text")))
    df = df.withColumns(dict(zip(["i_init", "i_test", "i_end"], marker_positions(F.col("clean")))))
    missing = [F.when(F.col(c) == 0, F.lit(m)) for c, m in zip(["i_init", "i_test", "i_end"], MARKERS)]
    reason = (F.when(F.col("test_code").isNull(), F.lit("missing_test_code"))
              .when(F.col("text").isNull(), F.lit("invalid_utf8"))
              .when((F.col("i_init") == 0) | (F.col("i_test") == 0) | (F.col("i_end") == 0),
                    F.lit("missing_marker")))
    return (df.withColumn("reason", reason)
              .withColumn("detail", F.when(F.col("reason") == "missing_marker",
                                           F.concat_ws(",", *missing))))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition over expensive derived columns, evaluating them once.

    A plain ``where`` is pushed below the projections that compute its inputs,
    which makes Spark evaluate those expressions twice (once to filter, once to
    project). Generating the surviving rows from a one-element array keeps the
    computed columns and the filter in one pass.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def sections(df: DataFrame) -> DataFrame:
    """Add ``boot``, ``header``, ``body`` and ``tail`` cut at the first markers.

    Each section keeps its marker and line ends; a range whose end lies before
    its start is ''. Marker order is not checked.
    """
    clean, i, t, e = F.col("clean"), F.col("i_init"), F.col("i_test"), F.col("i_end")
    return df.withColumns({
        "boot": F.substring(clean, F.lit(1), i - 1),
        "header": F.substring(clean, i, t - i),
        "body": F.substring(clean, t, e - t),
        "tail": F.substring(clean, e, F.lit(2**31 - 1)),
    })


def content_lines(section: Column) -> Column:
    """Lines of a section split on CR LF, without blank lines and lines starting with '#'."""
    return F.filter(F.split(section, "\r\n", -1),
                    lambda line: ~tx.is_blank(line) & ~line.startswith("#"))


def with_lines(df: DataFrame) -> DataFrame:
    """Add ``<section>_lines`` arrays of kept content lines for the four sections."""
    return df.withColumns({f"{s}_lines": content_lines(F.col(s)) for s in SECTIONS})


def route_lookup(routes: DataFrame | dict[str, str] | None) -> dict[str, str] | None:
    """Routes as a dict when they are small enough to inline, else None."""
    if routes is None:
        return {}
    if isinstance(routes, dict):
        return routes
    rows = routes.select("test_code", "layout").limit(MAX_INLINE_ROUTES + 1).collect()
    if len(rows) > MAX_INLINE_ROUTES:
        return None
    return {r["test_code"]: r["layout"] for r in rows if r["test_code"] is not None}


def with_layout(df: DataFrame, routes: DataFrame | dict[str, str] | None,
                default: str = "default") -> DataFrame:
    """Add ``layout``: the route of the exact test code, else the default layout.

    Small route tables become a literal map in the plan (no join at all);
    larger ones are joined on the test code and Spark picks the join strategy
    from their measured size.
    """
    lookup = route_lookup(routes)
    if lookup is not None:
        if not lookup:
            return df.withColumn("layout", F.lit(default))
        table = F.create_map(*[F.lit(x) for kv in sorted(lookup.items()) for x in kv])
        return df.withColumn("layout", F.coalesce(F.try_element_at(table, F.col("test_code")),
                                                  F.lit(default)))
    r = routes.select(F.col("test_code").alias("_route_code"), F.col("layout").alias("_route_layout"))
    joined = df.join(r, df["test_code"] == r["_route_code"], "left")
    return (joined.withColumn("layout", F.coalesce(F.col("_route_layout"), F.lit(default)))
                  .drop("_route_code", "_route_layout"))
