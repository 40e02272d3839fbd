"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its units (runs of letters and single other
characters) into prefix, middle and suffix, and written with the middle last.
The number of units comes from one regular expression, the cut from another
that is built for each row: possessive counted groups take exactly as many
units as drawn, so one match without backtracking yields all three parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def _draws(key: Column, seed: int, n: int) -> list[Column]:
    """``n`` unsigned 32-bit numbers drawn from the hash of the seed and a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i + 1}") for i in range(n)]


def _cut(text: Column, first: Column, second: Column) -> Column:
    """Prefix, middle and suffix of a text without marks, which end after ``first`` and ``second`` units."""
    group = f"((?:{UNIT}){{"
    pattern = F.concat(F.lit(r"(?s)\A" + group), first, F.lit("}+)" + group), second - first, F.lit("}+)(.*)"))
    return F.split(F.regexp_replace(text, pattern, F.lit(f"$1{SUFFIX}$2{SUFFIX}$3")), SUFFIX)


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each document with its text as ``output``, rearranged for filling in the middle.

    Both cuts and the form are drawn from the hash of ``seed`` and doc_id, so a
    document always gets the same ones. Forms: ``psm`` is prefix, suffix,
    middle; ``spm`` (``suffix_first_percent`` of the rearranged) is suffix,
    prefix, middle; ``plain`` leaves the text as it is. Plain are
    ``plain_percent`` of the documents, texts that are empty or null (output
    '') and texts that contain a mark, which could not be told from ours.

    Adds n_units, form, prefix_chars, middle_chars (null if plain) and output;
    columns of these names are replaced, all others pass through. Repeated
    rows are treated alike. Nothing is shuffled.
    """
    row = F.struct(*(c for c in documents.columns if c not in COLUMNS)).alias("row")
    texts = documents.select(row, F.coalesce("text", F.lit("")).alias("text"), *_draws(F.col("doc_id"), seed, 4))
    counted = texts.withColumn("n_units", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    plain = (F.col("text") == "") | (F.col("draw_3") % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains("text", F.lit(mark))
    form = F.when(plain, "plain").when(F.col("draw_4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.col(d) % (F.col("n_units") + 1) for d in ("draw_1", "draw_2")]
    drawn = counted.select("row", "text", "n_units", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    cut = drawn.withColumn("part", F.when(F.col("form") != "plain", _cut(F.col("text"), F.col("first"), F.col("second"))))
    prefix, middle, suffix = (F.col("part")[i] for i in range(3))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(F.col("text")))
    return cut.select("row.*", "n_units", "form", F.length(prefix).cast("long").alias("prefix_chars"),
                      F.length(middle).cast("long").alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text from an output of :func:`fill_in_middle` and its form."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def documents_rearranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and digests of all ``documents`` rearranged, and of the texts restored from that."""
    done = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
                       F.sha2(F.encode(restore(F.col("output"), F.col("form")), "UTF-8"), 256).alias("restored_sha256"))
