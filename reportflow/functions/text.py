"""Column expressions for report text, all Spark built-ins.

These helpers return :class:`~pyspark.sql.Column` objects so they stay inside
the JVM (and inside whole-stage code generation where Spark supports it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of report text: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Test-code line: CR LF, TESTCODE in any case, ':' with optional white space
# around it, then the shortest run without LF before optional white space and
# CR LF. Flag i ignores ASCII case; flag d makes '.' exclude only LF.
TEST_CODE_PATTERN = r"(?id)\r\nTESTCODE\s*:\s*(.*?)\s*\r\n"

# Comment removal, in order: each pass removes closed spans, then shrinks
# openers left without a closer. '/*/' counts as closed.
COMMENT_PASSES = [
    (r"(?s)/(?=\*).*?\*/", r"/+\*", "*"),
    (r"(?s)//.*?\r\n", r"/{2,}", "/"),
    (r"(?s)<<.*?>>", r"<{2,}", "<"),
    (r"(?s)===.*?\r\n", r"={3,}", "=="),
]

# A number: optional sign, digits with an optional fraction (or a fraction
# alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters that summary-key normalization turns into '_'.
KEY_SPECIAL_CHARS = " /-().\\"

DATE_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$"
TIME_PATTERN = r"^([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def ws_trim(col: Column) -> Column:
    """Trim report white space from both ends (plain ``trim`` removes only spaces).

    Trimming by a set of characters is slow, and most values need none: they
    start and end with a visible ASCII character. ``col`` is read several times, so
    give a column or a lambda's variable, not a costly expression.
    """
    visible = lambda c: (c >= "!") & (c < "\x7f")
    return F.when(visible(col) & visible(F.substring(col, -1, 1)), col).otherwise(F.btrim(col, F.lit(WHITESPACE)))


def is_blank(col: Column) -> Column:
    """True for '' and for strings made only of white space."""
    return ws_trim(col) == F.lit("")


def strict_utf8(value: Column) -> Column:
    """Bytes decoded as strict UTF-8; NULL when any byte sequence is invalid."""
    return F.try_validate_utf8(value.cast("string"))


def test_code(value: Column) -> Column:
    """First test code in the raw bytes, NULL when there is no test-code line."""
    text = value.cast("string")
    return F.when(text.rlike(TEST_CODE_PATTERN),
                  F.regexp_extract(text, TEST_CODE_PATTERN, 1))


def strip_comments(text: Column) -> Column:
    """Remove the four comment styles, pass by pass, left to right."""
    for closed, opener, shrunk in COMMENT_PASSES:
        text = F.regexp_replace(text, closed, "")
        text = F.regexp_replace(text, opener, shrunk)
    return text


def normalize_key(col: Column) -> Column:
    """Summary-key normalization: space and each of / - ( ) . \\ become '_'."""
    return F.translate(col, KEY_SPECIAL_CHARS, "_" * len(KEY_SPECIAL_CHARS))


def as_number(col: Column) -> Column:
    """The value as a double when it reads as a number, else NULL."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))


def test_time(date: Column, time: Column) -> Column:
    """UTC test time from DATE 'yyyy/MM/dd' and TIME 'HH:mm:ss' (spaces removed).

    NULL when either does not read so, including impossible dates and times.
    """
    t = F.regexp_replace(time, " ", "")
    ok = date.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)

    def part(src: Column, pattern: str, i: int) -> Column:
        return F.regexp_extract(src, pattern, i).cast("int")

    return F.when(ok, F.try_make_timestamp(
        part(date, DATE_PATTERN, 1), part(date, DATE_PATTERN, 2), part(date, DATE_PATTERN, 3),
        part(t, TIME_PATTERN, 1), part(t, TIME_PATTERN, 2), part(t, TIME_PATTERN, 3).cast("decimal(16,6)"),
        F.lit("UTC")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utf8_or_null(value: Column) -> Column:
    """Binary decoded as UTF-8, NULL for NULL or invalid bytes (used for record keys)."""
    return strict_utf8(value)
