"""Parsing of the feed's text fields into typed columns.

The feed sends every value as text. Two readings of numbers exist, and both
are needed: the result jobs read numbers the way a SQL ``TRY_CAST`` to double
does (decimal literals only, an optional ``d``/``f`` suffix, no ``NaN``),
while the validation job reads them the way Python's ``float`` does
(digit underscores, ``nan`` and ``inf`` allowed). All expressions are
built-in column functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerogauge import rules

# Characters a SQL cast trims from both ends: everything up to the space.
_SQL_TRIM = r"[\x00-\x20]*"
# A decimal literal with optional sign, point, exponent and type suffix.
_SQL_NUMBER = (
    "^" + _SQL_TRIM + r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?" + _SQL_TRIM + "$"
)

# The characters Python's str.strip() removes: ASCII white space, the
# separators 0x1c-0x1f, and the Unicode space characters.
_PY_SPACE_CHARS = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_PY_DIGITS = r"[0-9](?:_?[0-9])*"
_PY_NUMBER = (
    r"^[+-]?(?:" + _PY_DIGITS + r"(?:\." + "(?:" + _PY_DIGITS + r")?)?|\." + _PY_DIGITS + r")"
    r"(?:[eE][+-]?" + _PY_DIGITS + r")?$"
)
_PY_SPECIAL = r"(?i)^[+-]?(?:inf|infinity|nan)$"

# An ISO-8601 date or date-time with optional fraction and zone designator.
_ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


# Characters of a plain decimal literal. Text made of these alone is read
# the same way by a double cast, by a SQL TRY_CAST and by Python's float, so
# it skips the regular expressions; anything else takes the exact path.
_PLAIN_CHARS = "0123456789.+-eE"


def _only_plain(text: Column) -> Column:
    return F.length(F.translate(text, _PLAIN_CHARS, "")) == 0


def sql_double(text: Column) -> Column:
    """Text to double as a SQL ``TRY_CAST``: surrounding white space ignored,
    a decimal literal with optional exponent and d/f suffix; anything else
    (``NA``, ``nan``, ``12abc``) is null."""
    literal = F.regexp_extract(text, _SQL_NUMBER, 1)
    return F.when(_only_plain(text), text.try_cast("double")).when(literal != "", literal.try_cast("double"))


def py_strip(text: Column) -> Column:
    """Python ``str.strip()``: remove Unicode white space at both ends
    (a character-set trim, linear in the text's length)."""
    return F.btrim(text, F.lit(_PY_SPACE_CHARS))


def is_missing_text(text: Column) -> Column:
    """True when text is null, empty after stripping, or ``NA`` in any case."""
    stripped = py_strip(text)
    return text.isNull() | (stripped == "") | (F.upper(stripped) == "NA")


def py_float_of_stripped(s: Column) -> Column:
    """Stripped text to double as Python's ``float``; null when the text is
    missing (null, empty, ``NA``) or not a number."""
    special = F.lower(F.regexp_replace(s, r"^[+-]", ""))
    negative = F.startswith(s, F.lit("-"))
    infinity = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(s.isNull() | (s == "") | (F.upper(s) == "NA"), F.lit(None).cast("double"))
        .when(_only_plain(s), s.try_cast("double"))
        .when(s.rlike(_PY_NUMBER), F.regexp_replace(s, "_", "").try_cast("double"))
        .when(s.rlike(_PY_SPECIAL), F.when(special == "nan", F.lit(float("nan"))).otherwise(infinity))
    )


def py_double(text: Column) -> Column:
    """Text to double as Python's ``float`` after ``strip``."""
    return py_float_of_stripped(py_strip(text))


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; null when it is not an ISO date-time
    or names an impossible date. Text without a zone is read as UTC."""
    return F.when(text.rlike(_ISO_DATETIME), text.try_cast("timestamp"))


def event_ts(event_time: Column) -> Column:
    """The reading time the result jobs use: the first 19 characters of the
    ISO event time, read as ``yyyy-MM-ddTHH:mm:ss`` in UTC."""
    return F.try_to_timestamp(F.substring(event_time, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def feed_time(last_update: Column) -> Column:
    """The feed's ``DD-MM-YYYY HH:MM:SS`` India time (one or two digits per
    field) as a UTC timestamp; null for any other text or an impossible date."""
    shape = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
    local = F.try_to_timestamp(last_update, F.lit(rules.FEED_TIME_FORMAT))
    return F.when(last_update.rlike(shape), F.to_utc_timestamp(local, rules.FEED_ZONE_OFFSET))


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes, as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
