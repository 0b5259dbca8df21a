"""Column expressions that clean report cells.

Two cleaning policies exist side by side:

* ingest cleaning, applied before rows are stored: counts become
  non-negative integers, keys are stripped and lose a few quote characters;
* analysis cleaning, applied before scoring: counts and the postal code
  become non-negative numbers, names lose markup and shell characters but are
  not stripped.

All expressions are built-in Spark functions, so they run inside whole-stage
codegen. Parsing is lenient under ANSI mode: every cast is a try_cast behind
a shape check, so no input value can fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.isspace defines it: tab, line feed, vertical
# tab, form feed, carriage return, the file/group/record/unit separators,
# space, next line, no-break space, ogham space mark, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_WHITESPACE = rf"^{_WS}+|{_WS}+$"

# A decimal number, optionally signed, with optional fraction and exponent.
# Forms such as NaN, inf, 12d or 0x10 do not match and count as junk.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# One without exponent, whose whole part can be read exactly whatever its size.
_PLAIN = r"^[+-]?[0-9]+(\.[0-9]*)?$"

# Characters removed from keys at ingest: ; ' " and backslash.
INGEST_REMOVED_CHARS = r"""[;'"\\]"""
# Characters removed from names before analysis: < > " ' ; & | ` $
ANALYSIS_REMOVED_CHARS = r"""[<>"';&|`$]"""

# Keys and names keep at most this many characters.
MAX_KEY_LENGTH = 100

# Report date formats accepted, tried in order; the time of day is dropped.
DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d H:m:s")
# Their exact shape: four-digit year, one- or two-digit other fields.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"

# Doubles in [-2^63, 2^63) truncate to a bigint without overflow.
_LONG_LOW = -9.223372036854775808e18
_LONG_HIGH = 9.223372036854775808e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_WHITESPACE, "")


def lenient_double(c) -> Column:
    """Read text as a decimal number; null when it is not one.

    Surrounding white space is allowed. NaN and infinities are not numbers
    here; values too large for a double become infinite and are dropped too.
    For several uses of the same column prefer ``with_numeric_parts``, which
    trims and parses each cell once.
    """
    t = strip_whitespace(c)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def with_numeric_parts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add the parsed parts of text columns, each cell trimmed and parsed once.

    For every column ``c``: ``c__num`` is its finite double value or null,
    ``c__isint`` whether it is written without exponent, and ``c__int`` its
    whole part when that fits a bigint. The parts are added in successive
    projections, so the trimmed text is computed once per cell however often
    the parts are used afterwards.
    """
    t = {c: f"{c}__txt" for c in cols}
    df = df.withColumns({t[c]: strip_whitespace(F.col(c).cast("string")) for c in cols})
    df = df.withColumns(
        {
            **{f"{c}__raw": F.when(F.col(t[c]).rlike(_DECIMAL), F.col(t[c]).try_cast("double")) for c in cols},
            **{f"{c}__isint": F.coalesce(F.col(t[c]).rlike(_PLAIN), F.lit(False)) for c in cols},
        }
    )
    df = df.withColumns(
        {
            **{f"{c}__num": F.when(F.abs(F.col(f"{c}__raw")) < F.lit(float("inf")), F.col(f"{c}__raw")) for c in cols},
            **{f"{c}__int": F.when(F.col(f"{c}__isint"), F.substring_index(t[c], ".", 1).try_cast("bigint")) for c in cols},
        }
    )
    return df.drop(*t.values(), *[f"{c}__raw" for c in cols])


def drop_numeric_parts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*[f"{c}__{p}" for c in cols for p in ("num", "isint", "int")])


def _truncated_from_parts(c: str) -> Column:
    """The number truncated toward zero if it fits a bigint, from parsed parts."""
    num = F.col(f"{c}__num")
    via_double = F.when((num >= F.lit(_LONG_LOW)) & (num < F.lit(_LONG_HIGH)), num.cast("bigint"))
    return F.when(F.col(f"{c}__isint"), F.col(f"{c}__int")).otherwise(via_double)


def ingest_count(c: str) -> Column:
    """Count as stored, from parts: truncated; junk, out of range or negative is 0."""
    zero = F.lit(0).cast("bigint")
    return F.greatest(F.coalesce(_truncated_from_parts(c), zero), zero)


def analysis_count(c: str) -> Column:
    """Count as analysed, from parts: a non-negative double, fractions kept; junk is 0."""
    d = F.coalesce(F.col(f"{c}__num"), F.lit(0.0))
    # Adding 0.0 turns a negative zero into zero.
    return F.greatest(d, F.lit(0.0)) + F.lit(0.0)


def analysis_pincode(c: str) -> Column:
    """Postal code as analysed, from parts: a non-negative bigint; junk, negative or huge is 0.

    Leading zeros vanish, so 011001 and 11001 are one series, and every junk
    code falls into series 0.
    """
    v = _truncated_from_parts(c)
    return F.when(v > 0, v).otherwise(F.lit(0).cast("bigint"))


def ingest_key(c) -> Column:
    """Key as stored: null to '', stripped, quotes removed, 100 characters."""
    t = strip_whitespace(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.substring(F.regexp_replace(t, INGEST_REMOVED_CHARS, ""), 1, MAX_KEY_LENGTH)


def analysis_name(c, null_text: str = "nan") -> Column:
    """Name as analysed: markup and shell characters removed, 100 characters.

    No stripping and no case change: differently written names stay apart.
    A missing name reads as the text 'nan'.
    """
    t = F.coalesce(_col(c).cast("string"), F.lit(null_text))
    return F.substring(F.regexp_replace(t, ANALYSIS_REMOVED_CHARS, ""), 1, MAX_KEY_LENGTH)


def parse_report_date(c) -> Column:
    """Date of a report cell in one of the accepted formats, else null.

    Impossible dates such as 2025-02-30 are null, as is any text around the
    date.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_SHAPE), F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS]))
