"""Cell cleaning: missing-value sentinels, rounding and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a missing value in the catalog files.
MISSING_TEXT = ["nan", "masked", "--"]

# Unicode white space: Java's \s plus separators, NEL and the file/group/
# record/unit separators, which Python's str.strip also removes.
_WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
_EDGE_WS = f"^{_WS}+|{_WS}+$"

ROUND_DIGITS = 7


def strip_ws(col) -> Column:
    """Remove all white space (spaces, tabs, CR, Unicode spaces) at both ends."""
    return F.regexp_replace(_col(col), _EDGE_WS, "")


def null_missing(col, dtype: T.DataType) -> Column:
    """NaN becomes NULL in float columns; sentinel text becomes NULL in strings.

    Empty strings, other spellings (``NaN``, ``Masked``) and infinities are
    kept as they are.
    """
    c = _col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.StringType):
        return F.when(c.isin(MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)
    return c


def clean_double(col) -> Column:
    """NaN to NULL, then round half away from zero to 7 decimals."""
    return F.round(null_missing(col, T.DoubleType()), ROUND_DIGITS)


def clean_position(col) -> Column:
    """A cleaned coordinate stored as DECIMAL(11,7)."""
    return clean_double(col).cast(T.DecimalType(11, 7))


def text_to_double(col) -> Column:
    """Parse catalog text to a double, turning every missing marker into NULL.

    Sentinels are removed before the cast (a plain cast of ``--`` fails) and
    NaN after it (``try_cast('nan')`` yields NaN).
    """
    parsed = null_missing(col, T.StringType()).try_cast(T.DoubleType())
    return null_missing(parsed, T.DoubleType())


def text_to_int(col) -> Column:
    return null_missing(col, T.StringType()).try_cast(T.IntegerType())


def clean_cell(col, dtype: T.DataType) -> Column:
    """Clean one typed cell the way the stored tables expect."""
    if isinstance(dtype, T.DecimalType):
        return clean_double(col).cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return clean_double(col)
    return null_missing(col, dtype)


def ntz_as_instant(col) -> Column:
    """Read a TIMESTAMP_NTZ written in UTC as an absolute TIMESTAMP.

    Counting microseconds from the NTZ epoch keeps the result independent
    of the session time zone, unlike a plain cast.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, _col(col)))


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(col)) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _col(col) -> Column:
    return F.col(col) if isinstance(col, str) else col
