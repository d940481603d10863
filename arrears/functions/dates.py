"""Parsing of dates typed by hand at the source systems.

Raw dates arrive in a dozen formats, padded with white space, or as junk. One
fixed, ordered list of formats is tried; the first whose shape matches the
whole text and which names a real calendar date wins. Day-first formats come
before month-first ones, so ``04/03/2024`` is 4 March and ``03/25/2024`` is
25 March. ISO text is read as ISO. Anything else is null.

The parser is a single column expression: a regular expression picks the
shape, numeric readings are rewritten to ISO text and cast to a date (the
cast checks the calendar), and month names go through Spark's pattern
parser. A format that does not apply costs a regex miss, so parsing stays
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.text import ustrip

# Texts that mean "no date" (compared case-free after stripping).
MISSING_DATE_TEXTS = ("", "nan", "none")

# Vietnamese form "D Thg M YYYY": day, month, year; T and g of either case.
VIETNAMESE_DATE = r"(?U)^(\d{1,2})\s+[Tt]h[Gg]\s+(\d{1,2})\s+(\d{4})$"

# The ordered format list: name, the whole-text shape with three capture
# groups, and how to read it. "ymd", "dmy" and "mdy" name the order of the
# groups; a ``MMM`` format is read by Spark's parser with that pattern.
DATE_FORMATS = (
    ("yyyy-M-d", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "ymd"),
    ("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "ymd"),
    ("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmy"),
    ("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "dmy"),
    ("d.M.yyyy", r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$", "dmy"),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "mdy"),
    ("M-d-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "mdy"),
    ("yyyyMMdd", r"^(\d{4})(\d{2})(\d{2})$", "ymd"),
    ("d-MMM-yyyy", r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", "d-MMM-yyyy"),
    ("d MMM yyyy", r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$", "d MMM yyyy"),
    ("MMM d, yyyy", r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$", "MMM d, yyyy"),
)

# Group references that rewrite a numeric reading into ISO "y-M-d" text.
ISO_REWRITE = {"ymd": "$1-$2-$3", "dmy": "$3-$2-$1", "mdy": "$3-$1-$2"}


def is_missing_date(raw: Column | str) -> Column:
    """True for null, blank, 'nan' or 'none' (any case) after stripping."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return c.isNull() | F.lower(ustrip(c)).isin(*MISSING_DATE_TEXTS)


def _reading(s: Column, shape: str, how: str) -> Column:
    """One reading of a text known to match ``shape``; null if not a real date.

    Numeric readings are rewritten to ISO text and cast (Spark's cast checks
    the calendar and returns null, without an exception, under try_cast);
    month-name readings go through the pattern parser.
    """
    if how in ISO_REWRITE:
        return F.regexp_replace(s, shape, ISO_REWRITE[how]).try_cast("date")
    return F.try_to_date(s, how)


def _separator(name: str) -> str:
    """The first character between a format's parts, empty if there is none.

    Looking for it costs much less than matching a shape, and rules out most shapes.
    """
    return next((c for c in name if not c.isalpha()), "")


def parse_stripped_date(s: Column, formats=DATE_FORMATS) -> Column:
    """Parse text already stripped of surrounding white space.

    Formats sharing a shape (d/M/yyyy then M/d/yyyy) are tried in list order
    within that shape's branch; shapes exclude each other, so this equals
    trying the whole list in order.
    """
    by_shape: dict[tuple[str, str], list[str]] = {}
    for name, shape, how in formats:
        by_shape.setdefault((_separator(name), shape), []).append(how)
    expr = F.when(F.lower(s).isin(*MISSING_DATE_TEXTS), F.lit(None).cast("date"))
    expr = expr.when(s.contains("h") & s.rlike(VIETNAMESE_DATE),
                     F.regexp_replace(s, VIETNAMESE_DATE, "$3-$2-$1").try_cast("date"))
    for (separator, shape), hows in by_shape.items():
        readings = [_reading(s, shape, how) for how in hows]
        expr = expr.when(s.contains(separator) & s.rlike(shape), readings[0] if len(readings) == 1 else F.coalesce(*readings))
    return expr


def parse_dirty_date(raw: Column | str, formats=DATE_FORMATS) -> Column:
    """Parse a raw date text to a DateType column; unreadable text gives null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return parse_stripped_date(ustrip(c), formats)


def with_parsed_date(df: DataFrame, raw_col: str, out_col: str, formats=DATE_FORMATS) -> DataFrame:
    """Add ``out_col`` parsed from ``raw_col``, stripping the text only once."""
    tmp = f"_{out_col}_stripped"
    return (df.withColumn(tmp, ustrip(F.col(raw_col)))
            .withColumn(out_col, parse_stripped_date(F.col(tmp), formats))
            .drop(tmp))


def date_key(col: Column | str) -> Column:
    """yyyyMMdd integer key of a date; null stays null."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
