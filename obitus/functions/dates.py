"""Dates of the death register.

Register dates are eight-character ``yyyyMMdd`` texts.  Unknown parts are
written as zeros: ``00000000`` when nothing is known, ``YYYY0000`` when only
the year is, ``YYYYMM00`` when the day is missing.  A date is read only when
it is exactly eight ASCII digits, does not start with the unknown prefix and
names a real calendar day; everything else becomes NULL, never an error.
"""

from pyspark.sql import Column, functions as F

from obitus.functions._util import as_column

# A register date that starts with this text has an unknown year.
UNKNOWN_DATE_PREFIX = "0000"


def is_eight_digits(text) -> Column:
    """True when the text is exactly eight ASCII digits."""
    t = as_column(text)
    return (F.length(t) == 8) & t.rlike(r"^[0-9]+\z")


def _calendar_day(text: Column) -> Column:
    """The day that eight digits name, or NULL.  A cast of ISO text costs less
    than a parser with a pattern."""
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(~text.startswith("0000"), parts.try_cast("date"))


def register_date(text, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> Column:
    """Read a register date text as a DATE, or NULL when it is not a real date.

    ``unknown_prefix`` marks unknown dates at the start of the text; the
    default is ``0000``, so ``20000105`` still reads as 2000-01-05.
    """
    t = as_column(text)
    readable = is_eight_digits(t) & ~t.startswith(unknown_prefix)
    return F.when(readable, _calendar_day(t))


def date_kind(text, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> Column:
    """Classify a trimmed date text by its first defect.

    ``blank`` (''), ``unknown`` (starts with the unknown prefix), ``other``
    (not eight ASCII digits), ``partial`` (month or day ``00``),
    ``impossible`` (no such calendar day) or ``valid``.
    """
    t = as_column(text)
    return (
        F.when(t == "", F.lit("blank"))
        .when(t.startswith(unknown_prefix), F.lit("unknown"))
        .when(~is_eight_digits(t), F.lit("other"))
        .when((F.substring(t, 5, 2) == "00") | (F.substring(t, 7, 2) == "00"), F.lit("partial"))
        .when(_calendar_day(t).isNull(), F.lit("impossible"))
        .otherwise(F.lit("valid"))
    )
