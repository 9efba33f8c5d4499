"""Ages at death.

Two ages are used on purpose.  The life table counts deaths by the age in
whole years, rounded to the nearest year from the month difference.  Mean
ages use the number of days lived divided by 365.
"""

from pyspark.sql import Column, functions as F

from obitus.functions._util import as_column

# Days in a year for fractional ages.
DAYS_PER_YEAR = 365


def age_nearest_year(birth, death) -> Column:
    """Age at death rounded half up to whole years (70 years 6 months is 71).

    The age is ``round(months_between(death, birth) / 12)``: whole months,
    plus the day difference over 31 unless both days are equal or both are
    month-ends.  It is computed in integers, as 31sts of a month, so the
    result equals Spark's ``months_between`` rounding exactly without its
    timestamp conversions; halves round away from zero, like ``round``.
    A NULL date gives NULL.
    """
    b, d = as_column(birth), as_column(death)
    months = (F.year(d) - F.year(b)) * 12 + (F.month(d) - F.month(b))
    whole = (F.dayofmonth(d) == F.dayofmonth(b)) | ((d == F.last_day(d)) & (b == F.last_day(b)))
    day_part = F.when(whole, F.lit(0)).otherwise(F.dayofmonth(d) - F.dayofmonth(b))
    # Age in 31sts of a month; a year is 12 * 31 = 372 of them.
    n = months * 31 + day_part
    return (F.signum(n) * F.floor((F.abs(n) + 186) / 372)).cast("int")


def days_lived(birth, death) -> Column:
    """Whole days from birth to death; negative when birth is after death."""
    return F.datediff(as_column(death), as_column(birth))


def age_fractional(birth, death) -> Column:
    """Age at death as days lived divided by 365."""
    return days_lived(birth, death) / F.lit(DAYS_PER_YEAR)
