"""Column expressions shared by the register, workbook and report code."""

from obitus.functions.dates import (
    UNKNOWN_DATE_PREFIX,
    date_kind,
    is_eight_digits,
    register_date,
)
from obitus.functions.ages import age_fractional, age_nearest_year, days_lived
from obitus.functions.places import department_of, full_department_of, is_located
from obitus.functions.bands import coerce_count, parse_age_band

__all__ = [
    "UNKNOWN_DATE_PREFIX",
    "age_fractional",
    "age_nearest_year",
    "coerce_count",
    "date_kind",
    "days_lived",
    "department_of",
    "full_department_of",
    "is_eight_digits",
    "is_located",
    "parse_age_band",
    "register_date",
]
