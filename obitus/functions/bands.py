"""Age bands and counts of the population workbook."""

from pyspark.sql import Column, functions as F

from obitus.functions._util import as_column

# Header of a closed age band, e.g. "0 à 4 ans" (precomposed à).
CLOSED_BAND_PATTERN = "([0-9]+) à ([0-9]+) ans"
# Header of the open last band, e.g. "95 ans et plus".
OPEN_BAND_PATTERN = "([0-9]+) ans et plus"
# A numeric cell: digits with an optional decimal part, e.g. 1234, 1234.0, 500.7.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def parse_age_band(header) -> Column:
    """Read a band header as ``struct<is_band, age_from, age_to>``.

    A header with exactly one ``N à M ans`` is the band (N, M).  Failing that,
    exactly one ``N ans et plus`` is the open band (N, NULL).  Anything else,
    NULL included, is not a band and has NULL ages.  Matches may sit anywhere
    in the text; surrounding spaces are removed first.
    """
    h = F.trim(as_column(header))
    closed = F.coalesce(F.regexp_count(h, F.lit(CLOSED_BAND_PATTERN)), F.lit(0)) == 1
    opened = F.coalesce(F.regexp_count(h, F.lit(OPEN_BAND_PATTERN)), F.lit(0)) == 1
    age_from = (
        F.when(closed, F.regexp_extract(h, CLOSED_BAND_PATTERN, 1))
        .when(opened, F.regexp_extract(h, OPEN_BAND_PATTERN, 1))
        .try_cast("int")
    )
    age_to = F.when(closed, F.regexp_extract(h, CLOSED_BAND_PATTERN, 2)).try_cast("int")
    return F.struct(
        (closed | opened).alias("is_band"),
        age_from.alias("age_from"),
        age_to.alias("age_to"),
    )


def coerce_count(cell) -> Column:
    """A cell as a whole number of people: a decimal number truncated toward
    zero (500.7 gives 500); anything else, NULL and '' included, gives 0."""
    t = F.trim(as_column(cell))
    number = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("long"))
    return F.coalesce(number, F.lit(0).cast("long"))
