"""Place codes of the register.

A place code has five characters: the department, then the commune.  The
department is the first two characters, so overseas places give ``97`` and
places abroad ``99``.
"""

from pyspark.sql import Column, functions as F

from obitus.functions._util import as_column

# Characters of a place code that name its department.
DEPARTMENT_CODE_LENGTH = 2


def department_of(place_code, length: int = DEPARTMENT_CODE_LENGTH) -> Column:
    """The department of a place code: its first ``length`` characters."""
    return F.substring(as_column(place_code), 1, length)


def is_located(place_code) -> Column:
    """True for a non-empty place code; NULL codes are not located either."""
    c = as_column(place_code)
    return c.isNotNull() & (c != "")


# Overseas departments have codes of three characters that start with this.
OVERSEAS_PREFIX = "97"


def full_department_of(place_code) -> Column:
    """The department of a place code with overseas departments told apart:
    three characters where the code starts with ``97``, otherwise two."""
    c = as_column(place_code)
    return F.when(c.startswith(OVERSEAS_PREFIX), F.substring(c, 1, 3)).otherwise(F.substring(c, 1, 2))
