"""The civil death register: fixed-width text lines to typed death records.

A register file holds one death per line, 176 characters wide.  Offsets
count characters, so a combining accent is a character of its own and
shifts the later fields.  Parsing never drops or corrects a line: bad dates
and sexes become NULL, short lines give empty fields.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from obitus.functions import register_date, is_located, UNKNOWN_DATE_PREFIX
from obitus.sources.catalogue import register_title

# Register layout: field name, 1-based start and width in characters.
REGISTER_LAYOUT = (
    ("full_name", 1, 80),
    ("sex", 81, 1),
    ("birth_date", 82, 8),
    ("birth_place_code", 90, 5),
    ("birth_commune", 95, 30),
    ("birth_country", 125, 30),
    ("death_date", 155, 8),
    ("death_place_code", 163, 5),
    ("certificate_no", 168, 9),
)

# Width of a well-formed register line.
RECORD_WIDTH = 176

# Register files are plain text files with this suffix.
REGISTER_FILE_SUFFIX = ".txt"

FIELD_NAMES = tuple(name for name, _, _ in REGISTER_LAYOUT)

# Typed columns of a death record, in layout order.
RECORD_SCHEMA = (
    "full_name string, sex int, birth_date date, birth_place_code string, "
    "birth_commune string, birth_country string, death_date date, "
    "death_place_code string, certificate_no string"
)


def scan_text_records(spark: SparkSession, folder: str, pattern: str = "*" + REGISTER_FILE_SUFFIX,
                      select_titles: bool = False) -> DataFrame:
    """Read the register files of a folder as ``file_name, value`` rows.

    Lines are split on ``\\n`` only, so a carriage return stays part of its
    line, and empty lines are kept.  ``file_name`` is the base name of the
    file, decoded from the URL form Spark uses for paths.  With
    ``select_titles``, only files whose name passes the catalogue's title
    rule are read (``deces-``, no monthly or fourth-quarter files).
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(folder)
    named = lines.select(F.url_decode(F.col("_metadata.file_name")).alias("file_name"), "value")
    if select_titles:
        named = named.filter(register_title(F.col("file_name")))
    return named


def register_lines(lines: DataFrame, suffix: str = REGISTER_FILE_SUFFIX) -> DataFrame:
    """Keep the lines of register text files (case-sensitive suffix)."""
    return lines.filter(F.col("file_name").endswith(suffix))


def split_fixed_width(lines: DataFrame, layout=REGISTER_LAYOUT, column: str = "value", keep=()) -> DataFrame:
    """Cut each line into trimmed text fields of the layout.

    Only space characters are trimmed; other white space is kept.  A field
    past the end of a short line is what is there, or ''; never NULL.
    Columns named in ``keep`` are carried along in front.
    """
    v = F.col(column)
    fields = [F.trim(F.substring(v, start, width)).alias(name) for name, start, width in layout]
    return lines.select(*keep, *fields)


def type_fields(fields: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX, keep=()) -> DataFrame:
    """Type the text fields of ``split_fixed_width``: sex as an integer and
    both dates read by ``register_date``; NULL when a value does not read."""
    return fields.select(
        *keep,
        "full_name",
        F.col("sex").try_cast("int").alias("sex"),
        register_date("birth_date", unknown_prefix).alias("birth_date"),
        "birth_place_code",
        "birth_commune",
        "birth_country",
        register_date("death_date", unknown_prefix).alias("death_date"),
        "death_place_code",
        "certificate_no",
    )


def parse_deaths(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX, keep=()) -> DataFrame:
    """Parse register lines into typed death records, one per line.

    A single projection: no shuffle, and it keeps within whole-stage code
    generation.  ``keep`` names input columns (such as ``file_name``) to
    carry in front of the nine record fields.
    """
    return type_fields(split_fixed_width(lines, keep=keep), unknown_prefix, keep=keep)


def located(records: DataFrame) -> DataFrame:
    """Records that have a place of death (non-empty ``death_place_code``)."""
    return records.filter(is_located("death_place_code"))
