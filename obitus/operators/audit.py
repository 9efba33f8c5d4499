"""Audits of the raw register lines: date defects, per-file checks,
registration lag and the split into valid records and a quarantine."""

from pyspark.sql import DataFrame, functions as F

from obitus.functions import UNKNOWN_DATE_PREFIX, date_kind, register_date
from obitus.sources.register import RECORD_WIDTH, parse_deaths, split_fixed_width

DATE_FIELDS = ("birth_date", "death_date")
# Text that precedes the year in a register file name, e.g. deces-2021.txt.
FILE_YEAR_MARK = "deces-"


def _date_texts(lines: DataFrame) -> DataFrame:
    """One row per line and date field: ``field, text``."""
    fields = split_fixed_width(lines)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in DATE_FIELDS])
    return fields.select(F.inline(pairs))


def date_quality_breakdown(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Lines per date field and kind of defect (first that applies)."""
    return (
        _date_texts(lines)
        .groupBy("field", date_kind("text", unknown_prefix).alias("kind"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def date_parsing(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Each distinct date text of either field with the date it reads as."""
    texts = _date_texts(lines).select(F.col("text").alias("date_text")).distinct()
    return texts.select("date_text", register_date("date_text", unknown_prefix).alias("parsed"))


def file_audit(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Per register file: lines, well-formed lines (exactly the record
    width), lines missing a date and the span of death years."""
    measured = lines.withColumn("width", F.length("value"))
    rows = parse_deaths(measured, unknown_prefix, keep=["file_name", "width"])
    missing = F.col("birth_date").isNull() | F.col("death_date").isNull()
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("width") == RECORD_WIDTH).alias("well_formed"),
        F.count_if(missing).alias("missing_date"),
        F.min(F.year("death_date")).alias("min_death_year"),
        F.max(F.year("death_date")).alias("max_death_year"),
    )


def file_year(file_name) -> F.Column:
    """The year in a register file name: the four characters after the first
    ``deces-``, NULL unless they are four digits."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    at = F.locate(FILE_YEAR_MARK, name)
    text = F.when(at > 0, F.substring(name, at + len(FILE_YEAR_MARK), 4))
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("int"))


def registration_lag(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Lines per (year of the file, year of death) and the lag between them."""
    rows = parse_deaths(lines, unknown_prefix, keep=["file_name"]).select(
        file_year("file_name").alias("file_year"), F.year("death_date").alias("death_year")
    )
    return (
        rows.groupBy("file_year", "death_year")
        .agg(F.count(F.lit(1)).alias("deaths"))
        .select("file_year", "death_year", (F.col("file_year") - F.col("death_year")).alias("lag"), "deaths")
    )


def malformed_reason(value, birth_date, death_date, width: int = RECORD_WIDTH) -> F.Column:
    """Why a line is malformed, or NULL for a valid line: ``empty``,
    ``length``, ``death_date`` or ``birth_after_death``, first that applies."""
    v = F.col(value) if isinstance(value, str) else value
    b = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    d = F.col(death_date) if isinstance(death_date, str) else death_date
    return (
        F.when(F.trim(v) == "", F.lit("empty"))
        .when(F.length(v) != width, F.lit("length"))
        .when(d.isNull(), F.lit("death_date"))
        .when(b.isNotNull() & (b > d), F.lit("birth_after_death"))
    )


def classify_lines(lines: DataFrame, unknown_prefix: str = UNKNOWN_DATE_PREFIX) -> DataFrame:
    """Parse lines and attach ``reason`` (NULL for valid lines); keeps
    ``file_name`` and ``value`` for the quarantine."""
    parsed = parse_deaths(lines, unknown_prefix, keep=["file_name", "value"])
    return parsed.withColumn("reason", malformed_reason("value", "birth_date", "death_date"))
