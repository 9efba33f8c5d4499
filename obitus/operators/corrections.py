"""One record per death where later register files correct earlier ones."""

from pyspark.sql import DataFrame, functions as F

from obitus.sources.register import FIELD_NAMES

# Fields that versions of one death share; only the place of death may be corrected.
SHARED_FIELDS = [name for name in FIELD_NAMES if name != "death_place_code"]


def resolve_corrections(records: DataFrame) -> DataFrame:
    """Settle records that differ in their place of death alone.

    ``records`` have a ``file_name`` besides the record fields.  The place of the
    greatest file name counts (``deces-2024.txt`` comes after
    ``deces-2024-t1.txt``), and of several there the greatest code.  NULL equals
    NULL.  Returns the shared fields, ``file_name``, ``death_place_code``,
    ``place_codes`` (different codes among all versions) and ``records`` (lines
    that gave the death).

    One shuffle by the shared fields; copies are merged before it, so a record
    repeated in a large part of all lines costs one row per task.
    """
    latest = F.max(F.struct("file_name", "death_place_code"))
    return (
        records.groupBy(*SHARED_FIELDS)
        .agg(
            latest.alias("latest"),
            F.size(F.collect_set("death_place_code")).cast("long").alias("place_codes"),
            F.count(F.lit(1)).alias("records"),
        )
        .select(*SHARED_FIELDS, "latest.file_name", "latest.death_place_code", "place_codes", "records")
        .select(*FIELD_NAMES, "file_name", "place_codes", "records")
    )
