"""The register's file catalogue and the ledger of loaded files."""

from pyspark.sql import DataFrame, functions as F

# Catalogue entries to fetch: this declared format and this title text.
REGISTER_FORMAT = "txt"
REGISTER_TITLE_MARK = "deces-"
# Lower-cased title parts that exclude an entry: monthly files ("m01"...)
# and fourth-quarter files ("t4").
EXCLUDED_TITLE_PARTS = ("m", "t4")


def register_title(title, excluded=EXCLUDED_TITLE_PARTS):
    """True for a title of a register file to fetch: it contains ``deces-``
    (case-sensitive) and its lower-cased form none of ``excluded``."""
    keep = title.contains(REGISTER_TITLE_MARK)
    for part in excluded:
        keep = keep & ~F.lower(title).contains(part)
    return keep


def select_source_files(catalogue: DataFrame, excluded=EXCLUDED_TITLE_PARTS) -> DataFrame:
    """Catalogue rows that are register text files to fetch.

    The format must equal ``txt`` exactly, the title must contain ``deces-``
    (case-sensitive), and the lower-cased title none of ``excluded``.
    Quarter files t1-t3 are kept even where a yearly file covers them.
    """
    return catalogue.filter((F.col("format") == REGISTER_FORMAT) & register_title(F.col("title"), excluded))


def pending_source_files(selected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Selected catalogue rows whose title matches no loaded file name."""
    loaded = ledger.select(F.col("file_name").alias("title")).distinct()
    return selected.join(loaded, "title", "left_anti").select(*selected.columns)


def stale_files(ledger: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Loaded files whose catalogue entry was published after their latest
    load: one ``file_name`` per stale file."""
    last_load = ledger.groupBy("file_name").agg(F.max("loaded_at").alias("last_loaded_at"))
    published = catalogue.groupBy(F.col("title").alias("file_name")).agg(
        F.max("last_modified").alias("last_modified")
    )
    return (
        last_load.join(published, "file_name", "inner")
        .filter(F.col("last_modified") > F.col("last_loaded_at"))
        .select("file_name")
    )
