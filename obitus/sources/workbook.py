"""The population workbook: decoded cells to population by age band.

The workbook has one sheet per year plus a notes sheet.  In a year sheet,
row 4 is the header: column 0 the department code, column 1 its name, then
per block (all, men, women) the age bands and a ``Total``.  Rows after the
header are departments, then totals and footnotes.  Cells arrive as rows of
``sheet, row_no, col_no, cell`` with zero-based numbers.
"""

from pyspark.sql import DataFrame, Window, functions as F

from obitus.functions import coerce_count, parse_age_band

# Zero-based row of the header in a year sheet.
HEADER_ROW = 4
# Zero-based column of the department code, and of the first age band.
CODE_COLUMN = 0
FIRST_BAND_COLUMN = 2
# A department row's code: ASCII digits only, so "2A" and labels are dropped.
DEPARTMENT_CODE_PATTERN = r"^[0-9]+\z"
# A year sheet is named by its year; other sheets (the notes) are skipped.
YEAR_SHEET_PATTERN = r"^[0-9]+\z"
# Header text of a block total column.
TOTAL_HEADER = "Total"

BANDS_SCHEMA = "year int, department string, age_from int, age_to int, population bigint"


def year_sheet_cells(cells: DataFrame) -> DataFrame:
    """Cells of the year sheets, the sheet name read as ``year``."""
    return cells.filter(F.col("sheet").rlike(YEAR_SHEET_PATTERN)).select(
        F.col("sheet").try_cast("int").alias("year"), "row_no", "col_no", "cell"
    )


def department_rows(cells: DataFrame, header_row: int = HEADER_ROW, code_pattern: str = DEPARTMENT_CODE_PATTERN) -> DataFrame:
    """Rows below the header whose code cell, trimmed of spaces, matches
    ``code_pattern``: ``year, row_no, department`` (code text unchanged)."""
    code = F.trim(F.col("cell"))
    return (
        year_sheet_cells(cells)
        .filter((F.col("col_no") == CODE_COLUMN) & (F.col("row_no") > header_row))
        .filter((code != "") & code.rlike(code_pattern))
        .select("year", "row_no", code.alias("department"))
    )


def header_cells(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Header cells from the first band column on: ``year, col_no, cell``."""
    return year_sheet_cells(cells).filter(
        (F.col("row_no") == header_row) & (F.col("col_no") >= FIRST_BAND_COLUMN)
    ).select("year", "col_no", "cell")


def band_headers(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Each distinct trimmed header text with its reading as an age band."""
    texts = (
        header_cells(cells, header_row)
        .filter(F.col("cell").isNotNull())
        .select(F.trim("cell").alias("header"))
        .distinct()
    )
    band = parse_age_band("header")
    return texts.select("header", band.is_band.alias("is_band"), band.age_from.alias("age_from"), band.age_to.alias("age_to"))


def band_columns(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Per year sheet, the header columns that are age bands up to the first
    one that is not (or is missing): ``year, col_no, age_from, age_to``.

    A running ``bool_and`` over the header row, in column order, ends the
    first block at its ``Total`` column, so later blocks are never reached.
    Header rows are a few dozen cells per sheet.
    """
    band = parse_age_band("cell")
    headers = header_cells(cells, header_row).select(
        "year", "col_no", band.is_band.alias("is_band"), band.age_from.alias("age_from"), band.age_to.alias("age_to")
    )
    upto = Window.partitionBy("year").orderBy("col_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A gap in col_no is a missing header, which ends the bands too.
    contiguous = F.count(F.lit(1)).over(upto) == F.col("col_no") - FIRST_BAND_COLUMN + 1
    return (
        headers.withColumn("kept", F.bool_and("is_band").over(upto) & contiguous)
        .filter("kept")
        .select("year", "col_no", "age_from", "age_to")
    )


def total_columns(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Per year sheet, the lowest header column reading ``Total``."""
    return (
        header_cells(cells, header_row)
        .filter(F.trim("cell") == TOTAL_HEADER)
        .groupBy("year")
        .agg(F.min("col_no").alias("col_no"))
    )


def coerce_population_cells(cells: DataFrame, header_row: int = HEADER_ROW, code_pattern: str = DEPARTMENT_CODE_PATTERN) -> DataFrame:
    """Each cell at a department row and a band column as a whole number:
    ``year, row_no, col_no, population``."""
    rows = department_rows(cells, header_row, code_pattern)
    columns = band_columns(cells, header_row)
    return _band_cells(cells, rows, columns).select(
        "year", "row_no", "col_no", coerce_count("cell").alias("population")
    )


def _band_cells(cells: DataFrame, rows: DataFrame, columns: DataFrame) -> DataFrame:
    grid = year_sheet_cells(cells)
    return (
        grid.join(rows, ["year", "row_no"], "inner")
        .join(columns, ["year", "col_no"], "inner")
    )


def population_bands(cells: DataFrame, header_row: int = HEADER_ROW, code_pattern: str = DEPARTMENT_CODE_PATTERN) -> DataFrame:
    """The band table: one row per department row and band column,
    ``year, department, age_from, age_to, population``.

    The total column, the men and women blocks, total rows and footnotes
    contribute nothing; a code repeated within a sheet gives repeated rows.
    """
    rows = department_rows(cells, header_row, code_pattern)
    columns = band_columns(cells, header_row)
    return _band_cells(cells, rows, columns).select(
        "year",
        "department",
        "age_from",
        "age_to",
        coerce_count("cell").alias("population"),
    )


# A cell of a CSV line after its comma, in quotes or not.
CSV_CELL = ',("(?:[^"]++|"")*+"|[^,]*+)'
SHEET_EXPORT_SUFFIX = ".csv"


def read_sheet_exports(spark, folder: str) -> DataFrame:
    """Read a workbook exported as one CSV file per sheet into cells:
    ``sheet, row_no, col_no, cell`` with zero-based positions.

    Each file is read whole and its lines numbered, so blank rows keep their
    place (the header row is found by number).  The sheet is the file name
    without ``.csv``; empty cells are NULL and trailing empty cells are not
    emitted.  Cells holding line breaks are not supported.  Sheets are small,
    so the work spreads across files.
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*" + SHEET_EXPORT_SUFFIX)
    named = files.select(
        F.regexp_replace(F.url_decode(F.col("_metadata.file_name")), "[.]csv$", "").alias("sheet"),
        F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("row_no", "line"),
    )
    plain = F.regexp_replace(F.regexp_replace("quoted", '^"|"\\z', ""), '""', '"')
    cells = named.select(
        "sheet",
        F.col("row_no").cast("int").alias("row_no"),
        F.posexplode(F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(CSV_CELL), F.lit(1))).alias("col_no", "quoted"),
    ).withColumn("cell", F.nullif(F.when(F.col("quoted").startswith('"'), plain).otherwise(F.col("quoted")), F.lit("")))
    last = F.max(F.when(F.col("cell").isNotNull(), F.col("col_no"))).over(
        Window.partitionBy("sheet", "row_no")
    )
    return cells.withColumn("last", last).filter(
        F.col("col_no") <= F.coalesce(F.col("last"), F.lit(0))
    ).select("sheet", "row_no", F.col("col_no").cast("int").alias("col_no"), "cell")


# Row of the block titles in a year sheet.
BLOCK_ROW = 3
# Block titles of the men and women blocks, with the register's sex codes.
SEX_BLOCKS = {"Hommes": 1, "Femmes": 2}


def block_band_columns(cells: DataFrame, header_row: int = HEADER_ROW, block_row: int = BLOCK_ROW) -> DataFrame:
    """Per year sheet, the band columns of every block (all, men, women):
    ``year, block, col_no, age_from, age_to``.

    A column belongs to the nearest block title at or before it; within a
    block, columns are kept from its first column up to the first header
    that is not a band (its ``Total``).  Header rows are a few dozen cells.
    """
    grid = year_sheet_cells(cells)
    titles = grid.filter(
        (F.col("row_no") == block_row) & (F.col("col_no") >= FIRST_BAND_COLUMN) & F.col("cell").isNotNull()
    ).select("year", "col_no", F.trim("cell").alias("title"))
    band = parse_age_band("cell")
    headers = header_cells(cells, header_row).select(
        "year", "col_no", band.is_band.alias("is_band"), band.age_from.alias("age_from"), band.age_to.alias("age_to")
    )
    along = Window.partitionBy("year").orderBy("col_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = headers.join(titles, ["year", "col_no"], "left").select(
        "*", F.last("title", ignorenulls=True).over(along).alias("block")
    ).filter(F.col("block").isNotNull())
    within = Window.partitionBy("year", "block").orderBy("col_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_col = F.min("col_no").over(Window.partitionBy("year", "block"))
    contiguous = F.count(F.lit(1)).over(within) == F.col("col_no") - first_col + 1
    return (
        placed.withColumn("kept", F.bool_and("is_band").over(within) & contiguous)
        .filter("kept")
        .select("year", "block", "col_no", "age_from", "age_to")
    )


def population_bands_by_sex(cells: DataFrame, header_row: int = HEADER_ROW,
                            code_pattern: str = DEPARTMENT_CODE_PATTERN, blocks=None) -> DataFrame:
    """Population per year, department, sex and age band, from the men and
    women blocks: ``year, department, sex, age_from, age_to, population``."""
    blocks = blocks or SEX_BLOCKS
    sex = F.create_map(*[x for title, code in blocks.items() for x in (F.lit(title), F.lit(code))])
    columns = block_band_columns(cells, header_row).withColumn("sex", sex[F.col("block")]).filter(
        F.col("sex").isNotNull()
    )
    rows = department_rows(cells, header_row, code_pattern)
    return _band_cells(cells, rows, columns).select(
        "year", "department", F.col("sex").cast("int").alias("sex"), "age_from", "age_to",
        coerce_count("cell").alias("population"),
    )


# Codes of all departments, lettered and overseas ones included.
ANY_DEPARTMENT_PATTERN = r"^([0-9]+|2A|2B)\z"


def all_department_bands(cells: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """The band table for every department of the workbook, codes of one digit
    written with a leading zero."""
    code = F.col("department")
    padded = F.when(F.length(code) == 1, F.concat(F.lit("0"), code)).otherwise(code)
    return population_bands(cells, header_row, ANY_DEPARTMENT_PATTERN).withColumn("department", padded)
