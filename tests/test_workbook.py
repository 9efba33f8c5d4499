"""Workbook reshaping on a small hand-made sheet."""

from obitus.operators import population
from obitus.sources import workbook

# A made-up year sheet: titles, block row, header, department rows with
# dirty cells, a lettered code, an overseas code and a total row.
SHEET = [
    ["Population estimate"],
    ["By department and age"],
    [],
    [None, None, "All", None, None, None, "Men"],
    ["Départements", None, "0 à 4 ans", "5 à 9 ans", "10 ans et plus", "Total", "0 à 4 ans"],
    ["01", "Alpha", "1003", "500.7", "40", "1543", "480"],
    [" 02 ", "Beta", "n/a", None, "7", "7", "3"],
    ["2A", "Gamma", "10", "10", "10", "30", "5"],
    ["971", "Delta", "20", "20", "20", "61", "9"],
    ["Total", None, "1033", "530", "77", "1640", "497"],
]


def _cells(spark, sheets):
    rows = [
        (name, r, c, v)
        for name, grid in sheets.items()
        for r, line in enumerate(grid)
        for c, v in enumerate(line)
    ]
    return spark.createDataFrame(rows, "sheet string, row_no int, col_no int, cell string")


def test_bands_from_sheet(spark):
    cells = _cells(spark, {"2020": SHEET, "À savoir": [["notes"]]})
    bands = sorted(tuple(r) for r in workbook.population_bands(cells).collect())
    assert bands == [
        (2020, "01", 0, 4, 1003), (2020, "01", 5, 9, 500), (2020, "01", 10, None, 40),
        (2020, "02", 0, 4, 0), (2020, "02", 5, 9, 0), (2020, "02", 10, None, 7),
        (2020, "971", 0, 4, 20), (2020, "971", 5, 9, 20), (2020, "971", 10, None, 20),
    ]


def test_band_columns_stop_at_first_non_band(spark):
    sheet = [row[:] for row in SHEET]
    sheet[4] = ["Départements", None, "0 à 4 ans", "95 ans ou plus", "10 ans et plus"]
    cols = workbook.band_columns(_cells(spark, {"1996": sheet})).collect()
    assert [(r.col_no, r.age_from, r.age_to) for r in cols] == [(2, 0, 4)]


def test_missing_header_cell_ends_bands(spark):
    sheet = [row[:] for row in SHEET]
    cells = _cells(spark, {"2020": sheet}).filter("NOT (row_no = 4 AND col_no = 3)")
    assert [r.col_no for r in workbook.band_columns(cells).collect()] == [2]


def test_total_check(spark):
    rows = population.population_total_check(_cells(spark, {"2020": SHEET})).collect()
    assert [(r.department, r.band_sum, r.sheet_total, r.difference) for r in rows] == [("971", 60, 61, 1)]


SAMPLE_CSV = """Population estimate
By department and age

,,All,,,,Men
,,0 à 4 ans,5 à 9 ans,10 ans et plus,Total,0 à 4 ans
01,Alpha,1003,500.7,40,1543,480
02,Beta,n/a,,7,7,3
2A,Gamma,10,10,10,30,5
971,Delta,20,20,20,60,9
Total,,1033,530,77,1640,497
"""


def test_csv_exports_to_bands(spark, tmp_path):
    folder = tmp_path / "sheets"
    folder.mkdir()
    (folder / "2020.csv").write_text(SAMPLE_CSV, encoding="utf-8")
    (folder / "À savoir.csv").write_text("Notes\nMade-up notes sheet\n", encoding="utf-8")
    cells = workbook.read_sheet_exports(spark, str(folder))
    assert {r.sheet for r in cells.collect()} == {"2020", "À savoir"}
    header = {r.col_no: r.cell for r in cells.filter("sheet = '2020' AND row_no = 4").collect()}
    assert header[2] == "0 à 4 ans" and header[0] is None
    assert cells.filter("sheet = '2020' AND row_no = 2").count() == 1
    bands = sorted(tuple(r) for r in workbook.population_bands(cells).collect())
    assert len(bands) == 9
    assert (2020, "01", 5, 9, 500) in bands and (2020, "02", 0, 4, 0) in bands
    assert not [b for b in bands if b[1] == "2A"]


def test_sex_blocks(spark):
    cells = _cells(spark, {"2020": SHEET})
    blocks = sorted(tuple(r) for r in workbook.block_band_columns(cells).collect())
    assert blocks == [(2020, "All", 2, 0, 4), (2020, "All", 3, 5, 9), (2020, "All", 4, 10, None), (2020, "Men", 6, 0, 4)]
    men = workbook.population_bands_by_sex(cells, blocks={"Men": 1}).collect()
    assert sorted((r.department, r.sex, r.population) for r in men) == [("01", 1, 480), ("02", 1, 3), ("971", 1, 9)]


def test_csv_exports_with_windows_line_endings(spark, tmp_path):
    folder = tmp_path / "sheets"
    folder.mkdir()
    (folder / "2021.csv").write_bytes(SAMPLE_CSV.replace("\n", "\r\n").encode("utf-8"))
    cells = workbook.read_sheet_exports(spark, str(folder))
    header = {r.col_no: r.cell for r in cells.filter("row_no = 4").collect()}
    assert header[4] == "10 ans et plus" and header[6] == "0 à 4 ans"
    assert not [r for r in cells.collect() if r.cell and "\r" in r.cell]
    assert len(workbook.population_bands(cells).collect()) == 9
