"""The command-line runner."""

from obitus.__main__ import main, reports
from obitus.sources.workbook import HEADER_ROW
from tests.lines import register_line


def test_list_shows_reports(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "life_expectancy" in names and "analysis" in names
    assert set(reports()) <= set(names)


def test_unknown_report_is_refused(capsys):
    assert main(["no_such_report", "/nowhere", "/nowhere"]) == 2


def test_report_is_written(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_death_places", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 20


def test_raw_files_become_tables_with_a_life_expectancy(spark, tmp_path):
    """Made-up register and sheet: of ten people aged 1 in department 01, two die."""
    raw, data, out = tmp_path / "raw", str(tmp_path / "data"), str(tmp_path / "out")
    raw.mkdir()
    dead = register_line(birth="20190101", death="20200101", place="01004")
    (raw / "deces-2020.txt").write_text(f"{dead}\n{dead}\n")
    header = ",," + ",".join(["0 à 1 ans", "2 ans et plus", "Total"])
    rows = [""] * HEADER_ROW + [header, "01,Ain,20,10,30"]
    (raw / "2020.csv").write_text("\n".join(rows) + "\n")
    assert main(["store", str(raw), data]) == 0
    assert main(["life_expectancy", data, out]) == 0
    found = spark.read.parquet(out).collect()
    assert [(r.department, r.year, round(r.life_expectancy, 6)) for r in found] == [("01", 2020, 0.8)]
