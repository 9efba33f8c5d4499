"""Input that arrives late or in an unusual form."""

import os
import time

from obitus.functions.bands import coerce_count
from obitus.functions.dates import date_kind
from obitus.plans import analysis, loads
from obitus.sources import workbook
from obitus.streaming import register as S
from tests.lines import lines_df, register_line


def test_stream_reads_files_of_any_age(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, days in (("deces-2021.txt", 0), ("deces-2019.txt", 400)):  # made-up lines
        (landing / name).write_text(register_line(birth="19400101", death="20190105", place="01004") + "\n")
        then = time.time() - days * 86400
        os.utime(landing / name, (then, then))
        stream = S.register_line_stream(spark, str(landing))
        out = S.ingest_stream(spark, stream, str(tmp_path / "d"), str(tmp_path / "c"))
    assert sorted(r.file_name for r in out.collect()) == ["deces-2019.txt", "deces-2021.txt"]


def test_wide_sheets_keep_all_cells(spark, tmp_path):
    (tmp_path / "2001.csv").write_text(",".join(f"v{k}" for k in range(300)) + '\n"a, ""b""",,c,,\n')
    cells = workbook.read_sheet_exports(spark, str(tmp_path)).collect()
    assert sum(c.row_no == 0 for c in cells) == 300
    assert [c.cell for c in sorted(cells, key=lambda c: c.col_no) if c.row_no == 1] == ['a, "b"', None, "c"]


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("12\n", "2019010\n")], "cell string, day string").select(
        coerce_count("cell").alias("n"), date_kind("day").alias("kind"))
    assert row.first().n == 0 and row.first().kind != "valid"


def test_ledger_without_a_success_marker_counts(spark, tmp_path):
    ledger = tmp_path / "ledger.parquet"
    spark.createDataFrame([("deces-2019.txt",)], "file_name string").selectExpr("file_name", "now() loaded_at").write.parquet(str(ledger))
    (ledger / "_SUCCESS").unlink()
    assert loads.read_ledger(spark, str(ledger)).count() == 1
    assert loads.read_ledger(spark, str(tmp_path / "none")).count() == 0


def test_merged_counts_leave_out_other_files(spark, tmp_path):
    lines = lines_df(spark, [(n, register_line(birth="19400101", death="20190105", place="01004")) for n in ("a.txt", "b.csv")])
    loads.start_death_counts(spark, lines.filter("file_name = 'none'"), str(tmp_path / "n"))
    assert [r.deaths for r in loads.merge_death_counts(spark, lines, str(tmp_path / "n")).collect()] == [1]


def test_second_analysis_uses_the_new_population(spark, tmp_path):
    lines = lines_df(spark, [("a.txt", register_line(birth="19890101", death="19900105", place="01004"))])
    outlines = spark.createDataFrame([], "feature_no long, feature string")
    found = []
    for people in (10, 1000):
        bands = spark.createDataFrame([(1990, "01", 0, 4, people)], "year int, department string, age_from int, age_to int, population long")
        analysis.analysis_run(spark, lines, bands, outlines, str(tmp_path / "run"), min_count=0)
        found.append(spark.read.parquet(str(tmp_path / "run/life_expectancy")).first().life_expectancy)
    assert found[0] < found[1]
