"""Register parsing on hand-made lines, damaged ones included."""

import datetime as dt

from obitus.plans import tables
from obitus.sources.register import RECORD_WIDTH, located, parse_deaths, register_lines, split_fixed_width
from tests.lines import lines_df, register_line


def test_well_formed_line_round_trip(spark):
    line = register_line(full_name="DUPONT*JEAN PIERRE/", sex="2", birth="19500615", death="20200701", place="01004")
    assert len(line) == RECORD_WIDTH
    rec = parse_deaths(lines_df(spark, [("deces-2020.txt", line)])).first()
    assert rec.full_name == "DUPONT*JEAN PIERRE/"
    assert rec.sex == 2
    assert rec.birth_date == dt.date(1950, 6, 15)
    assert rec.death_date == dt.date(2020, 7, 1)
    assert rec.death_place_code == "01004"
    assert rec.certificate_no == "17"


def test_short_empty_and_shifted_lines(spark):
    # Damaged lines made up for the test: empty, cut short, carriage return,
    # extra text, a combining accent, a letter for the sex.
    full = register_line()
    combining = "É" + full[1:]  # a combining accent makes the line one character longer
    rows = [
        ("a.txt", ""),
        ("a.txt", full[:100]),
        ("a.txt", full + "\r"),
        ("a.txt", full + "EXTRA"),
        ("a.txt", combining),
        ("a.txt", " " * 80 + "X"),
    ]
    fields = split_fixed_width(lines_df(spark, rows)).collect()
    assert all(v == "" for v in fields[0])
    assert fields[1].birth_date == "19500101" and fields[1].death_date == ""
    assert fields[2].certificate_no == "17"
    assert fields[3].certificate_no == "17"
    # the accent shifts every later field by one character
    assert fields[4].sex == "" and fields[4].birth_date == "11950010"
    assert fields[5].sex == "X"
    recs = parse_deaths(lines_df(spark, rows)).collect()
    assert len(recs) == len(rows)
    assert recs[5].sex is None
    assert recs[1].death_date is None


def test_only_spaces_are_trimmed(spark):
    line = register_line(place="\t0100")
    assert split_fixed_width(lines_df(spark, [("a.txt", line)])).first().death_place_code == "\t0100"


def test_register_lines_keep_txt_only(spark):
    df = lines_df(spark, [("a.txt", "x"), ("a.TXT", "x"), ("a.txt.zip", "x"), ("b.txt", "y")])
    assert sorted(r.file_name for r in register_lines(df).collect()) == ["a.txt", "b.txt"]


def test_located_drops_blank_places(spark):
    rows = [("a.txt", register_line(place="")), ("a.txt", register_line(place="99100")), ("a.txt", "")]
    assert [r.death_place_code for r in located(parse_deaths(lines_df(spark, rows))).collect()] == ["99100"]


def test_scan_text_records_reads_files_whole(spark, tmp_path):
    folder = tmp_path / "register"
    folder.mkdir()
    (folder / "deces-2020.txt").write_bytes(("line one\r\n" + "\n" + "line two").encode("utf-8"))
    (folder / "notes.csv").write_text("ignored\n")
    from obitus.sources.register import scan_text_records

    rows = scan_text_records(spark, str(folder)).collect()
    assert sorted((r.file_name, r.value) for r in rows) == [
        ("deces-2020.txt", ""), ("deces-2020.txt", "line one\r"), ("deces-2020.txt", "line two"),
    ]


def test_parse_plan_stays_in_the_jvm(spark, sf001):
    plan = tables.death_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_selects_register_titles(spark, tmp_path):
    from obitus.sources.register import scan_text_records

    folder = tmp_path / "register"
    folder.mkdir()
    for name in ("deces-2020.txt", "deces-2020-t1.txt", "deces-2020-T4.txt", "deces-2020-m03.txt", "Deces-2020.txt"):
        (folder / name).write_text("x\n", encoding="utf-8")
    names = {r.file_name for r in scan_text_records(spark, str(folder), select_titles=True).collect()}
    assert names == {"deces-2020.txt", "deces-2020-t1.txt"}
