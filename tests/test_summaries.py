"""Stored summaries of register files over several runs."""

from obitus.plans import summaries
from tests.lines import lines_df, register_line


def by_year(df):
    return {r.death_year: (r.lines, r.deaths) for r in df.collect()}


def test_only_new_files_are_read_and_replaced_ones_count_anew(spark, tmp_path):
    path = str(tmp_path / "summaries")
    old = [("deces-2020.txt", register_line(certificate=str(k), death="20200101")) for k in range(30)]
    new = [("deces-2021.txt", line) for _, line in old[:10]] + [("deces-2021.txt", register_line(death="20210101"))] * 2
    new += [("deces-2021.txt", ""), ("notes.csv", "x")]
    summaries.summarise_files(spark, lines_df(spark, old), path)
    changed = [("deces-2020.txt", register_line(death="19990101"))]  # not read: the file has a summary
    want = {2020: (40, 30), 2021: (2, 1), None: (1, 1)}
    for _ in range(2):
        assert by_year(summaries.summarise_new_files(spark, lines_df(spark, changed + new), path)) == want
    summaries.summarise_files(spark, lines_df(spark, changed), path)
    found = by_year(summaries.summarise_new_files(spark, lines_df(spark, changed + new), path))
    assert found == {1999: (1, 1), 2020: (10, 10), 2021: (2, 1), None: (1, 1)}


def test_unknown_fields_tell_records_apart(spark, tmp_path):
    lines = [register_line(birth="20000101", death=""), register_line(birth="", death="20000101"), register_line(sex="9", birth="", death="")]
    df = lines_df(spark, [("deces-2020.txt", line) for line in lines])
    assert by_year(summaries.summarise_new_files(spark, df, str(tmp_path / "s"))) == {None: (2, 2), 2000: (1, 1)}
