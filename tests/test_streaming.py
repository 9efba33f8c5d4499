"""Streaming jobs over files landed by the test in two waves: the second
run restarts from the checkpoint and must add only the new files."""

from obitus.operators import life_table, reports
from obitus.sources.register import parse_deaths
from obitus.sources.validated import read_valid_records
from obitus.streaming import register as S
from tests.lines import lines_df, register_line


def _waves(spark):
    # Made-up register lines, the second wave holding a late registration and an empty line.
    first = lines_df(spark, [
        ("deces-2019.txt", register_line(birth="19400101", death="20190105", place="01004")),
        ("deces-2019.txt", register_line(birth="00000000", death="20190301", place="02001")),
    ])
    # A late registration: a 2019 death in the 2021 file.
    second = lines_df(spark, [
        ("deces-2021.txt", register_line(birth="19350101", death="20190105", place="01004")),
        ("deces-2021.txt", ""),
    ])
    return first, second


def _run_twice(spark, tmp_path, job):
    landing = str(tmp_path / "landing")
    result = None
    for wave in _waves(spark):
        wave.write.mode("append").partitionBy("file_name").parquet(landing)
        result = job(S.register_line_stream(spark, landing, fmt="parquet"))
    return result


def test_stream_ingest_matches_batch(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s: S.ingest_stream(spark, s, str(tmp_path / "d"), str(tmp_path / "c")))
    first, second = _waves(spark)
    batch = parse_deaths(first.unionByName(second), keep=["file_name"])
    assert sorted(map(tuple, out.select(*batch.columns).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_counts_match_batch(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s: S.death_counts_stream(spark, s, str(tmp_path / "t"), str(tmp_path / "c")))
    first, second = _waves(spark)
    batch = life_table.death_counts(parse_deaths(first.unionByName(second)))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_stream_months_count_late_records(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s: S.monthly_counts_stream(spark, s, str(tmp_path / "t"), str(tmp_path / "c")))
    assert sorted(map(tuple, out.collect())) == [(2019, 1, 2), (2019, 3, 1)]


def test_stream_quality_and_means(spark, tmp_path):
    q = _run_twice(spark, tmp_path, lambda s: S.quality_counts_stream(spark, s, str(tmp_path / "q"), str(tmp_path / "cq")))
    assert tuple(q.first()) == (4, 2)


def test_stream_mean_age_threshold_on_final_counts(spark, tmp_path):
    out = _run_twice(spark, tmp_path,
                     lambda s: S.mean_age_stream(spark, s, str(tmp_path / "m"), str(tmp_path / "c"), min_count=1))
    first, second = _waves(spark)
    batch = reports.mean_age_by_department(parse_deaths(first.unionByName(second)), min_count=1)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_quarantine(spark, tmp_path):
    out = _run_twice(spark, tmp_path, lambda s: S.quarantine_stream(
        spark, s, str(tmp_path / "lines"), str(tmp_path / "c")))
    assert [r.reason for r in out.collect()] == ["empty"]
    assert read_valid_records(spark, str(tmp_path / "lines")).count() == 3


def test_text_landing(spark, tmp_path):
    landing = tmp_path / "text"
    landing.mkdir()
    (landing / "deces-2019.txt").write_text(register_line(death="20190105") + "\n" + register_line(death="20190106") + "\n",
                                            encoding="utf-8")
    out = S.ingest_stream(spark, S.register_line_stream(spark, str(landing)), str(tmp_path / "d"), str(tmp_path / "c"))
    assert sorted((r.file_name, r.death_date.day) for r in out.collect()) == [("deces-2019.txt", 5), ("deces-2019.txt", 6)]


def test_running_stream_keeps_latest_versions(spark, tmp_path):
    from obitus.sources.storage import list_folders

    landing = str(tmp_path / "landing")
    first, second = _waves(spark)
    first.unionByName(second).write.partitionBy("file_name").parquet(landing)
    stream = S.register_line_stream(spark, landing, fmt="parquet", max_files_per_trigger=1)
    out = S.death_counts_stream(spark, stream, str(tmp_path / "t"), str(tmp_path / "c"))
    batch = life_table.death_counts(parse_deaths(first.unionByName(second)))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert len([v for v in list_folders(spark, str(tmp_path / "t")) if v.startswith("v=")]) <= S.KEEP_VERSIONS
