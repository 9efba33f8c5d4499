"""Write jobs: round trips, reuse of complete tables, and reruns that add
nothing twice."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from obitus.operators import life_table
from obitus.plans import loads
from obitus.sources.register import parse_deaths
from obitus.sources.storage import materialize_once
from obitus.sources.validated import read_valid_records
from tests.lines import lines_df, register_line


def _lines(spark):
    # Made-up register lines: one unknown birth date, one repeated line, one without a place.
    return lines_df(spark, [
        ("deces-2019.txt", register_line(full_name="ÉLODIE*ÇA/", birth="19400101", death="20190105", place="01004")),
        ("deces-2019.txt", register_line(birth="00000000", death="20190301", place="02001")),
        ("deces-2020.txt", register_line(birth="19300101", death="20200101", place="01004")),
        ("deces-2020.txt", register_line(birth="19300101", death="20200101", place="01004")),
        ("deces-2021.txt", register_line(birth="19350101", death="20210101", place="")),
    ])


def test_ingest_and_json_copy(spark, tmp_path):
    deaths = loads.ingest_death_records(spark, _lines(spark), str(tmp_path / "deaths"), str(tmp_path / "deaths.json"))
    assert deaths.count() == 5
    text = "".join(open(os.path.join(tmp_path / "deaths.json", f), encoding="utf-8").read()
                   for f in os.listdir(tmp_path / "deaths.json") if f.endswith(".json"))
    objects = [json.loads(line) for line in text.splitlines()]
    assert len(objects) == 5
    assert {"ÉLODIE*ÇA/"} <= {o["full_name"] for o in objects}
    assert "2019-01-05" in {o.get("death_date") for o in objects}
    assert any("birth_date" not in o for o in objects)


def test_materialize_once_reuses_only_complete_tables(spark, tmp_path):
    path = str(tmp_path / "bands")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    assert materialize_once(spark, path, lambda: first).first().x == 1
    assert materialize_once(spark, path, lambda: second).first().x == 1
    os.remove(os.path.join(path, "_SUCCESS"))
    assert materialize_once(spark, path, lambda: second).first().x == 2


def test_new_files_load_once(spark, tmp_path):
    ledger, deaths = str(tmp_path / "ledger"), str(tmp_path / "deaths")
    spark.createDataFrame([("deces-2019.txt",)], "file_name string").select(
        "file_name", F.current_timestamp().alias("loaded_at")
    ).write.parquet(ledger)
    first = loads.ingest_new_death_files(spark, _lines(spark), ledger, deaths)
    assert sorted(r.file_name for r in first.collect()) == ["deces-2020.txt", "deces-2020.txt", "deces-2021.txt"]
    assert loads.ingest_new_death_files(spark, _lines(spark), ledger, deaths).count() == 0
    assert spark.read.parquet(deaths).count() == 3
    assert spark.read.parquet(ledger).count() == 3


def test_stop_before_the_ledger_write_adds_nothing_twice(spark, tmp_path):
    ledger, deaths = str(tmp_path / "ledger"), str(tmp_path / "deaths")
    # A run that stopped after writing its data but before its ledger rows.
    records = parse_deaths(_lines(spark), keep=["file_name"]).withColumn(loads.LOAD_ID, F.lit("stopped"))
    records.write.mode("overwrite").partitionBy("file_name").parquet(deaths)
    loads.ingest_new_death_files(spark, _lines(spark), ledger, deaths)
    assert spark.read.parquet(deaths).count() == 5
    assert loads.ingest_new_death_files(spark, _lines(spark), ledger, deaths).count() == 0


def test_merge_counts_equals_recount(spark, tmp_path):
    counts = str(tmp_path / "counts")
    lines = _lines(spark)
    loads.start_death_counts(spark, lines.filter(F.col("file_name") == "deces-2019.txt"), counts)
    merged = loads.merge_death_counts(spark, lines, counts)
    expected = life_table.death_counts(parse_deaths(lines))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, expected.collect()))
    again = loads.merge_death_counts(spark, lines, counts)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))


def test_quarantine_split(spark, tmp_path):
    lines = lines_df(spark, [
        ("a.txt", register_line()),
        ("a.txt", "   "),
        ("a.txt", register_line()[:50]),
        ("a.txt", register_line(death="20190231")),
        ("a.txt", register_line(birth="20200102", death="20200101")),
        ("a.txt", register_line(birth="00000000", place="")),
    ])
    bad = loads.quarantine_malformed_lines(spark, lines, str(tmp_path / "lines"))
    assert sorted(r.reason for r in bad.collect()) == ["birth_after_death", "death_date", "empty", "length"]
    assert {r.birth_date is None for r in read_valid_records(spark, str(tmp_path / "lines")).collect()} == {True, False}
    good = loads.quarantine_malformed_lines(spark, lines.limit(1), str(tmp_path / "lines"))
    assert good.count() == 0 and read_valid_records(spark, str(tmp_path / "lines")).count() == 1
    assert loads.quarantine_malformed_lines(spark, lines.limit(0), str(tmp_path / "lines")).count() == 0


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = "file:" + path


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """Stands in for a session with no checkpoint folder configured."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_work_root_without_a_configured_folder():
    import pytest

    from obitus.sources.storage import work_root

    local = _Session("local[4]")
    root = work_root(local)
    assert root.startswith("file:") and work_root(local) == root
    with pytest.raises(RuntimeError):
        work_root(_Session("spark://cluster:7077"))


def test_refresh_replaces_stale_files_once(spark, tmp_path):
    ledger, deaths = str(tmp_path / "ledger"), str(tmp_path / "deaths")
    lines = _lines(spark)
    loads.ingest_new_death_files(spark, lines, ledger, deaths)
    before = spark.read.parquet(deaths).filter("file_name = 'deces-2020.txt'").count()
    loaded_at = spark.read.parquet(ledger).agg(F.max("loaded_at")).first()[0]
    # A made-up catalogue: deces-2020.txt republished just after its load.
    catalogue = spark.createDataFrame(
        [("deces-2020.txt", loaded_at + dt.timedelta(microseconds=1)), ("deces-2019.txt", dt.datetime(2000, 1, 1))],
        "title string, last_modified timestamp",
    )
    republished = lines.filter("file_name <> 'deces-2020.txt'").unionByName(
        lines_df(spark, [("deces-2020.txt", register_line(birth="19250101", death="20200301", place="03001"))])
    )
    first = loads.refresh_republished_files(spark, republished, ledger, catalogue, deaths)
    assert [r.death_place_code for r in first.collect()] == ["03001"]
    table = sorted(map(tuple, spark.read.parquet(deaths).drop(loads.LOAD_ID).collect()), key=str)
    assert sum(1 for r in table if r[-1] == "deces-2020.txt") == 1 < before
    assert sum(1 for r in table if r[-1] == "deces-2019.txt") == 2
    # Running it again right after finds nothing stale and changes nothing.
    assert loads.refresh_republished_files(spark, republished, ledger, catalogue, deaths).count() == 0
    again = sorted(map(tuple, spark.read.parquet(deaths).drop(loads.LOAD_ID).collect()), key=str)
    assert again == table


def test_full_load_new_files_and_refresh_share_one_table(spark, tmp_path):
    deaths, ledger = str(tmp_path / "deaths"), str(tmp_path / "ledger")
    old = [("deces-2018.txt", register_line(place="01004")), ("deces-2019.txt", register_line(place="02001"))]
    assert loads.ingest_death_records(spark, lines_df(spark, old), deaths).count() == 2
    spark.createDataFrame(
        [(name, dt.datetime(2020, 1, 1)) for name, _ in old], loads.LEDGER_SCHEMA
    ).write.parquet(ledger)
    lines = lines_df(spark, [*old, ("deces-2020.txt", register_line(place="03001"))])
    added = loads.ingest_new_death_files(spark, lines, ledger, deaths)
    assert [r.death_place_code for r in added.collect()] == ["03001"]
    assert loads.read_loaded_deaths(spark, deaths).count() == 3
    # A made-up catalogue: deces-2018.txt was republished without any line.
    catalogue = spark.createDataFrame(
        [("deces-2018.txt", dt.datetime(2021, 1, 1))], "title string, last_modified timestamp"
    )
    rest = lines.filter("file_name <> 'deces-2018.txt'")
    assert loads.refresh_republished_files(spark, rest, ledger, catalogue, deaths).count() == 0
    left = loads.read_loaded_deaths(spark, deaths).select("file_name").collect()
    assert sorted(r.file_name for r in left) == ["deces-2019.txt", "deces-2020.txt"]
    assert spark.read.parquet(ledger).filter("file_name = 'deces-2018.txt'").count() == 2


def test_only_lines_of_wanted_files_are_scanned(spark, tmp_path, capsys):
    path = str(tmp_path / "lines")
    lines_df(spark, [("a.txt", "1"), ("b.txt", "2")]).write.parquet(path)
    wanted = loads.of_files(spark.read.parquet(path), ["a.txt"])
    assert [r.value for r in wanted.collect()] == ["1"]
    wanted.explain("formatted")
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,a.txt)]" in capsys.readouterr().out


def test_opposed_records_are_erased_and_stay_out(spark, tmp_path):
    deaths, ledger = str(tmp_path / "deaths"), str(tmp_path / "ledger")
    opposed, other = register_line("A*A/", birth=""), register_line("B*B/")
    first = lines_df(spark, [("deces-2020.txt", opposed), ("deces-2020.txt", other), ("deces-2020.txt", other),
                             ("deces-2021.txt", opposed), ("deces-2022.txt", other)])
    loads.ingest_new_death_files(spark, first, ledger, deaths)
    untouched = {f for f in (tmp_path / "deaths" / "file_name=deces-2022.txt").iterdir()}
    objections = parse_deaths(lines_df(spark, [("x", opposed), ("x", opposed)]))
    more = first.union(lines_df(spark, [("deces-2023.txt", opposed), ("deces-2023.txt", register_line("A*A/"))]))
    for _ in range(2):
        loads.erase_opposed_deaths(spark, objections, deaths)
        loads.ingest_new_death_files(spark, more, ledger, deaths, objections)
        rows = loads.read_loaded_deaths(spark, deaths).select("file_name", "full_name").collect()
        assert sorted(map(tuple, rows)) == [("deces-2020.txt", "B*B/")] * 2 + [("deces-2022.txt", "B*B/"), ("deces-2023.txt", "A*A/")]
    assert untouched == {f for f in (tmp_path / "deaths" / "file_name=deces-2022.txt").iterdir()}
