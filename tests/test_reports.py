"""Reports on hand-made records: means, thresholds, rankings, shares."""

import datetime as dt

import pytest

from obitus.operators import approx, maps, reports
from obitus.sources import catalogue
from obitus.sources.register import RECORD_SCHEMA

D = dt.date


def _records(spark, rows):
    """rows: (place_code, birth, death, sex)."""
    return spark.createDataFrame(
        [("N*P/", sex, b, "42218", "VILLE", "", d, place, "1") for place, b, d, sex in rows], RECORD_SCHEMA
    )


def test_mean_age_counts_unknown_dates_but_averages_known(spark):
    rows = [("01004", D(2000, 1, 1), D(2001, 1, 1), 1), ("01004", D(2000, 1, 1), D(2003, 1, 1), 1),
            ("01004", None, D(2003, 1, 1), 1), ("", D(2000, 1, 1), D(2001, 1, 1), 1)]
    recs = _records(spark, rows)
    out = reports.mean_age_by_commune(recs, min_count=2).collect()
    assert [(r.place_code, r.individuals) for r in out] == [("01004", 3)]
    assert out[0].mean_age == pytest.approx((366 + 1096) / 2 / 365)
    assert reports.mean_age_by_commune(recs, min_count=3).count() == 0


def test_mean_age_of_undated_group_is_null(spark):
    recs = _records(spark, [("01004", None, None, 1), ("01005", None, D(2001, 1, 1), 1)])
    out = reports.mean_age_by_department(recs, min_count=0).collect()
    assert [(r.department, r.mean_age, r.individuals) for r in out] == [("01", None, 2)]


def test_extremes_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 70.0), ("a", 70.0), ("c", None)], "key string, m double")
    out = reports.extremes(df, "m", ["key"], k=1).collect()
    assert sorted((r.side, r.rank, r.key) for r in out) == [("highest", 1, "a"), ("lowest", 1, "a")]
    out = reports.extremes(df, "m", ["key"], k=5).collect()
    high = [r.key for r in sorted(out, key=lambda r: r.rank) if r.side == "highest"]
    low = [r.key for r in sorted(out, key=lambda r: r.rank) if r.side == "lowest"]
    assert high == ["a", "b", "c"] and low == ["a", "b", "c"]


def test_top_death_places_share(spark):
    rows = [("01004", None, None, 1)] * 3 + [("02001", None, None, 1)] * 1 + [("", None, None, 1)] * 5
    out = reports.top_death_places(_records(spark, rows), k=1).collect()
    assert [(r.rank, r.place_code, r.deaths, r.share) for r in out] == [(1, "01004", 3, 0.75)]


def test_frequent_places_are_exactly_counted(spark):
    rows = [("64445", None, None, 1)] * 50 + [(f"{i:05d}", None, None, 1) for i in range(150)]
    out = {r.place_code: r.deaths for r in approx.frequent_death_places(_records(spark, rows)).collect()}
    assert out == {"64445": 50}


def test_select_and_pending_source_files(spark):
    cat = spark.createDataFrame(
        [(str(i), t, f) for i, (t, f) in enumerate([
            ("deces-2020.txt", "txt"), ("deces-2020-t1.txt", "txt"), ("deces-2020-T4.txt", "txt"),
            ("deces-2020-m03.txt", "txt"), ("Deces-2020.txt", "txt"), ("deces-2020.csv", "csv"),
            ("deces-2021.txt", "TXT"),
        ])],
        "resource_id string, title string, format string",
    )
    selected = catalogue.select_source_files(cat)
    assert sorted(r.title for r in selected.collect()) == ["deces-2020-t1.txt", "deces-2020.txt"]
    ledger = spark.createDataFrame([("deces-2020.txt",), ("gone.txt",)], "file_name string")
    assert [r.title for r in catalogue.pending_source_files(selected, ledger).collect()] == ["deces-2020-t1.txt"]


def test_region_metric_left_join_and_year(spark):
    outlines = spark.createDataFrame([("01", "A", "{}"), ("02", "B", "{}")], "code string, name string, geometry string")
    metric = spark.createDataFrame([("01", 2019, 1.0), ("01", 2020, 2.0), ("99", 2020, 3.0)],
                                   "department string, year int, v double")
    all_years = maps.region_metric(outlines, metric, ["year", "v"]).collect()
    assert sorted((r.code, r.year) for r in all_years if r.year) == [("01", 2019), ("01", 2020)]
    assert len(all_years) == 3 and [r.v for r in all_years if r.code == "02"] == [None]
    one = maps.region_metric(outlines, metric, ["year", "v"], year=2020).collect()
    assert sorted((r.code, r.v) for r in one) == [("01", 2.0), ("02", None)]


def test_stale_files(spark):
    ledger = spark.createDataFrame(
        [("a.txt", dt.datetime(2024, 1, 1)), ("a.txt", dt.datetime(2024, 6, 1)), ("b.txt", dt.datetime(2024, 1, 1))],
        "file_name string, loaded_at timestamp",
    )
    cat = spark.createDataFrame(
        [("a.txt", dt.datetime(2024, 3, 1)), ("b.txt", dt.datetime(2024, 2, 1)), ("c.txt", dt.datetime(2025, 1, 1))],
        "title string, last_modified timestamp",
    )
    assert [r.file_name for r in catalogue.stale_files(ledger, cat).collect()] == ["b.txt"]


def test_feature_collection_file(spark, tmp_path):
    from obitus.sources import features

    path = tmp_path / "regions.geojson"
    # A made-up two-feature collection.
    path.write_text(
        '{"type": "FeatureCollection", "features": ['
        '{"type": "Feature", "properties": {"code": "01", "nom": "Alpha"}, "geometry": {"type": "Point", "coordinates": [1, 2]}},'
        '{"type": "Feature", "properties": {"nom": "B\\u00e9ta", "code": "02"}, "geometry": null}]}',
        encoding="utf-8",
    )
    rows = features.parse_department_features(features.read_feature_collection(spark, str(path))).collect()
    assert [(r.feature_no, r.code, r.name) for r in rows] == [(1, "01", "Alpha"), (2, "02", "Béta")]
    import json

    assert json.loads(rows[0].geometry) == {"type": "Point", "coordinates": [1, 2]}
    assert rows[1].geometry is None


def test_months_without_deaths_have_a_row(spark):
    deaths = [("01004", D(2020, 1, 15)), ("01004", D(2020, 3, 2)), ("02001", D(2020, 2, 1))]
    records = _records(spark, [(place, D(1950, 1, 1), day, 1) for place, day in deaths])
    found = reports.excess_deaths_by_month(records).orderBy("department", "month").collect()
    assert [(r.department, r.month, r.deaths) for r in found] == [
        ("01", 1, 1), ("01", 2, 0), ("01", 3, 1), ("02", 1, 0), ("02", 2, 1), ("02", 3, 0),
    ]
