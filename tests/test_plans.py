"""Physical plans: no Python evaluation, pruned reads, top-k without a
global sort, and no shuffle in the register parse."""

import inspect

import pytest

from obitus.operators import life_table, reports
from obitus.plans import batch, loads
from obitus.sources.register import parse_deaths
from tests.lines import lines_df, register_line

REPORTS = [
    (name, fn) for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__
]


# Reports that fit a curve in Python, once, to tables that Spark has aggregated.
FITTED = ["closed_life_table", "forecast_death_rates", "mortality_waves"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,report", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_python_in_plan(spark, sf001, name, report):
    plan = _plan(report(spark, sf001))
    if name in FITTED:
        fit = plan.index("FlatMapGroupsInPandas")
        assert fit < plan.index("HashAggregate") < plan.index("FileScan")
        plan = plan[:fit] + plan[fit + len("FlatMapGroupsInPandas"):]
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_ranking_is_a_top_k(spark, sf001):
    plan = _plan(batch.rank_department_mean_age(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


def test_stored_deaths_read_three_columns(spark, tmp_path):
    lines = lines_df(spark, [("a.txt", register_line())])
    deaths = loads.ingest_death_records(spark, lines, str(tmp_path / "deaths"))
    plan = _plan(life_table.death_counts(deaths))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<birth_date:date,death_date:date,death_place_code:string>"
    plan = _plan(reports.mean_age_by_commune(deaths))
    assert "struct<birth_date:date,death_date:date,death_place_code:string>" in plan


def test_parse_is_one_narrow_projection(spark, sf001):
    from obitus.plans import tables

    plan = _plan(parse_deaths(tables.death_lines(spark, sf001)))
    assert "Exchange" not in plan and "SortMergeJoin" not in plan and "Aggregate" not in plan


def test_life_table_joins_aggregates_not_records(spark, sf001):
    plan = _plan(batch.life_expectancy(spark, sf001))
    # The death side is counted (partial, then final) before the match, and
    # the match is an equi-join.
    assert "partial_count" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


GROUPED = [
    "death_counts", "mean_age_by_commune", "mean_age_by_department", "places_per_department",
    "duplicate_death_lines", "overlapping_files", "date_quality_breakdown", "death_file_audit",
    "approx_median_age_by_department", "approx_distinct_places_by_department", "top_death_places",
    "monthly_death_counts", "registration_lag",
]


@pytest.mark.parametrize("name", GROUPED)
def test_grouped_reports_aggregate_before_the_shuffle(spark, sf001, name):
    # A key holding a large share of the lines then costs one buffer per task.
    plan = _plan(getattr(batch, name)(spark, sf001))
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_exchange > 0
    assert "partial_" in plan[first_exchange:]
