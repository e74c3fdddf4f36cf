"""Rules that hold at the edges: empty columns, single rows, exact splits, lone codes."""

from __future__ import annotations

import pytest

from tabstat.operators import features, stats
from tabstat.plans import insurance, production
from tabstat.sources.tables import load_table


def test_split_takes_exactly_the_floor(spark):
    rows = spark.range(90).withColumnRenamed("id", "k")
    assert features.split_exact(rows, "k", 0.7).where("part = 'train'").count() == 63


def test_columns_without_values_have_a_row(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (2.0, None, 3.0), (4.0, None, 1.0)], "a double, b double, y double")
    for table in (stats.location_tests(df, ["a", "b"]), stats.normality_tests(df, ["a", "b"]), stats.correlate_with(df, "y", ["a", "b"])):
        assert {r["column_name"] for r in table.collect()} == {"a", "b"}
    approx = stats.quantiles_approx(df, ["a", "b"], [25, 50]).collect()
    assert [(r["column_name"], r["pct"]) for r in sorted(approx)] == [("a", 25), ("a", 50), ("b", 25), ("b", 50)]
    assert all(r["value"] is None for r in approx if r["column_name"] == "b")


def test_one_value_has_no_squared_deviation(spark):
    assert stats.moments(spark.createDataFrame([(5.0,)], "a double"), ["a"]).first()["css"] == 0


def test_lone_codes_narrow_the_report(spark, odd):
    facts, elements = load_table(spark, odd, "production_facts"), load_table(spark, odd, "elements")
    assert production._yield_codes(facts, elements, 9002, None)[0] == 9002
    assert production._yield_codes(facts, elements, None, 7) == (9001, 7)
    whole = production.production_lowest_harvest_years(spark, odd).where("area_code = 9002").collect()
    assert sorted(map(str, production.production_lowest_harvest_years(spark, odd, area_code=9002).collect())) == sorted(map(str, whole))


def test_preview_shows_cells_in_order(spark, odd):
    cells = production.production_catalog_preview(spark, odd, 3)
    codes = [int(r["value"]) for r in cells.where("table_name = 'areas' AND column_name = 'area_code'").orderBy("position").collect()]
    assert codes == [r[0] for r in load_table(spark, odd, "areas").orderBy("area_code").limit(3).select("area_code").collect()]


def test_forest_importance_sums_to_one(spark, sf001):
    rows = insurance.insurance_forest_importance(spark, sf001).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert {r["predictor"] for r in rows if r["rank_no"] <= 2} == {"smoker", "age"}


def test_report_filters_facts_before_choosing_revisions(spark, odd):
    plan = production.production_area_item_report(spark, odd, item="Apples")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")
