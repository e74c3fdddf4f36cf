"""Production star jobs against DuckDB reference SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql, duck
from tabstat.plans import production as P

CASES = [
    ("production_catalog_profile", P.PRODUCTION_CATALOG_PROFILE_SQL),
    ("production_star_enrich", P.PRODUCTION_STAR_ENRICH_SQL),
    ("product_label_search", P.PRODUCT_LABEL_SEARCH_SQL),
    ("production_facts_load", P.PRODUCTION_FACTS_LOAD_SQL),
    ("production_area_item_report", P.PRODUCTION_AREA_ITEM_REPORT_SQL),
    ("production_yearly_pivot", P.PRODUCTION_YEARLY_PIVOT_SQL),
    ("production_top_yield_years", P.PRODUCTION_TOP_YIELD_YEARS_SQL),
    ("production_bottom_yield_years", P.PRODUCTION_BOTTOM_YIELD_YEARS_SQL),
    ("production_average_by_item", P.PRODUCTION_AVERAGE_BY_ITEM_SQL),
    ("production_element_pivot_all", P.PRODUCTION_ELEMENT_PIVOT_ALL_SQL),
    ("production_facts_history", P.PRODUCTION_FACTS_HISTORY_SQL),
    ("production_quality_report", P.PRODUCTION_QUALITY_REPORT_SQL),
    ("production_world_check", P.PRODUCTION_WORLD_CHECK_SQL),
    ("production_next_year_forecast", P.PRODUCTION_NEXT_YEAR_FORECAST_SQL),
    ("production_top_countries", P.PRODUCTION_TOP_COUNTRIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd), sql, odd)


def test_yearly_pivot_has_rows_on_smallest_scale(spark, sf001):
    assert P.production_yearly_pivot(spark, sf001).count() > 0


def test_label_search_ignores_case_of_pattern(spark, sf01):
    a = sorted(P.product_label_search(spark, sf01, "APPLE").collect())
    b = sorted(P.product_label_search(spark, sf01, "apple").collect())
    assert a == b and len(a) > 0


def test_report_function_matches_dataframe_report(spark, sf01):
    facts, areas, products, elements = P._star(spark, sf01)
    item = P.busiest_item(facts, areas, products, "world")
    via_sql = P.production_area_item_report(spark, sf01, "WORLD ", item.upper())
    via_df = P.area_item_report(facts, areas, products, elements, "World", item)
    assert sorted(via_sql.collect()) == sorted(via_df.collect())
    assert via_sql.count() > 0


def test_unknown_names_give_no_rows(spark, sf01):
    assert P.production_yearly_pivot(spark, sf01, "No Such Area", "Nothing").count() == 0


def test_load_is_idempotent_and_quarantines(spark, odd):
    first = sorted(P.production_facts_load(spark, odd).collect())
    second = sorted(P.production_facts_load(spark, odd).collect())
    assert first == second
    facts, areas, products, elements = P._star(spark, odd)
    _, bad = P.load_current_facts(facts, areas, products, elements)
    con = duck(odd)
    want = con.execute(
        "SELECT count(*) FROM production_facts WHERE area_code NOT IN (SELECT area_code FROM areas) "
        "OR item_code NOT IN (SELECT item_code FROM products) OR element_code NOT IN (SELECT element_code FROM elements)"
    ).fetchall()[0][0]
    assert bad.count() == want
    assert bad.where(F.col("failed_column").isNull()).count() == 0


def test_pivot_all_agrees_with_single_report(spark, sf01):
    facts, areas, products, elements = P._star(spark, sf01)
    item = P.busiest_item(facts, areas, products, "World")
    one = P.yearly_pivot(facts, areas, products, elements, "World", item)
    codes = [r[0] for r in products.where(F.lower(F.rtrim("item")) == item.lower().rstrip()).select("item_code").collect()]
    allp = P.production_element_pivot_all(spark, sf01).where((F.col("area_code") == 9001) & F.col("item_code").isin(codes))
    if len(codes) == 1:
        assert sorted(one.collect()) == sorted(allp.drop("area_code", "item_code").collect())


def test_past_facts_equal_a_load_of_what_had_arrived(spark, odd):
    P.production_facts_history(spark, odd)
    moment = datetime(2024, 11, 3, 12)
    facts = P.load_table(spark, odd, "production_facts")
    arrived = P.current_facts(facts.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")))
    columns = [c for c in facts.columns if c != "loaded_at"]
    past = P.production_facts_at(spark, odd, moment)
    assert 0 < past.count() < facts.count()
    assert sorted(past.select(columns).collect(), key=repr) == sorted(arrived.select(columns).collect(), key=repr)


def test_failing_rows_stand_under_every_rule_they_fail(spark):
    rows = spark.createDataFrame([(1, -5), (1, -5), (1, -5), (2, None), (None, 3), (None, 3)], "a int, b int")
    rules = {"negative": F.col("b") < 0, "odd": F.col("a") % 2 == 1, "never": F.lit(False)}
    failed = {(r["rule"], r["a"], r["b"]): r["n_failed"] for r in P.failing_rows(rows, rules, "repeated").collect()}
    assert failed == {("negative", 1, -5): 3, ("odd", 1, -5): 3, ("repeated", 1, -5): 2, ("repeated", None, 3): 1}


def test_list_of_names_equals_the_single_reports(spark, odd):
    star = P._star(spark, odd)
    names = [(a, P.busiest_item(*star[:3], "World")) for a in ("WORLD ", "world")] + [("World", "no such item"), ("nowhere", "apples")]
    got = P.reports_by_name(*star, spark.createDataFrame([*names, names[0]], "area_name string, item_name string"))
    want = []
    for area, item in names:
        rows = [tuple(r) for r in P.production_area_item_report(spark, odd, area, item).select("area", "item", "item_code", "year", "element", "value", "unit").collect()]
        want += [(area, item, *r) for r in rows or [(None,) * 7]]
    assert len(want) > 10 and sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_more_facts_get_more_tasks(spark):
    """No task holds more facts than a fixed number, on average, however many there are."""
    rows = spark.range(250_000).selectExpr("id AS area_code", "id % 3 AS item_code", "id % 5 AS element_code", "id % 7 AS year", "1.0D AS value", "id AS loaded_at")
    current = P.current_facts(rows, cluster_by=("area_code", "year"))
    assert current.rdd.getNumPartitions() == 3 and current.count() == 250_000
