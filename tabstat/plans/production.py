"""Production star jobs: profile, load, labelled reports, pivots and rankings.

The star is one large fact table (``production_facts``) and small code
tables.  Facts arrive with repeats and later revisions, so every report
reads *current facts*: per natural key (area, item, element, year) the row
with the greatest ``loaded_at``, repeats counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.operators.aggregates import group_mean_decimal, pivot_sum
from tabstat.operators.ordering import top_k, top_k_per_group
from tabstat.operators.relational import (
    check_codes,
    current_facts,
    fact_history,
    facts_as_of,
    failing_rows,
    normalized_label,
    search_labels,
    star_enrich,
)
from tabstat.session import stored, work_dir
from tabstat.sources.catalog import column_profile, table_cells, table_row_counts, table_samples
from tabstat.sources.files import save_table
from tabstat.sources.tables import ALL_TABLES, PRODUCTION_TABLES, load_table, load_tables

PIVOT_ELEMENTS = ("Area harvested", "Production", "Yield")
PIVOT_COLUMNS = ("area_harvested", "production", "yield")
DEFAULT_AREA = "World"


def _star(spark: SparkSession, folder: str):
    t = load_tables(spark, folder, ("production_facts", "areas", "products", "elements"))
    return t["production_facts"], t["areas"], t["products"], t["elements"]


# --- profile ---------------------------------------------------------------


def production_catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every table of the production star, in one result.  The
    ten-row preview of each table is stored beside it as a side output."""
    tables = load_tables(spark, folder, PRODUCTION_TABLES)
    save_table(table_samples(tables, 10), f"{work_dir(spark, 'production_catalog_profile', folder)}/preview")
    return table_row_counts(tables)


def production_catalog_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of every table of the production star, one row per
    cell, in ascending order of the tables' columns."""
    return table_cells(load_tables(spark, folder, PRODUCTION_TABLES), n)


def table_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Name, position, type and role of every column of every input table."""
    return column_profile(spark, load_tables(spark, folder, ALL_TABLES))


# --- load --------------------------------------------------------------------


def load_current_facts(facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw facts into (current facts with ``versions``, quarantine).

    A fact is bad when one of its codes has no row in its code table; the
    quarantine keeps the row and names the failing column.  Good rows are
    reduced to one current row per natural key.  The checked rows are written
    once and serve both.
    """
    codes = {
        "area_code": F.broadcast(areas.select("area_code")),
        "item_code": products.select("item_code"),
        "element_code": F.broadcast(elements.select("element_code")),
    }
    checked = stored(check_codes(facts, codes))
    bad = checked.where(F.col("failed_column").isNotNull())
    good = checked.where(F.col("failed_column").isNull()).drop("failed_column")
    return current_facts(good, with_versions=True), bad


def production_facts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw facts into a stored current-facts table and a quarantine table
    of rows with unknown codes; returns the current-facts table.  Rerunning on
    the same input replaces both tables with the same content."""
    facts, areas, products, elements = _star(spark, folder)
    current, bad = load_current_facts(facts, areas, products, elements)
    out = work_dir(spark, "production_facts_load", folder)
    save_table(bad, f"{out}/quarantine")
    return save_table(current, f"{out}/current_facts")


def production_facts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every revision of every fact with the period in which it was current,
    replacing an earlier table.  :func:`production_facts_at` reads it."""
    history = fact_history(load_table(spark, folder, "production_facts"))
    return save_table(history, f"{work_dir(spark, 'production_facts_history', folder)}/history")


def production_facts_at(spark: SparkSession, folder: str, moment) -> DataFrame:
    """The facts as they stood at ``moment``, from the stored history, so that a
    past report can be made again."""
    return facts_as_of(spark.read.parquet(f"{work_dir(spark, 'production_facts_history', folder)}/history"), moment)


def delivery_rules() -> dict[str, Column]:
    """What makes a delivered fact wrong, once its codes are looked up."""
    value, flag = F.col("value"), F.col("flag")
    return {
        "unknown_area": F.col("known_area").isNull(),
        "unknown_item": F.col("known_item").isNull(),
        "unknown_element": F.col("expected_unit").isNull(),
        "unknown_flag": flag.isNotNull() & F.col("known_flag").isNull(),
        "wrong_unit": F.col("unit") != F.col("expected_unit"),
        "missing_unflagged": value.isNull() & (flag.isNull() | (flag != "M")),
        "negative_value": value < 0,
    }


def production_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of every delivery rule and their share of all rows, from one pass
    over the facts.  The failing rows are stored beside it under the name of each
    rule they fail, for correction."""
    facts, areas, products, elements = _star(spark, folder)
    flags = load_table(spark, folder, "flags")
    known = (
        facts.join(F.broadcast(areas.select("area_code", F.lit(True).alias("known_area"))), "area_code", "left")
        .join(products.select("item_code", F.lit(True).alias("known_item")), "item_code", "left")
        .join(F.broadcast(elements.select("element_code", F.col("unit").alias("expected_unit"))), "element_code", "left")
        .join(F.broadcast(flags.select("flag", F.lit(True).alias("known_flag"))), "flag", "left")
    )
    rules = delivery_rules()
    out = work_dir(spark, "production_quality_report", folder)
    failed = save_table(failing_rows(known, rules, "repeated_row").select("rule", "n_failed", *facts.columns), f"{out}/failing_rows")
    names = spark.createDataFrame([(rule,) for rule in (*rules, "repeated_row")], "rule string")
    counts = names.join(failed.groupBy("rule").agg(F.sum("n_failed").alias("n_failed")), "rule", "left").fillna(0, ["n_failed"])
    rows = facts.agg(F.count(F.lit(1)).alias("n_rows"))
    shared = counts.join(F.broadcast(rows))  # one row
    return shared.select("rule", "n_failed", F.try_divide(F.col("n_failed").cast("double"), F.col("n_rows").cast("double")).alias("share_failed"))


# --- labelled reports -------------------------------------------------------


def production_star_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact (repeats and revisions included) with its area, item and
    element labels; facts with unknown codes keep NULL labels."""
    facts, areas, products, elements = _star(spark, folder)
    out = star_enrich(facts, areas, products, elements)
    return out.select(
        "area_code", "area", "item_code", "item", "element_code", "element", "year", "unit", "value", "flag", "loaded_at"
    )


def product_label_search(spark: SparkSession, folder: str, pattern: str = "apple") -> DataFrame:
    """Codes of products and areas whose label contains ``pattern``, ignoring
    letter case."""
    products = load_table(spark, folder, "products")
    areas = load_table(spark, folder, "areas")
    items = search_labels(products, "item", pattern).select(
        F.lit("item").alias("kind"), F.col("item_code").cast("bigint").alias("code"), F.col("item").alias("label")
    )
    places = search_labels(areas, "area", pattern).select(
        F.lit("area").alias("kind"), F.col("area_code").cast("bigint").alias("code"), F.col("area").alias("label")
    )
    return items.unionByName(places)


def busiest_item(facts: DataFrame, areas: DataFrame, products: DataFrame, area: str) -> str | None:
    """The item label with the most current facts in ``area`` (ties to the
    smallest label): the default item of a report when none is named."""
    codes = [r[0] for r in areas.where(normalized_label("area") == normalized_label(F.lit(area))).select("area_code").distinct().collect()]
    in_area = facts.where(F.col("area_code").isin(codes)).select("area_code", "item_code", "element_code", "year", "loaded_at")
    cur = current_facts(in_area)
    counts = cur.join(products.select("item_code", "item"), "item_code").groupBy("item").count()
    row = counts.orderBy(F.desc("count"), F.asc("item")).select("item").first()
    return row[0] if row else None


def area_item_facts(
    facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame, area: str, item: str, payload=("unit", "value", "flag")
) -> DataFrame:
    """Current facts of the areas and items whose labels match the names,
    labelled.  The matching codes (a handful: one label rarely has more than
    a few codes) are read first and applied as ``IN`` filters, which reach
    the Parquet scan as pushed filters before the revision aggregation."""
    a = areas.where(normalized_label("area") == normalized_label(F.lit(area))).select("area_code", "area")
    p = products.where(normalized_label("item") == normalized_label(F.lit(item))).select("item_code", "item")
    area_codes = [r[0] for r in a.select("area_code").distinct().collect()]
    item_codes = [r[0] for r in p.select("item_code").distinct().collect()]
    matching = facts.where(F.col("area_code").isin(area_codes) & F.col("item_code").isin(item_codes))
    cur = current_facts(matching.select("area_code", "item_code", "element_code", "year", *payload, "loaded_at"))
    return cur.join(F.broadcast(a), "area_code").join(p, "item_code").join(
        F.broadcast(elements.select("element_code", "element")), "element_code", "left"
    )


def area_item_report(facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame, area: str, item: str) -> DataFrame:
    """Labelled yearly report for one area name and one item name: each
    labelled element's current value and unit per year."""
    rows = area_item_facts(facts, areas, products, elements, area, item).where(F.col("element").isNotNull())
    return rows.select("area", "item", "item_code", "year", "element", "value", "unit")


AREA_ITEM_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION select_area_and_item(area_name STRING, item_name STRING)
RETURNS TABLE (area STRING, item STRING, item_code BIGINT, year INT, element STRING, value DECIMAL(18,2), unit STRING)
RETURN
  SELECT a.area, p.item, f.item_code, f.year, e.element, max_by(f.value, f.loaded_at), max_by(f.unit, f.loaded_at)
  FROM tabstat_facts f
  JOIN tabstat_areas a ON a.area_code = f.area_code
  JOIN tabstat_products p ON p.item_code = f.item_code
  JOIN tabstat_elements e ON e.element_code = f.element_code
  WHERE lower(rtrim(a.area)) = lower(rtrim(area_name))
    AND lower(rtrim(p.item)) = lower(rtrim(item_name))
  GROUP BY f.area_code, f.item_code, f.element_code, f.year, a.area, p.item, e.element
"""


def register_area_item_function(spark: SparkSession, facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame) -> None:
    """Register ``select_area_and_item(area, item)`` as a SQL table function.
    Facts are joined to the matching codes first; only what is left is
    reduced to its latest revision."""
    facts.createOrReplaceTempView("tabstat_facts")
    areas.createOrReplaceTempView("tabstat_areas")
    products.createOrReplaceTempView("tabstat_products")
    elements.createOrReplaceTempView("tabstat_elements")
    spark.sql(AREA_ITEM_FUNCTION_SQL)


def production_area_item_report(spark: SparkSession, folder: str, area: str = DEFAULT_AREA, item: str | None = None) -> DataFrame:
    """The labelled yearly report through the reusable SQL table function.
    Without an item name, the area's busiest item is reported."""
    facts, areas, products, elements = _star(spark, folder)
    item = item if item is not None else busiest_item(facts, areas, products, area)
    register_area_item_function(spark, facts, areas, products, elements)
    return spark.sql("SELECT * FROM select_area_and_item(:area, :item)", args={"area": area, "item": item or ""})


def reports_by_name(facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame, requests: DataFrame) -> DataFrame:
    """The labelled yearly report of every ``requests(area_name, item_name)``.

    A request without data gives one row of NULLs, and one listed twice is answered
    once.  Names match as in the single report.  The requests are joined to the
    codes they name and these to the current facts, so the facts are read once for
    the whole list."""
    asked = requests.select("area_name", "item_name").distinct()
    current = current_facts(facts.select("area_code", "item_code", "element_code", "year", "unit", "value", "loaded_at"))
    current = current.join(F.broadcast(elements.select("element_code", "element")), "element_code")
    places = F.broadcast(areas.select("area_code", "area", normalized_label("area").alias("_area")))
    items = products.select("item_code", "item", normalized_label("item").alias("_item"))
    named = asked.withColumns({"_area": normalized_label("area_name"), "_item": normalized_label("item_name")})
    report = current.join(places, "area_code").join(items, "item_code")
    return named.join(report, ["_area", "_item"], "left").select(
        "area_name", "item_name", "area", "item", "item_code", "year", "element", "value", "unit"
    )


def production_top_countries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` countries that produce most of each item in each year, with their
    share of all countries' production.  Aggregates such as World do not count."""
    facts, areas, _, elements = _star(spark, folder)
    produced = F.broadcast(elements.where(F.col("element") == "Production").select("element_code"))
    countries = F.broadcast(areas.where(F.col("m49_code").isNotNull()).select("area_code", "area"))
    rows = facts.select("area_code", "item_code", "element_code", "year", "value", "loaded_at").join(produced, "element_code", "left_semi")
    current = current_facts(rows.join(countries, "area_code", "left_semi")).where(F.col("value").isNotNull())
    each = current.groupBy("item_code", "year", "area_code").agg(F.sum("value").cast("decimal(28,2)").alias("production"))
    totals = each.groupBy("item_code", "year").agg(F.sum("production").alias("total"))
    best = top_k_per_group(each, ["item_code", "year"], [F.desc("production"), F.asc("area_code")], k)
    share = F.try_divide(F.col("production").cast("double"), F.col("total").cast("double"))
    return best.join(totals, ["item_code", "year"]).join(countries, "area_code").select(
        "item_code", "year", "rank_no", "area_code", "area", "production", share.alias("share")
    )


def production_world_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every published World figure beside the sum of the countries' own figures,
    to find totals that do not add up.  Yields cannot be summed and are left out."""
    facts, areas, _, elements = _star(spark, folder)
    world = F.col("area") == DEFAULT_AREA
    sides = areas.where(world | F.col("m49_code").isNotNull()).select("area_code", world.alias("world"))
    summable = F.broadcast(elements.where(F.col("element") != "Yield").select("element_code", "element"))
    current = current_facts(facts.select("area_code", "item_code", "element_code", "year", "value", "loaded_at"))
    rows = current.join(F.broadcast(sides), "area_code").join(summable, "element_code")
    value, own = F.col("value"), ~F.col("world")
    sums = rows.groupBy("item_code", "element_code", "element", "year").agg(
        F.sum(F.when(F.col("world"), value)).alias("world_value"),
        F.sum(F.when(own, value)).alias("countries_value"),
        F.count_if(own & value.isNotNull()).alias("n_countries"),
        F.count_if(own & value.isNull()).alias("n_missing"),
    )
    money = "decimal(28,2)"
    return sums.select(
        "item_code", "element_code", "element", "year", F.col("world_value").cast(money), F.col("countries_value").cast(money),
        "n_countries", "n_missing", (F.col("countries_value") - F.col("world_value")).cast(money).alias("difference"),
    )


def _line_at(x: Column, kept: Column, at: Column) -> Column:
    """Value at ``at`` of the least-squares line of ``value`` on ``x`` through the ``kept`` rows; NULL below two."""
    xs, ys = F.when(kept, x), F.when(kept, F.col("value").cast("double"))
    line = F.regr_intercept(ys, xs) + F.regr_slope(ys, xs) * at
    return F.when(F.count(xs) > 1, line)


def production_next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's production of every item in every area on the straight line
    through its past, and the latest known year on the line through the years before,
    as a test of the method."""
    facts, _, _, elements = _star(spark, folder)
    produced = F.broadcast(elements.where(F.col("element") == "Production").select("element_code"))
    rows = facts.select("area_code", "item_code", "element_code", "year", "value", "loaded_at").join(produced, "element_code", "left_semi")
    keys = ["area_code", "item_code"]
    # A pair has one row per year, so its years fit in one window.
    years = current_facts(rows, cluster_by=keys).where(F.col("value").isNotNull()).groupBy(*keys, "year").agg(F.sum("value").alias("value"))
    since = F.col("year") - F.max("year").over(Window.partitionBy(*keys))  # small numbers keep the sums exact
    dated = years.withColumn("since", since.cast("double"))
    return dated.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").cast("decimal(28,2)").alias("last_value"),
        _line_at(F.col("since"), F.col("since") < 0, F.lit(0.0)).alias("last_forecast"),
        _line_at(F.col("since"), F.lit(True), F.lit(1.0)).alias("next_forecast"),
    )


def yearly_pivot(facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame, area: str, item: str) -> DataFrame:
    """One row per year with the three elements side by side, summed over
    all matching item codes."""
    rows = area_item_facts(facts, areas, products, elements, area, item, payload=("value",))
    return pivot_sum(rows, ["year"], "element", PIVOT_ELEMENTS, "value", PIVOT_COLUMNS)


def production_yearly_pivot(spark: SparkSession, folder: str, area: str = DEFAULT_AREA, item: str | None = None) -> DataFrame:
    """Flagship report: for one area and item name, one row per year with
    Area harvested, Production and Yield side by side."""
    facts, areas, products, elements = _star(spark, folder)
    item = item if item is not None else busiest_item(facts, areas, products, area)
    return yearly_pivot(facts, areas, products, elements, area, item or "")


# --- rankings and averages --------------------------------------------------


def _yield_codes(facts: DataFrame, elements: DataFrame, area_code: int | None, item_code: int | None) -> tuple[int, int]:
    """The codes given; World for a missing area, and for a missing item the
    area's one with the most Yield facts (ties to the smallest code)."""
    area_code = 9001 if area_code is None else area_code
    if item_code is not None:
        return area_code, item_code
    yield_codes = F.broadcast(elements.where(F.col("element") == "Yield").select("element_code"))
    rows = facts.where(F.col("area_code") == area_code).join(yield_codes, "element_code", "left_semi")
    row = rows.groupBy("item_code").count().orderBy(F.desc("count"), "item_code").first()
    return area_code, (row[0] if row else -1)


def yield_years(facts: DataFrame, elements: DataFrame, area_code: int, item_code: int) -> DataFrame:
    """Current Yield facts of one area code and item code."""
    sel = facts.where((F.col("area_code") == area_code) & (F.col("item_code") == item_code))
    yield_codes = F.broadcast(elements.where(F.col("element") == "Yield").select("element_code"))
    return current_facts(sel).join(yield_codes, "element_code", "left_semi")


def production_top_yield_years(spark: SparkSession, folder: str, area_code: int | None = None, item_code: int | None = None, k: int = 5) -> DataFrame:
    """The k years with the highest Yield; NULL values rank last and ties go
    to the earlier year."""
    facts = load_table(spark, folder, "production_facts")
    elements = load_table(spark, folder, "elements")
    area_code, item_code = _yield_codes(facts, elements, area_code, item_code)
    rows = yield_years(facts, elements, area_code, item_code)
    top = top_k(rows, [F.col("value").desc_nulls_last(), F.col("year").asc()], k)
    return top.select("rank_no", "year", "value", "unit")


def production_bottom_yield_years(spark: SparkSession, folder: str, area_code: int | None = None, item_code: int | None = None, k: int = 5) -> DataFrame:
    """The k years with the lowest Yield; a missing value sorts lowest, so
    NULL values come first; ties go to the earlier year."""
    facts = load_table(spark, folder, "production_facts")
    elements = load_table(spark, folder, "elements")
    area_code, item_code = _yield_codes(facts, elements, area_code, item_code)
    rows = yield_years(facts, elements, area_code, item_code)
    top = top_k(rows, [F.col("value").asc_nulls_first(), F.col("year").asc()], k)
    return top.select("rank_no", "year", "value", "unit")


def production_lowest_harvest_years(spark: SparkSession, folder: str, area_code: int | None = None, item_code: int | None = None, k: int = 5) -> DataFrame:
    """For each area and item, the k years with the lowest Area harvested.  A
    code given narrows the report to it.  A missing value sorts lowest; ties go
    to the earlier year, then to the lower element code."""
    facts, areas, products, elements = _star(spark, folder)
    for name, code in (("area_code", area_code), ("item_code", item_code)):
        facts = facts if code is None else facts.where(F.col(name) == code)
    harvested = F.broadcast(elements.where(F.col("element") == "Area harvested").select("element_code"))
    current = current_facts(facts.join(harvested, "element_code", "left_semi"))
    lowest = top_k_per_group(current, ["area_code", "item_code"], [F.col("value").asc_nulls_first(), "year", "element_code"], k)
    return star_enrich(lowest, areas, products, elements).select("area_code", "area", "item_code", "item", "rank_no", "year", "value", "unit")


def production_average_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current value per area, item, element and unit over the whole
    star, as a two-place decimal, with labels (NULL for unknown codes)."""
    facts, areas, products, elements = _star(spark, folder)
    cur = current_facts(facts.select("area_code", "item_code", "element_code", "year", "unit", "value", "loaded_at"))
    means = group_mean_decimal(cur, ["area_code", "item_code", "element_code", "unit"], "value")
    labelled = star_enrich(means, areas, products, elements)
    return labelled.select("area_code", "area", "item_code", "item", "element_code", "element", "unit", "avg_value", "n_values")


def production_element_pivot_all(spark: SparkSession, folder: str) -> DataFrame:
    """One row per area, item and year with the three elements side by side,
    over every combination.  The revision aggregation and the pivot share one
    shuffle: facts are clustered by (area, item, year) once."""
    facts = load_table(spark, folder, "production_facts")
    elements = load_table(spark, folder, "elements")
    cur = current_facts(
        facts.select("area_code", "item_code", "element_code", "year", "value", "loaded_at"),
        cluster_by=("area_code", "item_code", "year"),
    )
    rows = cur.join(F.broadcast(elements.select("element_code", "element")), "element_code", "left")
    return pivot_sum(rows, ["area_code", "item_code", "year"], "element", PIVOT_ELEMENTS, "value", PIVOT_COLUMNS)


# --- reference SQL (DuckDB) ---------------------------------------------------

CURRENT_FACTS_CTE = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM production_facts)
  QUALIFY row_number() OVER (PARTITION BY area_code, item_code, element_code, year ORDER BY loaded_at DESC) = 1
)"""

PRODUCTION_CATALOG_PROFILE_SQL = """
SELECT 'production_facts' AS table_name, count(*)::BIGINT AS records FROM production_facts
UNION ALL SELECT 'areas', count(*)::BIGINT FROM areas
UNION ALL SELECT 'products', count(*)::BIGINT FROM products
UNION ALL SELECT 'elements', count(*)::BIGINT FROM elements
UNION ALL SELECT 'flags', count(*)::BIGINT FROM flags
"""

PRODUCTION_STAR_ENRICH_SQL = """
SELECT f.area_code, a.area, f.item_code, p.item, f.element_code, e.element, f.year, f.unit, f.value, f.flag, f.loaded_at
FROM production_facts f
LEFT JOIN areas a ON a.area_code = f.area_code
LEFT JOIN products p ON p.item_code = f.item_code
LEFT JOIN elements e ON e.element_code = f.element_code
"""

PRODUCT_LABEL_SEARCH_SQL = """
SELECT 'item' AS kind, item_code::BIGINT AS code, item AS label FROM products WHERE contains(lower(item), 'apple')
UNION ALL
SELECT 'area', area_code::BIGINT, area FROM areas WHERE contains(lower(area), 'apple')
"""

PRODUCTION_FACTS_LOAD_SQL = f"""
WITH good AS (
  SELECT DISTINCT f.* FROM production_facts f
  WHERE f.area_code IN (SELECT area_code FROM areas)
    AND f.item_code IN (SELECT item_code FROM products)
    AND f.element_code IN (SELECT element_code FROM elements)
), ranked AS (
  SELECT *, count(DISTINCT loaded_at) OVER (PARTITION BY area_code, item_code, element_code, year)::INT AS versions,
         row_number() OVER (PARTITION BY area_code, item_code, element_code, year ORDER BY loaded_at DESC) AS rn
  FROM good
)
SELECT area_code, item_code, element_code, year, unit, value, flag, loaded_at, versions FROM ranked WHERE rn = 1
"""

_BUSIEST_ITEM = f"""
WITH {CURRENT_FACTS_CTE.strip()},
pick AS (
  SELECT p.item FROM cur JOIN areas a ON a.area_code = cur.area_code JOIN products p ON p.item_code = cur.item_code
  WHERE lower(rtrim(a.area)) = 'world'
  GROUP BY p.item ORDER BY count(*) DESC, p.item LIMIT 1
),
m AS (
  SELECT cur.*, a.area, p.item, e.element
  FROM cur JOIN areas a ON a.area_code = cur.area_code JOIN products p ON p.item_code = cur.item_code
  LEFT JOIN elements e ON e.element_code = cur.element_code
  WHERE lower(rtrim(a.area)) = 'world' AND lower(rtrim(p.item)) = (SELECT lower(rtrim(item)) FROM pick)
)"""

PRODUCTION_AREA_ITEM_REPORT_SQL = _BUSIEST_ITEM + """
SELECT area, item, item_code, year, element, value, unit FROM m WHERE element IS NOT NULL
"""

PRODUCTION_YEARLY_PIVOT_SQL = _BUSIEST_ITEM + """
SELECT year,
  CAST(sum(value) FILTER (WHERE element = 'Area harvested') AS DECIMAL(28,2)) AS area_harvested,
  CAST(sum(value) FILTER (WHERE element = 'Production') AS DECIMAL(28,2)) AS production,
  CAST(sum(value) FILTER (WHERE element = 'Yield') AS DECIMAL(28,2)) AS yield
FROM m GROUP BY year
"""

_YIELD_PICK = f"""
WITH {CURRENT_FACTS_CTE.strip()},
pick AS (
  SELECT item_code FROM production_facts
  WHERE area_code = 9001 AND element_code IN (SELECT element_code FROM elements WHERE element = 'Yield')
  GROUP BY item_code ORDER BY count(*) DESC, item_code LIMIT 1
),
y AS (
  SELECT cur.* FROM cur
  WHERE area_code = 9001 AND item_code = (SELECT item_code FROM pick)
    AND element_code IN (SELECT element_code FROM elements WHERE element = 'Yield')
)"""

PRODUCTION_TOP_YIELD_YEARS_SQL = _YIELD_PICK + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, year ASC)::INT AS rank_no, year, value, unit FROM y
) WHERE rank_no <= 5
"""

PRODUCTION_BOTTOM_YIELD_YEARS_SQL = _YIELD_PICK + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY value ASC NULLS FIRST, year ASC)::INT AS rank_no, year, value, unit FROM y
) WHERE rank_no <= 5
"""

PRODUCTION_AVERAGE_BY_ITEM_SQL = f"""
WITH {CURRENT_FACTS_CTE.strip()},
g AS (
  SELECT area_code, item_code, element_code, unit,
         CAST(round(avg(value), 2) AS DECIMAL(15,2)) AS avg_value, count(value)::BIGINT AS n_values
  FROM cur GROUP BY area_code, item_code, element_code, unit
)
SELECT g.area_code, a.area, g.item_code, p.item, g.element_code, e.element, g.unit, g.avg_value, g.n_values
FROM g LEFT JOIN areas a ON a.area_code = g.area_code
LEFT JOIN products p ON p.item_code = g.item_code
LEFT JOIN elements e ON e.element_code = g.element_code
"""

PRODUCTION_ELEMENT_PIVOT_ALL_SQL = f"""
WITH {CURRENT_FACTS_CTE.strip()}
SELECT cur.area_code, cur.item_code, cur.year,
  CAST(sum(value) FILTER (WHERE e.element = 'Area harvested') AS DECIMAL(28,2)) AS area_harvested,
  CAST(sum(value) FILTER (WHERE e.element = 'Production') AS DECIMAL(28,2)) AS production,
  CAST(sum(value) FILTER (WHERE e.element = 'Yield') AS DECIMAL(28,2)) AS yield
FROM cur LEFT JOIN elements e ON e.element_code = cur.element_code
GROUP BY cur.area_code, cur.item_code, cur.year
"""

PRODUCTION_FACTS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM production_facts)
SELECT area_code, item_code, element_code, year, (row_number() OVER w)::INT AS version_no, unit, value, flag,
  loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY area_code, item_code, element_code, year ORDER BY loaded_at)
"""

_FAILURES = {
    "unknown_area": "area_code NOT IN (SELECT area_code FROM areas)",
    "unknown_item": "item_code NOT IN (SELECT item_code FROM products)",
    "unknown_element": "element_code NOT IN (SELECT element_code FROM elements)",
    "unknown_flag": "flag NOT IN (SELECT flag FROM flags)",
    "wrong_unit": "EXISTS (FROM elements e WHERE e.element_code = f.element_code AND e.unit <> f.unit)",
    "missing_unflagged": "value IS NULL AND flag IS DISTINCT FROM 'M'",
    "negative_value": "value < 0",
}

PRODUCTION_QUALITY_REPORT_SQL = "SELECT rule, n_failed, n_failed / nullif((SELECT count(*) FROM production_facts), 0) AS share_failed FROM (" + " UNION ALL ".join(
    [f"SELECT '{rule}' AS rule, count(*)::BIGINT AS n_failed FROM production_facts f WHERE {failure}" for rule, failure in _FAILURES.items()]
    + ["SELECT 'repeated_row', (SELECT count(*) FROM production_facts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM production_facts))"]
) + ")"

PRODUCTION_TOP_COUNTRIES_SQL = f"""
WITH {CURRENT_FACTS_CTE.strip()},
p AS (
  SELECT item_code, year, a.area_code, a.area, sum(value)::DECIMAL(28,2) AS production
  FROM cur JOIN areas a USING (area_code) JOIN elements e USING (element_code)
  WHERE e.element = 'Production' AND a.m49_code IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT item_code, year, row_number() OVER (w ORDER BY production DESC, area_code)::INT AS rank_no, area_code, area, production,
  production::DOUBLE / nullif(sum(production) OVER w, 0)::DOUBLE AS share
FROM p WINDOW w AS (PARTITION BY item_code, year) QUALIFY rank_no <= 5
"""

PRODUCTION_WORLD_CHECK_SQL = f"""
WITH {CURRENT_FACTS_CTE.strip()},
s AS (
  SELECT item_code, element_code, element, year,
    sum(value) FILTER (WHERE area = 'World') AS world_value, sum(value) FILTER (WHERE area <> 'World') AS countries_value,
    count(value) FILTER (WHERE area <> 'World') AS n_countries, count(*) FILTER (WHERE area <> 'World' AND value IS NULL) AS n_missing
  FROM cur JOIN areas USING (area_code) JOIN elements USING (element_code)
  WHERE element <> 'Yield' AND (area = 'World' OR m49_code IS NOT NULL) GROUP BY ALL
)
SELECT *, countries_value - world_value AS difference FROM s
"""

PRODUCTION_NEXT_YEAR_FORECAST_SQL = f"""
WITH {CURRENT_FACTS_CTE.strip()},
y AS (
  SELECT area_code, item_code, year, sum(value) AS value FROM cur JOIN elements USING (element_code)
  WHERE element = 'Production' AND value IS NOT NULL GROUP BY ALL
),
d AS (SELECT *, year - max(year) OVER (PARTITION BY area_code, item_code) AS since FROM y)
SELECT area_code, item_code, count(*)::INT AS n_years, max(year) AS last_year, arg_max(value, year) AS last_value,
  CASE WHEN count(*) > 2 THEN regr_intercept(value::DOUBLE, since) FILTER (WHERE since < 0) END AS last_forecast,
  CASE WHEN count(*) > 1 THEN regr_intercept(value::DOUBLE, since) + regr_slope(value::DOUBLE, since) END AS next_forecast
FROM d GROUP BY area_code, item_code
"""
