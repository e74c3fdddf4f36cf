"""Home listing jobs: ingest, group means, univariate profile, correlations,
least-squares models and scoring of new houses.

All jobs after the ingest read the *cleaned listings*: sale dates parsed,
descriptive text and coordinates dropped, price per square foot added.
Repeated listing rows are kept, as in the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.scalars import date_number, format_amount, parse_date
from tabstat.operators.aggregates import class_means, frequency_table, group_mean, group_mean_strict
from tabstat.operators.charts import box_stats, scatter_grid
from tabstat.operators.linear import coefficient_table, compare_fits, fit_summary_row, ols_fit, ols_top_correlated, score_linear
from tabstat.operators.nearby import PLACE, median, nearest_earlier
from tabstat.operators.ordering import exact_quantiles, running_mean
from tabstat.operators.stats import (
    correlate_with,
    every_column,
    extreme_values,
    location_tests,
    long_values,
    moments,
    normal_qq,
    normality_tests,
    quantiles_approx,
    quantiles_averaged,
)
from tabstat.session import stored, work_dir
from tabstat.sources.files import export_table, read_quoted_csv, save_table
from tabstat.sources.tables import load_table

PRICE_COLUMNS = ("lastsoldprice", "zestimate")
DROPPED_COLUMNS = ("address", "info", "z_address", "neighborhood", "latitude", "longitude")
CORRELATED_COLUMNS = (
    "bathrooms",
    "bedrooms",
    "totalrooms",
    "finishedsqft",
    "lastsolddate",
    "lastsoldprice",
    "yearbuilt",
    "zipcode",
    "price_per_square_foot",
)
MODEL_THREE = ("lastsoldprice", "finishedsqft", "bathrooms")
MODEL_FIVE = ("lastsoldprice", "finishedsqft", "bathrooms", "bedrooms", "yearbuilt")
LISTING_EXPORT = (
    "address string, info string, z_address string, bathrooms double, bedrooms double, finishedsqft double, lastsolddate string, "
    "lastsoldprice double, latitude double, longitude double, neighborhood string, totalrooms double, usecode string, "
    "yearbuilt double, zestimate double, zipcode int, zpid bigint"
)
PROFILE_PERCENTS = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)
CLEAN_COLUMNS = (
    "zpid", "bathrooms", "bedrooms", "finishedsqft", "lastsolddate", "lastsoldprice", "totalrooms", "usecode",
    "yearbuilt", "zestimate", "zipcode", "price_per_square_foot",
)


def clean_listings(raw: DataFrame) -> DataFrame:
    """Parse month/day/year sale dates (bad text gives NULL), drop unused
    descriptive columns and add price per square foot (NULL when either side
    is missing or the area is 0)."""
    out = raw.drop(*DROPPED_COLUMNS).withColumn("lastsolddate", parse_date("lastsolddate"))
    out = out.withColumn("price_per_square_foot", F.try_divide(F.col("lastsoldprice"), F.col("finishedsqft")))
    return out.select(*CLEAN_COLUMNS)


def load_listing_export(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Load a listing export from quoted, comma-separated text at ``path``.

    Sound records replace the table ``<store>/listings``, which is returned; empty
    text becomes NULL.  Damaged records (too many or too few fields, a number that is
    none) go to ``<store>/damaged`` with their original text."""
    records = stored(read_quoted_csv(spark, path, LISTING_EXPORT, damaged="record"))
    save_table(records.where(F.col("record").isNotNull()).select("record"), f"{store}/damaged")
    sound = records.where(F.col("record").isNull()).drop("record")
    texts = [f.name for f in sound.schema if f.dataType.typeName() == "string"]
    return save_table(sound.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}), f"{store}/listings")


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned listings read from ``folder``."""
    return clean_listings(load_table(spark, folder, "home_listings"))


def home_listings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned listings table, replacing any earlier one, and
    return it."""
    return save_table(listings(spark, folder), f"{work_dir(spark, 'home_listings_ingest', folder)}/cleaned_listings")


def home_price_by_zipcode(spark: SparkSession, folder: str) -> DataFrame:
    """Mean last sold price per zipcode, with a display copy such as
    ``1,234,567.80``."""
    means = group_mean(listings(spark, folder), ["zipcode"], "lastsoldprice", "avg_soldprice")
    return means.withColumn("avg_soldprice_text", format_amount("avg_soldprice", 2))


def home_price_by_use_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Mean last sold price per usecode, total rooms and bedrooms, listed by
    usecode, rooms descending and bedrooms."""
    means = group_mean(listings(spark, folder), ["usecode", "totalrooms", "bedrooms"], "lastsoldprice", "avg_soldprice", "n_rows")
    return means.orderBy(F.asc_nulls_first("usecode"), F.desc_nulls_last("totalrooms"), F.asc_nulls_first("bedrooms"))


def home_price_by_zipcode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Mean last sold price per zipcode, NULL when any price of the zipcode
    is missing (the running-sum rule)."""
    return group_mean_strict(listings(spark, folder), ["zipcode"], "lastsoldprice", "avg_soldprice", "n_rows").select(
        "zipcode", "n_rows", "avg_soldprice"
    )


def running_price_mean(clean: DataFrame) -> DataFrame:
    """Running count, sum and mean of last sold price within each zipcode in
    zpid order, with first and last row flags.  One missing price makes the
    running sum NULL from there on.  Zipcodes may be very uneven (one holds a
    tenth of all listings), so the running sums use balanced blocks."""
    rows = clean.select("zipcode", "zpid", "lastsoldprice")
    run = running_mean(rows, ["zipcode"], ["zpid", "lastsoldprice"], "lastsoldprice")
    return run.select("zipcode", "zpid", "lastsoldprice", "running_n", "running_sum", "running_mean", "is_first", "is_last")


def home_running_price_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, sum and mean of last sold price per zipcode in zpid order."""
    return running_price_mean(listings(spark, folder))


def market_report(clean: DataFrame) -> DataFrame:
    """Sales, median price and median price per square foot per zipcode and month,
    and the change against the same month a year earlier (NULL without sales then).
    A listing that occurs repeatedly is one sale."""
    sold = clean.where(F.col("lastsolddate").isNotNull() & F.col("lastsoldprice").isNotNull()).dropDuplicates(["zpid"])
    sold = sold.select("zipcode", F.trunc("lastsolddate", "month").alias("month"), "lastsoldprice", "price_per_square_foot")
    keys = ["zipcode", "month"]
    long = sold.unpivot(keys, ["lastsoldprice", "price_per_square_foot"], "measure", "value")
    medians = exact_quantiles(long, [*keys, "measure"], "value", [50], "averaged")
    price = F.col("measure") == "lastsoldprice"
    # Every sale has a price, so the prices' number is that of the sales.
    months = medians.groupBy(*keys).agg(
        F.max(F.when(price, F.col("n"))).alias("n_sales"),
        F.max(F.when(price, F.col("value"))).alias("median_price"),
        F.max(F.when(~price, F.col("value"))).alias("median_price_per_sqft"),
    )
    months = stored(months)
    year_before = months.select("zipcode", F.add_months("month", 12).alias("month"), F.col("median_price").alias("_before"))
    change = F.try_divide(F.col("median_price"), F.col("_before")) - 1
    return months.join(year_before, keys, "left").select(*keys, "n_sales", "median_price", "median_price_per_sqft", change.alias("price_change"))


def home_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and median prices per zipcode, compared with the year before."""
    return market_report(listings(spark, folder))


def home_class_means(spark: SparkSession, folder: str) -> DataFrame:
    """The averaging macro applied twice and stacked: price per square foot
    by zipcode, and zestimate by total rooms, each with a grand-total row."""
    clean = listings(spark, folder)
    return class_means(clean, "zipcode", "price_per_square_foot").unionByName(class_means(clean, "totalrooms", "zestimate"))


def home_bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per level of bathrooms, bedrooms, usecode and total rooms."""
    return frequency_table(listings(spark, folder), ["bathrooms", "bedrooms", "usecode", "totalrooms"])


def home_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the two prices under the averaging definition."""
    q = quantiles_averaged(listings(spark, folder), PRICE_COLUMNS, PROFILE_PERCENTS)
    return q.select("column_name", "pct", "value")


def home_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles 1 to 99 of the two prices within a rank error of n/1000,
    from a bounded-memory sketch (one pass, no sort)."""
    return quantiles_approx(listings(spark, folder), PRICE_COLUMNS, list(range(1, 100)), 0.001)


def home_price_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, sums, spread, sums of squares and sample shape statistics of the two prices."""
    return moments(listings(spark, folder), PRICE_COLUMNS)


def home_price_location_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Student's t (with two-sided p), sign and signed-rank statistics of the two prices against 0."""
    return location_tests(listings(spark, folder), PRICE_COLUMNS, 0.0)


def home_price_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Kolmogorov-Smirnov, Cramer-von Mises and Anderson-Darling statistics of the two prices."""
    return normality_tests(listings(spark, folder), PRICE_COLUMNS)


def home_price_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The five lowest and highest values of the two prices with their listing ids."""
    return extreme_values(listings(spark, folder), PRICE_COLUMNS, "zpid", 5)


def home_price_normal_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered prices against normal scores, thinned to 200 ranks per column."""
    return normal_qq(listings(spark, folder), PRICE_COLUMNS, 200)


def home_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Averaging quartiles, mean, whisker ends and outlier counts of the prices."""
    long = long_values(listings(spark, folder), PRICE_COLUMNS)
    boxes = box_stats(long, ["column_name"], "averaged").select(
        "column_name", "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "n_outliers_low", "n_outliers_high"
    )
    return every_column(boxes, PRICE_COLUMNS, ["n_outliers_low", "n_outliers_high"])


def _numeric_listings(clean: DataFrame) -> DataFrame:
    return clean.withColumn("lastsolddate", date_number("lastsolddate"))


def home_zestimate_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each listed column with zestimate, with n, p-value and
    rank by |r|; dates count as days since 1970-01-01."""
    return correlate_with(_numeric_listings(listings(spark, folder)), "zestimate", CORRELATED_COLUMNS)


def home_scatter_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """2-D bin counts (20 x 20) of each correlated column against zestimate."""
    return scatter_grid(_numeric_listings(listings(spark, folder)), CORRELATED_COLUMNS, "zestimate", 20)


def home_zestimate_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of zestimate on the five predictors, with standard
    errors, t and two-sided p."""
    fit = ols_fit(listings(spark, folder), "zestimate", MODEL_FIVE)
    return coefficient_table(spark, fit)


def home_zestimate_ols_compare(spark: SparkSession, folder: str) -> DataFrame:
    """The three- and five-predictor models by fit statistics, ranked by
    adjusted R²; each model drops only rows missing its own columns."""
    clean = listings(spark, folder)
    fits = {"three": ols_fit(clean, "zestimate", MODEL_THREE), "five": ols_fit(clean, "zestimate", MODEL_FIVE)}
    return compare_fits(spark, fits)


def home_zestimate_ols_top_correlated(spark: SparkSession, folder: str, sizes=(3, 5)) -> DataFrame:
    """Least-squares models of zestimate on the 3 and the 5 columns most
    correlated with it (by |r| among the correlated columns), compared by fit
    statistics and ranked by adjusted R squared."""
    clean = _numeric_listings(listings(spark, folder))
    order = [r["column_name"] for r in correlate_with(clean, "zestimate", CORRELATED_COLUMNS).where(F.col("r").isNotNull()).orderBy("rank_no").collect()]
    rows = []
    for k in sizes:
        chosen, fit = ols_top_correlated(clean, "zestimate", order, k)
        rows.append((f"top{k}", chosen, *fit_summary_row(f"top{k}", fit)[1:]))
    ranked = sorted(range(len(rows)), key=lambda i: (-(rows[i][5] if rows[i][5] is not None else -1e300), rows[i][0]))
    rank = {i: r + 1 for r, i in enumerate(ranked)}
    return spark.createDataFrame(
        [(*row, rank[i]) for i, row in enumerate(rows)],
        "model string, predictors array<string>, n bigint, p int, r2 double, adj_r2 double, residual_se double, f_value double, rank_no int",
    )


def score_new_houses(spark: SparkSession, clean: DataFrame, new_houses: DataFrame, store: str) -> DataFrame:
    """Fit the five-predictor model, store its coefficients as a table under
    ``store``, and score ``new_houses`` by column name; the predictions are
    exported under ``store`` as CSV and returned."""
    fit = ols_fit(clean, "zestimate", MODEL_FIVE)
    coefs = save_table(coefficient_table(spark, fit), f"{store}/coefficients")
    estimates = {r["term"]: r["estimate"] for r in coefs.select("term", "estimate").collect()}
    scored = score_linear(new_houses.select(*[F.col(c).cast("double") for c in ("yearbuilt", "bedrooms", "bathrooms", "finishedsqft", "lastsoldprice")]), estimates)
    export_table(scored, f"{store}/predictions", "csv")
    return scored


def home_zestimate_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates for the houses of ``new_houses``, under a model of the listings."""
    store = work_dir(spark, "home_zestimate_scoring", folder)
    return score_new_houses(spark, listings(spark, folder), load_table(spark, folder, "new_houses"), store)


def comparable_sales(raw: DataFrame, k: int = 5, days: int = 365) -> DataFrame:
    """Value every sale by the ``k`` nearest sales of the same use in the ``days`` days
    before it, as an appraiser does: its area times their median price per square foot.

    Copies of a listing count once; sales without a valid date, price or area are
    left out.  A sale without earlier ones has no value.  Later sales never change a row."""
    sold = F.datediff(parse_date("lastsolddate"), F.lit("1970-01-01").cast("date"))
    sales = raw.dropDuplicates(["zpid"]).select("zpid", F.col("usecode").alias("kind"), "latitude", "longitude", sold.alias("day"), "lastsoldprice", "finishedsqft")
    sales = stored(sales.where("day IS NOT NULL AND lastsoldprice > 0 AND finishedsqft > 0"))
    events = sales.select(F.col("zpid").alias("event_id"), *PLACE, (F.col("lastsoldprice") / F.col("finishedsqft")).alias("value"))
    valued = sales.join(nearest_earlier(events, k, days).hint("merge"), list(PLACE), "left")
    value = F.col("finishedsqft") * median(F.transform("nearest", lambda e: e["value"]))
    return valued.select(
        "zpid",
        F.coalesce(F.size("nearest"), F.lit(0)).alias("n_comparables"),
        F.array_max(F.transform("nearest", lambda e: e["metres"])).alias("farthest_m"),
        value.alias("comparable_value"),
        (F.col("lastsoldprice") / value).alias("price_ratio"),
    )


def home_comparable_sales(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Every sold house valued from its nearest comparable sales of the year before."""
    return comparable_sales(load_table(spark, folder, "home_listings"), k)


# --- reference SQL (DuckDB) ---------------------------------------------------

CLEAN_LISTINGS_CTE = """
clean AS (
  SELECT zpid, bathrooms, bedrooms, finishedsqft,
         COALESCE(try_strptime(lastsolddate, '%m/%d/%Y')::DATE, NULL) AS lastsolddate,
         lastsoldprice, totalrooms, usecode, yearbuilt, zestimate, zipcode,
         CASE WHEN finishedsqft <> 0 THEN lastsoldprice / finishedsqft END AS price_per_square_foot
  FROM home_listings
)"""

HOME_LISTINGS_INGEST_SQL = f"WITH {CLEAN_LISTINGS_CTE.strip()} SELECT * FROM clean"

HOME_PRICE_BY_ZIPCODE_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()}
SELECT zipcode, avg(lastsoldprice) AS avg_soldprice,
       CASE WHEN avg(lastsoldprice) IS NOT NULL THEN format('{{:,.2f}}', floor(avg(lastsoldprice) * 100 + 0.5) / 100) END AS avg_soldprice_text
FROM clean GROUP BY zipcode
"""

HOME_PRICE_BY_USE_ROOMS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()}
SELECT usecode, totalrooms, bedrooms, avg(lastsoldprice) AS avg_soldprice, count(*)::BIGINT AS n_rows
FROM clean GROUP BY usecode, totalrooms, bedrooms
"""

HOME_PRICE_BY_ZIPCODE_STRICT_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()}
SELECT zipcode, count(*)::BIGINT AS n_rows,
       CASE WHEN count(lastsoldprice) = count(*) THEN sum(lastsoldprice) / count(*) END AS avg_soldprice
FROM clean GROUP BY zipcode
"""

HOME_RUNNING_PRICE_MEAN_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
r AS (
  SELECT zipcode, zpid, lastsoldprice,
    count(*) OVER w AS running_n,
    sum(coalesce(lastsoldprice, 0)) OVER w AS s,
    count(*) FILTER (WHERE lastsoldprice IS NULL) OVER w AS nulls,
    count(*) OVER (PARTITION BY zipcode) AS size
  FROM clean
  WINDOW w AS (PARTITION BY zipcode ORDER BY zpid, lastsoldprice NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT zipcode, zpid, lastsoldprice, running_n::BIGINT AS running_n,
  CASE WHEN nulls = 0 THEN s END AS running_sum,
  CASE WHEN nulls = 0 THEN s / running_n END AS running_mean,
  running_n = 1 AS is_first, running_n = size AS is_last
FROM r
"""

HOME_CLASS_MEANS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()}
SELECT 'zipcode' AS category, 'price_per_square_foot' AS price, 1 AS row_type, zipcode::VARCHAR AS level,
       count(*)::BIGINT AS freq, avg(price_per_square_foot) AS avg_price
FROM clean WHERE zipcode IS NOT NULL GROUP BY zipcode
UNION ALL
SELECT 'zipcode', 'price_per_square_foot', 0, NULL, count(*)::BIGINT, avg(price_per_square_foot) FROM clean WHERE zipcode IS NOT NULL
UNION ALL
SELECT 'totalrooms', 'zestimate', 1, totalrooms::VARCHAR, count(*)::BIGINT, avg(zestimate)
FROM clean WHERE totalrooms IS NOT NULL GROUP BY totalrooms
UNION ALL
SELECT 'totalrooms', 'zestimate', 0, NULL, count(*)::BIGINT, avg(zestimate) FROM clean WHERE totalrooms IS NOT NULL
"""

HOME_BAR_COUNTS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()}
SELECT 'bathrooms' AS column_name, bathrooms::VARCHAR AS level, count(*)::BIGINT AS n FROM clean WHERE bathrooms IS NOT NULL GROUP BY 2
UNION ALL SELECT 'bedrooms', bedrooms::VARCHAR, count(*)::BIGINT FROM clean WHERE bedrooms IS NOT NULL GROUP BY 2
UNION ALL SELECT 'usecode', usecode, count(*)::BIGINT FROM clean WHERE usecode IS NOT NULL GROUP BY 2
UNION ALL SELECT 'totalrooms', totalrooms::VARCHAR, count(*)::BIGINT FROM clean WHERE totalrooms IS NOT NULL GROUP BY 2
"""

_PRICE_LONG = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
long AS (
  SELECT 'lastsoldprice' AS column_name, zpid, lastsoldprice AS value FROM clean WHERE lastsoldprice IS NOT NULL
  UNION ALL SELECT 'zestimate', zpid, zestimate FROM clean WHERE zestimate IS NOT NULL
),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS i,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long
)"""

HOME_PRICE_QUANTILES_SQL = _PRICE_LONG + """,
pcts AS (SELECT unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS pct),
wanted AS (
  SELECT DISTINCT column_name, n, pct,
    CASE WHEN (n * pct) % 100 = 0 THEN greatest((n * pct) // 100, 1) ELSE ceil(n * pct / 100.0) END AS lo,
    CASE WHEN (n * pct) % 100 = 0 THEN least((n * pct) // 100 + 1, n) ELSE ceil(n * pct / 100.0) END AS hi
  FROM (SELECT DISTINCT column_name, n FROM ranked), pcts
)
SELECT w.column_name, w.pct::DOUBLE AS pct, (a.value + b.value) / 2 AS value
FROM wanted w
JOIN ranked a ON a.column_name = w.column_name AND a.i = w.lo
JOIN ranked b ON b.column_name = w.column_name AND b.i = w.hi
"""

HOME_PRICE_EXTREMES_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
long AS (
  SELECT 'lastsoldprice' AS column_name, zpid, lastsoldprice AS value FROM clean WHERE lastsoldprice IS NOT NULL
  UNION ALL SELECT 'zestimate', zpid, zestimate FROM clean WHERE zestimate IS NOT NULL
),
r AS (
  SELECT column_name, zpid, value,
    row_number() OVER (PARTITION BY column_name ORDER BY value ASC, zpid ASC) AS lo_rank,
    row_number() OVER (PARTITION BY column_name ORDER BY value DESC, zpid ASC) AS hi_rank
  FROM long
)
SELECT column_name, 'lowest' AS side, lo_rank::INT AS rank_no, zpid, value FROM r WHERE lo_rank <= 5
UNION ALL
SELECT column_name, 'highest', hi_rank::INT, zpid, value FROM r WHERE hi_rank <= 5
"""

HOME_ZESTIMATE_CORRELATIONS_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
long AS (
  SELECT 'bathrooms' AS column_name, bathrooms AS x, zestimate AS y FROM clean
  UNION ALL SELECT 'bedrooms', bedrooms, zestimate FROM clean
  UNION ALL SELECT 'totalrooms', totalrooms, zestimate FROM clean
  UNION ALL SELECT 'finishedsqft', finishedsqft, zestimate FROM clean
  UNION ALL SELECT 'lastsolddate', date_diff('day', DATE '1970-01-01', lastsolddate)::DOUBLE, zestimate FROM clean
  UNION ALL SELECT 'lastsoldprice', lastsoldprice, zestimate FROM clean
  UNION ALL SELECT 'yearbuilt', yearbuilt, zestimate FROM clean
  UNION ALL SELECT 'zipcode', zipcode::DOUBLE, zestimate FROM clean
  UNION ALL SELECT 'price_per_square_foot', price_per_square_foot, zestimate FROM clean
),
g AS (
  SELECT column_name, count(*)::BIGINT AS n,
    CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
  FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY column_name
)
SELECT column_name, n, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name)::INT AS rank_no FROM g
"""

HOME_SCATTER_MATRIX_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
long AS (
  SELECT 'bathrooms' AS column_name, bathrooms AS x, zestimate AS y FROM clean
  UNION ALL SELECT 'bedrooms', bedrooms, zestimate FROM clean
  UNION ALL SELECT 'totalrooms', totalrooms, zestimate FROM clean
  UNION ALL SELECT 'finishedsqft', finishedsqft, zestimate FROM clean
  UNION ALL SELECT 'lastsolddate', date_diff('day', DATE '1970-01-01', lastsolddate)::DOUBLE, zestimate FROM clean
  UNION ALL SELECT 'lastsoldprice', lastsoldprice, zestimate FROM clean
  UNION ALL SELECT 'yearbuilt', yearbuilt, zestimate FROM clean
  UNION ALL SELECT 'zipcode', zipcode::DOUBLE, zestimate FROM clean
  UNION ALL SELECT 'price_per_square_foot', price_per_square_foot, zestimate FROM clean
),
p AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT column_name, min(x) xl, max(x) xh, min(y) yl, max(y) yh FROM p GROUP BY column_name),
b AS (
  SELECT p.column_name,
    CASE WHEN xh = xl THEN 1 ELSE least(greatest(floor((x - xl) / ((xh - xl) / 20.0)) + 1, 1), 20) END::INT AS x_bin,
    CASE WHEN yh = yl THEN 1 ELSE least(greatest(floor((y - yl) / ((yh - yl) / 20.0)) + 1, 1), 20) END::INT AS y_bin
  FROM p JOIN r USING (column_name)
)
SELECT column_name, x_bin, y_bin, count(*)::BIGINT AS n FROM b GROUP BY ALL
"""

_BOX = _PRICE_LONG + """,
wanted AS (
  SELECT DISTINCT column_name, n, pct,
    CASE WHEN (n * pct) % 100 = 0 THEN greatest((n * pct) // 100, 1) ELSE ceil(n * pct / 100.0) END AS lo,
    CASE WHEN (n * pct) % 100 = 0 THEN least((n * pct) // 100 + 1, n) ELSE ceil(n * pct / 100.0) END AS hi
  FROM (SELECT DISTINCT column_name, n FROM ranked), (SELECT unnest([25, 50, 75]) AS pct)
),
q AS (
  SELECT w.column_name, w.pct, (a.value + b.value) / 2 AS value
  FROM wanted w
  JOIN ranked a ON a.column_name = w.column_name AND a.i = w.lo
  JOIN ranked b ON b.column_name = w.column_name AND b.i = w.hi
),
qw AS (
  SELECT column_name, max(value) FILTER (WHERE pct = 25) AS q1, max(value) FILTER (WHERE pct = 50) AS median,
         max(value) FILTER (WHERE pct = 75) AS q3
  FROM q GROUP BY column_name
)
SELECT r.column_name, q1, median, q3, avg(r.value) AS mean,
  min(r.value) FILTER (WHERE r.value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(r.value) FILTER (WHERE r.value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE r.value < q1 - 1.5 * (q3 - q1))::BIGINT AS n_outliers_low,
  count(*) FILTER (WHERE r.value > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers_high
FROM ranked r JOIN qw USING (column_name)
GROUP BY r.column_name, q1, median, q3
"""
HOME_PRICE_BOX_STATS_SQL = _BOX


HOME_PRICE_MOMENTS_SQL = _BOX.split("SELECT r.column_name, q1, median")[0] + """
SELECT m.column_name, m.n, m.n_missing, m.total, m.mean, m.variance, m.std_dev, m.std_error, m.uss, m.css, m.cv,
       m.value_range, qw.q3 - qw.q1 AS iqr, m.skewness, m.kurtosis
FROM (
  SELECT column_name, count(value)::BIGINT AS n, count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_missing,
    sum(value) AS total, avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS std_dev,
    stddev_samp(value) / sqrt(count(value)) AS std_error, sum(value * value) AS uss,
    var_samp(value) * (count(value) - 1) AS css, 100 * stddev_samp(value) / avg(value) AS cv,
    max(value) - min(value) AS value_range, skewness(value) AS skewness, kurtosis(value) AS kurtosis
  FROM (SELECT 'lastsoldprice' AS column_name, lastsoldprice AS value FROM clean
        UNION ALL SELECT 'zestimate', zestimate FROM clean)
  GROUP BY column_name
) m LEFT JOIN qw USING (column_name)
"""

HOME_MARKET_REPORT_SQL = f"""
WITH {CLEAN_LISTINGS_CTE.strip()},
m AS (
  SELECT zipcode, date_trunc('month', lastsolddate)::DATE AS month, count(*)::BIGINT AS n_sales,
    median(lastsoldprice) AS median_price, median(price_per_square_foot) AS median_price_per_sqft
  FROM (SELECT DISTINCT * FROM clean) WHERE lastsolddate IS NOT NULL AND lastsoldprice IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.median_price / nullif(b.median_price, 0) - 1 AS price_change
FROM m LEFT JOIN m b ON b.zipcode = m.zipcode AND b.month = m.month - INTERVAL 12 MONTH
"""

HOME_COMPARABLE_SALES_SQL = """
WITH sales AS (
  SELECT DISTINCT zpid, usecode, latitude, longitude, try_strptime(lastsolddate, '%m/%d/%Y')::DATE AS sold, lastsoldprice AS price, finishedsqft AS area
  FROM home_listings WHERE try_strptime(lastsolddate, '%m/%d/%Y') IS NOT NULL AND lastsoldprice > 0 AND finishedsqft > 0
),
pairs AS (
  SELECT a.zpid, b.price / b.area AS per_foot, b.sold, b.zpid AS other, round(2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT AS metres
  FROM sales a JOIN sales b ON a.usecode = b.usecode AND b.sold BETWEEN a.sold - 365 AND a.sold - 1
),
best AS (
  SELECT zpid, count(*)::INT AS n, max(metres) AS farthest, median(per_foot) AS per_foot
  FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY zpid ORDER BY metres, sold DESC, other) <= 5) GROUP BY zpid
)
SELECT zpid, coalesce(n, 0) AS n_comparables, farthest AS farthest_m, area * per_foot AS comparable_value, price / (area * per_foot) AS price_ratio
FROM sales LEFT JOIN best USING (zpid)
"""
