"""Streaming and incremental jobs over the workload tables.

* ``production_facts_daily_append`` - day-by-day appends of raw facts.
* ``production_facts_stream_merge`` - streaming upsert of current facts.
* ``price_stream_latest`` - streaming latest compounded price per series.
* ``motor_hot_spells`` - streaming record of unbroken runs of hot readings.

Inputs are read as file streams (``maxFilesPerTrigger`` bounds each
micro-batch), so the same code takes new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions.scalars import round_half_even
from tabstat.operators.relational import NATURAL_KEY, check_codes
from tabstat.operators.series import clean_returns
from tabstat.session import work_dir
from tabstat.sources.tables import load_table
from tabstat.streaming.loads import UpdateLog, append_by_day, batch_partition, run_stream

SERIES_KEY = ("series_id", "scenario")
FILES_PER_BATCH = 1000
BLOCK_READINGS = 100_000  # reading ids per block: what a late reading makes anew


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH, schema=None) -> DataFrame:
    """A table's Parquet files as a stream: those named ``<table>*.parquet`` in
    ``folder`` and all part files of folders so named.  The schema is read from
    ``<table>.parquet`` unless given."""
    schema = schema or load_table(spark, folder, table).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )


def production_facts_daily_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each load day's raw facts to a stored table exactly once; the
    stored table (all days) is returned."""
    facts = load_table(spark, folder, "production_facts")
    out = work_dir(spark, "production_facts_daily_append", folder)
    return append_by_day(facts, f"{out}/facts", f"{out}/appended_days")


def merge_facts_stream(
    stream: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame, store: str, compact_every: int = 20
) -> None:
    """Upsert a stream of raw facts into the update log under ``store``: rows
    with unknown codes go to ``quarantine``, and each micro-batch logs the
    newest row of each natural key it carries."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_codes(
            batch,
            {
                "area_code": F.broadcast(areas.select("area_code")),
                "item_code": products.select("item_code"),
                "element_code": F.broadcast(elements.select("element_code")),
            },
        ).persist()
        try:
            bad = checked.where(F.col("failed_column").isNotNull())
            bad.write.mode("overwrite").parquet(batch_partition(f"{store}/quarantine", batch_id))
            good = checked.where(F.col("failed_column").isNull()).drop("failed_column")
            facts_log(batch.sparkSession, store, compact_every).write(good, batch_id)
        finally:
            checked.unpersist()

    run_stream(stream, handle, f"{store}/checkpoint")


def facts_log(spark: SparkSession, store: str, compact_every: int = 20) -> UpdateLog:
    """The current-facts update log under ``store`` (newest by loaded_at)."""
    return UpdateLog(spark, store, NATURAL_KEY, "loaded_at", compact_every)


def current_from_log(spark: SparkSession, store: str) -> DataFrame | None:
    """Current facts: the newest row per natural key over the update log."""
    return facts_log(spark, store).current()


def production_facts_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw facts and upsert current facts by natural key; the
    current table is returned.  Progress survives stops and restarts."""
    facts = load_table(spark, folder, "production_facts")
    store = work_dir(spark, "production_facts_stream_merge", folder)
    merge_facts_stream(
        file_stream(spark, folder, "production_facts"),
        load_table(spark, folder, "areas"),
        load_table(spark, folder, "products"),
        load_table(spark, folder, "elements"),
        store,
    )
    cur = current_from_log(spark, store)
    if cur is None:
        cur = facts.limit(0)
    return cur.select(*NATURAL_KEY, "unit", "value", "flag", "loaded_at")


def prices_log(spark: SparkSession, store: str, compact_every: int = 20) -> UpdateLog:
    """The latest-price update log under ``store``; a series' state only grows,
    so its newest row is the one with the most steps received."""
    return UpdateLog(spark, f"{store}/latest", SERIES_KEY, "steps_received", compact_every)


def latest_prices_stream(stream: DataFrame, starts: DataFrame, store: str, compact_every: int = 20) -> None:
    """Keep, per series, the distinct steps received, the last step and the
    compounded price at it.

    Received returns are stored per micro-batch, and the series a batch touches
    are computed anew from them.  Repeats therefore count once however late
    they come, and the query itself keeps no state."""
    st = starts.groupBy(*SERIES_KEY).agg(F.first("start_price").alias("start_price"))
    returns = f"{store}/returns"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = batch_partition(returns, batch_id)
        batch.select(*SERIES_KEY, "step", "log_return").distinct().write.mode("overwrite").parquet(own)
        touched = spark.read.parquet(own).select(*SERIES_KEY).distinct()
        received = clean_returns(spark.read.parquet(returns).join(touched, list(SERIES_KEY), "left_semi"))
        latest = received.groupBy(*SERIES_KEY).agg(
            F.count(F.lit(1)).cast("int").alias("steps_received"), F.max("step").cast("int").alias("last_step"), F.sum("log_return").alias("log_sum")
        )
        price = round_half_even(F.col("start_price") * F.exp("log_sum"), 2).alias("price")
        priced = latest.join(st, list(SERIES_KEY), "left").select(*SERIES_KEY, "steps_received", "last_step", price)
        prices_log(spark, store, compact_every).write(priced, batch_id)

    run_stream(stream, handle, f"{store}/checkpoint")


def latest_from_log(spark: SparkSession, store: str) -> DataFrame | None:
    """Latest state per series over the update log."""
    cur = prices_log(spark, store).current()
    return None if cur is None else cur.select(*SERIES_KEY, "steps_received", "last_step", "price")


def price_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Read daily returns as a stream (late and repeated arrivals) and keep
    each series' latest compounded price; the current table is returned."""
    store = work_dir(spark, "price_stream_latest", folder)
    latest_prices_stream(file_stream(spark, folder, "daily_returns"), load_table(spark, folder, "series_starts"), store)
    out = latest_from_log(spark, store)
    if out is None:
        return spark.createDataFrame([], "series_id bigint, scenario string, steps_received int, last_step int, price double")
    return out


def spells_log(spark: SparkSession, store: str, compact_every: int = 20) -> UpdateLog:
    """The update log of hot spells under ``store``, by session and block of reading
    ids; a block only gains readings, so its newest row is the one that knows most."""
    return UpdateLog(spark, f"{store}/blocks", ("profile_id", "block"), "n_known", compact_every)


def hot_spells_stream(stream: DataFrame, store: str, limit: float = 0.0, compact_every: int = 20) -> None:
    """Record the spells of hot readings (``pm`` above ``limit``) of each session.

    Readings are stored by blocks of ids, and a batch computes anew only the blocks
    it touches.  A reading that isn't hot ends a spell, so spells are told apart by
    the number of such readings before them; blocks count these for themselves and
    are joined when read.  Repeats count once however late they come."""
    readings = f"{store}/readings"
    schema = "profile_id int, reading_id bigint, pm double, batch_id int, block bigint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where("pm IS NOT NULL").select("profile_id", "reading_id", "pm", F.floor(F.col("reading_id") / BLOCK_READINGS).alias("block"))
        known.distinct().write.mode("overwrite").partitionBy("block").parquet(batch_partition(readings, batch_id))
        received = spark.read.schema(schema).parquet(readings)
        own = received.where(F.col("batch_id") == batch_id)
        first, last = own.agg(F.min("block"), F.max("block")).first()
        if first is None:
            return
        touched = received.where(F.col("block").between(first, last)).join(own.select("profile_id", "block").distinct(), ["profile_id", "block"], "left_semi")
        hot = F.col("pm") > limit
        order = Window.partitionBy("profile_id", "block").orderBy("reading_id")
        told = touched.dropDuplicates(["profile_id", "reading_id"]).withColumn("ended", F.count_if(~hot).over(order))
        runs = told.groupBy("profile_id", "block", "ended").agg(
            F.count("*").alias("known"), F.count_if(hot).alias("n"), F.min(F.when(hot, F.col("reading_id"))).alias("first"),
            F.max(F.when(hot, F.col("reading_id"))).alias("last"), F.max("pm").alias("peak"), F.sum(F.when(hot, F.col("pm"))).alias("total"),
        )
        spells = F.collect_list(F.when(F.col("n") > 0, F.struct("ended", "first", "last", "n", "peak", "total")))
        blocks = runs.groupBy("profile_id", "block").agg(F.sum("known").alias("n_known"), F.max("ended").alias("n_ended"), F.array_sort(spells).alias("spells"))
        spells_log(spark, store, compact_every).write(blocks, batch_id)

    run_stream(stream, handle, f"{store}/checkpoint")


def spells_from_log(spark: SparkSession, store: str) -> DataFrame | None:
    """All spells recorded so far; those that pass from block to block are joined."""
    blocks = spells_log(spark, store).current()
    if blocks is None:
        return None
    earlier = Window.partitionBy("profile_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("profile_id", "block", F.coalesce(F.sum("n_ended").over(earlier), F.lit(0)).alias("before"))
    parts = blocks.select("profile_id", "block", F.inline("spells")).join(offsets, ["profile_id", "block"])
    return parts.groupBy("profile_id", (F.col("before") + F.col("ended")).alias("spell")).agg(
        F.min("first").alias("first_reading_id"),
        F.max("last").alias("last_reading_id"),
        F.sum("n").alias("n_readings"),
        F.max("peak").alias("peak_pm"),
        (F.sum("total") / F.sum("n")).alias("mean_pm"),
    ).drop("spell")


def motor_hot_spells(spark: SparkSession, folder: str, limit: float = 0.0) -> DataFrame:
    """Read the motor readings as a stream and return every spell in which the
    magnet ran hotter than ``limit``; each limit has a record of its own."""
    store = f"{work_dir(spark, 'motor_hot_spells', folder)}/above_{float(limit)}"
    hot_spells_stream(file_stream(spark, folder, "motor_readings"), store, limit)
    out = spells_from_log(spark, store)
    if out is None:
        return spark.createDataFrame([], "profile_id int, first_reading_id bigint, last_reading_id bigint, n_readings bigint, peak_pm double, mean_pm double")
    return out


# --- reference SQL (DuckDB) ---------------------------------------------------

PRODUCTION_FACTS_DAILY_APPEND_SQL = "SELECT area_code, item_code, element_code, year, unit, value, flag, loaded_at FROM production_facts"

PRODUCTION_FACTS_STREAM_MERGE_SQL = """
WITH good AS (
  SELECT DISTINCT f.* FROM production_facts f
  WHERE f.area_code IN (SELECT area_code FROM areas)
    AND f.item_code IN (SELECT item_code FROM products)
    AND f.element_code IN (SELECT element_code FROM elements)
)
SELECT area_code, item_code, element_code, year, unit, value, flag, loaded_at FROM good
QUALIFY row_number() OVER (PARTITION BY area_code, item_code, element_code, year ORDER BY loaded_at DESC) = 1
"""

PRICE_STREAM_LATEST_SQL = """
WITH clean AS (
  SELECT series_id, scenario, step, coalesce(first(log_return ORDER BY log_return NULLS LAST), 0) AS log_return
  FROM daily_returns GROUP BY series_id, scenario, step
),
agg AS (
  SELECT series_id, scenario, count(*)::INT AS steps_received, max(step)::INT AS last_step, sum(log_return) AS s
  FROM clean GROUP BY series_id, scenario
),
starts AS (SELECT series_id, scenario, first(start_price) AS start_price FROM series_starts GROUP BY series_id, scenario)
SELECT a.series_id, a.scenario, a.steps_received, a.last_step, round_even(st.start_price * exp(a.s) * 100, 0) / 100 AS price
FROM agg a LEFT JOIN starts st USING (series_id, scenario)
"""

MOTOR_HOT_SPELLS_SQL = """
WITH known AS (SELECT DISTINCT profile_id, reading_id, pm FROM motor_readings WHERE pm IS NOT NULL),
told AS (SELECT *, count(*) FILTER (WHERE pm <= 0) OVER (PARTITION BY profile_id ORDER BY reading_id) AS ended FROM known)
SELECT profile_id, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id, count(*) AS n_readings, max(pm) AS peak_pm, avg(pm) AS mean_pm
FROM told WHERE pm > 0 GROUP BY profile_id, ended
"""
