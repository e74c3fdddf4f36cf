"""Loading the workload tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCTION_TABLES = ("production_facts", "areas", "products", "elements", "flags")
ALL_TABLES = PRODUCTION_TABLES + (
    "home_listings",
    "motor_readings",
    "insurance_policies",
    "cover_plots",
    "daily_returns",
    "series_starts",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``; columns are pruned lazily by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Number, total length and latest change of a table's files, from their
    listing alone.  It changes when the table is rewritten, so results kept
    under it are never those of earlier rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def load_tables(spark: SparkSession, folder: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    return {n: load_table(spark, folder, n) for n in names}
