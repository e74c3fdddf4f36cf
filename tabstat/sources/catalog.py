"""A first look at a database: row counts, previews and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, records)`` row per table, all counted in one job.

    Each count is a partial aggregate on its own scan (Parquet answers it from
    footers), and the union keeps it to a single action.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name.lower()).alias("table_name"), "records")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_samples(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each table in ascending order of its first column.

    Tables have unlike schemas, so each row is carried as JSON text beside the
    table name and its position.  ``orderBy().limit()`` plans as a distributed
    top-k, so no table is sorted in full.
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        top = df.orderBy(F.col(first).asc_nulls_first(), *[F.col(c) for c in df.columns[1:]]).limit(n)
        parts.append(
            top.select(
                F.lit(name.lower()).alias("table_name"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
                F.col(first).cast("string").alias("_first"),
            )
        )
    return reduce(DataFrame.unionByName, parts).drop("_first")


def table_cells(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each table in ascending order of its columns,
    one row per cell: ``(table_name, position, column_name, value)``.  Cells are
    text; NULL cells have a NULL value."""
    parts = []
    for name, df in tables.items():
        order = [F.col(c).asc_nulls_first() for c in df.columns]
        top = df.orderBy(*order).limit(n).withColumn("position", F.row_number().over(Window.orderBy(*order)))
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        parts.append(top.select("position", cells.alias("cell")).select(F.lit(name.lower()).alias("table_name"), "position", "cell.column_name", "cell.value"))
    return reduce(DataFrame.unionByName, parts)


def _role(dt) -> str:
    if isinstance(dt, (IntegralType, DoubleType, FloatType, DecimalType)):
        return "numeric"
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return "temporal"
    if isinstance(dt, (StringType, BooleanType)):
        return "categorical"
    return "other"


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Name, position, type and role of every column of every table.

    Only schemas are read (no job runs over the rows), so the result is a
    small table built from the tables' metadata.
    """
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name.lower(), pos, field.name, field.dataType.simpleString(), _role(field.dataType)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, role string"
    )
