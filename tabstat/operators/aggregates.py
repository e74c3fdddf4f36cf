"""Grouped summaries: means, pivots, frequencies, shares and modes.

All are hash aggregations with map-side partial aggregation, so a hot group
(one zipcode holding a tenth of the rows) is pre-reduced in every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstat.functions.scalars import round_half_up


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean", count_name: str | None = None) -> DataFrame:
    """Mean by keys; NULL values are skipped and a NULL key is a group."""
    aggs = [F.avg(col).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def group_mean_decimal(df: DataFrame, keys: Sequence[str], col: str, name: str = "avg_value", precision: int = 15, scale: int = 2) -> DataFrame:
    """Mean of a decimal column as ``DECIMAL(precision, scale)``; the cast
    rounds halves away from zero.  Also the non-NULL count ``n_values``."""
    return df.groupBy(*keys).agg(
        F.avg(col).cast(f"decimal({precision},{scale})").alias(name),
        F.count(col).alias("n_values"),
    )


def group_mean_strict(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean", count_name: str = "n_rows") -> DataFrame:
    """Mean that is NULL as soon as one value of the group is missing, as a
    running ``+`` over the group's rows would give; no sort is needed."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.when(F.count(col) == F.count(F.lit(1)), F.sum(col) / F.count(F.lit(1))).alias(name),
    )


def class_means(df: DataFrame, category: str, price: str) -> DataFrame:
    """Mean of ``price`` per level of ``category`` plus a grand-total row.

    Rows with a NULL category are left out.  ``row_type`` is 1 for level rows
    and 0 for the total (``level`` NULL there); ``freq`` counts rows, NULL
    prices included.  ``rollup`` computes both in one aggregation.
    """
    base = df.where(F.col(category).isNotNull()).select(F.col(category).cast("string").alias("level"), F.col(price).alias("_p"))
    rolled = base.rollup("level").agg(
        F.count(F.lit(1)).alias("freq"),
        F.avg("_p").alias("avg_price"),
        F.grouping("level").alias("_g"),
    )
    return rolled.select(
        F.lit(category).alias("category"),
        F.lit(price).alias("price"),
        (F.lit(1) - F.col("_g")).cast("int").alias("row_type"),
        F.col("level"),
        F.col("freq"),
        F.col("avg_price"),
    )


def pivot_sum(df: DataFrame, index: Sequence[str], on: str, values: Sequence[str], col: str, names: Sequence[str] | None = None) -> DataFrame:
    """One row per index with one summed column per listed value of ``on``.

    The value list is passed explicitly, so Spark does not run a job to
    discover it; an empty cell is NULL.
    """
    out = df.groupBy(*index).pivot(on, list(values)).agg(F.sum(col))
    if names:
        out = out.select(*index, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    return out


def level_text(col: str) -> F.Column:
    """A level as text: numbers with at least one fractional digit for
    doubles ('2.0'), other types as stored."""
    return F.col(col).cast("string")


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count per column and non-NULL level (the data of bar charts).

    The columns are unpivoted to ``(column_name, level)`` text pairs and
    counted in one aggregation."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), level_text(c).alias("level")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.level")
    return long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def class_proportions(df: DataFrame, col: str, digits: int = 4) -> DataFrame:
    """Rows and share of rows per class.  The share divides by a window sum
    over the (small) per-class table, not by a separate count job."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("prop", round_half_up(F.col("n") / total, digits))


def mode_value(df: DataFrame, col: str) -> DataFrame:
    """Most frequent non-NULL level; a tie goes to the first level in
    ascending order."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(col)).limit(1)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def unpivot_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """``(keep..., column_name, value)`` rows, one per input row and column."""
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols])).alias("_kv"),
    ).select(*keep, "_kv.column_name", "_kv.value")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)
