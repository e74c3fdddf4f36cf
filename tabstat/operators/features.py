"""Feature preparation and splits.

Splits are decided by hashing a seed with the row key, never by
``randomSplit``, whose result depends on partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.operators.ordering import row_ranks

_TWO_53 = float(2**53)


def hash_uniform(seed: int, *cols) -> Column:
    """A number in [0, 1) fixed by the seed and the given columns only."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def split_random(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 1) -> DataFrame:
    """Add ``part``: 'train' with probability ``train_fraction``, decided by
    the seed and the row key alone."""
    return df.withColumn("part", F.when(hash_uniform(seed, key) < train_fraction, "train").otherwise("test"))


def split_ordered(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """The first ``floor(fraction * n)`` rows in key order train, the rest test."""
    n = df.count()
    cut = int(Decimal(str(fraction)) * n)
    ranked = row_ranks(df, [], [key])
    return ranked.withColumn("part", F.when(F.col("rank_no") <= cut, "train").otherwise("test")).drop("rank_no")


def split_exact(df: DataFrame, key: str, fraction: float = 0.7, seed: int = 1, tie_cols: Sequence[str] = ()) -> DataFrame:
    """Exactly ``floor(fraction * n)`` training rows, chosen without
    replacement: rows are ordered by a seeded hash of their key (a uniformly
    random permutation) and the first ones train.  Identical repeated rows
    are interchangeable, so which copy trains never changes the result."""
    n = df.count()
    cut = int(Decimal(str(fraction)) * n)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    ranked = row_ranks(keyed, [], ["_h", key, *tie_cols])
    return ranked.withColumn("part", F.when(F.col("rank_no") <= cut, "train").otherwise("test")).drop("rank_no", "_h")


def level_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes 0, 1, 2, ... per column for the levels as text, most frequent
    first, ties in ascending text order; ``(column_name, level, code, n)``.
    The per-level counts are one aggregation; only that small level table is
    ranked."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])).alias("_kv")
    ).select("_kv.column_name", "_kv.level")
    counts = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("level"))
    return counts.withColumn("code", (F.row_number().over(w) - 1).cast("int")).select("column_name", "level", "code", "n")


def factor_levels(df: DataFrame, cols: Sequence[str]) -> list[StringIndexer]:
    """Indexers that code levels in alphabetical order."""
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep") for c in cols]


def index_by_frequency(cols: Sequence[str]) -> StringIndexer:
    """One indexer for several columns: most frequent level first, ties in
    text order; unseen levels get their own code at scoring time."""
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols], stringOrderType="frequencyDesc", handleInvalid="keep"
    )


def one_hot(cols: Sequence[str]) -> OneHotEncoder:
    """One indicator per coded level, none dropped."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], dropLast=False, handleInvalid="keep")


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str]) -> Pipeline:
    """Two feature vectors from one fit: ``linear_features`` (numerics plus
    one-hot indicators, for linear models) and ``tree_features`` (numerics
    plus the level codes, which trees split as categories)."""
    return Pipeline(
        stages=[
            index_by_frequency(categorical),
            one_hot(categorical),
            VectorAssembler(inputCols=[*numeric, *[f"{c}_vec" for c in categorical]], outputCol="linear_features"),
            VectorAssembler(inputCols=[*numeric, *[f"{c}_idx" for c in categorical]], outputCol="tree_features"),
        ]
    )


def as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Categories stored as numbers become text, so they are coded as levels."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def nominal_label(col: Column, num_classes: int, name: str = "label") -> Column:
    """A 0-based class label carrying its class count, so a classifier always
    reports ``num_classes`` probabilities even when a class is rare."""
    return col.cast("double").alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": name}})


def min_max_scale(df: DataFrame, cols) -> DataFrame:
    """``(x - min) / (max - min)`` per column over its non-NULL values; a
    constant column gives NULL.  The extremes are one small aggregate read
    back as numbers and applied as literals (no join)."""
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None or hi is None or hi == lo:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)
