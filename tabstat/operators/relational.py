"""Projections, filters, star joins and revision handling.

Code tables of fixed size (areas, elements, flags) are broadcast explicitly;
tables that grow with the data (products) are left to the optimizer, whose
broadcast threshold is a size check on real statistics (and re-checked at run
time by adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NATURAL_KEY = ("area_code", "item_code", "element_code", "year")
FACTS_A_TASK = 100_000
_FIXED_WIDTH = (T.IntegralType, T.DoubleType, T.FloatType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def select_columns(df: DataFrame, cols: Sequence[str] | slice, rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, reorder and rename columns, by name or by positional slice."""
    names = df.columns[cols] if isinstance(cols, slice) else list(cols)
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in names])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Conjunction of equality tests; a NULL never matches."""
    if not values:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()]))


def normalized_label(c: Column | str) -> Column:
    """A label compared ignoring letter case and trailing blanks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def search_labels(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose label contains ``pattern`` anywhere, ignoring letter case;
    blanks and accents are compared as they are."""
    return df.where(F.contains(F.lower(F.col(col)), F.lower(F.lit(pattern))))


def derive_ratio(df: DataFrame, num: str, den: str, name: str) -> DataFrame:
    """Add ``num / den``; a zero or missing divisor gives NULL."""
    return df.withColumn(name, F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))


def holdout_rows(df: DataFrame, train: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows not chosen for training (anti join on the key)."""
    return df.join(train.select(*key), list(key), "left_anti")


def current_facts(
    facts: DataFrame,
    key: Sequence[str] = NATURAL_KEY,
    version_col: str = "loaded_at",
    with_versions: bool = False,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Current revision of every fact: per key, the row with the greatest
    ``version_col``.  Rows equal in key and version are copies, so repeated
    deliveries count once.  A NULL value in the current row stays NULL.

    One aggregation with map-side partial aggregation, not a sort-based
    window: ``max_by`` per column when the payload is fixed width (a hash
    aggregate), else ``max`` over a struct led by the version.  ``cluster_by``
    pre-partitions on a subset of the key, so that a following aggregation on
    that subset (a pivot per area, item and year) reuses the same shuffle, in as
    many tasks as the facts ask for, so that none needs more memory as they grow.
    """
    key = list(key)
    payload = [c for c in facts.columns if c not in key and c != version_col]
    src = facts.repartition(1 + facts.count() // FACTS_A_TASK, *cluster_by) if cluster_by else facts
    fixed = all(isinstance(facts.schema[c].dataType, _FIXED_WIDTH) for c in payload)
    if fixed:
        # Fixed-width payloads keep a hash aggregation: one max_by per column
        # (rows tied on the version are copies, so the columns stay aligned).
        aggs = [F.max_by(c, version_col).alias(c) for c in payload] + [F.max(version_col).alias(version_col)]
    else:
        aggs = [F.max(F.struct(F.col(version_col).alias("_ver"), *[F.col(c) for c in payload])).alias("_cur")]
    if with_versions:
        # A key has few versions; their set needs no shuffle of its own, unlike a distinct count.
        aggs.append(F.size(F.collect_set(version_col)).alias("versions"))
    grouped = src.groupBy(*key).agg(*aggs)
    if fixed:
        cols = [F.col(c) for c in key] + [F.col(c) for c in payload] + [F.col(version_col)]
    else:
        cols = [F.col(c) for c in key] + [F.col(f"_cur.{c}").alias(c) for c in payload] + [F.col("_cur._ver").alias(version_col)]
    if with_versions:
        cols.append(F.col("versions"))
    return grouped.select(*cols)


def fact_history(facts: DataFrame, key: Sequence[str] = NATURAL_KEY, version_col: str = "loaded_at") -> DataFrame:
    """Every version of every fact with the period in which it was current.

    Rows equal in key and ``version_col`` are copies and count once.  Adds
    ``version_no`` (from 1), ``valid_from``, ``valid_to`` (excluded; NULL for the
    last version) and ``is_current`` in place of ``version_col``.  One shuffle by key
    serves both the copies and the periods; a key has only a few versions."""
    key = list(key)
    versions = facts.repartition(*key).dropDuplicates([*key, version_col])
    order = Window.partitionBy(*key).orderBy(version_col)
    following = F.lead(version_col).over(order)
    payload = [c for c in facts.columns if c not in key and c != version_col]
    return versions.select(
        *key, F.row_number().over(order).alias("version_no"), *payload,
        F.col(version_col).alias("valid_from"), following.alias("valid_to"), following.isNull().alias("is_current"),
    )


def facts_as_of(history: DataFrame, moment) -> DataFrame:
    """The facts of a :func:`fact_history` as they stood at ``moment``."""
    at = F.lit(moment).cast(history.schema["valid_from"].dataType)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def failing_rows(df: DataFrame, rules: dict[str, Column], repeated: str) -> DataFrame:
    """Rows of ``df`` under the name of every rule they fail, as ``rule``.

    ``rules`` hold the condition of a failure.  Rule ``repeated`` is failed by all
    but one of the rows that are equal in all columns, NULLs being equal.  Equal
    rows are kept as one row with their number ``n_failed``, so a row delivered
    many times fills no task."""
    equal = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    fails = [F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), F.col("_copies").alias("n_failed"))) for name, cond in rules.items()]
    fails.append(F.when(F.col("_copies") > 1, F.struct(F.lit(repeated).alias("rule"), (F.col("_copies") - 1).alias("n_failed"))))
    return equal.select("*", F.explode(F.array_compact(F.array(*fails))).alias("_fail")).select(*df.columns, "_fail.rule", "_fail.n_failed")


def star_enrich(facts: DataFrame, areas: DataFrame, products: DataFrame, elements: DataFrame) -> DataFrame:
    """Left-join facts to their area, item and element labels.  Unmatched
    facts stay, with NULL labels; codes are unique in the code tables, so no
    fact is repeated."""
    a = F.broadcast(areas.select("area_code", "area"))
    e = F.broadcast(elements.select("element_code", "element"))
    p = products.select("item_code", "item")
    return facts.join(a, "area_code", "left").join(p, "item_code", "left").join(e, "element_code", "left")


def star_slice(
    facts: DataFrame,
    areas: DataFrame,
    products: DataFrame,
    elements: DataFrame,
    area: str | None = None,
    item: str | None = None,
) -> DataFrame:
    """Facts of the areas and items whose labels match ``area`` and ``item``
    (ignoring case and trailing blanks), labelled.  The label filters make
    those joins inner; the matching code lists are tiny, so the joins also
    become runtime filters on the fact scan."""
    a = areas.select("area_code", "area")
    p = products.select("item_code", "item")
    if area is not None:
        a = a.where(normalized_label("area") == normalized_label(F.lit(area)))
    if item is not None:
        p = p.where(normalized_label("item") == normalized_label(F.lit(item)))
    e = F.broadcast(elements.select("element_code", "element"))
    return facts.join(F.broadcast(a), "area_code", "inner").join(p, "item_code", "inner").join(e, "element_code", "left")


def check_codes(facts: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Tag each fact with the first code column that has no row in its code
    table (``failed_column``, NULL when all codes are known).

    ``references`` maps a code column to its code table.  Each lookup is a
    left join on a distinct key list; fixed-size code tables are broadcast.
    """
    out = facts
    flags = []
    for col, table in references.items():
        known = table.select(F.col(col), F.lit(True).alias(f"_ok_{col}")).distinct()
        out = out.join(known, col, "left")
        flags.append(col)
    failed = F.lit(None).cast("string")
    for col in reversed(flags):
        failed = F.when(F.col(f"_ok_{col}").isNull(), F.lit(col)).otherwise(failed)
    return out.withColumn("failed_column", failed).drop(*[f"_ok_{c}" for c in flags])
