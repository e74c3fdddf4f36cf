"""Order-dependent operators: running sums, ranks, exact quantiles, top-k.

A window ``partitionBy(group).orderBy(x)`` sends each whole group to one task,
and a global ``orderBy`` window sends the whole table to one task.  Groups
here may be very large or very uneven (one zipcode, one scenario or one
column may hold a third of all rows), so running sums are built in balanced
blocks instead:

1. Rows are range-partitioned by their sort keys, and each row keeps the
   number of its range.  The ranges are written once, so every later step
   agrees on them; a hot group simply spans many ranges.
2. Inside each (group, range) a window computes the local running sums; no
   window partition is larger than one range.
3. Per-(group, range) totals form a small table; its running totals are the
   offsets added back to every row.

Order statistics work on distinct values with their counts, so heavily
repeated values collapse in the map-side aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.session import stored


_BLK = "_blk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums ``sums`` (name -> expression, NULL counted as
    0) in ascending order of ``order_cols`` (NULLs first) within each
    ``partition_cols`` group.

    Rows tied on the whole order get consecutive running values in an
    arbitrary order, so ties should be broken by a key when rows differ.
    """
    partition_cols = list(partition_cols)
    order_cols = list(order_cols)
    vals = {f"_v_{k}": F.coalesce(e, F.lit(0)) for k, e in sums.items()}
    staged = df.withColumns(vals)
    blocked = stored(staged.repartitionByRange(*partition_cols, *order_cols).withColumn(_BLK, F.spark_partition_id()))
    inner = Window.partitionBy(*partition_cols, _BLK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(inner) for k in sums})
    totals = blocked.groupBy(*partition_cols, _BLK).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*partition_cols).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in partition_cols],
        F.col(_BLK).alias("_k_blk"),
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums],
    )
    cond = reduce(
        lambda a, b: a & b,
        [local[c].eqNullSafe(offsets[f"_k_{c}"]) for c in partition_cols] + [local[_BLK] == offsets["_k_blk"]],
    )
    joined = local.join(offsets, cond, "inner")
    out = joined.withColumns({k: (F.col(f"_l_{k}") + F.col(f"_o_{k}")).cast(blocked.schema[f"_v_{k}"].dataType) for k in sums})
    drop = [*vals, _BLK, *[f"_l_{k}" for k in sums], *[f"_o_{k}" for k in sums], *[f"_k_{c}" for c in partition_cols], "_k_blk"]
    return out.drop(*drop)


def fill_between(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], cols: Sequence[str], count_name: str = "n_filled") -> DataFrame:
    """Fill NULLs in the numeric ``cols`` on the straight line between the nearest
    known values before and after them in their group, by row positions.

    Where only one side has a value, it is taken; a column without values in a
    group stays NULL.  ``count_name`` counts each row's filled columns.  Each range of
    rows passes on only its first and last known values, so a group may span any
    number of tasks.  Rows of a group must differ in ``order_cols``."""
    partition_cols, order_cols, cols = list(partition_cols), list(order_cols), list(cols)
    blocked = stored(df.repartitionByRange(*partition_cols, *order_cols).withColumn(_BLK, F.spark_partition_id()))
    inner = Window.partitionBy(*partition_cols, _BLK).orderBy(*order_cols)
    local = blocked.withColumn("_at", F.row_number().over(inner).cast("long"))

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct("_at", F.col(c).cast("double").alias("value")))

    def shifted(point: Column, by: str) -> Column:
        return F.when(point.isNotNull(), F.struct((point["_at"] + F.col(by)).alias("_at"), point["value"].alias("value")))

    ends = local.groupBy(*partition_cols, _BLK).agg(
        F.count(F.lit(1)).alias("_n"), *[F.min(known(c)).alias(f"_first_{c}") for c in cols], *[F.max(known(c)).alias(f"_last_{c}") for c in cols]
    )
    ranges = Window.partitionBy(*partition_cols)
    earlier, later = (ranges.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc(_BLK), F.desc(_BLK)))
    placed = ends.withColumn("_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    around = placed.select(
        *[F.col(c).alias(f"_k_{c}") for c in partition_cols],
        F.col(_BLK).alias("_k_blk"),
        "_shift",
        *[F.last(shifted(F.col(f"_last_{c}"), "_shift"), ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in cols],
        *[F.last(shifted(F.col(f"_first_{c}"), "_shift"), ignorenulls=True).over(later).alias(f"_after_{c}") for c in cols],
    )
    cond = reduce(lambda a, b: a & b, [local[c].eqNullSafe(around[f"_k_{c}"]) for c in partition_cols] + [local[_BLK] == around["_k_blk"]])
    # Both directions are running values: a frame that ends at the last row would be read anew for every row.
    up_to = Window.partitionBy(*partition_cols, _BLK).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy(*partition_cols, _BLK).orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)
    near = local.withColumns({f"_left_{c}": F.last(known(c), ignorenulls=True).over(up_to) for c in cols})
    near = near.withColumns({f"_right_{c}": F.last(known(c), ignorenulls=True).over(onward) for c in cols}).join(around, cond)
    filled = {}
    for c in cols:
        a = F.coalesce(shifted(F.col(f"_left_{c}"), "_shift"), F.col(f"_before_{c}"))
        b = F.coalesce(shifted(F.col(f"_right_{c}"), "_shift"), F.col(f"_after_{c}"))
        at = F.col("_at") + F.col("_shift")
        line = a["value"] + (b["value"] - a["value"]) * (at - a["_at"]) / F.nullif(b["_at"] - a["_at"], F.lit(0))
        filled[c] = F.coalesce(F.col(c), line, a["value"], b["value"])
    count = reduce(lambda x, y: x + y, [(F.col(c).isNull() & v.isNotNull()).cast("int") for c, v in filled.items()])
    return near.select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns], count.alias(count_name))


def row_ranks(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], name: str = "rank_no") -> DataFrame:
    """Row position (1, 2, ...) in the order of ``order_cols`` within each group."""
    return prefix_sums(df, partition_cols, order_cols, {name: F.lit(1).cast("long")})


def value_counts(long_df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-NULL values per group with their counts ``w`` and the
    rank range they cover among the sorted values: ``first_rank`` to
    ``last_rank`` (1-based), plus the group size ``n``."""
    group_cols = list(group_cols)
    counts = (
        long_df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("_x"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    cum = prefix_sums(counts, group_cols, ["_x"], {"last_rank": F.col("w")})
    sizes = counts.groupBy(*[F.col(c).alias(f"_s_{c}") for c in group_cols]).agg(F.sum("w").alias("n"))
    cond = reduce(lambda a, b: a & b, [cum[c].eqNullSafe(sizes[f"_s_{c}"]) for c in group_cols], F.lit(True))
    out = cum.join(sizes, cond, "inner").drop(*[f"_s_{c}" for c in group_cols])
    return out.select(*group_cols, F.col("_x").alias(value_col), "w", (F.col("last_rank") - F.col("w") + 1).alias("first_rank"), "last_rank", "n")


def values_at_ranks(counted: DataFrame, wanted: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """``(group..., want_rank, value)``: the value at each wanted rank.

    ``counted`` comes from :func:`value_counts`; ``wanted`` holds a few
    ``(group..., want_rank)`` rows, gathered into one array per group and
    matched against each distinct value's rank range."""
    group_cols = list(group_cols)
    arr = wanted.groupBy(*[F.col(c).alias(f"_w_{c}") for c in group_cols]).agg(F.collect_set("want_rank").alias("_ranks"))
    cond = reduce(lambda a, b: a & b, [counted[c].eqNullSafe(arr[f"_w_{c}"]) for c in group_cols], F.lit(True))
    j = counted.join(arr, cond, "inner")
    hit = F.filter("_ranks", lambda r: (r >= F.col("first_rank")) & (r <= F.col("last_rank")))
    return j.select(*group_cols, F.explode(hit).alias("want_rank"), F.col(value_col).alias("value"))


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    pcts: Sequence[float],
    method: str = "linear",
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, NULLs skipped.

    ``pcts`` are percents (0..100).  ``method``:

    * ``linear`` (Hyndman-Fan type 7): ``h = (n - 1) p + 1``,
      ``x(floor h) + (h - floor h)(x(floor h + 1) - x(floor h))``.
    * ``averaged`` (type 2): with ``j = n p``, the mean of ``x(j)`` and
      ``x(j + 1)`` when ``j`` is whole, else ``x(ceil j)``.

    Result: one row per group and percent, ``(group..., pct, value, n)``.
    """
    group_cols = list(group_cols)
    counted = value_counts(long_df, group_cols, value_col)
    sizes = counted.groupBy(*group_cols).agg(F.first("n").alias("n"))
    grid = sizes.withColumn("pct", F.explode(F.array(*[F.lit(float(p)) for p in pcts])))
    n = F.col("n")
    if method == "linear":
        pos = F.round((n - 1) * F.col("pct") / 100.0, 9)
        lo = F.floor(pos) + 1
        grid = grid.withColumns({"_lo": lo.cast("long"), "_hi": F.least(lo + 1, n).cast("long"), "_w": pos - F.floor(pos)})
    elif method == "averaged":
        j = F.round(n * F.col("pct") / 100.0, 9)
        whole = j == F.floor(j)
        lo = F.when(whole, F.greatest(j, F.lit(1))).otherwise(F.ceil(j))
        hi = F.when(whole, F.least(j + 1, n)).otherwise(F.ceil(j))
        grid = grid.withColumns({"_lo": lo.cast("long"), "_hi": hi.cast("long"), "_w": F.when(whole, 0.5).otherwise(0.0)})
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    wanted = grid.select(*group_cols, F.explode(F.array("_lo", "_hi")).alias("want_rank"))
    vals = values_at_ranks(counted, wanted, group_cols, value_col)
    lo_v = vals.select(*[F.col(c).alias(f"_a_{c}") for c in group_cols], F.col("want_rank").alias("_r1"), F.col("value").alias("_x_lo"))
    hi_v = vals.select(*[F.col(c).alias(f"_b_{c}") for c in group_cols], F.col("want_rank").alias("_r2"), F.col("value").alias("_x_hi"))
    c1 = reduce(lambda a, b: a & b, [grid[c].eqNullSafe(lo_v[f"_a_{c}"]) for c in group_cols], F.lit(True)) & (grid["_lo"] == lo_v["_r1"])
    g = grid.join(lo_v, c1, "left")
    c2 = reduce(lambda a, b: a & b, [g[c].eqNullSafe(hi_v[f"_b_{c}"]) for c in group_cols], F.lit(True)) & (g["_hi"] == hi_v["_r2"])
    g = g.join(hi_v, c2, "left")
    if method == "linear":
        value = F.col("_x_lo") + F.col("_w") * (F.col("_x_hi") - F.col("_x_lo"))
    else:
        value = F.when(F.col("_w") > 0, (F.col("_x_lo") + F.col("_x_hi")) / 2.0).otherwise(F.col("_x_lo"))
    return g.select(*[g[c] for c in group_cols], F.col("pct"), value.alias("value"), F.col("n"))


def sort_rows(df: DataFrame, keys: Sequence) -> DataFrame:
    """Multi-key sort with mixed directions; NULLs sort lowest (first when
    ascending, last when descending)."""
    return df.orderBy(*[_col(k) for k in keys])


def top_k(df: DataFrame, order: Sequence, k: int, rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); only those k rows are numbered.
    """
    top = df.orderBy(*[_col(c) for c in order]).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*[_col(c) for c in order])).cast("int"))


def top_k_per_group(df: DataFrame, partition_cols: Sequence[str], order: Sequence, k: int, rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of each group.  The rank filter lets Spark insert a
    partial per-group limit before the shuffle (``WindowGroupLimit``), so a
    hot group ships only k rows per task."""
    w = Window.partitionBy(*partition_cols).orderBy(*[_col(c) for c in order])
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def head_rows(df: DataFrame, n: int, key: Sequence) -> DataFrame:
    """First ``n`` rows by key, as a preview."""
    return df.orderBy(*[_col(c) for c in key]).limit(n)


def stack_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union keeping duplicates, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def running_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Running count, sum and mean of ``col`` per group in ``order``, with
    first-row and last-row flags.  A missing value makes the running sum (and
    mean) missing from that row on, as a running ``+`` would."""
    keys, order = list(keys), list(order)
    run = prefix_sums(
        df,
        keys,
        order,
        {
            "running_n": F.lit(1).cast("long"),
            "_s": F.coalesce(F.col(col).cast("double"), F.lit(0.0)),
            "_nulls": F.col(col).isNull().cast("long"),
        },
    )
    sizes = df.groupBy(*[F.col(k).alias(f"_z_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_size"))
    cond = reduce(lambda a, b: a & b, [run[k].eqNullSafe(sizes[f"_z_{k}"]) for k in keys], F.lit(True))
    run = run.join(sizes, cond).drop(*[f"_z_{k}" for k in keys])
    running_sum = F.when(F.col("_nulls") == 0, F.col("_s"))
    return run.withColumns(
        {
            "running_sum": running_sum,
            "running_mean": running_sum / F.col("running_n"),
            "is_first": F.col("running_n") == 1,
            "is_last": F.col("running_n") == F.col("_size"),
        }
    ).drop("_s", "_nulls", "_size")
