"""Random forests of regression trees whose cost per tree is bounded by the predictors' bins.

A tree that splits binned predictors can't tell apart rows with the same bins.
So rows are dealt by their cell (the bins of all predictors), every tree draws its
bootstrap sample where the rows lie, and only the number of rows and the sum of the
label per cell are sent on.  Each tree is then grown from its cells in a task of its
own, and rows are scored by their cells.  The fitted trees stay in a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.operators.ordering import exact_quantiles, row_ranks
from tabstat.session import shuffle_partitions, stored

BITS = 5
BINS = 1 << BITS  # most bins of a predictor
MOST_PREDICTORS = 63 // BITS
TREES_A_TASK = 10
TREE_SCHEMA = "tree int, feature array<int>, bins array<long>, below array<int>, value array<double>, removed array<double>"


@dataclass
class Forest:
    """Trees as rows of ``TREE_SCHEMA``, one position per node, the root first.

    Rows whose bin of predictor ``feature`` is in the set ``bins`` go to node ``below``,
    others to the one after it; leaves have feature -1.  ``removed`` is the squared error
    that the splits on each predictor remove."""

    trees: DataFrame
    n_trees: int
    cuts: list[list[float] | None]  # ascending thresholds, None for a factor


def _thresholds(rows: DataFrame, factors: Sequence[bool]) -> list[list[float] | None]:
    """Per numeric predictor, thresholds between all its values, or between quantiles if it has more than ``BINS``."""
    numeric = [i for i, factor in enumerate(factors) if not factor]
    if not numeric:
        return [None] * len(factors)
    long = rows.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("x")[i].alias("v")) for i in numeric])).alias("_")).select("_.*")
    values = stored(long.groupBy("i", "v").count())
    few = values.groupBy("i").count().where(F.col("count") <= BINS).select("i")
    found: dict[int, list[float]] = {i: [] for i in numeric}
    for i, v in values.join(few, "i").select("i", "v").collect():
        found[i].append(v)
    cuts: list[list[float] | None] = [None] * len(factors)
    for i, v in found.items():
        at = sorted(v)
        cuts[i] = [(a + b) / 2 for a, b in zip(at, at[1:])]
    many = long.join(few, "i", "left_anti")
    quantiles = exact_quantiles(many, ["i"], "v", [100 * k / BINS for k in range(1, BINS)], "averaged")
    for i in [i for i in numeric if not found[i]]:
        cuts[i] = []
    for i, v in quantiles.select("i", "value").distinct().orderBy("i", "value").collect():
        cuts[i].append(v)
    return cuts


def _cell(cuts: Sequence[list[float] | None]) -> Column:
    """The bins of all predictors in ``x`` as one number."""
    bins = []
    for i, at in enumerate(cuts):
        x = F.col("x")[i]
        if at is None:
            x = F.when(x < BINS, x).otherwise(F.raise_error(F.lit(f"a factor may have at most {BINS} levels")).cast("double"))
        else:
            x = reduce(lambda n, cut: n + (x > cut).cast("int"), at, F.lit(0))
        bins.append(F.shiftleft(x.cast("long"), BITS * i))
    return reduce(lambda a, b: a + b, bins)


def _samples(trees: int, seed: int):
    def samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows and label sums per cell in each tree's bootstrap sample."""
        for batch in batches:
            cells, own = np.unique(batch["cell"].to_numpy(), return_inverse=True)
            y = batch["y"].to_numpy()
            drawn = np.empty((trees, len(batch)), np.int8)
            for i, row in enumerate(batch["row"]):
                drawn[:, i] = np.random.default_rng([seed, row]).poisson(1.0, trees)
            found = []
            for tree, times in enumerate(drawn):
                n, total = np.bincount(own, times, len(cells)), np.bincount(own, times * y, len(cells))
                found.append((tree, cells[n > 0], n[n > 0], total[n > 0]))
            yield pd.DataFrame(found, columns=["tree", "cells", "n", "total"])

    return samples


def _bins(cells: np.ndarray, predictors: int) -> np.ndarray:
    return (cells[:, None] >> (BITS * np.arange(predictors))) & (BINS - 1)


def _best_splits(bins, own, n, total, factors, tried: np.ndarray, fewest: int):
    """``(gain, feature, bins that go left)`` of each node's best split on one of its ``tried`` predictors."""
    nodes, at = len(tried), np.arange(len(tried))
    rows, sums = np.bincount(own, n, nodes)[:, None], np.bincount(own, total, nodes)[:, None]
    whole = sums**2 / rows
    best, feature, left = 1e-12 * whole[:, 0], np.full(nodes, -1), np.zeros(nodes, np.int64)
    for f in tried.T:
        slot = own * BINS + bins[np.arange(len(own)), f[own]]
        held = np.bincount(slot, n, nodes * BINS).reshape(nodes, BINS)
        told = np.bincount(slot, total, nodes * BINS).reshape(nodes, BINS)
        # Levels of a factor are tried in the order of their means, empty ones last.
        means = np.where(held > 0, told / np.maximum(held, 1), np.inf)
        order = np.argsort(np.where(factors[f][:, None], means, np.arange(BINS)), axis=1, kind="stable")
        n_left = np.take_along_axis(held, order, 1).cumsum(1)
        sum_left = np.take_along_axis(told, order, 1).cumsum(1)
        fits = (n_left >= fewest) & (rows - n_left >= fewest)
        gains = sum_left**2 / np.maximum(n_left, 1) + (sums - sum_left) ** 2 / np.maximum(rows - n_left, 1) - whole
        gains = np.where(fits, gains, -np.inf)
        cut = gains.argmax(1)
        better = gains[at, cut] > best
        best, feature = np.where(better, gains[at, cut], best), np.where(better, f, feature)
        left = np.where(better, (1 << order).cumsum(1)[at, cut], left)
    return best, feature, left


def _grow(factors: np.ndarray, tried: int, fewest: int, depth: int, seed: int):
    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        """One tree, level by level, from the cells of its sample."""
        tree = int(sample["tree"].iloc[0])
        cells, n, total = (np.concatenate(sample[c].to_numpy()) for c in ("cells", "n", "total"))
        order = np.lexsort((total, cells))  # sums then don't depend on the order of arrival
        cells, own = np.unique(cells[order], return_inverse=True)
        n, total = np.bincount(own, n[order]), np.bincount(own, total[order])
        bins, own = _bins(cells, len(factors)), np.zeros(len(cells), np.int64)
        random, removed = np.random.default_rng([seed, tree]), np.zeros(len(factors))
        levels, known, width = [], 0, 1
        for level in range(depth + 1):
            rows = np.bincount(own, n, width)
            value = np.bincount(own, total, width) / rows
            feature, left, below = np.full(width, -1), np.zeros(width, np.int64), np.full(width, -1)
            known += width
            levels.append((feature, left, below, value))
            able = np.flatnonzero(rows >= 2 * fewest)
            if level == depth or not len(able):
                break
            place = np.full(width, -1)
            place[able] = np.arange(len(able))
            kept = place[own] >= 0
            bins, own, n, total = bins[kept], own[kept], n[kept], total[kept]
            chosen = random.random((len(able), len(factors))).argsort(1)[:, :tried]
            gain, feature[able], left[able] = _best_splits(bins, place[own], n, total, factors, chosen, fewest)
            split = np.flatnonzero(feature >= 0)
            if not len(split):
                break
            removed += np.bincount(feature[split], gain[place[split]], len(factors))
            below[split] = known + 2 * np.arange(len(split))
            kept = feature[own] >= 0
            bins, own, n, total = bins[kept], own[kept], n[kept], total[kept]
            right = 1 - (left[own] >> bins[np.arange(len(own)), feature[own]] & 1)
            own, width = below[own] - known + right, 2 * len(split)
        feature, left, below, value = (np.concatenate(part) for part in zip(*levels))
        return pd.DataFrame({"tree": [tree], "feature": [feature], "bins": [left], "below": [below], "value": [value], "removed": [removed]})

    return grow


def grow_forest(
    rows: DataFrame, features: str, label: str, factors: Sequence[bool], trees: int = 500, tried: int = 2, min_rows: int = 5, depth: int = 30, seed: int = 1
) -> Forest:
    """``trees`` regression trees, each grown on a bootstrap sample of ``rows``.

    Every node tries ``tried`` of the predictors in the vector ``features`` at random and
    splits by the one that removes the most squared error, leaving at least ``min_rows``
    sampled rows on both sides.  ``factors`` tells which predictors are codes of levels;
    these are split by sets of levels, the others at up to 31 thresholds.  The same rows
    and seed give the same trees, however the rows are stored."""
    if len(factors) > MOST_PREDICTORS:
        raise ValueError(f"at most {MOST_PREDICTORS} predictors, not {len(factors)}")
    spark = rows.sparkSession
    y = F.coalesce(F.col(label), F.raise_error(F.lit(f"{label} must not be NULL")).cast("double"))
    known = stored(rows.select(vector_to_array(features).alias("x"), y.alias("y")))
    cuts = _thresholds(known, factors)
    numbered = row_ranks(known.select(_cell(cuts).alias("cell"), "y"), [], ["cell", "y"], "row")
    dealt = numbered.repartition(shuffle_partitions(spark), "cell").sortWithinPartitions("cell", "row")
    samples = dealt.mapInPandas(_samples(trees, seed), "tree int, cells array<long>, n array<double>, total array<double>")
    grow = _grow(np.array(factors), tried, min_rows, depth, seed)
    # As many tasks as asked for: the samples are small, but growing a tree takes its time.
    grown = samples.repartition(-(-trees // TREES_A_TASK), "tree").groupBy("tree").applyInPandas(grow, TREE_SCHEMA)
    grown = stored(grown)
    return Forest(grown, grown.count(), cuts)  # a sample of very few rows may be empty, and has no tree then


def _told(predictors: int):
    def told(trees: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The sum of what some trees tell of each cell."""
        cells = np.sort(asked["cell"].to_numpy())
        bins, total = _bins(cells, predictors), np.zeros(len(cells))
        for tree in trees.sort_values("tree").itertuples():
            node, going = np.zeros(len(cells), np.int64), np.arange(len(cells))
            while len(going := going[tree.feature[node[going]] >= 0]):
                at = node[going]
                node[going] = tree.below[at] + 1 - (tree.bins[at] >> bins[going, tree.feature[at]] & 1)
            total += tree.value[node]
        return pd.DataFrame({"cell": cells, "told": total})

    return told


def score_forest(forest: Forest, rows: DataFrame, features: str, name: str = "prediction") -> DataFrame:
    """``rows`` without ``features`` and with the mean of all trees' predictions."""
    known = rows.withColumn("x", vector_to_array(features)).withColumn("cell", _cell(forest.cuts)).drop("x", features)
    known, parts = stored(known), -(-forest.n_trees // TREES_A_TASK)
    trees = forest.trees.withColumn("part", F.col("tree") % parts).repartition(parts, "part")
    asked = known.select("cell").distinct().select("cell", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).repartition(parts, "part")
    told = trees.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(_told(len(forest.cuts)), "cell long, told double")
    # Sums are added in order of size, so that the result doesn't depend on which task ends first.
    total = F.aggregate(F.array_sort(F.collect_list("told")), F.lit(0.0), lambda a, b: a + b)
    means = stored(told.groupBy("cell").agg((total / forest.n_trees).alias(name)))
    return known.join(means, "cell").drop("cell")
