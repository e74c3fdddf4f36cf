"""Mixing sources to target weights along a time-varying curriculum.

Every source has a weight that changes linearly over training.  Its integral
is the source's share of all words to train on.  A document's place in its
source's word stream is a cumulative demand; inverting the integral gives the
moment of training at which that demand is reached, and documents sorted by it
follow the curriculum.

Only DataFrame functions are used.  Running totals within a source are summed
in small hashed groups first, so a source with most of the documents is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words to train on, as a multiple of all words
MOST_PASSES = 2  # times that any document may be read
RAMP = 0.5  # a source's weight falls from (1 + RAMP) to (1 - RAMP) times its mean; the lightest rises instead
GROUP_ROWS = 50_000  # documents whose running total one task sums

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """``(source, source_size, target, ramp)`` from ``sizes(source, source_size)``.

    Weights repeat over the sources in code point order, NULL last.  Targets
    stop at ``most`` times the source's size; the excess is shared again by
    weight.  That leaves one level: a target is the level times its weight or
    its cap, and the level follows from the sources sorted by cap to weight."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    named = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = share * F.sum("source_size").over(everything)
    levels = named.withColumn("level", (total - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(onward))
    # The first source whose cap is not reached sets the level for all after it.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap"))).cast("double")
    ramp = F.when(F.col("weight") == min(weights), F.lit(-RAMP)).otherwise(F.lit(RAMP))
    return levels.select("source", "source_size", target.alias("target"), ramp.alias("ramp"))


def moment_of(demand: Column, ramp: Column) -> Column:
    """The moment t in [0, 1] by which a source has given the share ``demand``
    of its words, when its weight is ``1 + ramp - 2 * ramp * t`` times its mean."""
    start = 1 + ramp
    return F.when(ramp == 0, demand).otherwise((start - F.sqrt(F.greatest(start * start - 4 * ramp * demand, F.lit(0.0)))) / (2 * ramp) + 0.0)


def _plan(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    groups = max(1, sized.count() // GROUP_ROWS)
    keyed = sized.withColumn("place", F.xxhash64("doc_id")).withColumn("part", F.pmod("place", F.lit(groups)))

    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("shift")).alias("s")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share).alias("t")
    offsets = shifts.join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.source", "part", "shift", "source_size", "target", "ramp").alias("o")

    own = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = keyed.withColumn("within", F.sum("size").over(own) - F.col("size")).alias("k")
    placed = rows.join(offsets, F.col("k.source").eqNullSafe(F.col("o.source")) & (F.col("k.part") == F.col("o.part")))

    start = F.col("within") + F.col("shift")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # The last pass ends with the document whose middle is nearest to what is left of the target.
    again = (start + F.col("size") / 2 <= F.col("target") - whole * F.col("source_size")).cast("long")
    passes = F.when(F.col("size") > 0, whole + again).otherwise(0).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", passes.alias("passes"), start.alias("start"), "ramp")


def _moment(pass_number: Column) -> Column:
    """When a document's words are due for the given pass over its source."""
    demand = (F.col("start") + pass_number * F.col("source_size")) / F.col("target")
    return moment_of(F.least(demand, F.lit(1.0)), F.col("ramp"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often and when each row of ``docs(doc_id, text, source)`` is read.

    Returns ``doc_id, size, source_size, target, taken, passes, position``, in
    training order.  ``size`` counts words, ``taken`` those the mix reads,
    repeats counted.  ``position`` is the moment of the first pass, NULL for
    documents left out (last).  The order within a source hashes ``doc_id``, so
    reruns agree.  A NULL source is a source; documents without words take
    nothing; an empty table gives an empty plan."""
    plan = _plan(docs, weights, share).withColumn("position", F.when(F.col("passes") > 0, _moment(F.lit(0))))
    taken = (F.col("passes") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "passes", "position").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``docs`` as the mix reads them: rows left out are gone, rows read twice
    occur twice, all sorted by their moment of training.  Rows that share a
    ``doc_id`` are read alike."""
    read = _plan(docs, weights, share).where("passes > 0")
    due = read.select("doc_id", F.transform(F.sequence(F.lit(0), F.col("passes").cast("int") - 1), _moment).alias("_moments"))
    once = due.groupBy(F.col("doc_id").alias("_id")).agg(F.max("_moments").alias("_moments"))
    rows = docs.join(once, F.col("doc_id") == F.col("_id")).withColumn("_moment", F.explode("_moments"))
    return rows.orderBy("_moment", "doc_id").select(*docs.columns)
