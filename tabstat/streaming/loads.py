"""Restartable loads: daily batch appends and streaming upserts.

Each writer is idempotent per unit of work, so a job stopped at any point
and started again neither loses nor repeats rows:

* daily appends overwrite only the partitions of the days they load
  (dynamic partition overwrite) and keep a ledger of finished days;
* streaming jobs keep their progress in a Structured Streaming checkpoint,
  and each micro-batch writes its own ``batch_id=N`` partition, which a
  replay of that batch overwrites instead of duplicating.

A streaming upsert keeps an *update log*: per micro-batch, the newest row of
every key it touched.  The current table is the newest row per key over the
log, which is exactly an upsert by key whatever the arrival order, because
"newest" is decided by the row's own version column, not by arrival.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def same_columns(a: StructType, b: StructType) -> bool:
    """Columns match by name and type (order and nullability aside)."""
    return {(f.name, f.dataType.simpleString()) for f in a.fields} == {(f.name, f.dataType.simpleString()) for f in b.fields}


def append_by_day(rows: DataFrame, target: str, ledger: str, time_col: str = "loaded_at") -> DataFrame:
    """Append each calendar day (UTC) of ``rows`` to the table at ``target``
    once.  Days that the ledger has as appended are skipped; a day whose batch does
    not match the target's columns by name and type is rejected whole,
    recorded as such and tried again by the next load.  Returns the target table (without its day column)."""
    spark = rows.sparkSession
    day = F.to_date(F.col(time_col)).alias("load_date")
    existing = read_if_exists(spark, target)
    done = read_if_exists(spark, ledger)
    days = rows.select(day).distinct()
    if done is not None:
        days = days.join(done.where("status = 'appended'").select("load_date"), "load_date", "left_anti")
    pending = sorted(r[0] for r in days.collect())
    if pending:
        target_schema = StructType([f for f in existing.schema.fields if f.name != "load_date"]) if existing is not None else None
        ok = target_schema is None or same_columns(rows.schema, target_schema)
        if ok:
            batch = rows.withColumn("load_date", day).where(F.col("load_date").isin(pending))
            # Range-partitioning on the day keeps each task on a contiguous run
            # of days: few files per day, and a large day spans several tasks.
            n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
            batch = batch.repartitionByRange(n_tasks, "load_date", time_col)
            (
                batch.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("load_date")
                .parquet(target)
            )
        status = "appended" if ok else "rejected"
        record = spark.createDataFrame([(d, status) for d in pending], "load_date date, status string")
        record.write.mode("append").parquet(ledger)
    out = read_if_exists(spark, target)
    if out is None:
        return rows.limit(0)
    return out.drop("load_date")


def newest_per_key(rows: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """The row with the greatest ``version_col`` per key (copies count once)."""
    payload = [c for c in rows.columns if c not in key and c != version_col]
    g = rows.groupBy(*key).agg(F.max(F.struct(F.col(version_col).alias("_v"), *payload)).alias("_c"))
    return g.select(*key, *[F.col(f"_c.{c}").alias(c) for c in payload], F.col("_c._v").alias(version_col))


def batch_partition(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root}/batch_id={batch_id}"


class UpdateLog:
    """Newest row per key, kept as a log of micro-batch updates plus periodic
    snapshots.

    ``write(batch, batch_id)`` stores the batch's newest row per key in its
    own ``batch_id`` partition (a replay overwrites it).  Every
    ``compact_every`` batches a snapshot in a folder of its own folds the log so
    far, and a manifest names it once it is complete; readers take the latest snapshot plus the
    batches after it, so reading stays proportional to the table, not to the
    history.
    """

    def __init__(self, spark: SparkSession, store: str, key: Sequence[str], version: str, compact_every: int = 20):
        self.spark, self.store, self.key, self.version, self.compact_every = spark, store, list(key), version, compact_every

    def _latest_snapshot(self) -> tuple[int, str] | None:
        manifest = read_if_exists(self.spark, f"{self.store}/manifest")
        if manifest is None:
            return None
        latest = manifest.agg(F.max(F.struct("version", "path")).alias("s")).first()["s"]
        return None if latest is None else (int(latest["version"]), latest["path"])

    def _rows(self, upto: int | None = None) -> DataFrame | None:
        snap = self._latest_snapshot()
        log = read_if_exists(self.spark, f"{self.store}/updates")
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(snap[1]))
        if log is not None:
            newer = log.where(F.col("batch_id") > F.lit(-1 if snap is None else snap[0]))
            if upto is not None:
                newer = newer.where(F.col("batch_id") <= F.lit(upto))
            parts.append(newer.drop("batch_id"))
        if not parts:
            return None
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def current(self) -> DataFrame | None:
        rows = self._rows()
        return None if rows is None else newest_per_key(rows, self.key, self.version)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        newest_per_key(batch, self.key, self.version).write.mode("overwrite").parquet(batch_partition(f"{self.store}/updates", batch_id))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            folded = newest_per_key(self._rows(upto=batch_id), self.key, self.version)
            path = f"{self.store}/base/{uuid.uuid4().hex}"
            folded.write.parquet(path)
            self.spark.createDataFrame([(batch_id, path)], "version long, path string").write.mode("append").parquet(f"{self.store}/manifest")


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    once: bool = True,
) -> None:
    """Run a streaming query through ``handle`` (a micro-batch function) until
    the available input is consumed; progress lives in ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
