"""Incremental loads and streaming upserts: exact results across restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabstat.plans import prices as P
from tabstat.plans import production as PR
from tabstat.sources.tables import load_table
from tabstat.streaming import jobs as J
from tabstat.streaming.loads import append_by_day


def _write_parts(src: str, table: str, parts: int, seed: int, folder: str, pick=None) -> str:
    """Write one table as ``parts`` shuffled files into ``folder`` (only the
    part numbers in ``pick`` when given), so a stream sees the rows in an
    arbitrary order and batch split."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(np.random.default_rng(seed).permutation(t.num_rows))
    for i, chunk in enumerate(np.array_split(np.arange(t.num_rows), parts)):
        if pick is None or i in pick:
            pq.write_table(t.take(chunk), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_append_is_exact_and_rerunnable(spark, odd):
    facts = load_table(spark, odd, "production_facts")
    out = tempfile.mkdtemp(prefix="append-")
    first_days = facts.where(F.to_date("loaded_at") < F.lit("2024-06-01"))
    append_by_day(first_days, f"{out}/t", f"{out}/ledger")
    once = append_by_day(facts, f"{out}/t", f"{out}/ledger")
    twice = append_by_day(facts, f"{out}/t", f"{out}/ledger")
    want = _rows(facts)
    assert _rows(once.select(*facts.columns)) == want
    assert _rows(twice.select(*facts.columns)) == want


def test_daily_append_rejects_mismatched_batch(spark, odd):
    facts = load_table(spark, odd, "production_facts")
    out = tempfile.mkdtemp(prefix="append-")
    append_by_day(facts.where(F.to_date("loaded_at") < F.lit("2024-03-01")), f"{out}/t", f"{out}/ledger")
    wrong = facts.withColumn("year", F.col("year").cast("string"))
    after = append_by_day(wrong, f"{out}/t", f"{out}/ledger")
    assert after.count() == facts.where(F.to_date("loaded_at") < F.lit("2024-03-01")).count()
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.where("status = 'rejected'").count() > 0


def test_stream_merge_survives_restart(spark, odd):
    src = tempfile.mkdtemp(prefix="stream-src-")
    schema = load_table(spark, odd, "production_facts").schema
    store = tempfile.mkdtemp(prefix="merge-")
    areas, products, elements = (load_table(spark, odd, t) for t in ("areas", "products", "elements"))
    _write_parts(odd, "production_facts", 6, 5, src, pick={0, 1, 2})
    J.merge_facts_stream(J.file_stream(spark, src, "production_facts", 1, schema), areas, products, elements, store, 2)
    _write_parts(odd, "production_facts", 6, 5, src, pick={3, 4, 5})
    J.merge_facts_stream(J.file_stream(spark, src, "production_facts", 1, schema), areas, products, elements, store, 2)
    J.merge_facts_stream(J.file_stream(spark, src, "production_facts", 1, schema), areas, products, elements, store, 2)
    assert spark.read.parquet(f"{store}/manifest").count() >= 2
    want = PR.production_facts_load(spark, odd).drop("versions")
    got = J.current_from_log(spark, store).select(*want.columns)
    assert _rows(got) == _rows(want)
    bad = spark.read.parquet(f"{store}/quarantine")
    _, bad_load = PR.load_current_facts(*PR._star(spark, odd))
    assert bad.count() == bad_load.count()


def test_price_stream_matches_batch_paths(spark, odd):
    src = _write_parts(odd, "daily_returns", 5, 9, tempfile.mkdtemp(prefix="stream-src-"))
    schema = load_table(spark, odd, "daily_returns").schema
    store = tempfile.mkdtemp(prefix="prices-")
    starts = load_table(spark, odd, "series_starts")
    J.latest_prices_stream(J.file_stream(spark, src, "daily_returns", 2, schema), starts, store, 2)
    J.latest_prices_stream(J.file_stream(spark, src, "daily_returns", 2, schema), starts, store, 2)
    got = {(r["series_id"], r["scenario"]): r for r in J.latest_from_log(spark, store).collect()}
    paths = P.price_paths(spark, odd)
    last = paths.groupBy("series_id", "scenario").agg(F.max("step").alias("step"))
    steps = {tuple(r)[:2]: r[2] for r in load_table(spark, odd, "daily_returns").groupBy("series_id", "scenario").agg(F.count_distinct("step")).collect()}
    want = {(r["series_id"], r["scenario"]): r for r in paths.join(last, ["series_id", "scenario", "step"]).collect()}
    for k, r in want.items():
        if r["step"] == 0:
            continue
        assert got[k]["last_step"] == r["step"]
        assert got[k]["steps_received"] == steps[k]
        assert got[k]["price"] == pytest.approx(r["price"], abs=0.011)


def test_registered_stream_jobs_run(spark, sf001):
    assert J.production_facts_stream_merge(spark, sf001).count() > 0
    assert J.price_stream_latest(spark, sf001).count() > 0
    facts = load_table(spark, sf001, "production_facts")
    assert J.production_facts_daily_append(spark, sf001).count() == facts.count()


def test_streams_read_table_folders(spark, odd, tmp_path):
    """Large tables are folders of part files; a stream reads all of them."""
    load_table(spark, odd, "daily_returns").repartition(4).write.parquet(str(tmp_path / "daily_returns.parquet"))
    load_table(spark, odd, "series_starts").write.parquet(str(tmp_path / "series_starts.parquet"))
    assert _rows(J.price_stream_latest(spark, str(tmp_path))) == _rows(J.price_stream_latest(spark, odd))


def test_rejected_day_loads_once_corrected(spark, tmp_path):
    target, ledger = str(tmp_path / "target"), str(tmp_path / "ledger")
    first = spark.sql("SELECT 1 AS a, timestamp'2024-01-01 10:00:00' AS loaded_at")
    second = spark.sql("SELECT 2 AS a, timestamp'2024-01-02 10:00:00' AS loaded_at")
    append_by_day(first, target, ledger)
    append_by_day(second.withColumnRenamed("a", "b"), target, ledger)
    assert append_by_day(first, target, ledger).count() == 1
    assert sorted(r["a"] for r in append_by_day(first.union(second), target, ledger).collect()) == [1, 2]
