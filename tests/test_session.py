"""Stored tables on a session that names no checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from tabstat.session import checkpoint_root, stored
from tabstat.streaming.jobs import production_facts_daily_append

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
assert stored(spark.range(7)).count() == 7
root = checkpoint_root(spark)
first, second = (production_facts_daily_append(spark, sys.argv[1]).count() for _ in range(2))
assert first == second > 0
assert checkpoint_root(spark) == root
spark.sparkContext.setCheckpointDir(sys.argv[2] + "/given")
assert checkpoint_root(spark) == checkpoint_root(spark) == "file:" + sys.argv[2] + "/given"
"""


def test_jobs_find_their_tables_again_without_a_named_folder(sf001, tmp_path):
    (tmp_path / "conf").mkdir()
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", JOB, sf001, str(tmp_path / "warehouse")], env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
