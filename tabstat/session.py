"""Session helpers: a shared work folder for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Bumped whenever the layout of stored job tables changes, so that a new
# layout never resumes from progress recorded under an older one.
STORE_LAYOUT = "3"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used as is, else the one the
    caller gave to ``setCheckpointDir``.  Only when there is neither is a folder
    beside the warehouse's tables used: every executor can reach the warehouse,
    unlike a machine's temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    # Spark checkpoints into a new folder below the one it was given, one per application.
    return (root or context.getCheckpointDir().rsplit("/", 1)[0]).rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's stored tables, keyed by the job and its inputs.

    Reruns of a job on the same inputs find their earlier tables (so loads are
    idempotent); a job over different inputs never sees them.
    """
    keys = [STORE_LAYOUT, *(os.path.abspath(i) if "://" not in i else i for i in inputs)]
    tag = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tabstat/{job}/{tag}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then reuse the rows instead of computing them again, and lost
    executors cost no more than the tasks they ran.  Every call writes a folder
    of its own; results read it lazily, so it stays until the shared folder is
    cleaned."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tabstat/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
