"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.session import stored

__all__ = ["join_by_size", "stored", "stored_texts"]

TEXT_ROWS = 1000  # rows that a Python task holds at once where they carry texts


def stored_texts(df: DataFrame) -> DataFrame:
    """:func:`stored` for a step that reads texts in Python: rows go there in
    small batches, as texts are long and batches are held several times."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    conf.set(name, str(min(int(before), TEXT_ROWS) if int(before) > 0 else TEXT_ROWS))
    try:
        return stored(df)
    finally:
        conf.set(name, before)


BROADCAST_ROWS = 1_000_000


def join_by_size(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join that sends ``right``, a table of a few numbers per row, to every
    task when it has at most ``BROADCAST_ROWS`` rows, and shuffles both sides
    when it has more."""
    few = right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return left.join(F.broadcast(right) if few else right, on, how)
