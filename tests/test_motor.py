"""Motor jobs against DuckDB reference SQL and NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from sqlcheck import duck


def _pm(folder):
    return np.array([v for (v,) in duck(folder).execute("SELECT pm FROM motor_readings WHERE pm IS NOT NULL").fetchall()])


def test_repair_reads_each_reading_once(spark):
    """A window up to a group's last row is read anew for every row, so long sessions would take forever."""
    from tabstat.operators.ordering import fill_between

    rows = spark.createDataFrame([(1, 1, None), (1, 2, 2.0)], "g int, i int, a double")
    plan = fill_between(rows, ["g"], ["i"], ["a"])._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
