"""Physical plans: filters reach the scan, revisions and pivots share a shuffle."""

from __future__ import annotations

import contextlib
import io

from tabstat.plans import production as P


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_filters_reach_the_fact_scan(spark, sf01):
    plan = _plan(P.production_yearly_pivot(spark, sf01, "World", "Apples"))
    details = plan[plan.index("(1) Scan parquet") :]
    pushed = details[details.index("PushedFilters:") :].split("\n")[0]
    assert "EqualTo(area_code" in pushed or "In(area_code" in pushed
    assert "EqualTo(item_code" in pushed or "In(item_code" in pushed


def test_pivot_all_uses_one_shuffle_before_the_pivot(spark, sf01):
    plan = _plan(P.production_element_pivot_all(spark, sf01))
    tree = plan.split("\n\n")[0]
    shuffles = [ln for ln in tree.splitlines() if "Exchange" in ln and "BroadcastExchange" not in ln]
    assert len(shuffles) == 1
    assert "SortAggregate" not in tree
    assert "ReadSchema: struct<area_code:int,item_code:bigint,element_code:int,year:int,value:decimal(18,2),loaded_at:timestamp_ntz>" in plan


def test_fact_load_uses_one_shuffle(spark, sf01):
    current, _ = P.load_current_facts(*P._star(spark, sf01))
    tree = _plan(current).split("\n\n")[0]
    assert sum("Exchange" in line for line in tree.splitlines()) == 1
    assert "Join" not in tree
