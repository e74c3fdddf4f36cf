"""Results do not depend on partitioning or on how rows are cut into blocks."""

from __future__ import annotations

import pytest
from tabstat.plans import homes as H


def test_location_and_normality_with_small_ranges(spark, odd):
    base_loc = sorted(H.home_price_location_tests(spark, odd).collect())
    base_norm = sorted(H.home_price_normality(spark, odd).collect())
    base_qq = sorted(H.home_price_normal_qq(spark, odd).collect())
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    for a, b in zip(base_loc, sorted(H.home_price_location_tests(spark, odd).collect())):
        assert a["signed_rank_s"] == pytest.approx(b["signed_rank_s"], rel=1e-12)
    for a, b in zip(base_norm, sorted(H.home_price_normality(spark, odd).collect())):
        assert a["ad_a2"] == pytest.approx(b["ad_a2"], rel=1e-9)
    assert base_qq == sorted(H.home_price_normal_qq(spark, odd).collect())
    spark.conf.unset(name)
