"""Exact vector search and archive audits against direct comparison (made-up rows)."""

from __future__ import annotations

import numpy as np

from tabstat.llm import cover_tree, fixity


def test_top_k_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "CANDIDATE_BLOCK", 700)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 9)
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(2000, 8)) * 0.2 + rng.integers(-1, 2, (2000, 1))).round(2)
    points[50:80] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000, None), (3100, [1.0, None] * 4), (3200, [float("nan")] * 8), (5, points[5].tolist())]
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in cover_tree.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    whole = np.floor(points * 1024).astype(np.int64)
    want = {}
    for q in range(0, 2000, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:10]
        want |= {(q, k + 1): (int(i), int(scores[i])) for k, i in enumerate(best)}
    assert got == want
    assert cover_tree.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_audit_finds_each_damaged_record(spark):
    rows = [(f"a{i % 3}", i * 9000, f"record {i}".encode()) for i in range(400)]
    copy = [(a, p, b"changed" if p == 90_000 else r) for a, p, r in rows if p != 270_000] + [("a9", 5, b"new"), rows[7]]
    sides = [spark.createDataFrame(r, "archive string, position long, record binary") for r in (rows, copy)]
    found = {(r["archive"], r["position"], r["damage"]) for r in fixity.audit_replicas(*sides).collect()}
    assert found == {("a1", 90_000, "changed"), ("a0", 270_000, "missing"), ("a9", 5, "extra")}
    assert fixity.audit_replicas(sides[0], sides[0]).count() == 0
    assert fixity.audit_replicas(sides[0].limit(0), sides[0].limit(0)).count() == 0
