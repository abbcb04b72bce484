"""Correlations and model searches on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from cohortlens.plans import matrix_jobs


def expected(x, a, b):
    rows = ~np.isnan(x[:, a]) & ~np.isnan(x[:, b])
    p, q = x[rows, a], x[rows, b]
    if rows.sum() < 2 or (p == p[0]).all() or (q == q[0]).all():
        return None
    return abs(np.corrcoef(p - p[0], q - q[0])[0, 1])


def test_family_searches_share_vectors_and_cover_their_features(spark):
    rng = np.random.default_rng(3)
    names = ["Operations_x", "Operations_y", "CreditCard_Payment_z", "Sex"]
    rows = [(float(a > 0), float(a), float(b), float(b - a), float(a > 0.5), i % 3) for i, (a, b) in enumerate(rng.normal(size=(120, 2)))]
    train = spark.createDataFrame(rows, "Target double, " + ", ".join(f"{n} double" for n in names) + ", fold int")
    found = matrix_jobs.search_families(spark, train, names).collect()
    scopes = {scope: {r.feature for r in found if r.scope == scope} for scope in {r.scope for r in found}}
    assert scopes == {"all": set(names), "operations": {"Operations_x", "Operations_y"}, "credit_card_payment": {"CreditCard_Payment_z"}, "others": {"Sex"}}
    assert all(len({r.cv_auc for r in found if r.scope == scope}) == 1 for scope in scopes)
    best = max((r for r in found if r.scope == "operations"), key=lambda r: r.split_count)
    assert best.feature == "Operations_x" and best.cv_auc > 0.95
