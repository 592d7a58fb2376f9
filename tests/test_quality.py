"""Quality suite, gate, profiles and the approximate quartiles."""

from __future__ import annotations

import math
import os

import pytest


def test_exact_quantiles_match_linear_interpolation(spark):
    from basketflow.operators.stats import exact_quantiles
    # Made-up values for the test, with repeats and a NULL.
    vals = [5.0, 1.0, 3.0, 3.0, None, 10.0, 7.5, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0], ["a", "b", "c", "d", "e"]).first()
    clean = sorted(v for v in vals if v is not None)

    def interp(p):
        pos = p * (len(clean) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return clean[lo] + (clean[hi] - clean[lo]) * (pos - lo)
    assert [got.a, got.b, got.c, got.d, got.e] == pytest.approx([interp(p) for p in (0, .25, .5, .75, 1)])
