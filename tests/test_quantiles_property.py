"""Exact quantiles against a brute-force computation on generated groups."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.aggregates import exact_quantiles

values = st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False))
groups = st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=groups, accuracy=st.sampled_from([4, 100, 10_000]))
def test_exact_quantiles_match_brute_force(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", (0.1, 0.5, 0.9), ("p10", "p50", "p90"),
                                               accuracy=accuracy).collect()}
    expected = {}
    for g, v in rows:
        expected.setdefault(g, [])
        if v is not None:
            expected[g].append(v)
    assert set(got) == {g for g, vs in expected.items() if vs}
    for g, r in got.items():
        vs = np.array(sorted(expected[g]))
        assert r["n"] == len(vs) and r["min"] == vs[0] and r["max"] == vs[-1]
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert r[name] == pytest.approx(float(np.quantile(vs, p)), rel=1e-9, abs=1e-6)


def test_hot_group_with_small_sketch_stays_exact(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(100, 30, 50_000).round(2)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in hot[:50]]
    got = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
                                               (0.25, 0.5, 0.75), ("q1", "q2", "q3"), accuracy=100).collect()}
    for g, vs in (("hot", hot), ("cold", hot[:50])):
        for p, name in ((0.25, "q1"), (0.5, "q2"), (0.75, "q3")):
            assert got[g][name] == pytest.approx(float(np.quantile(vs, p)))
