"""Statistics operators against NumPy and brute force, with odd values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.operators import stats
from taxilens.operators.quantiles import approx_quantiles, exact_order_statistics, exact_quantiles

ODD = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, float("nan")]


def _values(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quartiles_and_fences_interpolate(spark):
    df = _values(spark, ODD)
    q = exact_order_statistics(df, ["x"], (0.25, 0.5, 0.75))["x"]
    assert q["n"] == 6
    assert q["q"] == {0.25: 2.25, 0.5: 3.5, 0.75: 4.75}
    f = stats.tukey_fences(df, ["x"])["x"]
    assert (f["lower"], f["upper"]) == (-1.5, 8.5)
    kept = stats.iqr_filter(df, ["x"]).collect()
    assert sorted(r[0] for r in kept) == [1.0, 2.0, 3.0, 4.0, 5.0]


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, parts):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(0, 1, 3000).round(3), np.full(2000, 0.5), rng.integers(0, 5, 500)])
    df = _values(spark, [float(v) for v in vals]).repartition(parts)
    probs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, ["x"], probs, buckets=16).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_quantiles_of_empty_column_are_null(spark):
    df = _values(spark, [None, float("nan")])
    rows = exact_quantiles(df, ["x"], (0.5,)).collect()
    assert rows[0]["value"] is None


def test_describe_matches_pandas(spark):
    import pandas as pd
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]
    row = stats.describe(_values(spark, vals + [float("nan")]), ["x"]).first()
    s = pd.Series(vals, dtype="float64").describe().round(3)
    assert (row["n"], row["mean"], row["std"], row["min"], row["q1"], row["median"], row["q3"], row["max"]) == (
        s["count"], s["mean"], s["std"], s["min"], s["25%"], s["50%"], s["75%"], s["max"])


def test_histogram_counts_sum_and_last_bin_holds_max(spark):
    rng = np.random.default_rng(5)
    vals = [float(v) for v in rng.exponential(3, 500).round(2)]
    h = stats.histogram(_values(spark, vals), "x").collect()
    assert sum(r["n"] for r in h) == len(vals)
    assert h[-1]["hi"] == max(vals)
    counts, edges = np.histogram(vals, bins=len(h), range=(min(vals), max(vals)))
    assert [r["n"] for r in h] == list(counts)
    area = sum(r["density"] * (r["hi"] - r["lo"]) for r in h)
    assert area == pytest.approx(1.0)


def test_histogram_of_constant_is_one_bin(spark):
    h = stats.histogram(_values(spark, [2.0, 2.0, 2.0]), "x").collect()
    assert [tuple(r) for r in h] == [(1, 2.0, 2.0, 3, None)]


def test_kernel_density_matches_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 10.0]
    rows = stats.kernel_density(_values(spark, vals), "x").orderBy("i").collect()
    n, sd = len(vals), float(np.std(vals, ddof=1))
    h = sd * n ** (-1 / 5)
    xs = np.linspace(min(vals) - 3 * h, max(vals) + 3 * h, 100)
    want = [sum(math.exp(-((x - v) / h) ** 2 / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r["i"] for r in rows] == list(range(1, 101))
    assert [r["x"] for r in rows] == pytest.approx(list(xs))
    assert [r["density"] for r in rows] == pytest.approx(want)
    assert np.trapezoid([r["density"] for r in rows], xs) == pytest.approx(1.0, abs=0.02)
    assert stats.kernel_density(_values(spark, [4.0, 4.0]), "x").count() == 0


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(9)
    vals = np.sort(rng.normal(0, 1, 5000))
    got = {r["prob"]: r["value"] for r in approx_quantiles(_values(spark, list(map(float, vals))), ["x"],
                                                            (0.25, 0.5, 0.75), 1000).collect()}
    for p, v in got.items():
        rank = int(np.searchsorted(vals, v)) + 1
        assert abs(rank - p * len(vals)) <= 0.01 * len(vals)


def test_size_audit(spark):
    a = _values(spark, [1.0, 2.0, 3.0])
    row = stats.size_audit(a, a.where(F.col("x") > 1)).first()
    assert tuple(row) == (3, 2, 1)


def test_exact_quantiles_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    values = st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                                st.none(), st.just(float("nan"))), min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(values, st.integers(1, 5))
    def check(vals, parts):
        df = _values(spark, vals).repartition(parts)
        clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
        got = {r["prob"]: r["value"] for r in exact_quantiles(df, ["x"], (0.0, 0.3, 0.5, 0.9, 1.0), buckets=4).collect()}
        for p, v in got.items():
            if len(clean) == 0:
                assert v is None
            else:
                assert v == pytest.approx(float(np.quantile(clean, p)), rel=1e-12, abs=1e-9)

    check()
