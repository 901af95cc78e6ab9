"""Known answers of the series indicators and the text helpers."""

import math

import numpy as np
import pytest

from trendsmith.functions import series as S

RAMP = [float(i) for i in range(1, 61)]
FLAT = [5.0] * 60
SPIKE = [0.0] * 59 + [60.0]


def _one(spark, values, expr):
    df = spark.createDataFrame([(values,)], "x array<double>")
    return df.select(expr("x").alias("v")).first()["v"]


@pytest.mark.parametrize("values,ema,stddev,ker,kama", [
    (RAMP, 30.5, 17.464249, 1.0, 59.444444),
    (FLAT, 5.0, 0.0, 0.0, 5.0),
    (SPIKE, 1.0, 7.745967, 1.0, 26.666667),
])
def test_indicator_known_answers(spark, values, ema, stddev, ker, kama):
    assert _one(spark, values, lambda x: S.ema(x, 60)) == pytest.approx(ema, abs=1e-6)
    assert _one(spark, values, S.sample_stddev) == pytest.approx(stddev, abs=1e-6)
    assert _one(spark, values, S.efficiency_ratio) == pytest.approx(ker, abs=1e-6)
    assert _one(spark, values, S.kama) == pytest.approx(kama, abs=1e-6)


@pytest.mark.parametrize("values,expected", [(RAMP, 61.0), (FLAT, 5.0), (SPIKE, 39.0)])
def test_holt_fixed_parameters(spark, values, expected):
    fit = _one(spark, values, lambda x: S.holt_fit(x, 0.5, 0.3))
    assert fit["forecast"] == pytest.approx(expected, abs=1e-6)


def _holt_brute(x):
    best = None
    for a in S.HOLT_GRID:
        for b in S.HOLT_GRID:
            level, trend, sse = x[0], x[1] - x[0], 0.0
            for v in x[2:]:
                fc = level + trend
                sse += (v - fc) ** 2
                new_level = a * v + (1 - a) * fc
                trend = b * (new_level - level) + (1 - b) * trend
                level = new_level
            cand = (round(sse, 6), a, b, level + trend)
            if best is None or cand[:3] < best[:3]:
                best = cand
    return best


def test_holt_grid_choice_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    for _ in range(5):
        x = [float(v) for v in rng.poisson(3.0, 60)]
        got = _one(spark, x, S.holt_forecast)
        exp = _holt_brute(x)
        assert (got["alpha"], got["beta"]) == (exp[1], exp[2])
        assert got["forecast"] == pytest.approx(exp[3], rel=1e-9, abs=1e-9)


def test_ema_with_shorter_seed(spark):
    x = [float(v) for v in range(60)]
    n = 10
    e = sum(x[:n]) / n
    for v in x[n:]:
        e += 2 / (n + 1) * (v - e)
    assert _one(spark, x, lambda c: S.ema(c, n)) == pytest.approx(e)


def test_stddev_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = [float(v) for v in rng.normal(size=60)]
    assert _one(spark, x, S.sample_stddev) == pytest.approx(float(np.std(x, ddof=1)))
    assert not math.isnan(_one(spark, x, S.efficiency_ratio))
