"""Theil-Sen slopes: in one task, in blocks and approximate, against a brute-force median of all pair slopes."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendsmith.functions import slopes
from trendsmith.operators.theil_sen import sens_slopes
from trendsmith.operators.theil_sen_blocks import large_slopes


def brute(y):
    n = len(y)
    if n < 2:
        return 0.0
    return float(np.median([(y[j] - y[i]) / (j - i) for i in range(n) for j in range(i + 1, n)]))


@pytest.mark.parametrize("n", [2, 3, 40, 600, 1201])
def test_counting_finds_the_median_of_all_pairs(n, monkeypatch):
    monkeypatch.setattr(slopes, "LISTED", 50)
    monkeypatch.setattr(slopes, "SAMPLE", 30)
    draw = np.random.default_rng(n)
    for y in (draw.normal(size=n), draw.integers(0, 3, n) * 1.0, 2 + 0.1 * np.arange(n), np.exp(4 * draw.normal(size=n)),
              np.floor(np.arange(n) / 7) * 7.7, np.where(draw.random(n) < 0.02, 5.0, 0.0), np.zeros(n)):
        expected = np.median(np.concatenate([(y[d:] - y[:-d]) / d for d in range(1, n)]))
        assert slopes.median_slope(y) == pytest.approx(expected, rel=1e-11, abs=1e-11)


def test_cost_of_long_series_is_not_quadratic():
    draw, times = np.random.default_rng(0), []
    for n in (10_000, 100_000):
        start = time.process_time()
        slopes.median_slope(draw.normal(size=n).cumsum())
        times.append(time.process_time() - start)
    assert times[1] < 40 * times[0]


def _points(spark, series):
    rows = [(k, t, float(v)) for k, ys in series.items() for t, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "doi string, t long, score double")
    df = df.withColumn("ts", F.timestamp_seconds("t")).drop("t")
    sizes = df.groupBy("doi").agg(F.count(F.lit(1)).alias("n_points"))
    return df, sizes


def _series():
    rng = np.random.default_rng(11)
    return {
        "ramp": [2.0 + 0.5 * k for k in range(150)],  # slope 0.5
        "noise": list(rng.normal(size=301)),
        "ties": [float(v) for v in rng.integers(0, 3, size=230)],  # many equal slopes
        "odd_pairs": list(rng.normal(size=97)),
        "tiny": [1.0, 3.0],
        "single": [4.0],
    }


@pytest.mark.parametrize("limit", [4096, 40])
def test_exact_slopes_match_brute_force(spark, limit):
    series = _series()
    pts, sizes = _points(spark, series)
    got = {r["doi"]: r["trending"] for r in sens_slopes(pts, sizes, array_limit=limit).collect()}
    assert set(got) == set(series)
    for k, ys in series.items():
        assert got[k] == pytest.approx(brute(ys), abs=1e-12), k
    assert got["ramp"] == pytest.approx(0.5)


def test_block_path_small_rounds(spark):
    # Tiny sample and listing sizes force several narrowing rounds.
    series = {k: v for k, v in _series().items() if len(v) > 50}
    pts, sizes = _points(spark, series)
    out = large_slopes(pts.join(sizes, "doi"), sizes, ("doi",), "ts", "score", "trending", block=32,
                       sample_size=50, candidates=4, enumerate_limit=200)
    got = {r["doi"]: r["trending"] for r in out.collect()}
    for k, ys in series.items():
        assert got[k] == pytest.approx(brute(ys), abs=1e-12), k


def test_approximate_rank_bound(spark):
    series = {k: v for k, v in _series().items() if len(v) > 50}
    pts, sizes = _points(spark, series)
    tol = 0.01
    out = sens_slopes(pts, sizes, array_limit=40, tolerance=tol)
    for r in out.collect():
        ys = series[r["doi"]]
        s = np.array([(ys[j] - ys[i]) / (j - i) for i in range(len(ys)) for j in range(i + 1, len(ys))])
        n = len(s)
        assert (s < r["trending"]).sum() <= n / 2 + tol * n
        assert (s > r["trending"]).sum() <= n / 2 + tol * n
