"""The trend test and the forecast backtest against plain calculations."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from trendsmith.operators.mann_kendall import mann_kendall
from trendsmith.plans import trends


def plain_test(y):
    n = len(y)
    s = sum((b > a) - (b < a) for i, a in enumerate(y) for b in y[i + 1:])
    groups = [y.count(v) for v in set(y)]
    spread = (n * (n - 1) * (2 * n + 5) - sum(g * (g - 1) * (2 * g + 5) for g in groups)) / 18
    z = 0.0 if s == 0 else (s - math.copysign(1, s)) / math.sqrt(spread)
    p = math.erfc(abs(z) / math.sqrt(2))
    return n, s, z, round(p, 4), "no trend" if p >= 0.05 else "increasing" if z > 0 else "decreasing"


def test_trend_test_equals_all_pairs(spark):
    draw = random.Random(4)
    series = {"ties": [float(draw.randint(0, 5)) for _ in range(300)], "flat": [2.0] * 40, "one": [1.0],
              "up": [i + draw.gauss(0, 30) for i in range(257)], "down": [-float(i) for i in range(64)],
              "noise": [draw.gauss(0, 1) for _ in range(100)], "zeros": [0.0, -0.0, 1e-9, -1.0, 0.0]}
    rows = [(k, i, v) for k, y in series.items() for i, v in enumerate(y)]
    draw.shuffle(rows)
    got = {r.doi: tuple(r)[1:] for r in mann_kendall(spark.createDataFrame(rows, "doi string, ts int, score double")).collect()}
    assert got.keys() == series.keys()
    for key, y in series.items():
        want = plain_test([round(v, 6) for v in y])
        assert got[key][:2] == want[:2] and got[key][3:] == want[3:] and got[key][2] == pytest.approx(want[2])


def test_significance_covers_the_trend_table(spark, sf0001):
    tested = trends.trend_significance(spark, sf0001).toPandas().set_index("publication_doi")
    table = trends.trend_rows(spark, sf0001, "month").toPandas().set_index("publication_doi")
    assert len(tested) and set(tested.index) == set(table.index)


def test_backtest_repeats_the_forecasts_of_each_time(spark, sf0001):
    window = timedelta(minutes=6)
    start = datetime(2025, 6, 30, 23, 41, tzinfo=timezone.utc)
    errors = {}
    for tick in (start + timedelta(minutes=1), start + timedelta(minutes=7)):
        series = {r.doi: r.series for r in trends.dense_series(spark, sf0001, tick).collect()}
        forecasts = {r.doi: r.projected_change for r in trends.holt_forecast(spark, sf0001, tick).collect()}
        scores = {}
        for r in trends.lookback_points(spark, sf0001, tick + window, window).collect():
            scores[r.doi] = scores.get(r.doi, 0.0) + r.score
        for doi, forecast in forecasts.items():
            actual = scores.get(doi, 0.0)
            errors.setdefault(doi, []).append((forecast - actual, series[doi][-1] - actual))
    got = trends.forecast_backtest(spark, sf0001, start, start + timedelta(minutes=18)).collect()
    assert got and {r.doi for r in got} == errors.keys()
    for r in got:
        made = errors[r.doi]
        want = [len(made), *(sum(x) / len(made) for x in zip(*((abs(e), e, abs(n)) for e, n in made)))]
        assert list(r)[1:] == pytest.approx(want, abs=1e-6)
    assert trends.forecast_backtest(spark, sf0001, start, start).count() == 0
