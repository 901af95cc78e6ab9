"""The 17-metric trend table against a brute-force computation in numpy.

Raw points are read through the reference SQL on DuckDB, rolled up with
pandas where a horizon reads a tier, and every metric is recomputed from its
definition.
"""

import numpy as np
import pytest

from tests.compare import duck
from tests.test_functions import _holt_brute
from tests.test_theil_sen import brute
from trendsmith.config import DEFAULT_AS_OF, HORIZONS, epoch_micros, micros
from trendsmith.plans.trends import trend_rows
from trendsmith.sql import RAW_POINTS_SQL

MEANS = {"mean_sentiment": "sentiment_raw", "abstract_difference": "contains_abstract_raw",
         "mean_questions": "questions", "mean_exclamations": "exclamations",
         "mean_length": "length", "mean_bot_rating": "bot_rating"}
CHAIN = {"currently": [], "today": [2], "week": [2, 20]}  # rollup windows in minutes


def raw_points(data_dir):
    df = duck(data_dir).execute(f"SELECT *, epoch_us(ts) AS us FROM ({RAW_POINTS_SQL})").df()
    return df.drop(columns=["ts"])


def downsample(df, minutes):
    w = minutes * 60_000_000
    g = df.assign(b=df["us"] // w).groupby(["doi", "b"])
    out = g.agg(score=("score", "sum"), followers=("followers", "sum"), count=("count", "sum"),
                **{c: (c, "mean") for c in MEANS.values()}).reset_index()
    out["us"] = (out["b"] + 1) * w
    return out.drop(columns=["b"])


def expected(data_dir, name):
    hz = HORIZONS[name]
    rows = raw_points(data_dir)
    for m in CHAIN[name]:
        rows = downsample(rows, m)
    a = epoch_micros(DEFAULT_AS_OF)
    L, w = micros(hz.lookback), micros(hz.window)
    rows = rows[(rows["us"] >= a - L) & (rows["us"] < a)]
    last = (a - 1) // w
    out = {}
    for doi, g in rows.groupby("doi"):
        if len(g) <= hz.min_count:
            continue
        g = g.sort_values("us")
        age = (a - g["us"].to_numpy()) / 1e6
        sums = g.assign(b=g["us"] // w).groupby("b")["score"].sum()
        x = [float(sums.get(last - 59 + i, 0.0)) for i in range(60)]
        steps = sum(abs(x[i] - x[i - 1]) for i in range(1, 60))
        ker = 0.0 if steps == 0 else abs(x[59] - x[0]) / steps
        sc = (ker * (2 / 3 - 2 / 31) + 2 / 31) ** 2
        rec = {
            "count": int(g["count"].sum()),
            "score": float((g["score"] * np.exp(hz.gravity * age)).sum()),
            "sum_followers": float(g["followers"].sum()),
            "mean_age": float(np.mean(np.sign(age) * np.floor(np.abs(age) + 0.5))),
            "mean_score": float((g["score"] / g["count"]).mean()),
            "ema": float(np.mean(x)), "stddev": float(np.std(x, ddof=1)), "ker": ker,
            "kama": x[58] + sc * (x[59] - x[58]),
            "projected_change": _holt_brute(x)[3],
            "trending": brute(list(g["score"])),
        }
        rec.update({k: float(g[c].mean()) for k, c in MEANS.items()})
        out[doi] = rec
    return out


@pytest.mark.parametrize("name", ["currently", "today", "week"])
def test_trend_table_matches_brute_force(spark, sf001, name):
    want = expected(sf001, name)
    got = {r["publication_doi"]: r.asDict() for r in trend_rows(spark, sf001, name).collect()}
    assert set(got) == set(want) and want
    for doi, rec in want.items():
        assert got[doi]["duration"] == name
        for col, v in rec.items():
            assert got[doi][col] == pytest.approx(v, rel=1e-9, abs=1e-7), (doi, col)


def test_decay_law(spark, sf001):
    """Moving the calculation time later by d seconds scales the score by exp(gravity * d)."""
    from datetime import timedelta

    from trendsmith.operators.metrics import key_stats
    from trendsmith.functions.timefn import to_col
    from trendsmith.plans.common import points
    hz = HORIZONS["month"]
    pts = points(spark, sf001).filter("ts < timestamp'2025-06-20 00:00:00'")
    t0 = DEFAULT_AS_OF - timedelta(days=5)
    d = 3600 * 24
    a = {r["doi"]: r["score"] for r in key_stats(pts, to_col(t0), hz.lookback + timedelta(days=30), hz.gravity, 0, series=False).collect()}
    b = {r["doi"]: r["score"] for r in key_stats(pts, to_col(t0 + timedelta(seconds=d)), hz.lookback + timedelta(days=31), hz.gravity, 0, series=False).collect()}
    common = set(a) & set(b)
    assert common
    for k in common:
        assert b[k] == pytest.approx(a[k] * np.exp(hz.gravity * d), rel=1e-9)
