"""Many refresh times in one job against one calculation per refresh time."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from trendsmith import schemas
from trendsmith.config import HORIZONS
from trendsmith.functions.timefn import ts_lit
from trendsmith.operators.refreshes import Ticks, trend_tables
from trendsmith.operators.trends import trend_table
from trendsmith.session import configure

START = datetime(2025, 6, 30, 12, 1, 30, tzinfo=timezone.utc)
HZ = HORIZONS["currently"]
EVERY = timedelta(minutes=50)


@pytest.fixture(scope="module")
def points(spark):
    """Made-up points: a hot publication, rare ones, ties, missing fields, and times on the edges of lookbacks."""
    configure(spark)
    draw = np.random.default_rng(5)
    edges = [START + EVERY * k - HZ.lookback * back for k in range(5) for back in (0, 1)]
    rows = []
    for doi, n in (("hot", 400), ("warm", 60), ("rare", 3)):
        times = {START + timedelta(microseconds=int(u)) for u in draw.integers(-9 * 3600 * 10**6, 4 * 3600 * 10**6, n)}
        for t in times | set(edges):
            fields = {c: float(draw.integers(0, 5)) for c in schemas.MEAN_FIELDS}
            if draw.random() < 0.1:
                fields["length"] = None
            rows.append((doi, t, float(draw.integers(-3, 9)), int(draw.integers(0, 50)), int(draw.integers(1, 4)),
                         *fields.values()))
    names = ["doi", "ts", "score", "followers", "count", *schemas.MEAN_FIELDS]
    types = ["string", "timestamp", "double", "long", "long"] + ["double"] * len(schemas.MEAN_FIELDS)
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types))).checkpoint()


def rows_of(table):
    df = table.toPandas().sort_values("publication_doi").reset_index(drop=True)
    return df[list(schemas.TREND_COLUMNS)]


@pytest.mark.parametrize("array_limit", [1 << 17, 100])
def test_each_refresh_equals_its_own_calculation(spark, points, array_limit):
    ticks = Ticks.between(START, START + EVERY * 4 + timedelta(seconds=9), EVERY)
    assert ticks.count == 4
    found = trend_tables(points, HZ, ticks, array_limit=array_limit).checkpoint()
    # With a limit of 100 points, the hot publication takes the way for long series; two refreshes show it.
    for k in (1, 2, 3, 4) if array_limit > 100 else (1, 4):
        t = ts_lit(START + EVERY * k)
        got, want = rows_of(found.filter(found.as_of == t)), rows_of(trend_table(points, HZ, t))
        assert {"hot", "warm"} <= set(want.publication_doi)
        pd.testing.assert_frame_equal(got, want, rtol=1e-9)


def test_no_refresh_times_or_points_give_no_rows(points):
    assert trend_tables(points, HZ, Ticks.between(START, START, EVERY)).count() == 0
    assert trend_tables(points.limit(0), HZ, Ticks.between(START, START + EVERY, EVERY)).count() == 0
