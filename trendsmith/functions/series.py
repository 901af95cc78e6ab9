"""Indicators of a dense, oldest-first score series held in an array column.

Every function takes the name of an ``array<double>`` column and returns a
column built from one SQL expression over Spark's higher-order functions, so
the work stays in the JVM and building the expression costs one parse
(the Holt grid alone has 25 folds). The series has a fixed length (60 windows
per horizon), so the arrays are small and bounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kaufman's fast and slow smoothing constants: 2/(2+1) and 2/(30+1).
KAMA_FAST = 2.0 / 3.0
KAMA_SLOW = 2.0 / 31.0

# Grid of Holt smoothing parameters tried for every series.
HOLT_GRID = (0.1, 0.3, 0.5, 0.7, 0.9)


def _d(v: float) -> str:
    """A double literal that parses back to exactly ``v``."""
    return f"{v!r}D"


def mean_sql(x: str) -> str:
    return f"(aggregate({x}, 0D, (acc, v) -> acc + v) / size({x}))"


def stddev_sql(x: str) -> str:
    m = mean_sql(x)
    return f"sqrt(aggregate({x}, 0D, (acc, v) -> acc + (v - {m}) * (v - {m})) / (size({x}) - 1))"


def ema_sql(x: str, n: int = 60) -> str:
    seed = f"(aggregate(slice({x}, 1, {n}), 0D, (acc, v) -> acc + v) / {n})"
    k = _d(2.0 / (n + 1))
    return f"aggregate(slice({x}, {n + 1}, greatest(size({x}) - {n}, 0)), {seed}, (e, v) -> e + {k} * (v - e))"


def ker_sql(x: str) -> str:
    steps = f"aggregate(sequence(1, size({x}) - 1), 0D, (acc, i) -> acc + abs({x}[i] - {x}[i - 1]))"
    net = f"abs(element_at({x}, -1) - element_at({x}, 1))"
    return f"(CASE WHEN {steps} = 0D THEN 0D ELSE {net} / {steps} END)"


def kama_sql(x: str) -> str:
    sc = f"pow({ker_sql(x)} * {_d(KAMA_FAST - KAMA_SLOW)} + {_d(KAMA_SLOW)}, 2)"
    prev, last = f"element_at({x}, -2)", f"element_at({x}, -1)"
    return f"({prev} + {sc} * ({last} - {prev}))"


def holt_fit_sql(x: str, alpha: float, beta: float) -> str:
    """Holt's linear method with fixed parameters, as a struct (sse, alpha, beta, forecast).

    Level starts at x0 and trend at x1 - x0; each later value v adds the
    squared one-step error (v - (l + b))^2 and updates
    l' = alpha*v + (1-alpha)*(l+b), b' = beta*(l'-l) + (1-beta)*b.
    The squared-error sum is rounded to 6 decimals for the choice of parameters.
    """
    a, b = _d(alpha), _d(beta)
    fc = "(s.l + s.b)"
    lvl = f"({a} * v + (1D - {a}) * {fc})"
    step = (f"(s, v) -> named_struct('l', {lvl}, 'b', {b} * ({lvl} - s.l) + (1D - {b}) * s.b, "
            f"'sse', s.sse + (v - {fc}) * (v - {fc}))")
    init = f"named_struct('l', {x}[0], 'b', {x}[1] - {x}[0], 'sse', 0D)"
    finish = f"s -> named_struct('sse', round(s.sse, 6), 'alpha', {a}, 'beta', {b}, 'forecast', {fc})"
    return f"aggregate(slice({x}, 3, greatest(size({x}) - 2, 0)), {init}, {step}, {finish})"


def holt_sql(x: str, grid: tuple[float, ...] = HOLT_GRID) -> str:
    """Best Holt fit over the grid: least rounded error, ties to the smaller alpha, then beta.

    ``array_min`` over the structs compares (sse, alpha, beta) in that order.
    """
    fits = ", ".join(holt_fit_sql(x, a, b) for a in grid for b in grid)
    return f"array_min(array({fits}))"


def _name(x: str | Column) -> str:
    if isinstance(x, str):
        return x
    raise TypeError("pass the name of the series column")


def sample_stddev(x: str) -> Column:
    """Sample standard deviation (n - 1 in the denominator) of the values."""
    return F.expr(stddev_sql(_name(x)))


def ema(x: str, n: int = 60) -> Column:
    """Exponential moving average seeded with the mean of the first ``n`` values;
    each later value v updates e += 2/(n+1) * (v - e). With ``n`` equal to the
    series length it is the plain mean."""
    return F.expr(ema_sql(_name(x), n))


def efficiency_ratio(x: str) -> Column:
    """Kaufman efficiency ratio: |last - first| over the summed absolute steps; 0 if flat."""
    return F.expr(ker_sql(_name(x)))


def kama(x: str) -> Column:
    """Kaufman adaptive moving average after the last value:
    sc = (ker * (fast - slow) + slow)^2 and kama = x[-2] + sc * (x[-1] - x[-2])."""
    return F.expr(kama_sql(_name(x)))


def holt_fit(x: str, alpha: float, beta: float) -> Column:
    return F.expr(holt_fit_sql(_name(x), alpha, beta))


def holt_forecast(x: str, grid: tuple[float, ...] = HOLT_GRID) -> Column:
    """Struct (sse, alpha, beta, forecast) of the best Holt fit over the grid."""
    return F.expr(holt_sql(_name(x), grid))
