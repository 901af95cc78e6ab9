"""The median slope between all pairs of points of a series, without computing all pairs.

A pair's slope lies below t exactly if the later point of ``y - t * x`` is the
lower one. So counting the slopes below t means counting the inversions of that
sequence, which takes n log n steps. Two such thresholds close in on the middle
until the slopes between them are few enough to list.
"""

from __future__ import annotations

import numpy as np

# At most this many slopes (or four per point) are listed to read off the median.
LISTED = 1 << 17
SAMPLE = 1 << 13


def inversions(values: np.ndarray, wanted: np.ndarray | None = None):
    """The number of pairs in which the earlier value is greater.

    With ``wanted``, an ascending array of numbers below that count, the places
    (earlier, later) of those pairs instead, in a fixed order.

    Every value gets a rank. Two ranks part at the highest binary digit in which
    they differ; so digit by digit, within ranks that agree so far, a pair is
    found wherever a one comes before a zero.
    """
    _, rank = np.unique(values, return_inverse=True)
    order = np.arange(len(values))
    total, found = 0, []
    for digit in range(int(rank.max(initial=0)).bit_length() - 1, -1, -1):
        held = rank[order] >> digit
        one = held & 1
        ones = np.concatenate(([0], np.cumsum(one)))
        starts = np.flatnonzero(np.diff(held >> 1, prepend=-1))
        base = np.repeat(ones[starts], np.diff(np.append(starts, len(held))))
        zero = np.flatnonzero(one == 0)
        ahead = ones[zero] - base[zero]
        count = int(ahead.sum())
        if wanted is not None and count:
            mine = wanted[np.searchsorted(wanted, total):np.searchsorted(wanted, total + count)] - total
            ends = np.cumsum(ahead)
            at = np.searchsorted(ends, mine, side="right")
            earlier = order[one == 1][base[zero[at]] + mine - (ends[at] - ahead[at])]
            found.append((earlier, order[zero[at]]))
        total += count
        order = order[np.argsort(held, kind="stable")]
    if wanted is None:
        return total
    return tuple(np.concatenate(part) if found else np.empty(0, np.int64) for part in (list(zip(*found)) or [[], []]))


def levels(y: np.ndarray, x: np.ndarray, t: float) -> np.ndarray:
    """``y - t * x``; for an endless t, what orders the points as ever steeper lines do."""
    return y - t * x if np.isfinite(t) else -np.sign(t) * x


def count_below(y: np.ndarray, x: np.ndarray, t: float) -> int:
    """The number of pair slopes below ``t``; ``x`` must ascend."""
    return inversions(levels(y, x, t))


def count_above(y: np.ndarray, x: np.ndarray, t: float) -> int:
    return inversions(-levels(y, x, t))


def pairs_between(y: np.ndarray, x: np.ndarray, low: float, high: float, share: float = 1.0,
                  draw: np.random.Generator | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs with low < slope < high, or of a random ``share`` of them."""
    order = np.lexsort((-x, levels(y, x, low)))
    tilted = levels(y, x, high)[order]
    inside = inversions(tilted)
    size = inside if share >= 1 else draw.binomial(inside, share)
    i, j = inversions(tilted, np.arange(inside) if share >= 1 else np.sort(draw.integers(0, max(inside, 1), size)))
    return order[i], order[j]


def rank_slope(y: np.ndarray, rank: int) -> float:
    """The pair slope that ``rank`` others precede in ascending order."""
    n = len(y)
    x = np.arange(n, dtype=np.float64) - n // 2
    draw = np.random.default_rng(n)
    # The slopes still in question, and how many lie at or below the one end and below the other.
    low, high, below, upto = -np.inf, np.inf, 0, n * (n - 1) // 2
    while True:
        few = upto - below <= max(LISTED, 4 * n)
        i, j = pairs_between(y, x, low, high, 1.0 if few else SAMPLE / (upto - below), draw)
        slopes = np.sort((y[j] - y[i]) / (x[j] - x[i]))
        if few and rank - below < len(slopes):
            return float(slopes[rank - below])
        if not len(slopes):
            return float((low + high) / 2)
        # In the sample, the slope lies near the same place, give or take four standard deviations.
        middle = (rank - below) / (upto - below) * len(slopes)
        near = np.clip(middle + np.array((-2, 0, 2)) * np.sqrt(len(slopes)), 0, len(slopes) - 1).astype(int)
        before = low, high
        for t in slopes[near]:
            if low < t < high:
                less = count_below(y, x, t)
                if less > rank:
                    high, upto = t, less
                    continue
                most = n * (n - 1) // 2 - count_above(y, x, t)
                if most > rank:
                    return float(t)
                low, below = t, most
        if before == (low, high):
            # Only rounding parts the slopes that are left.
            return float(slopes[near[1]])


def median_slope(y) -> float:
    """The median of (y_j - y_i) / (j - i) over all pairs of positions i < j; 0 for fewer than two values."""
    y = np.asarray(y, dtype=np.float64)
    n = len(y)
    if n < 2:
        return 0.0
    if n * (n - 1) // 2 <= LISTED:
        return float(np.median(np.concatenate([(y[d:] - y[:-d]) / d for d in range(1, n)])))
    pairs = n * (n - 1) // 2
    ranks = {(pairs - 1) // 2, pairs // 2}
    return sum(rank_slope(y, r) for r in ranks) / len(ranks)
