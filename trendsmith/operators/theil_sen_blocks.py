"""Exact Theil-Sen slopes of long series without collecting a series in one task.

Slopes are counted, sampled and listed as inversions (see ``functions.slopes``),
never one by one. A key with n points has N = n(n-1)/2 pair slopes. Its positions are numbered
with a range-partitioned sort (a long series spreads over many tasks), then
cut into blocks of ``block`` positions. Every pair of blocks (a <= b) forms one
group of at most 2 * block points, so every task holds a bounded amount of
data and no pair is ever written out as a row.

The median is found by selection on ranks:

1. a sampling pass draws pair slopes from every group, in proportion to the
   group's pair count, and proposes candidate thresholds around the target
   rank;
2. a counting pass counts, per candidate t, the slopes below t and at most t
   (summed over groups), which brackets the target rank between two
   candidates, or hits it exactly (a repeated slope value);
3. once the bracket holds few enough slopes, an enumeration pass lists only
   the slopes inside it and the exact order statistic is read off.

Steps 1-2 repeat inside a shrinking bracket until step 3 applies. With
``tolerance`` set, a candidate whose rank error is within tolerance * N ends
the search early (an approximate median with a guaranteed rank bound).

``sampled_slopes`` is the cheap approximate alternative for very long series:
the median of uniformly sampled pair slopes, linear in the points.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendsmith.functions import slopes
from trendsmith.session import checkpoint_root

SAMPLE_SIZE = 20_000  # pair slopes sampled per key and target rank in one round
CANDIDATES = 8  # thresholds counted per key and target rank in one round
ENUMERATE_LIMIT = 2_000_000  # most slopes listed for one key and target rank
# A bracket this narrow, relative to its ends, holds one slope value up to rounding.
NARROW = 1e-12


def whole_group(yl, start_l: int, yr, start_r: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The values and positions of a block group and where its second block starts (a diagonal group has none)."""
    yl, yr = (np.asarray([] if y is None else y, dtype=np.float64) for y in (yl, yr))
    x = np.concatenate((np.arange(len(yl)), start_r - start_l + np.arange(len(yr)))).astype(np.float64)
    return np.concatenate((yl, yr)), x - x[-1:] / 2, len(yl)


def count_in_group(count, y: np.ndarray, x: np.ndarray, edge: int, t: float) -> int:
    """``count`` of slopes on one side of ``t``, only between the two blocks if there are two."""
    if edge == len(y):
        return count(y, x, t)
    return count(y, x, t) - count(y[:edge], x[:edge], t) - count(y[edge:], x[edge:], t)


def slopes_in_group(y: np.ndarray, x: np.ndarray, edge: int, low: float, high: float, share: float, draw) -> np.ndarray:
    """The group's slopes between ``low`` and ``high``, or a random ``share`` of them."""
    i, j = slopes.pairs_between(y, x, low, high, share, draw)
    if edge < len(y):
        across = (i < edge) & (j >= edge)
        i, j = i[across], j[across]
    return (y[j] - y[i]) / (x[j] - x[i])


def _positions(pts: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Number the rows of each key 0..n-1 by ``order`` without a per-key task."""
    parts = int(pts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = (pts.repartitionByRange(parts, *keys, order).sortWithinPartitions(*keys, order)
         .withColumn("_id", F.monotonically_increasing_id())
         .withColumn("_pid", F.spark_partition_id())).checkpoint()
    runs = s.groupBy(*keys, "_pid").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")
    return (s.join(runs, [*keys, "_pid"])
            .withColumn("pos", F.col("_off") + F.col("_id") - F.col("_first"))
            .drop("_id", "_pid", "_off", "_first"))


def block_groups(pts: DataFrame, keys: tuple[str, ...], order: str, value: str,
                 block: int) -> DataFrame:
    """One row per key and block pair (a <= b) with the blocks' values in position order."""
    pos = _positions(pts, keys, order)
    nb = F.floor((F.col("n_points") + F.lit(block - 1)) / F.lit(block)).cast("long")
    rows = (pos.withColumn("_blk", F.floor(F.col("pos") / F.lit(block)).cast("long"))
            .withColumn("_o", F.explode(F.sequence(F.lit(0).cast("long"), nb - 1)))
            .withColumn("ga", F.least("_blk", "_o")).withColumn("gb", F.greatest("_blk", "_o"))
            .withColumn("_left", F.col("_blk") == F.col("ga")))
    entry = F.struct(F.col("pos").alias("p"), F.col(value).alias("v"))
    grouped = rows.groupBy(*keys, "n_points", "ga", "gb").agg(
        F.array_sort(F.collect_list(F.when(F.col("_left"), entry))).alias("_l"),
        F.array_sort(F.collect_list(F.when(~F.col("_left"), entry))).alias("_r"))
    return grouped.select(
        *keys, "n_points", "ga", "gb",
        (F.col("ga") * F.lit(block)).alias("start_l"), (F.col("gb") * F.lit(block)).alias("start_r"),
        F.transform("_l", lambda s: s["v"]).alias("yl"),
        F.transform("_r", lambda s: s["v"]).alias("yr"),
    ).checkpoint()


def _targets(sizes: DataFrame, keys: tuple[str, ...], tolerance: float | None) -> DataFrame:
    """Target ranks (1-based) of the median: one for an odd pair count, two for even."""
    n = F.col("n_points")
    pairs = (n * (n - 1) / 2).cast("long")
    if tolerance is not None:
        ks = F.array(((pairs + 1) / 2).cast("long"))
    else:
        ks = F.when(pairs % 2 == 1, F.array(((pairs + 1) / 2).cast("long"))).otherwise(
            F.array((pairs / 2).cast("long"), (pairs / 2 + 1).cast("long")))
    return sizes.select(*keys, pairs.alias("pairs"), F.explode(ks).alias("k"))


_D = T.DoubleType()
_L = T.LongType()


def _schema(keys_schema: list[T.StructField], extra: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(keys_schema + [T.StructField(n, t, True) for n, t in extra])


def _run_pass(groups: DataFrame, state: DataFrame, keys: tuple[str, ...], mode: str,
              seed: int) -> DataFrame:
    """One map over all block groups of the unresolved targets.

    mode 'sample': a random sample of the group's slopes inside (lo, hi);
    mode 'count': per candidate, slopes below it and at most it;
    mode 'list': the slopes strictly inside (lo, hi).
    """
    joined = groups.join(state, list(keys), "inner")
    key_fields = [f for f in joined.schema.fields if f.name in keys]
    if mode == "count":
        out = _schema(key_fields, [("k", _L), ("c", T.IntegerType()), ("below", _L), ("upto", _L)])
    else:
        out = _schema(key_fields, [("k", _L), ("vals", T.ArrayType(_D))])

    names = out.fieldNames()

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = np.random.default_rng(seed)
        for pdf in batches:
            recs = []
            for d in pdf.to_dict("records"):
                y, x, edge = whole_group(d["yl"], d["start_l"], d["yr"], d["start_r"])
                base = {k: d[k] for k in (*keys, "k")}
                if mode == "count":
                    pairs = edge * (len(y) - edge) or edge * (edge - 1) // 2
                    for c, t in enumerate(d["cands"]):
                        recs.append({**base, "c": c, "below": count_in_group(slopes.count_below, y, x, edge, t),
                                     "upto": pairs - count_in_group(slopes.count_above, y, x, edge, t)})
                else:
                    share = d["rate"] if mode == "sample" else 1.0
                    recs.append({**base, "vals": slopes_in_group(y, x, edge, d["lo"], d["hi"], share, draw).tolist()})
            yield pd.DataFrame.from_records(recs, columns=names)

    return joined.mapInPandas(fn, out)


def large_slopes(pts: DataFrame, sizes: DataFrame, keys: tuple[str, ...], order: str,
                 value: str, out: str, block: int, tolerance: float | None = None,
                 sample_size: int = SAMPLE_SIZE, candidates: int = CANDIDATES,
                 enumerate_limit: int = ENUMERATE_LIMIT) -> DataFrame:
    """Theil-Sen slope of every key in ``sizes`` from its rows in ``pts``.

    Exact unless ``tolerance`` is given, in which case the result has a rank
    error of at most ``tolerance`` times the pair count. Runs a few Spark jobs
    (one per pass). The per-key state between passes (bracket, counts,
    candidate thresholds) stays in checkpointed DataFrames; only emptiness
    checks return to the application, and no data is collected.
    """
    spark = pts.sparkSession
    checkpoint_root(spark)
    sizes = sizes.select(*keys, "n_points").checkpoint()
    key_schema = [f for f in sizes.schema.fields if f.name in keys]
    empty = spark.createDataFrame([], _schema(key_schema, [(out, _D)]))
    if sizes.isEmpty():
        return empty
    groups = block_groups(pts, keys, order, value, block)
    inf = float("inf")
    # State per (key, target rank): bracket (lo, hi) with below(lo..) known counts.
    state = (_targets(sizes, keys, tolerance)
             .withColumn("lo", F.lit(-inf)).withColumn("hi", F.lit(inf))
             .withColumn("below_lo", F.lit(0).cast("long"))  # slopes <= lo
             .withColumn("below_hi", F.col("pairs"))  # slopes < hi
             .withColumn("value", F.lit(None).cast("double"))).checkpoint()
    done = state.limit(0)
    for rnd in itertools.count():
        open_ = state.filter(F.col("value").isNull())
        if open_.isEmpty():
            break
        inner = F.col("below_hi") - F.col("below_lo")
        small = open_.filter(inner <= enumerate_limit)
        large = open_.filter(inner > enumerate_limit)
        resolved = []
        if not small.isEmpty():
            listed = _run_pass(groups, small.select(*keys, "k", "lo", "hi"), keys, "list", rnd)
            gathered = listed.groupBy(*keys, "k").agg(F.flatten(F.collect_list("vals")).alias("vals"))
            picked = (small.join(gathered, [*keys, "k"], "left")
                      .withColumn("value", F.element_at(
                          F.array_sort(F.coalesce("vals", F.array().cast("array<double>"))),
                          (F.col("k") - F.col("below_lo")).cast("int")))
                      .drop("vals"))
            resolved.append(picked)
        if not large.isEmpty():
            # Sampling pass inside the bracket, then candidates around the target rank.
            rate = F.least(F.lit(1.0), F.lit(float(sample_size)) / inner.cast("double"))
            samp_state = large.select(*keys, "k", "lo", "hi", rate.alias("rate"))
            sampled = _run_pass(groups, samp_state, keys, "sample", 1000 + rnd)
            pool = sampled.groupBy(*keys, "k").agg(F.array_sort(F.flatten(F.collect_list("vals"))).alias("pool"))
            frac = (F.col("k") - F.col("below_lo")).cast("double") / inner.cast("double")
            sz = F.size("pool")
            spread = F.lit(4.0) / F.sqrt(F.greatest(sz, F.lit(1)).cast("double"))

            def pick(i: int):
                q = frac + spread * F.lit((i - candidates // 2) / (candidates // 2))
                idx = F.least(F.greatest(F.ceil(q * sz), F.lit(1)), sz).cast("int")
                return F.element_at("pool", idx)

            mid = (F.col("lo") + F.col("hi")) / 2
            cand_arr = F.when(sz > 0, F.array_distinct(F.array(*[pick(i) for i in range(candidates + 1)])))
            # Value bisection as a fallback when the sample is empty.
            cand_arr = F.coalesce(cand_arr, F.when(F.col("lo").isin(-inf) | F.col("hi").isin(inf),
                                                   F.array(F.lit(0.0))).otherwise(F.array(mid)))
            # The middle of the bracket halves it even where the sample shows a single repeated slope.
            bounded = (F.col("lo") > -inf) & (F.col("hi") < inf)
            cand_arr = F.when(bounded, F.array_union(cand_arr, F.array(mid))).otherwise(cand_arr)
            with_c = (large.join(pool, [*keys, "k"], "left").withColumn("cands", cand_arr)
                      .drop("pool")).checkpoint()
            counts = _run_pass(groups, with_c.select(*keys, "k", "lo", "hi", "cands"), keys, "count", rnd)
            per_c = counts.groupBy(*keys, "k", "c").agg(F.sum("below").alias("below"),
                                                        F.sum("upto").alias("upto"))
            per_c = per_c.join(with_c.select(*keys, "k", "cands", "pairs"), [*keys, "k"]).withColumn(
                "t", F.element_at("cands", F.col("c") + 1))
            agg = per_c.groupBy(*keys, "k").agg(
                F.max(F.when(F.col("upto") < F.col("k"), F.struct("t", "upto"))).alias("_lo"),
                F.min(F.when(F.col("below") >= F.col("k"), F.struct("t", "below"))).alias("_hi"),
                F.min(F.when((F.col("below") < F.col("k")) & (F.col("upto") >= F.col("k")),
                             F.col("t"))).alias("_hit"),
                *( [F.min(F.when(
                    (F.col("below") <= F.col("pairs") / 2 + F.lit(tolerance) * F.col("pairs"))
                    & (F.col("pairs") - F.col("upto") <= F.col("pairs") / 2 + F.lit(tolerance) * F.col("pairs")),
                    F.col("t"))).alias("_ok")] if tolerance is not None else []),
            )
            nxt = large.join(agg, [*keys, "k"], "left")
            hit = F.col("_hit")
            if tolerance is not None:
                hit = F.coalesce(F.col("_ok"), hit)
            nxt = nxt.select(
                *keys, "pairs", "k",
                F.when(F.col("_lo").isNotNull() & (F.col("_lo.t") > F.col("lo")), F.col("_lo.t")).otherwise(F.col("lo")).alias("lo"),
                F.when(F.col("_hi").isNotNull() & (F.col("_hi.t") < F.col("hi")), F.col("_hi.t")).otherwise(F.col("hi")).alias("hi"),
                F.when(F.col("_lo").isNotNull() & (F.col("_lo.t") > F.col("lo")), F.col("_lo.upto")).otherwise(F.col("below_lo")).alias("below_lo"),
                F.when(F.col("_hi").isNotNull() & (F.col("_hi.t") < F.col("hi")), F.col("_hi.below")).otherwise(F.col("below_hi")).alias("below_hi"),
                hit.alias("value"))
            width = F.col("hi") - F.col("lo")
            tight = width <= NARROW * F.greatest(F.abs("lo"), F.abs("hi"))
            resolved.append(nxt.withColumn("value", F.coalesce("value", F.when(tight, F.col("lo") + width / 2))))
        new_state = resolved[0]
        for r in resolved[1:]:
            new_state = new_state.unionByName(r)
        done = done.unionByName(new_state.filter(F.col("value").isNotNull())).checkpoint()
        state = new_state.filter(F.col("value").isNull()).checkpoint()
    return done.groupBy(*keys).agg(F.avg("value").alias(out))


def samples_for(tolerance: float, sigmas: float = 8.0) -> int:
    """Pair samples whose median has a rank error below ``tolerance`` (as a share of
    all pairs) by ``sigmas`` standard deviations: the sample median's rank has
    a standard deviation of about 0.5 / sqrt(samples) of the pairs."""
    return int(math.ceil((sigmas * 0.5 / tolerance) ** 2))


def sampled_slopes(pts: DataFrame, sizes: DataFrame, keys: tuple[str, ...], order: str, value: str,
                   out: str, samples: int) -> DataFrame:
    """Approximate Theil-Sen slopes from uniformly sampled pairs of positions.

    Each key draws ``samples`` pairs (i < j) from a hash of (key, draw), so a
    rerun draws the same pairs; the pairs are joined to the positioned values
    and the median of their slopes is exact over the sample. The work is
    linear in the points plus the samples, and the median's group is bounded
    by ``samples``.
    """
    pos = _positions(pts, keys, order).select(*keys, "pos", F.col(value).alias("_y"))
    draws = sizes.select(*keys, "n_points",
                         F.explode(F.sequence(F.lit(1), F.lit(samples))).alias("_k"))
    a = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.col("_k"), F.lit(1)), F.col("n_points"))
    b = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.col("_k"), F.lit(2)), F.col("n_points"))
    pairs = (draws.select(*keys, F.least(a, b).alias("i"), F.greatest(a, b).alias("j"))
             .filter(F.col("i") < F.col("j")))
    left = pos.select(*keys, F.col("pos").alias("i"), F.col("_y").alias("yi"))
    right = pos.select(*keys, F.col("pos").alias("j"), F.col("_y").alias("yj"))
    slopes = (pairs.join(left, [*keys, "i"]).join(right, [*keys, "j"])
              .select(*keys, ((F.col("yj") - F.col("yi")) / (F.col("j") - F.col("i"))).alias("_s")))
    return slopes.groupBy(*keys).agg(F.median("_s").alias(out))
