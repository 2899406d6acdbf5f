"""Summaries of posterior draws exported by a sampler.

A chain is one (run, parameter, element) with draws numbered in iteration
order.  Chains can be long, so ranks are computed in blocks, of draw numbers or between
sampled quantiles of the values: each is numbered on its own and offset by the counts of those before it.
Quantiles and narrowest intervals then come from equi-joins on ranks, not
from collecting a chain's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators.ranking import blocked_row_number, ranged_row_number
from sparkstats.sources.storage import run_dir

CHAIN = ("run_id", "param", "idx")
# Draws per ranking block along the draw number.
DRAW_BLOCK = 4096
# Draws, and lags between them, that one task takes for autocorrelations.
LAG_BLOCK = 65_536
# Autocorrelations up to this are zero but for rounding.
ROUNDING = 1e-14
# Quantile levels of the draws summary, and their output names.
SUMMARY_QUANTILES = ((0.025, "q025"), (0.25, "q25"), (0.5, "median"), (0.75, "q75"), (0.975, "q975"))


def _exact(level: float) -> Column:
    """A level as an exact decimal, so floor(level * n) has no binary rounding error."""
    return F.lit(str(level)).cast("decimal(12,9)")


def kept_draws(
    draws: DataFrame, chain: Sequence[str] = CHAIN, draw: str = "draw", warmup: float = 0.1, thin: int = 10
) -> DataFrame:
    """Draws left after dropping the warm-up and thinning, with ``kept`` (0-based kept order).

    Within a chain of D draws, draws numbered below floor(warmup * D) are
    dropped; of the rest, in draw order, every ``thin``-th is kept starting
    with the first.
    """
    chain = list(chain)
    sizes = draws.groupBy(*chain).agg(F.count(F.lit(1)).alias("_D"))
    after = draws.join(sizes, on=chain, how="inner").filter(
        F.col(draw) >= F.floor(F.col("_D") * _exact(warmup))
    ).drop("_D")
    ranked = blocked_row_number(after, chain, [F.col(draw)], F.floor(F.col(draw) / DRAW_BLOCK), out="_r")
    return ranked.filter(F.col("_r") % thin == 0).withColumn("kept", (F.col("_r") / thin).cast("long")).drop("_r")


def chain_stats(kept: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value") -> DataFrame:
    """``chain..., n, mean, sd, lo_v, hi_v`` of a chain's kept values."""
    v = F.col(value)
    return kept.groupBy(*chain).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"),
        F.min(v).alias("lo_v"), F.max(v).alias("hi_v"),
    )


def posterior_means(kept: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value") -> DataFrame:
    """``chain..., draws, mean`` over kept draws."""
    return kept.groupBy(*chain).agg(F.count(F.lit(1)).alias("draws"), F.avg(value).alias("mean"))


def value_ranks(kept: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value", draw: str = "draw") -> DataFrame:
    """Kept draws with ``vrank``, the 0-based rank of the value in its chain (ties by draw)."""
    return ranged_row_number(kept, chain, [F.col(value), F.col(draw)], out="vrank")


def hpd_interval(ranked: DataFrame, stats: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value", level: float = 0.95) -> DataFrame:
    """``chain..., n, lo, hi``: narrowest [v_i, v_(i+m)] with m = floor(level n), smallest i on ties."""
    chain = list(chain)
    lows = ranked.select(*chain, "vrank", F.col(value).alias("_lo")).join(
        stats.select(*chain, "n"), on=chain, how="inner"
    ).withColumn("_m", F.floor(F.col("n") * _exact(level)).cast("long"))
    highs = ranked.select(*chain, F.col("vrank").alias("_hr"), F.col(value).alias("_hi"))
    pairs = lows.join(highs, on=[*[lows[c] == highs[c] for c in chain], highs["_hr"] == lows["vrank"] + lows["_m"]], how="inner")
    pairs = pairs.select(*[lows[c].alias(c) for c in chain], "n", "vrank", "_lo", "_hi")
    best = pairs.groupBy(*chain, "n").agg(
        F.min(F.struct((F.col("_hi") - F.col("_lo")).alias("w"), F.col("vrank"), F.col("_lo"), F.col("_hi"))).alias("_b")
    )
    return best.select(*chain, "n", F.col("_b._lo").alias("lo"), F.col("_b._hi").alias("hi"))


def quantiles(ranked: DataFrame, stats: DataFrame, levels: Sequence[float], chain: Sequence[str] = CHAIN, value: str = "value") -> DataFrame:
    """``chain..., q, value``: linear interpolation at 0-based rank q (n - 1)."""
    chain = list(chain)
    wanted = stats.select(*chain, "n", F.explode(F.array(*[_exact(q) for q in levels])).alias("_qd"))
    pos = F.col("_qd") * (F.col("n") - 1)
    wanted = wanted.select(*chain, F.col("_qd").cast("double").alias("q"), F.floor(pos).cast("long").alias("_r0"),
                           (pos - F.floor(pos)).cast("double").alias("_frac"))
    vals = ranked.select(*chain, "vrank", F.col(value).alias("_v"))
    lo = wanted.join(vals.withColumnRenamed("vrank", "_r0").withColumnRenamed("_v", "_v0"), on=[*chain, "_r0"], how="inner")
    hi = vals.select(*chain, (F.col("vrank") - 1).alias("_r0"), F.col("_v").alias("_v1"))
    both = lo.join(hi, on=[*chain, "_r0"], how="left")
    interp = F.when(F.col("_frac") > 0, F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")).otherwise(F.col("_v0"))
    return both.select(*chain, "q", interp.alias(value))


def batch_means_error(kept: DataFrame, stats: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value", batches: int = 100) -> DataFrame:
    """``chain..., n, mc_error``: deviation of ``batches`` consecutive batch means / sqrt(batches).

    Batches hold floor(n / batches) kept draws in draw order; leftovers at the
    end are unused.  Null when n < batches.
    """
    chain = list(chain)
    size = F.floor(F.col("n") / batches)
    tagged = kept.join(stats.select(*chain, "n"), on=chain, how="inner").filter(F.col("n") >= batches)
    tagged = tagged.withColumn("_batch", F.floor(F.col("kept") / size)).filter(F.col("_batch") < batches)
    means = tagged.groupBy(*chain, "_batch").agg(F.avg(value).alias("_bm"))
    err = means.groupBy(*chain).agg((F.stddev_pop("_bm") / float(batches) ** 0.5).alias("mc_error"))
    return stats.select(*chain, "n").join(err, on=chain, how="left")


def histogram(
    kept: DataFrame, stats: DataFrame, bins: int, chain: Sequence[str] = CHAIN, value: str = "value"
) -> DataFrame:
    """``chain..., bin, centre, count, width, n``: equal-width bins from min to max, last bin closed.

    Every bin is present (empty ones with count 0); a chain whose values are
    all equal has a single bin 1 holding all of them.
    """
    chain = list(chain)
    span = F.col("hi_v") - F.col("lo_v")
    width = span / bins
    flat = span == 0
    idx = F.least(F.floor((F.col(value) - F.col("lo_v")) / width) + 1, F.lit(bins))
    binned = kept.select(*chain, value).join(stats.select(*chain, "lo_v", "hi_v"), on=chain, how="inner")
    counts = binned.withColumn("bin", F.when(flat, F.lit(1)).otherwise(idx).cast("int")).groupBy(*chain, "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    all_bins = stats.select(*chain, "n", "lo_v", "hi_v").withColumn(
        "bin", F.explode(F.when(flat, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
    ).withColumn("bin", F.col("bin").cast("int"))
    out = all_bins.join(counts, on=[*chain, "bin"], how="left")
    return out.select(
        *chain, "bin",
        F.when(flat, F.col("lo_v")).otherwise(F.col("lo_v") + (F.col("bin") - 0.5) * width).alias("centre"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.when(~flat, width).alias("width"),
        "n",
    )


def density_histogram(kept: DataFrame, stats: DataFrame, bins: int = 10, chain: Sequence[str] = CHAIN) -> DataFrame:
    """Histogram with ``density = count / (n width)`` (null for a constant chain)."""
    h = histogram(kept, stats, bins, chain)
    return h.select(*chain, "bin", "centre", "count", (F.col("count") / (F.col("n") * F.col("width"))).alias("density"))


def percentile_bins_1d(kept: DataFrame, stats: DataFrame, bins: int = 200, chain: Sequence[str] = CHAIN) -> DataFrame:
    """Bins with ``pct``: cumulative percent of mass from the emptiest bin to the fullest (ties by bin)."""
    chain = list(chain)
    h = histogram(kept, stats, bins, chain)
    w = Window.partitionBy(*chain).orderBy(F.col("count").asc(), F.col("bin").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return h.select(*chain, "bin", "centre", "count", (100.0 * F.sum("count").over(w) / F.col("n")).alias("pct"))


def percentile_bins_2d(
    pairs: DataFrame, by: Sequence[str], x: str, y: str, bins: int = 20, inner: float = 32.7, outer: float = 4.5
) -> DataFrame:
    """Joint histogram of paired draws with cumulative mass percent and credible-region labels.

    Cells are ordered by count ascending (ties by xbin, ybin); ``pct`` is the
    running percent of pairs.  ``region`` is 'inner' above ``inner``, 'outer'
    above ``outer``, else 'none'.  All ``bins * bins`` cells are returned.
    """
    by = list(by)
    bounds = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_pairs"), F.min(x).alias("_x0"), F.max(x).alias("_x1"), F.min(y).alias("_y0"), F.max(y).alias("_y1")
    )

    def axis_bin(v: str, lo: str, hi: str) -> Column:
        span = F.col(hi) - F.col(lo)
        return F.when(span > 0, F.least(F.floor((F.col(v) - F.col(lo)) / (span / bins)) + 1, F.lit(bins))).otherwise(F.lit(1)).cast("int")

    binned = pairs.select(*by, x, y).join(bounds, on=by, how="inner")
    counts = binned.select(*by, axis_bin(x, "_x0", "_x1").alias("xbin"), axis_bin(y, "_y0", "_y1").alias("ybin")).groupBy(
        *by, "xbin", "ybin"
    ).agg(F.count(F.lit(1)).alias("count"))
    cells = bounds.select(*by, "_pairs", F.explode(F.sequence(F.lit(0), F.lit(bins * bins - 1))).alias("_g")).select(
        *by, "_pairs", (F.floor(F.col("_g") / bins) + 1).cast("int").alias("xbin"), (F.pmod(F.col("_g"), F.lit(bins)) + 1).cast("int").alias("ybin")
    )
    full = cells.join(counts, on=[*by, "xbin", "ybin"], how="left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
    w = Window.partitionBy(*by).orderBy("count", "xbin", "ybin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pct = 100.0 * F.sum("count").over(w) / F.col("_pairs")
    region = F.when(F.col("pct") > inner, F.lit("inner")).when(F.col("pct") > outer, F.lit("outer")).otherwise(F.lit("none"))
    return full.withColumn("pct", pct).withColumn("region", region).select(*by, "xbin", "ybin", "count", "pct", "region")


def draws_summary(kept: DataFrame, chain: Sequence[str] = CHAIN, value: str = "value", level: float = 0.95) -> DataFrame:
    """Per chain: n, mean, sd, five quantiles, narrowest interval and Monte Carlo error."""
    chain = list(chain)
    stats = chain_stats(kept, chain, value)
    ranked = value_ranks(kept, chain, value)
    qs = quantiles(ranked, stats, [q for q, _ in SUMMARY_QUANTILES], chain, value)
    wide = qs.groupBy(*chain).agg(
        *[F.first(F.when(F.abs(F.col("q") - q) < 1e-12, F.col(value)), ignorenulls=True).alias(name) for q, name in SUMMARY_QUANTILES]
    )
    hpd = hpd_interval(ranked, stats, chain, value, level).select(*chain, F.col("lo").alias("hpd_lo"), F.col("hi").alias("hpd_hi"))
    mc = batch_means_error(kept, stats, chain, value).select(*chain, "mc_error")
    return (
        stats.select(*chain, "n", "mean", "sd")
        .join(wide, on=chain, how="left")
        .join(hpd, on=chain, how="left")
        .join(mc, on=chain, how="left")
        .select(*chain, "n", "mean", "sd", *[name for _, name in SUMMARY_QUANTILES], "hpd_lo", "hpd_hi", "mc_error")
    )


def approx_quantiles(
    draws: DataFrame, levels: Sequence[float], chain: Sequence[str] = CHAIN, value: str = "value", accuracy: int = 10000
) -> DataFrame:
    """``chain..., q, value`` from ``percentile_approx`` (rank error at most n / accuracy)."""
    chain = list(chain)
    agg = draws.groupBy(*chain).agg(F.percentile_approx(value, list(levels), accuracy).alias("_v"))
    return agg.select(*chain, F.posexplode("_v").alias("_i", value)).select(
        *chain, F.element_at(F.array(*[F.lit(float(q)) for q in levels]), F.col("_i") + 1).alias("q"), value
    )


def _lag_products(centred: DataFrame, lag_blocks: range) -> DataFrame:
    """``chain..., lag, product``: sums of products of values ``lag`` draws apart, for lags in ``lag_blocks``.

    Chains are cut into blocks of ``LAG_BLOCK`` draws.  A task takes one block and the two that lie a block of lags further on.
    """
    size = LAG_BLOCK
    block = F.floor(F.col("kept") / size)
    rows = centred.withColumn("_lags", F.explode(F.sequence(F.lit(lag_blocks.start), F.lit(lag_blocks.stop - 1)).cast("array<long>")))
    blocks = F.array_distinct(F.array(block, block - F.col("_lags"), block - F.col("_lags") - 1))
    rows = rows.withColumn("_block", F.explode(blocks)).filter("_block >= 0")

    def multiply(key: tuple, draws: pd.DataFrame) -> pd.DataFrame:
        *chain, lags, first = key
        place, v = draws["kept"].to_numpy() - first * size, draws["_v"].to_numpy()

        def series(start: int, length: int) -> np.ndarray:
            inside = (place >= start) & (place < start + length)
            out = np.zeros(place[inside].max(initial=start - 1) - start + 1)
            out[place[inside] - start] = v[inside]
            return out

        early, late = series(0, size), series(lags * size, 2 * size)
        n = max(len(early) + len(late), 1)
        product = np.fft.irfft(np.fft.rfft(early, n).conj() * np.fft.rfft(late, n), n)[: min(size, len(late))] if len(early) else late[:0]
        return pd.DataFrame([[*chain, lags * size, product.tolist()]], columns=[*CHAIN, "first", "products"])

    parts = rows.groupBy(*CHAIN, "_lags", "_block").applyInPandas(multiply, "run_id long, param string, idx int, first long, products array<double>")
    lags = parts.select(*CHAIN, "first", F.posexplode("products").alias("_after", "product"))
    return lags.groupBy(*CHAIN, (F.col("first") + F.col("_after")).alias("lag")).agg(F.sum("product").alias("product"))


def autocorrelations(kept: DataFrame, max_lag: int = 100, value: str = "value") -> DataFrame:
    """``run_id, param, idx, n, effective_draws, lags`` of each chain; ``lags`` holds its autocorrelations from lag 0 to ``max_lag``.

    ``effective_draws`` is the number of independent draws that the kept ones are worth: n / (1 + 2 * sum of the
    autocorrelations before the first that isn't positive).  Both are null for fewer than two or only equal draws.  No task holds a
    whole chain.  Lags are taken up in rounds, each with twice as many, in which only chains without such an end take part.
    """
    spark, path, chain = kept.sparkSession, run_dir(kept.sparkSession, "autocorrelations"), list(CHAIN)
    v = F.col(value)
    sizes = kept.groupBy(*chain).agg(F.count("*").alias("n"), F.avg(v).alias("_mean"), (F.min(v) < F.max(v)).alias("_varies"))
    sizes.write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    kept.join(sizes.filter("_varies"), chain).select(*chain, "kept", (v - F.col("_mean")).alias("_v")).write.parquet(f"{path}/centred")
    centred = spark.read.parquet(f"{path}/centred")
    going_on, lag_blocks, written = sizes.filter("_varies"), range(1), []
    while not going_on.isEmpty():
        written.append(f"{path}/products_{lag_blocks.start}")
        _lag_products(centred.join(going_on.select(*chain), chain, "left_semi"), lag_blocks).write.parquet(written[-1])
        products = spark.read.parquet(*written)
        power = products.filter("lag = 0").select(*chain, F.col("product").alias("_power"))
        r = products.join(power, chain).select(*chain, "lag", (F.col("product") / F.col("_power")).alias("r"))
        ends = r.filter((F.col("lag") > 0) & (F.col("r") <= ROUNDING)).groupBy(*chain).agg(F.min("lag").alias("_end"))
        known = lag_blocks.stop * LAG_BLOCK
        unfinished = F.col("_end").isNull() | F.lit(known <= max_lag)
        going_on = sizes.join(ends, chain, "left").filter(F.col("_varies") & (F.col("n") > known) & unfinished)
        lag_blocks = range(lag_blocks.stop, 2 * lag_blocks.stop + 1)
    if not written:
        return sizes.select(*chain, "n", F.lit(None).cast("double").alias("effective_draws"), F.lit(None).cast("array<double>").alias("lags"))
    before_end = (F.col("lag") > 0) & (F.col("_end").isNull() | (F.col("lag") < F.col("_end")))
    measured = r.join(ends, chain, "left").groupBy(*chain).agg(
        F.coalesce(F.sum(F.when(before_end, F.col("r"))), F.lit(0.0)).alias("_sum"),
        F.array_sort(F.collect_list(F.when(F.col("lag") <= max_lag, F.struct("lag", "r")))).alias("_lags"),
    )
    worth = F.col("n") / (1 + 2 * F.col("_sum"))
    return sizes.join(measured, chain, "left").select(*chain, "n", worth.alias("effective_draws"), F.col("_lags.r").alias("lags"))


def run_agreement(kept: DataFrame, value: str = "value") -> DataFrame:
    """``param, idx, runs, within, between, r_hat``: whether independent runs of a sampler agree on each parameter.

    Each chain gives its first and its last half, without a draw in the middle; halves of one draw don't count.  ``within`` is the mean of the
    halves' sample variances, ``between`` the sample variance of their means.  ``r_hat`` is near 1 where they agree, and null where
    no half varies.  A parameter without halves has 0 runs.
    """
    sizes = kept.groupBy(*CHAIN).agg(F.count("*").alias("_n"))
    length = F.floor(F.col("_n") / 2)
    half = F.when(F.col("kept") < length, 0).when(F.col("kept") >= F.col("_n") - length, 1)
    placed = kept.join(sizes, list(CHAIN)).withColumn("_half", half).filter(F.col("_half").isNotNull() & (length >= 2))
    halves = placed.groupBy(*CHAIN, "_half").agg(
        F.count("*").alias("_h"), F.avg(value).alias("_mean"), F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value)).alias("_var")
    )
    spread = halves.groupBy("param", "idx").agg(
        F.count_distinct("run_id").alias("runs"), F.avg("_h").alias("_h"), F.avg("_var").alias("within"), F.var_samp("_mean").alias("between")
    )
    r_hat = F.when(F.col("within") > 0, F.sqrt(((F.col("_h") - 1) / F.col("_h") * F.col("within") + F.col("between")) / F.col("within")))
    every = sizes.select("param", "idx").distinct()
    return every.join(spread, ["param", "idx"], "left").select("param", "idx", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), "within", "between", r_hat.alias("r_hat"))
