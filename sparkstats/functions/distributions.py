"""Vectorised distribution functions on NumPy arrays.

SciPy is not a dependency, so the few functions the interval operators need
are written here: log-gamma, the regularised incomplete Beta and Gamma
functions, their inverses, Student's t quantiles and tail probabilities, and
narrowest (highest-density) intervals of unimodal densities.  They run inside
Arrow-batched pandas UDFs over already-aggregated rows (one row per sample,
unit or distinct count pair), never over raw data.

Algorithms: Stirling's series for log-gamma; Lentz's continued fractions for
the incomplete Beta and Gamma functions; safeguarded Newton iteration for the
inverses; the Cornish-Fisher expansion (Abramowitz and Stegun 26.7.5) for t
quantiles at large degrees of freedom; Newton's method on the two equal-density
and mass conditions for narrowest intervals.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
_TINY = 1e-300
_EPS = 1e-15


def lgamma(x: np.ndarray) -> np.ndarray:
    """Log-gamma of positive values (Stirling's series after shifting by 8)."""
    x = np.asarray(x, dtype=float)
    z = x + 8.0
    zi = 1.0 / z
    zi2 = zi * zi
    series = (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + zi * (
        1.0 / 12.0 - zi2 * (1.0 / 360.0 - zi2 * (1.0 / 1260.0 - zi2 * (1.0 / 1680.0)))
    )
    shift = np.log(x)
    for k in range(1, 8):
        shift = shift + np.log(x + k)
    return series - shift


def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return lgamma(a) + lgamma(b) - lgamma(np.asarray(a) + np.asarray(b))


# ---------------------------------------------------------------- incomplete Beta


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, terms: int = 200_000) -> np.ndarray:
    """1 / (1 + d_1 / (1 + d_2 / (1 + ...))), the continued fraction of the incomplete Beta function.

    d_2m = m (b - m) x / ((a + 2m - 1) (a + 2m)) and d_2m+1 = -(a + m) (a + b + m) x / ((a + 2m) (a + 2m + 1)).  Each
    convergent is a ratio; numerators and denominators are divided by the latest denominator, so that is always 1.
    """
    result, at = np.ones(len(a)), np.arange(len(a))
    last_top, last_bottom, value = np.zeros(len(a)), np.ones(len(a)), np.ones(len(a))
    for k in range(1, terms):
        m = k // 2
        if k % 2:
            start = value
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        bottom = 1 + term * last_bottom
        last_top, last_bottom, value = value / bottom, 1 / bottom, (value + term * last_top) / bottom
        if k % 2 == 0:
            result[at] = value
            going = np.abs(value - start) > 3e-16 * np.abs(value)
            if not going.any():
                break
            if not going.all():
                at, a, b, x, last_top, last_bottom, value = (v[going] for v in (at, a, b, x, last_top, last_bottom, value))
    return result


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete Beta function I_x(a, b)."""
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    a, b, x = a.ravel().copy(), b.ravel().copy(), x.ravel().copy()
    out = np.where(x <= 0.0, 0.0, 1.0)
    inner = (x > 0.0) & (x < 1.0)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        log_front = ai * np.log(xi) + bi * np.log1p(-xi) - log_beta(ai, bi)
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(ai.shape[0])
        if direct.any():
            cf = _beta_fraction(ai[direct], bi[direct], xi[direct])
            res[direct] = np.exp(log_front[direct]) * cf / ai[direct]
        flip = ~direct
        if flip.any():
            cf = _beta_fraction(bi[flip], ai[flip], 1.0 - xi[flip])
            res[flip] = 1.0 - np.exp(log_front[flip]) * cf / bi[flip]
        out[inner] = np.clip(res, 0.0, 1.0)
    return out


def beta_logpdf(x, a, b) -> np.ndarray:
    x = np.asarray(x, float)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (a - 1.0) * np.log(x) + (b - 1.0) * np.log1p(-x) - log_beta(a, b)


def _settled(step: np.ndarray, last: np.ndarray, x: np.ndarray, tol: float) -> np.ndarray:
    """Where a Newton step is within ``tol``, or small and no longer shrinking: what is left of it is rounding."""
    size = np.abs(step)
    return (size <= tol * np.maximum(1.0, np.abs(x))) | ((size <= 1e-7 * np.abs(x)) & (size >= 0.5 * np.abs(last)))


def _safeguarded_newton(f, fprime, lo, hi, x0, iters: int = 200, tol: float = 1e-14):
    """Vectorised root of increasing ``f`` on [lo, hi] by Newton steps kept inside a bracket."""
    lo, hi = lo.copy(), hi.copy()
    x = np.clip(x0, lo, hi)
    last, done = np.full(x.shape, np.inf), np.zeros(x.shape, bool)
    for _ in range(iters):
        with np.errstate(all="ignore"):
            fx = f(x)
        lo = np.where(fx < 0, x, lo)
        hi = np.where(fx > 0, x, hi)
        with np.errstate(all="ignore"):
            step = fx / fprime(x)
        x_new = x - step
        small = np.abs(step) <= np.maximum(tol, 1e-7 * np.abs(x))
        bad = ~small & (~np.isfinite(x_new) | (x_new <= lo) | (x_new >= hi))
        x_new = np.where(done, x, np.where(bad, 0.5 * (lo + hi), np.clip(x_new, lo, hi)))
        done |= ~bad & _settled(step, last, x, tol)
        last, x = np.where(bad, np.inf, step), x_new  # a halved bracket says nothing of how Newton steps shrink
        if done.all():
            break
    return x


def betaincinv(a, b, p) -> np.ndarray:
    """Inverse of the regularised incomplete Beta function in x: I_x(a, b) = p."""
    a, b, p = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(p, float))
    a, b, p = a.ravel().copy(), b.ravel().copy(), p.ravel().copy()
    out = np.where(p <= 0.0, 0.0, 1.0)
    inner = (p > 0.0) & (p < 1.0)
    if not inner.any():
        return out
    ai, bi, pi = a[inner], b[inner], p[inner]
    mean = ai / (ai + bi)
    sd = np.sqrt(ai * bi / ((ai + bi) ** 2 * (ai + bi + 1.0)))
    z = np.array([NormalDist().inv_cdf(v) for v in pi])
    x0 = np.clip(mean + z * sd, 1e-12, 1.0 - 1e-12)
    lo = np.zeros_like(ai)
    hi = np.ones_like(ai)

    def f(x):
        return betainc(ai, bi, x) - pi

    def fprime(x):
        return np.exp(beta_logpdf(x, ai, bi))

    out[inner] = _safeguarded_newton(f, fprime, lo, hi, x0)
    return out


# ---------------------------------------------------------------- incomplete Gamma


def _mean_cdf(a, b, other_a, other_b, nodes: int = 200) -> np.ndarray:
    """Probability that a draw from Beta(other_a, other_b) is below one from Beta(a, b), which should be the narrower."""
    mean = a / (a + b)
    spread = 12 * np.sqrt(mean * (1 - mean) / (a + b + 1))
    lo, hi = np.maximum(mean - spread, 0.0), np.minimum(mean + spread, 1.0)
    at, weight = np.polynomial.legendre.leggauss(nodes)
    p = lo[:, None] + (hi - lo)[:, None] * (at + 1) / 2
    a, b, other_a, other_b = (np.broadcast_to(v[:, None], p.shape) for v in (a, b, other_a, other_b))
    density = np.exp(beta_logpdf(p, a, b)).reshape(p.shape) * weight
    return (density * betainc(other_a, other_b, p).reshape(p.shape)).sum(1) / density.sum(1)


def beta_exceeds(a1, b1, a2, b2) -> np.ndarray:
    """Probability that a draw from Beta(a2, b2) exceeds one from Beta(a1, b1); exchanging them gives 1 minus it."""
    def variance(a, b):
        return a * b / ((a + b) ** 2 * (a + b + 1))

    first, second = variance(a1, b1), variance(a2, b2)
    out = np.empty(len(a1))
    for chosen, share in ((second < first, 1.0), (second > first, 0.0), (second == first, 0.5)):
        if chosen.any():
            one, two = (a1[chosen], b1[chosen]), (a2[chosen], b2[chosen])
            above = _mean_cdf(*two, *one) if share else 0.0
            below = _mean_cdf(*one, *two) if share < 1 else 0.0
            out[chosen] = share * above + (1 - share) * (1 - below)
    return out


def _gamma_series(k, x, max_iter=100000):
    n = k.shape[0]
    out = np.empty(n)
    idx = np.arange(n)
    ap = k.copy()
    total = 1.0 / k
    delta = total.copy()
    for _ in range(max_iter):
        ap = ap + 1.0
        delta = delta * x / ap
        total = total + delta
        done = np.abs(delta) < np.abs(total) * 3e-16
        if done.any():
            out[idx[done]] = total[done]
            keep = ~done
            if not keep.any():
                return out
            idx, k, x, ap, total, delta = idx[keep], k[keep], x[keep], ap[keep], total[keep], delta[keep]
    out[idx] = total
    return out


def _gamma_cf(k, x, max_iter=100000):
    n = k.shape[0]
    out = np.empty(n)
    idx = np.arange(n)
    b = x + 1.0 - k
    c = np.full(n, 1.0 / _TINY)
    d = 1.0 / b
    h = d.copy()
    for i in range(1, max_iter + 1):
        an = -i * (i - k)
        b = b + 2.0
        d = an * d + b
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = b + an / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = h * delta
        done = np.abs(delta - 1.0) < 3e-16
        if done.any():
            out[idx[done]] = h[done]
            keep = ~done
            if not keep.any():
                return out
            idx, k, x, b, c, d, h = idx[keep], k[keep], x[keep], b[keep], c[keep], d[keep], h[keep]
    out[idx] = h
    return out


def gammainc(k, x) -> np.ndarray:
    """Regularised lower incomplete Gamma function P(k, x)."""
    k, x = np.broadcast_arrays(np.asarray(k, float), np.asarray(x, float))
    k, x = k.ravel().copy(), x.ravel().copy()
    out = np.zeros_like(x)
    pos = x > 0
    if pos.any():
        kp, xp = k[pos], x[pos]
        log_front = kp * np.log(xp) - xp - lgamma(kp)
        res = np.empty(kp.shape[0])
        ser = xp < kp + 1.0
        if ser.any():
            res[ser] = np.exp(log_front[ser]) * _gamma_series(kp[ser], xp[ser])
        cf = ~ser
        if cf.any():
            res[cf] = 1.0 - np.exp(log_front[cf]) * _gamma_cf(kp[cf], xp[cf])
        out[pos] = np.clip(res, 0.0, 1.0)
    return out


def gammaincinv(k, p) -> np.ndarray:
    """Inverse of P(k, x) in x."""
    k, p = np.broadcast_arrays(np.asarray(k, float), np.asarray(p, float))
    k, p = k.ravel().copy(), p.ravel().copy()
    z = np.array([NormalDist().inv_cdf(min(max(v, 1e-300), 1 - 1e-16)) for v in p])
    # Wilson-Hilferty start
    x0 = k * np.maximum(1.0 - 1.0 / (9.0 * k) + z / (3.0 * np.sqrt(k)), 1e-3) ** 3
    lo = np.zeros_like(k)
    hi = np.maximum(10.0 * (k + 10.0), 4.0 * x0)

    def f(x):
        return gammainc(k, x) - p

    def fprime(x):
        with np.errstate(divide="ignore"):
            return np.exp((k - 1.0) * np.log(x) - x - lgamma(k))

    return _safeguarded_newton(f, fprime, lo, hi, x0)


# ---------------------------------------------------------------- Student's t

_Z975 = NormalDist().inv_cdf(0.975)


def t_quantile(q: float, df) -> np.ndarray:
    """Quantile ``q`` (> 0.5) of Student's t with ``df`` degrees of freedom (NaN for df < 1)."""
    df = np.asarray(df, float).ravel()
    out = np.full(df.shape, np.nan)
    ok = df >= 1
    big = ok & (df > 200)
    small = ok & ~big
    if big.any():
        z = NormalDist().inv_cdf(q)
        v = df[big]
        out[big] = (
            z
            + (z**3 + z) / (4 * v)
            + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * v**2)
            + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * v**3)
            + (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / (92160 * v**4)
        )
    if small.any():
        uniq, inv = np.unique(df[small], return_inverse=True)
        x = betaincinv(uniq / 2.0, np.full_like(uniq, 0.5), np.full_like(uniq, 2.0 * (1.0 - q)))
        t = np.sqrt(uniq * (1.0 - x) / x)
        out[small] = t[inv]
    return out


def t_two_sided_p(t, df) -> np.ndarray:
    """Two-sided tail probability P(|T| >= |t|) of Student's t."""
    t, df = np.broadcast_arrays(np.asarray(t, float), np.asarray(df, float))
    t, df = t.ravel(), df.ravel()
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & (df >= 1)
    if ok.any():
        x = df[ok] / (df[ok] + t[ok] ** 2)
        out[ok] = betainc(df[ok] / 2.0, np.full(x.shape, 0.5), x)
    return out


# ---------------------------------------------------------------- narrowest intervals


def _hpd_newton(cdf, pdf, logpdf, dlogpdf, lo0, hi0, mode, level, lower_bound, upper_bound, iters=100):
    """Solve cdf(u) - cdf(l) = level and logpdf(l) = logpdf(u) for l < mode < u."""
    lo, hi = lo0.copy(), hi0.copy()
    last_lo, last_hi, done = np.full(lo.shape, np.inf), np.full(hi.shape, np.inf), np.zeros(lo.shape, bool)
    for _ in range(iters):
        with np.errstate(all="ignore"):
            f1 = cdf(hi) - cdf(lo) - level
            f2 = logpdf(hi) - logpdf(lo)
            j11, j12 = -pdf(lo), pdf(hi)
            j21, j22 = -dlogpdf(lo), dlogpdf(hi)
            det = j11 * j22 - j12 * j21
            dlo = (f1 * j22 - j12 * f2) / det
            dhi = (j11 * f2 - j21 * f1) / det
        new_lo, new_hi = lo - dlo, hi - dhi
        # keep each bound on its side of the mode, halving steps that cross
        bad_lo = ~np.isfinite(new_lo) | (new_lo <= lower_bound) | (new_lo >= mode)
        bad_hi = ~np.isfinite(new_hi) | (new_hi >= upper_bound) | (new_hi <= mode)
        new_lo = np.where(bad_lo, np.where(dlo > 0, 0.5 * (lo + lower_bound), 0.5 * (lo + mode)), new_lo)
        new_hi = np.where(bad_hi, np.where(dhi < 0, 0.5 * (hi + upper_bound), 0.5 * (hi + mode)), new_hi)
        new_lo, new_hi, bad = np.where(done, lo, new_lo), np.where(done, hi, new_hi), bad_lo | bad_hi
        done |= ~bad & _settled(dlo, last_lo, lo, 1e-15) & _settled(dhi, last_hi, hi, 1e-15)
        last_lo, last_hi, lo, hi = np.where(bad, np.inf, dlo), np.where(bad, np.inf, dhi), new_lo, new_hi
        if done.all():
            break
    return lo, hi


def beta_hpd(a, b, level: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Narrowest interval holding ``level`` of Beta(a, b) mass, for a, b >= 1.

    With a = 1 (density decreasing) it is [0, q(level)]; with b = 1 it is
    [q(1 - level), 1]; with a = b = 1 the centred interval is returned.
    """
    a, b = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float))
    a, b = a.ravel().copy(), b.ravel().copy()
    lo = np.full(a.shape, np.nan)
    hi = np.full(a.shape, np.nan)
    uni = (a == 1.0) & (b == 1.0)
    dec = (a == 1.0) & (b > 1.0)
    inc = (b == 1.0) & (a > 1.0)
    both = (a > 1.0) & (b > 1.0)
    lo[uni], hi[uni] = (1 - level) / 2, 1 - (1 - level) / 2
    if dec.any():
        lo[dec] = 0.0
        hi[dec] = betaincinv(a[dec], b[dec], level)
    if inc.any():
        lo[inc] = betaincinv(a[inc], b[inc], 1.0 - level)
        hi[inc] = 1.0
    if both.any():
        ab, bb = a[both], b[both]
        l0 = betaincinv(ab, bb, (1 - level) / 2)
        h0 = betaincinv(ab, bb, 1 - (1 - level) / 2)
        mode = (ab - 1.0) / (ab + bb - 2.0)
        l, h = _hpd_newton(
            cdf=lambda x: betainc(ab, bb, x),
            pdf=lambda x: np.exp(beta_logpdf(x, ab, bb)),
            logpdf=lambda x: beta_logpdf(x, ab, bb),
            dlogpdf=lambda x: (ab - 1.0) / x - (bb - 1.0) / (1.0 - x),
            lo0=l0, hi0=h0, mode=mode, level=level,
            lower_bound=np.zeros_like(ab), upper_bound=np.ones_like(ab),
        )
        lo[both], hi[both] = l, h
    return lo, hi


def sigma_posterior(n, s2, level: float = 0.95):
    """Posterior of sigma with density proportional to sigma^-n exp(-(n-1) s2 / (2 sigma^2)).

    Returns (mean, hpd_lo, hpd_hi); NaN where n < 3 or s2 <= 0.
    1 / sigma^2 is Gamma((n-1)/2, rate A) with A = (n-1) s2 / 2.
    """
    n, s2 = np.broadcast_arrays(np.asarray(n, float), np.asarray(s2, float))
    n, s2 = n.ravel(), s2.ravel()
    mean = np.full(n.shape, np.nan)
    lo = np.full(n.shape, np.nan)
    hi = np.full(n.shape, np.nan)
    ok = (n >= 3) & (s2 > 0) & np.isfinite(s2)
    if not ok.any():
        return mean, lo, hi
    nn, ss = n[ok], s2[ok]
    k = (nn - 1.0) / 2.0
    big_a = (nn - 1.0) * ss / 2.0
    mean[ok] = np.sqrt(big_a) * np.exp(lgamma((nn - 2.0) / 2.0) - lgamma(k))
    log_norm = math.log(2.0) + k * np.log(big_a) - lgamma(k)

    def cdf(u):
        return 1.0 - gammainc(k, big_a / (u * u))

    def logpdf(u):
        return log_norm - nn * np.log(u) - big_a / (u * u)

    def pdf(u):
        return np.exp(logpdf(u))

    def dlogpdf(u):
        return -nn / u + 2.0 * big_a / u**3

    def quantile(p):
        return np.sqrt(big_a / gammaincinv(k, np.full(k.shape, 1.0 - p)))

    l0, h0 = quantile((1 - level) / 2), quantile(1 - (1 - level) / 2)
    mode = np.sqrt(2.0 * big_a / nn)
    l, h = _hpd_newton(cdf, pdf, logpdf, dlogpdf, l0, h0, mode, level,
                       lower_bound=np.zeros_like(nn), upper_bound=np.full(nn.shape, np.inf))
    lo[ok], hi[ok] = l, h
    return mean, lo, hi
