"""Special functions for the count and spend models, vectorised with numpy
(used inside Arrow-batched tasks) and as Spark Columns where a closed form
suffices."""

from __future__ import annotations

import math

import numpy as np

# Lanczos approximation coefficients (g = 7, 9 terms), as published.
LANCZOS_G = 7.0
LANCZOS_COEFFS = [
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
]
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(x) -> np.ndarray:
    """log|Gamma(x)| for positive x (reflection below 0.5)."""
    x = np.asarray(x, dtype=np.float64)
    small = x < 0.5
    z = np.where(small, 1.0 - x, x) - 1.0
    acc = np.full_like(z, LANCZOS_COEFFS[0])
    for i, c in enumerate(LANCZOS_COEFFS[1:], start=1):
        acc = acc + c / (z + i)
    t = z + LANCZOS_G + 0.5
    big = _HALF_LOG_2PI + (z + 0.5) * np.log(t) - t + np.log(acc)
    with np.errstate(divide="ignore", invalid="ignore"):
        refl = np.log(np.pi / np.abs(np.sin(np.pi * x))) - big
    return np.where(small, refl, big)


def hyp2f1(a, b, c, z, tol: float = 1e-14, max_terms: int = 20000) -> np.ndarray:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power
    series, arguments broadcast as arrays.  Elements leave the working set
    as soon as their next term is below ``tol`` relative to the partial sum,
    so the cost is the sum of each element's own number of terms."""
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=np.float64) for v in (a, b, c, z)))
    shape = z.shape
    a, b, c, z = (v.ravel() for v in (a, b, c, z))
    total = np.ones(z.size)
    idx = np.arange(z.size)
    term = np.ones(z.size)
    aa, bb, cc, zz = a, b, c, z
    for n in range(max_terms):
        if idx.size == 0:
            break
        term = term * (aa + n) * (bb + n) / ((cc + n) * (n + 1.0)) * zz
        total[idx] += term
        keep = np.abs(term) > tol * np.abs(total[idx])
        if not keep.all():
            idx, term, aa, bb, cc, zz = idx[keep], term[keep], aa[keep], bb[keep], cc[keep], zz[keep]
    return total.reshape(shape)


def bgnbd_log_likelihood(r, alpha, a, b, x, t_x, T) -> np.ndarray:
    """Per-customer BG/NBD log-likelihood (Fader, Hardie & Lee 2005)."""
    x, t_x, T = (np.asarray(v, dtype=np.float64) for v in (x, t_x, T))
    a1 = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    a2 = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1.0, 1e-300)) - (r + x) * np.log(alpha + t_x),
                      -np.inf)
    return a1 + a2 + np.logaddexp(a3, a4)


def gamma_gamma_log_likelihood(p, q, v, x, m) -> np.ndarray:
    x, m = np.asarray(x, dtype=np.float64), np.asarray(m, dtype=np.float64)
    return (lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * np.log(v) + (p * x - 1.0) * np.log(m)
            + p * x * np.log(x) - (p * x + q) * np.log(x * m + v))


def expected_purchases(r, alpha, a, b, x, t_x, T, t) -> np.ndarray:
    """Conditional expected purchases in (T, T + t].  Uses the Euler
    transform so the power factor and the series never overflow:
    ((alpha+T)/(alpha+T+t))^(r+x) * 2F1(r+x, b+x; a+b+x-1; z)
      = (1-z)^(a-1) * 2F1(a+b-1-r, a-1; a+b+x-1; z)."""
    x, t_x, T, t = (np.asarray(v, dtype=np.float64) for v in (x, t_x, T, t))
    a = np.where(np.abs(np.asarray(a, dtype=np.float64) - 1.0) < 1e-9, 1.0 + 1e-9, a)
    z = t / (alpha + T + t)
    f = hyp2f1(a + b - 1.0 - r, a - 1.0, a + b + x - 1.0, z)
    core = (a + b + x - 1.0) / (a - 1.0) * (1.0 - np.power(1.0 - z, a - 1.0) * f)
    return core * probability_alive(r, alpha, a, b, x, t_x, T)


def probability_alive(r, alpha, a, b, x, t_x, T) -> np.ndarray:
    x, t_x, T = (np.asarray(v, dtype=np.float64) for v in (x, t_x, T))
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        odds = np.where(x > 0, a / (b + x - 1.0) * np.power((alpha + T) / (alpha + t_x), r + x), 0.0)
    return 1.0 / (1.0 + odds)
