"""Brute-force statistics in numpy, independent of the Spark expressions."""

from __future__ import annotations

import math

import numpy as np


def t_pdf(x: np.ndarray, df: float) -> np.ndarray:
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return np.exp(logc - (df + 1) / 2 * np.log1p(x * x / df))


def t_two_sided_p(t: float, df: float) -> float:
    """2 * P(T > |t|) by trapezoid integration of the density on a fine grid."""
    a = abs(t)
    # Substitute x = a + u / (1 - u) so the infinite tail maps to [0, 1).
    # At u = 1 the integrand tends to lim x^2 pdf(x): 1/pi for df = 1, else 0.
    u = np.linspace(0.0, 1.0, 1_000_001)
    inner = u[:-1]
    x = a + inner / (1.0 - inner)
    f = np.append(t_pdf(x, df) / (1.0 - inner) ** 2, 1.0 / math.pi if df == 1 else 0.0)
    return float(2.0 * np.trapezoid(f, u))


def t_quantile(prob: float, df: float) -> float:
    """Upper quantile by bisection on the brute-force tail."""
    lo, hi = 0.0, 100.0
    target = 2.0 * (1.0 - prob)
    for _ in range(55):
        mid = (lo + hi) / 2
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def welch(a: list[float], b: list[float], confidence: float = 0.95) -> dict:
    """Welch two-sample test of mean(a) - mean(b), two-sided."""
    a = np.asarray([x for x in a if x is not None and not math.isnan(x)], dtype=float)
    b = np.asarray([x for x in b if x is not None and not math.isnan(x)], dtype=float)
    out = {"n_a": len(a), "n_b": len(b),
           "mean_a": float(a.mean()) if len(a) else None,
           "mean_b": float(b.mean()) if len(b) else None}
    if len(a) < 2 or len(b) < 2:
        return {**out, "t": None, "df": None, "p": None}
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    se = math.sqrt(va + vb)
    if se == 0:
        return {**out, "t": None, "df": None, "p": None}
    diff = out["mean_a"] - out["mean_b"]
    df = (va + vb) ** 2 / (va * va / (len(a) - 1) + vb * vb / (len(b) - 1))
    t = diff / se
    q = t_quantile(confidence + (1 - confidence) / 2, df)
    return {**out, "diff": diff, "t": t, "df": df, "p": t_two_sided_p(t, df),
            "ci_low": diff - q * se, "ci_high": diff + q * se}
