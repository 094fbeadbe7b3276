"""Trend plus daily and weekly seasonality, fitted by least squares per station."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DAY = 86_400.0
WEEK = 7 * DAY


@dataclass
class SeasonalParams:
    """Fourier terms per period, ridge strength, interval coverage and calibration window."""
    daily_terms: int = 4
    weekly_terms: int = 3
    ridge: float = 1e-3
    coverage: float = 0.8
    robust_steps: int = 3
    holdout_days: float = 7.0


def design(t: np.ndarray, t0: float, span: float, p: SeasonalParams) -> np.ndarray:
    """Columns: intercept, linear trend, then sine and cosine pairs of each period."""
    cols = [np.ones_like(t), (t - t0) / max(span, DAY)]
    for period, k in ((DAY, p.daily_terms), (WEEK, p.weekly_terms)):
        for i in range(1, k + 1):
            w = 2 * np.pi * i * t / period
            cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols)


def _fit(t: np.ndarray, y: np.ndarray, t0: float, span: float, p: SeasonalParams) -> np.ndarray:
    """Ridge coefficients made robust to glitch readings by Huber reweighting."""
    x = design(t, t0, span, p)
    k = x.shape[1]
    penalty = p.ridge * len(t) * np.eye(k)
    penalty[0, 0] = 0.0
    w = np.ones(len(t))
    coef = np.zeros(k)
    for _ in range(p.robust_steps + 1):
        xw = x * w[:, None]
        coef = np.linalg.solve(xw.T @ x + penalty, xw.T @ y)
        resid = y - x @ coef
        scale = 1.4826 * np.median(np.abs(resid - np.median(resid))) or 1.0
        r = np.abs(resid) / (1.345 * scale)
        w = np.where(r <= 1.0, 1.0, 1.0 / np.maximum(r, 1e-12))
    return coef


def fit_predict(t: np.ndarray, y: np.ndarray, targets: np.ndarray,
                p: SeasonalParams | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """yhat, lower and upper bounds at ``targets`` (epoch seconds) from history (t, y).

    The interval is sized on data the model has not seen: when the history
    is long enough, a model fitted without its last ``holdout_days`` gives
    the residual quantiles on those days; otherwise the fit's own residuals
    are used. The forecast itself comes from a fit on the whole history.
    """
    p = p or SeasonalParams()
    t = np.asarray(t, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    t0, span = float(t.min()), float(t.max() - t.min())
    coef = _fit(t, y, t0, span, p)
    edge = t.max() - p.holdout_days * DAY
    early = t <= edge
    if span >= 3 * p.holdout_days * DAY and early.sum() >= 20 and (~early).sum() >= 20:
        held = _fit(t[early], y[early], t0, float(edge - t0), p)
        resid = y[~early] - design(t[~early], t0, float(edge - t0), p) @ held
    else:
        resid = y - design(t, t0, span, p) @ coef
    lo_q, hi_q = np.quantile(resid, [(1 - p.coverage) / 2, (1 + p.coverage) / 2])
    yhat = design(np.asarray(targets, dtype=np.float64), t0, span, p) @ coef
    return yhat, yhat + min(lo_q, 0.0), yhat + max(hi_q, 0.0)
