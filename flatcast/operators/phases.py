"""Phases of steady growth in each town's prices, and the months in which the trend turned."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
SMALLEST_ERROR = 1e-12


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared errors of the least-squares line through rows i to j - 1, at [i, j]; infinite for short stretches."""
    x, y = x - x.mean(), y - y.mean()
    sums = np.concatenate([np.zeros((6, 1)), np.cumsum([np.ones(len(x)), x, y, x * x, x * y, y * y], axis=1)], axis=1)
    n, sx, sy, sxx, sxy, syy = sums[:, None, :] - sums[:, :, None]
    long = n >= SHORTEST
    n = np.where(long, n, 1)
    spread = np.where(long, sxx - sx * sx / n, 1)
    errors = syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / spread
    return np.where(long, np.maximum(errors, 0), np.inf)


def cut_points(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Where the best division into phases starts and ends each phase.

    The best division into p phases up to a row extends a best one into p - 1 phases up to an earlier row,
    so all of them follow step by step.  More phases must lower the error enough to outweigh their penalty.
    """
    n, errors = len(x), line_errors(x, y)
    best, sources = errors[0], [np.zeros(n + 1, int)]
    score = lambda p, error: n * np.log(max(error / n, SMALLEST_ERROR)) + 3 * p * np.log(n)
    scores = [score(1, best[n])]
    for p in range(2, n // SHORTEST + 1):
        longer = best[:, None] + errors
        sources.append(longer.argmin(0))
        best = longer.min(0)
        scores.append(score(p, best[n]))
    cuts = [n]
    for source in reversed(sources[:int(np.argmin(scores)) + 1]):
        cuts.append(int(source[cuts[-1]]))
    return cuts[::-1]


def _phases_of(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("year_month", ignore_index=True)
    months = pd.to_datetime(rows["year_month"])
    x = ((months.dt.year - months.dt.year[0]) * 12 + months.dt.month - months.dt.month[0]).to_numpy(float) if len(rows) else np.zeros(0)
    y, found = np.log(rows["psm"].to_numpy(float)), []
    cuts = cut_points(x, y) if len(rows) >= SHORTEST else [0]
    for phase, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        off = x[start:end] - x[start:end].mean()
        slope = off @ (y[start:end] - y[start:end].mean()) / (off @ off)
        found.append((rows["town"][0], phase, rows["year_month"][start], rows["year_month"][end - 1], end - start, np.expm1(12 * slope)))
    return pd.DataFrame(found, columns=["town", "phase", "first_month", "last_month", "months", "yearly_growth"])


def price_phases(panel: DataFrame) -> DataFrame:
    """Each town's phases of steady growth in the price per square metre, from its monthly panel.

    A phase has at least 12 observed months, and its logarithms of prices lie around one line.  Of all ways
    to divide a town's months, the one with the smallest n ln(error / n) + 3 p ln(n) counts, p being the
    number of phases.  Towns with fewer than 12 months have none.  One task holds one town's months.
    """
    return panel.where(F.col("psm") > 0).select("town", "year_month", "psm").groupBy("town").applyInPandas(
        _phases_of, "town string, phase int, first_month date, last_month date, months long, yearly_growth double")
