"""A quarterly price index of like flats, from one regression over all sales.

The logarithm of the price is explained by the quarter, town and flat type
and by area, age at sale and storey.  Least squares needs only sums and sums
of products, so Spark reduces the sales to one row of sums per (quarter,
town, flat type).  Their number doesn't depend on the number of sales, and
the driver solves a system with one unknown per category.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["quarter", "town", "flat_type"]
MEASURES = ["area", "age", "storey", "price"]


def sums_by_category(features: DataFrame) -> DataFrame:
    """Count, sums and sums of products of the measures per quarter, town and flat type."""
    usable = features.where("resale_price > 0 AND floor_area_sqm > 0 AND lease_commence_date IS NOT NULL AND storey_median IS NOT NULL")
    rows = usable.select(
        F.trunc("month", "quarter").alias("quarter"), "town", "flat_type", F.log("floor_area_sqm").alias("area"),
        (F.col("year").cast("double") - F.col("lease_commence_date")).alias("age"),
        F.col("storey_median").cast("double").alias("storey"), F.log("resale_price").alias("price"))
    return rows.groupBy(*CATEGORIES).agg(
        F.count("*").alias("n"), *[F.sum(m).alias(m) for m in MEASURES],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in combinations_with_replacement(MEASURES, 2)])


def moment_matrix(cells: pd.DataFrame) -> tuple[np.ndarray, int]:
    """Mean products of all regression columns, categories first and price last, and the number of quarters."""
    codes, first = [], 0
    for name in CATEGORIES:
        code, values = pd.factorize(cells[name], use_na_sentinel=False)
        codes.append(code + first)
        first += len(values)
    n, moments = cells["n"].to_numpy(float), np.zeros((first + len(MEASURES),) * 2)
    for a in codes:
        for b in codes:
            np.add.at(moments, (a, b), n)
        for i, name in enumerate(MEASURES, first):
            np.add.at(moments[:, i], a, cells[name].to_numpy(float))
    moments[first:, :first] = moments[:first, first:].T
    for (i, a), (j, b) in combinations_with_replacement(enumerate(MEASURES, first), 2):
        moments[i, j] = moments[j, i] = cells[f"{a}_{b}"].sum()
    return moments / n.sum(), int(codes[0].max()) + 1


def quarter_effects(moments: np.ndarray, quarters: int) -> np.ndarray:
    """Each quarter's effect less the first one's; NaN where the sales leave it undetermined."""
    # Measures are taken from their means, which moves all quarters' effects alike.
    centre = np.eye(len(moments))
    centre[:quarters, -len(MEASURES):] = -moments[:quarters, -len(MEASURES):].sum(axis=0)
    centred = centre.T @ moments @ centre
    spread = np.diag(centred)[:-1]
    varies = spread > 1e-12 * np.diag(moments)[:-1]
    unit = np.where(varies, 1 / np.sqrt(np.where(varies, spread, 1)), 0)
    values, vectors = np.linalg.eigh(centred[:-1, :-1] * unit * unit[:, None])
    used = values > 1e-10 * values.max()
    effects = unit * (vectors[:, used] @ (vectors[:, used].T @ (centred[:-1, -1] * unit) / values[used]))
    # A difference is determined if no free direction changes it.
    free = (vectors[:, ~used] * unit[:, None])[:quarters]
    change = np.abs(free - free[0]).max(axis=1, initial=0) / np.maximum(unit[:quarters], unit[0])
    return np.where(change < 1e-6, effects[:quarters] - effects[0], np.nan)


def quality_adjusted_index(features: DataFrame) -> DataFrame:
    """quarter (its first day), sales and price_index (100 in the earliest quarter) of a feature table.

    Sales without a positive price and area, a lease year and a storey are left out.  The index is null
    in quarters that share too little with the others to be compared with the earliest.
    """
    cells = sums_by_category(features).orderBy(*CATEGORIES).toPandas()
    rows = []
    if len(cells):
        index = 100 * np.exp(quarter_effects(*moment_matrix(cells)))
        sales = cells.groupby("quarter", sort=True)["n"].sum()
        rows = [(quarter, int(n), None if np.isnan(x) else float(x)) for (quarter, n), x in zip(sales.items(), index)]
    return features.sparkSession.createDataFrame(rows, "quarter date, sales long, price_index double")
