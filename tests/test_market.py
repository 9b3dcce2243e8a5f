"""Medians, comparable sales, phases, drift and ranges against SQL or brute force."""

import datetime
import itertools
import math

import numpy as np
import pytest

from flatcast.operators import drift, phases
from flatcast.plans import forecasting
from tests.oracle import assert_same_rows


def best_division(x, y):
    """Tries every division into phases of 12 months or more."""
    n, found = len(x), []
    error = lambda a, b: float(((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2).sum())
    for p in range(1, n // 12 + 1):
        for inner in itertools.combinations(range(12, n - 11), p - 1):
            cuts = [0, *inner, n]
            if all(b - a >= 12 for a, b in zip(cuts, cuts[1:])):
                total = sum(error(a, b) for a, b in zip(cuts, cuts[1:]))
                found.append((n * math.log(max(total / n, 1e-12)) + 3 * p * math.log(n), cuts))
    return min(found)[1]


@pytest.mark.parametrize("seed", range(6))
def test_phases_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(60, 40, replace=False)).astype(float)
    y = np.interp(x, [0, 20, 35, 60], rng.normal(8, 0.4, 4)) + rng.normal(0, 0.02, 40)
    assert phases.cut_points(x, y) == best_division(x, y)


def test_planted_turns_are_found(spark):
    # Made-up prices: 10% growth a year for three years, then a fall of 5% a year; towns with little history have no phases.
    month = lambda k: datetime.date(2000 + k // 12, k % 12 + 1, 1)
    value = lambda k: 5000 * (1.1 ** (min(k, 35) / 12)) * (0.95 ** (max(k - 35, 0) / 12))
    rows = [("A", month(k), value(k)) for k in range(72)] + [("B", month(k), 4000.0) for k in range(11)] + [("B", month(30), 0.0), ("C", month(5), None)]
    found = phases.price_phases(spark.createDataFrame(rows, "town string, year_month date, psm double")).orderBy("phase").collect()
    assert [(r.town, r.phase, r.months) for r in found] in ([("A", 1, 36), ("A", 2, 36)], [("A", 1, 35), ("A", 2, 37)])
    assert found[0].yearly_growth == pytest.approx(0.1) and found[1].yearly_growth == pytest.approx(-0.05)


@pytest.mark.parametrize("most_sent", [drift.MOST_SENT, 0])
def test_drift_is_the_largest_gap_of_the_distributions(spark, monkeypatch, most_sent):
    monkeypatch.setattr(drift, "MOST_SENT", most_sent)
    rng = np.random.default_rng(1)
    known = np.round(rng.normal(0, 2, (150, 2)), 1)
    sent = [(datetime.date(2025, 7 + i % 2, 1), *map(float, v)) for i, v in enumerate(np.round(rng.normal(0.7, 3, (500, 2)), 2 - (most_sent == 0)))]
    inputs = spark.createDataFrame(sent, "period date, a double, b double").repartition(3)
    training = spark.createDataFrame(known.tolist(), "a double, b double")
    expected = {}
    for period in (datetime.date(2025, 7, 1), datetime.date(2025, 8, 1)):
        for i, name in enumerate("ab", 1):
            values, old = np.array([r[i] for r in sent if r[0] == period]), known[:, i - 1]
            gaps = [abs((values <= x).mean() - (old <= x).mean()) for x in np.concatenate([values, old])]
            expected[period, name] = (len(values), int(((values < old.min()) | (values > old.max())).sum()), pytest.approx(max(gaps)))
    for copies in (1, 2):
        found = {(r.period, r.feature): (r.inputs // copies, r.outside // copies, r.drift) for r in drift.input_drift(inputs if copies == 1 else inputs.union(inputs), training, ["a", "b"]).collect()}
        assert found == expected
    none = drift.input_drift(inputs, training.limit(0), ["a", "b"]).collect()
    assert sorted(tuple(r)[1:] for r in none) == [(x, 250, None, None) for x in "aabb"]
    assert drift.input_drift(inputs.limit(0), training, ["a", "b"]).count() == 0


def test_ranges_hold_four_of_five_misses(spark):
    # Made-up forecasts: step 1 has 9 cases, step 2 too few for a range, step 3 none.
    month = lambda k: datetime.date(2025, k, 1)
    forecasts = spark.createDataFrame([(month(k), t, 100.0 * k) for k in (1, 2, 3) for t in "AB"], "year_month date, town string, resale_price double")
    cases = [(1, 100.0 + k, 100.0) for k in range(9)] + [(1, 5.0, None)] + [(2, 110.0, 100.0)] * 3
    found = forecasting.with_ranges(forecasts, spark.createDataFrame(cases, "step int, actual double, predicted double")).where("town = 'A'").orderBy("step").collect()
    assert [(r.step, r.cases) for r in found] == [(1, 9), (2, 3), (3, 0)]
    assert (found[0].low, found[0].high) == (pytest.approx(93.0), pytest.approx(107.0))
    assert [r.low for r in found[1:]] == [None, None]
