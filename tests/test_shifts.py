"""Changes of level: the best split, planted changes and flat noise."""

import datetime as dt
import itertools
import math

import numpy as np

from pagepulse.operators.shifts import domain_activity_shifts, level_starts


def best_split(values, shortest, penalty):
    """Tries every split."""
    n, noise = len(values), max(0.25, np.mean(np.diff(values) ** 2) / 2)
    splits = []
    for count in range(n // shortest):
        for starts in itertools.combinations(range(1, n), count):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *starts, n])]
            if min(map(len, parts)) >= shortest:
                splits.append((sum(((p - p.mean()) ** 2).sum() for p in parts) / noise + penalty * math.log(n) * len(parts), list(starts)))
    return min(splits)[1]


def test_splits_are_the_best_ones():
    random = np.random.default_rng(3)
    found = []
    for n in (6, 9, 12, 13):
        for _ in range(15):
            values = random.normal(0, 1, n) + np.repeat(random.normal(0, 3, 4), 4)[:n]
            assert level_starts(values, 2, 1.0) == best_split(values, 2, 1.0)
            found.append(len(level_starts(values, 2, 1.0)))
    assert max(found) >= 2


def test_short_and_empty_series():
    assert [level_starts(np.arange(n) * 100.0) for n in (0, 1, 5)] == [[], [], []]
    assert level_starts(np.zeros(50)) == []


def test_flat_noise_has_few_changes():
    random = np.random.default_rng(4)
    series = [np.sqrt(random.poisson(level, days) + 0.375) for level in (1, 20, 3000) for days in (14, 60, 365) for _ in range(100)]
    assert sum(bool(level_starts(values)) for values in series) <= 0.02 * len(series)


def test_planted_changes_are_found(spark):
    """Made-up counts of 20 days; the first and last one don't count."""
    levels = {"up": [20] * 11 + [60] * 9, "flat": [30] * 20, "closed": [40] * 8 + [0] * 12,
              "twice": [50] * 7 + [10] * 6 + [50] * 7, "edges": [900] + [30] * 18 + [900], "rare": [0] * 10 + [1] + [0] * 9}
    first = dt.date(2026, 1, 1)
    rows = [(domain, first + dt.timedelta(day), count) for domain, counts in levels.items() for day, count in enumerate(counts)]
    events = (spark.createDataFrame(rows, "domain string, event_date date, n int").where("n > 0")
              .selectExpr("domain", "event_date", "explode(sequence(1, n)) AS message"))
    found = {tuple(row) for row in domain_activity_shifts(events).collect()}
    assert found == {("up", first + dt.timedelta(11), 20.0, 60.0), ("closed", first + dt.timedelta(8), 40.0, 0.0),
                     ("twice", first + dt.timedelta(7), 50.0, 10.0), ("twice", first + dt.timedelta(13), 10.0, 50.0)}
    assert domain_activity_shifts(events.where("false")).count() == 0
