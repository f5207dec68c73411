"""Lasting changes in how many pages a domain gets a day.

The days of a domain are split into periods of constant level.  Of all possible
splits the one with the least total cost is taken: the squared distance of the
days from their period's mean, plus a penalty for each change.  Square roots of
counts are compared, as their noise is about the same at every level.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewest days a level must last.
SHORTEST = 3
# Penalty for a change, in units of the noise variance and the log of the days.
PENALTY = 5.0
SHIFTS = "domain string, changed_on date, before double, after double"


def level_starts(values: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """The places in ``values`` where a new level starts, the first place left
    out.  Of equally good splits, the one whose last level starts first counts."""
    n = len(values)
    if n < 2 * shortest:
        return []
    # Differences of neighbours show the noise, whatever the level.  The root of a
    # Poisson count has the variance 1/4.
    noise = max(0.25, float(np.mean(np.diff(values) ** 2)) / 2)
    sums, squares = (np.r_[0.0, np.cumsum(v)] for v in (values, values ** 2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        cost = best[first] + spread / noise + penalty * math.log(n)
        start[end] = np.argmin(cost)
        best[end] = cost[start[end]]
    found, end = [], int(start[n])
    while end:
        found.append(end)
        end = int(start[end])
    return found[::-1]


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    """The changes of one domain, from its days with events."""
    length = (days["last"].iloc[0] - days["first"].iloc[0]).days + 1
    counts = np.zeros(length)
    counts[[(day - first).days for day, first in zip(days["event_date"], days["first"])]] = days["n"]
    starts = level_starts(np.sqrt(counts + 0.375))
    edges = [0, *starts, length]
    levels = [float(counts[a:b].mean()) for a, b in zip(edges, edges[1:])]
    changed = pd.Series([days["first"].iloc[0] + pd.Timedelta(days=s) for s in starts], dtype=object)
    return pd.DataFrame({"domain": days["domain"].iloc[0], "changed_on": changed, "before": levels[:-1], "after": levels[1:]})


def domain_activity_shifts(events: DataFrame) -> DataFrame:
    """The dates from which a domain got more or fewer pages a day for good, with
    the mean of each day before and after, up to the neighbouring changes.

    Days without events count as zero.  The first and last date of all events are
    left out, as they may be incomplete.  A task gets one row for each day of a
    domain, however many events it has.
    """
    counts = events.groupBy("domain", "event_date").agg(F.count("*").alias("n"))
    # One row.
    span = counts.agg(F.date_add(F.min("event_date"), 1).alias("first"), F.date_sub(F.max("event_date"), 1).alias("last"))
    days = counts.join(F.broadcast(span), F.col("event_date").between(F.col("first"), F.col("last")))
    return days.groupBy("domain").applyInPandas(_shifts, SHIFTS)
