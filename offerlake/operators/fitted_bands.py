"""Recency bands fitted to the history, as an alternative to hand-set limits.

Events are counted per country, day gap and amount first. What is left of a country
then has a row per day and amount at most, however many events it has, and one task
finds its best bands.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FITTED_BANDS_SCHEMA = (
    "country_code string, band int, lower double, upper double, events bigint, "
    "voucher_amount double, hits bigint, country_hits bigint"
)


def band_starts(gaps: np.ndarray, amounts: np.ndarray, events: np.ndarray, bands: int) -> list[int]:
    """The first gap of each band, for the split whose bands' most frequent amounts have the most events.

    ``gaps`` (ascending) and ``amounts`` number the distinct values from 0. Going
    through the gaps once, it keeps for every number of bands and every amount
    of the last band the most events that can be matched so far.
    """
    n = int(gaps[-1]) + 1
    bands = min(bands, n)
    matched = np.full((bands, int(amounts.max()) + 1), -np.inf)
    since = np.zeros(matched.shape, dtype=np.int64)
    finished = np.append(0.0, np.full(bands, -np.inf))
    first = np.zeros((n, bands), dtype=np.int64)
    cells = np.searchsorted(gaps, np.arange(n + 1))
    every = np.arange(bands)
    for gap in range(n):
        opened = finished[:-1, None]
        since[matched < opened] = gap
        matched = np.maximum(matched, opened)
        own = slice(cells[gap], cells[gap + 1])
        matched[:, amounts[own]] += events[own]
        best = matched.argmax(axis=1)
        first[gap] = since[every, best]
        finished = np.append(-np.inf, matched[every, best])
    starts, end = [], n - 1
    for band in reversed(range(bands)):
        starts.append(int(first[end, band]))
        end = starts[-1] - 1
    return starts[::-1]


def fitted_recency_bands(prepared: DataFrame, bands: int = 6) -> DataFrame:
    """Per country, the ``bands`` consecutive day-gap bands whose most frequent amounts match the most events.

    Events without a country, without a day gap or with a negative one are left out. A
    country with fewer distinct gaps gets a band for each. Of equally frequent
    amounts, a band has the lowest.
    """

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("gap")
        events = counts["events"].to_numpy()
        gap_values, gaps = np.unique(counts["gap"], return_inverse=True)
        amount_values, amounts = np.unique(counts["voucher_amount"], return_inverse=True)
        starts = band_starts(gaps, amounts, events, bands)
        rows = []
        for band, (start, end) in enumerate(zip(starts, [*starts[1:], len(gap_values)], strict=True), 1):
            inside = (gaps >= start) & (gaps < end)
            by_amount = np.zeros(len(amount_values), dtype=np.int64)
            np.add.at(by_amount, amounts[inside], events[inside])
            top = by_amount.argmax()
            rows.append((band, gap_values[start], gap_values[end - 1], by_amount.sum(), amount_values[top], by_amount[top]))
        found = pd.DataFrame(rows, columns=["band", "lower", "upper", "events", "voucher_amount", "hits"])
        found.insert(0, "country_code", counts["country_code"].iloc[0])
        return found.assign(country_hits=found["hits"].sum())

    gap = F.col("days_since_last_order")
    placed = prepared.where(F.col("country_code").isNotNull() & (gap >= 0))
    counts = placed.groupBy("country_code", gap.cast("double").alias("gap"), "voucher_amount").agg(F.count("*").alias("events"))
    return counts.groupBy("country_code").applyInPandas(fit, FITTED_BANDS_SCHEMA)
