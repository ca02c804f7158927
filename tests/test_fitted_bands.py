"""Fitted recency bands against every possible split."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from offerlake.operators.fitted_bands import band_starts, fitted_recency_bands
from offerlake.plans import history_reports, model_reports
from tests.conftest import table_folder


def hits(gaps, amounts, events, starts):
    """Events that carry the most frequent amount of their band."""
    by_band = [Counter() for _ in starts]
    for gap, amount, n in zip(gaps, amounts, events, strict=True):
        by_band[np.searchsorted(starts, gap, side="right") - 1][amount] += n
    return sum(max(band.values()) for band in by_band)


def test_no_other_split_matches_more():
    random = np.random.default_rng(3)
    for _ in range(60):
        days, bands = int(random.integers(1, 9)), int(random.integers(1, 5))
        gaps = np.sort(np.append(np.arange(days), random.integers(0, days, 12)))
        amounts, events = random.integers(0, 4, len(gaps)), random.integers(1, 6, len(gaps))
        cells = sorted({(g, a): n for g, a, n in zip(gaps, amounts, events, strict=True)}.items())
        gaps, amounts, events = (np.array(x) for x in zip(*((g, a, n) for (g, a), n in cells), strict=True))
        starts = band_starts(gaps, amounts, events, bands)
        splits = [[0, *rest] for rest in combinations(range(1, days), min(bands, days) - 1)]
        assert starts in splits
        assert hits(gaps, amounts, events, starts) == max(hits(gaps, amounts, events, split) for split in splits)


def test_bands_hold_every_event_once(spark, data_root):
    folder = table_folder(data_root, "odd")
    placed = model_reports.prepared_history(spark, folder).where("country_code is not null and days_since_last_order >= 0")
    bands = history_reports.fitted_recency_bands(spark, folder)
    inside = F.col("days_since_last_order").between(F.col("lower"), F.col("upper"))
    counted = (
        placed.join(bands.select("country_code", "lower", "upper", F.col("voucher_amount").alias("offer"), "band", "events", "hits"), "country_code")
        .where(inside)
        .groupBy("country_code", "band", "events", "hits")
        .agg(F.count("*").alias("n"), F.count_if(F.col("voucher_amount") == F.col("offer")).alias("matched"))
        .collect()
    )
    assert counted and all(r["n"] == r["events"] and r["matched"] == r["hits"] for r in counted)
    assert sum(r["n"] for r in counted) == placed.count()
    assert fitted_recency_bands(placed.limit(0)).count() == 0
