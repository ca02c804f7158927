"""Fitted offers against brute force on small inputs, and against their definitions on the tables."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from offerlake.operators import offers
from offerlake.plans import model_reports, offer_reports
from tests.conftest import table_folder

TABLES = pytest.mark.parametrize("name", ["sf0.001", "odd"])


@TABLES
def test_gap_quantiles_over_time(spark, data_root, name):
    folder = table_folder(data_root, name)
    events = defaultdict(list)
    for country, time, gap in model_reports.prepared(spark, folder).select("country_code", "event_timestamp", "days_since_last_order").collect():
        if time is not None:
            events[country, time.date()].append(gap)
    found = offer_reports.gap_quantiles_over_time(spark, folder).collect()
    assert {(r["country_code"], r["event_date"]) for r in found} == set(events) and len(found) == len(events)
    for row in found:
        days = (row["event_date"] - dt.timedelta(days=back) for back in range(28) if row["event_date"].toordinal() > back)
        gaps = np.array([g for day in days for g in events.get((row["country_code"], day), []) if g is not None])
        assert row["gaps"] == len(gaps)
        if not len(gaps):
            assert row["p50"] is None and row["p90"] is None and row["p99"] is None
            continue
        assert row["p50"] <= row["p90"] <= row["p99"]
        for rank, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert value in gaps
            assert (gaps <= value).sum() >= (rank - 0.01) * len(gaps) and (gaps < value).sum() <= (rank + 0.01) * len(gaps)


def test_shared_weight_finds_how_alike_countries_are():
    random = np.random.default_rng(3)
    shares = np.array([0.5, 0.3, 0.15, 0.05])
    for weight in (5, 60, 1000):
        counts = np.array([random.multinomial(3000, random.dirichlet(weight * shares)) for _ in range(400)])
        assert offers.shared_weight(counts, shares) == pytest.approx(weight, rel=0.25)
    assert offers.shared_weight(np.array([[50, 30, 15, 5]] * 50), shares) == pytest.approx(1e6, rel=0.01)
    assert offers.shared_weight(np.array([[9, 0], [0, 9]] * 50), np.array([0.5, 0.5])) == pytest.approx(1, rel=0.01)


@TABLES
def test_offers_for_all_labels(spark, data_root, name):
    rows = offer_reports.offers_for_all_labels(spark, table_folder(data_root, name)).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows) == 40
    assert all(r["events"] >= 0 and (r["share"] is None) == (r["voucher_amount"] is None) for r in rows)
    assert all(0 < r["share"] <= 1 for r in rows if r["share"] is not None)


def test_best_split_equals_brute_force():
    random = np.random.default_rng(5)

    def fit(counts: np.ndarray) -> float:
        total = counts.sum(axis=0)
        return sum(n * np.log(n / total.sum()) for n in total if n)

    for cost in (0.5, 3, 20):
        for _ in range(15):
            counts = random.poisson(random.choice([0.3, 4, 9], (9, 3))) + np.eye(9, 3)
            counts[:, 0] += 1
            best = -np.inf
            for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, 9), k) for k in range(9)):
                parts = np.split(counts, cuts)
                best = max(best, sum(map(fit, parts)) - cost * len(cuts))
            starts, score = offers.best_split(counts, cost)
            assert score == pytest.approx(best)
            assert sum(map(fit, np.split(counts, starts[1:]))) - cost * (len(starts) - 1) == pytest.approx(best)


def test_offer_shifts_finds_planted_changes(spark):
    rows = [("Peru", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), float(100 + 50 * (30 <= i < 55))) for i in range(90) for _ in range(9)]
    rows += [("Chile", dt.datetime(2020, 1, 1), 5.0), (None, dt.datetime(2020, 1, 1), 5.0), ("Chile", None, 5.0)]
    found = offers.offer_shifts(spark.createDataFrame(rows, "country_code string, event_timestamp timestamp, voucher_amount double")).collect()
    assert [(r["period"], r["events"], r["voucher_amount"]) for r in found if r["country_code"] == "Peru"] == [(1, 270, 100.0), (2, 225, 150.0), (3, 315, 100.0)]
    assert [(r["events"], r["country_score"]) for r in found if r["country_code"] == "Chile"] == [(1, 0.0)]


@TABLES
def test_rising_offers(spark, data_root, name):
    rows = offer_reports.rising_offers(spark, table_folder(data_root, name)).toPandas()
    assert len(rows)
    for _, own in rows.groupby("country_code"):
        own = own.sort_values("days_since_last_order")
        fitted, events, means = (own[c].to_numpy() for c in ("fitted_amount", "events", "mean_amount"))
        assert (np.diff(fitted) >= -1e-9).all() and (fitted * events).sum() == pytest.approx((means * events).sum())
        # The best such curve is, at every gap, the largest of the least means of all stretches around it.
        if len(own) < 60:
            stretch = [[np.average(means[a : b + 1], weights=events[a : b + 1]) if a <= b else np.inf for b in range(len(own))] for a in range(len(own))]
            wanted = [max(min(stretch[a][b] for b in range(i, len(own))) for a in range(i + 1)) for i in range(len(own))]
            assert fitted == pytest.approx(np.array(wanted))


def test_win_probability():
    # Of two amounts with one event each, the first wins unless both draws are the second one.
    assert offers.win_probability(np.array([1, 1])) == pytest.approx(0.75, abs=0.03)
    assert offers.win_probability(np.array([7])) == 1.0
    assert offers.win_probability(np.array([10**12, 10**11])) == 1.0
    assert offers.win_probability(np.array([2, 3])) == pytest.approx(0.6826, abs=0.03)


@TABLES
def test_offer_confidence(spark, data_root, name):
    folder = table_folder(data_root, name)
    rows = offer_reports.offer_confidence(spark, folder).collect()
    assert {tuple(r)[:5] for r in rows} == {tuple(r) for r in model_reports.segment_model(spark, folder).collect()}
    assert all(0 <= r["confidence"] <= 1 and r["segment_events"] >= r["rec_counts"] for r in rows)
    assert all(r["confidence"] == 1.0 for r in rows if r["segment_events"] == r["rec_counts"])
