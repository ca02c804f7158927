"""What the history says about offers beyond each segment's most frequent amount.

Every function counts events first, per country and day, day gap or label. What is left
to work on then doesn't grow with the number of events, and one task per group finishes it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.bands import FREQUENT_SEGMENT, RECENCY_SEGMENT, REQUEST_FREQUENCY, REQUEST_RECENCY
from offerlake.operators.model import SEGMENT_KEY, amount_counts
from offerlake.operators.scoring import label_grid
from offerlake.operators.validation import ALLOWED_COUNTRIES

#: Quantile sketches of this size have a rank error of about a quarter of a per cent.
SKETCH_SIZE = 1024


def day_gap_summaries(prepared: DataFrame) -> DataFrame:
    """Per country and event date: how many day gaps there are, and a sketch of them that can be merged with others."""
    gap = F.col("days_since_last_order")
    dated = prepared.where("event_timestamp is not null").withColumn("event_date", F.to_date("event_timestamp"))
    return dated.groupBy("country_code", "event_date").agg(F.count(gap).alias("gaps"), F.kll_sketch_agg_double(gap, SKETCH_SIZE).alias("sketch"))


def gap_quantiles_over_time(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Median, 90th and 99th percentile of the day gap over the last ``days`` days, for every date with events.

    ``summaries`` are those of :func:`day_gap_summaries`; the events themselves aren't read again.
    """
    window = Window.partitionBy("country_code").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    merged = summaries.where("gaps > 0").select("country_code", "event_date", "gaps", "sketch")
    # Dates without gaps have a row too, but no sketch to merge.
    merged = merged.unionByName(summaries.where("gaps = 0").select("country_code", "event_date", "gaps"), allowMissingColumns=True)
    merged = merged.select(
        "country_code", "event_date", F.sum("gaps").over(window).alias("gaps"), F.kll_merge_agg_double("sketch").over(window).alias("sketch")
    )
    quantiles = [
        F.when(F.col("gaps") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(rank))).alias(name)
        for name, rank in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
    ]
    return merged.select("country_code", "event_date", "gaps", *quantiles)


_log_gamma = np.frompyfunc(math.lgamma, 1, 1)


def log_gamma(values: np.ndarray) -> np.ndarray:
    return _log_gamma(values).astype(float)


def shared_weight(counts: np.ndarray, shares: np.ndarray) -> float:
    """How many events the overall ``shares`` are worth in a country, from 1 to 1,000,000.

    ``counts`` has a row per country and a column per amount. The weight is the one that makes
    the counts likeliest if every country draws its own shares from a Dirichlet distribution around the overall ones.
    """
    totals = counts.sum(axis=1)

    def likelihood(log_weight: float) -> float:
        weight = math.exp(log_weight)
        own = np.broadcast_to(weight * shares, counts.shape)[counts > 0]
        drawn = (log_gamma(counts[counts > 0] + own) - log_gamma(own)).sum()
        return float(drawn - (log_gamma(totals + weight) - math.lgamma(weight)).sum())

    grid = np.linspace(0, math.log(1e6), 57)
    best = int(np.argmax([likelihood(x) for x in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    for _ in range(40):
        one, other = low + (high - low) * 0.382, low + (high - low) * 0.618
        low, high = (one, high) if likelihood(one) < likelihood(other) else (low, other)
    ends = [grid[0], (low + high) / 2, grid[-1]]
    return math.exp(max(ends, key=likelihood))


def offers_for_all_labels(prepared: DataFrame) -> DataFrame:
    """An amount for every allowed country and request label, also where the country has few events or none.

    A country's counts are joined with the shares that the amounts have in all countries; how much these
    weigh is fitted per label (:func:`shared_weight`). ``share`` is the amount's share after that.
    """

    def offers(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        table = counts.pivot_table(index="country_code", columns="voucher_amount", values="events", aggfunc="sum", fill_value=0)
        shares = table.sum().to_numpy() / table.to_numpy().sum()
        weight = shared_weight(table.to_numpy(), shares)
        own = table.reindex(ALLOWED_COUNTRIES, fill_value=0).to_numpy()
        totals = own.sum(axis=1)
        mixed = (own + weight * shares) / (totals + weight)[:, None]
        found = {"events": totals, "voucher_amount": table.columns.to_numpy()[mixed.argmax(axis=1)], "share": mixed.max(axis=1)}
        return pd.DataFrame({"country_code": ALLOWED_COUNTRIES, "segment_name": key[0], "segment_value": key[1], **found})

    orders = F.col("total_orders")
    labels = {
        RECENCY_SEGMENT: REQUEST_RECENCY.label(F.col("days_since_last_order")),
        FREQUENT_SEGMENT: REQUEST_FREQUENCY.label(F.when(orders == F.floor(orders), orders)),
    }
    labelled = prepared.where("country_code is not null").select("country_code", "voucher_amount", *(label.alias(name) for name, label in labels.items()))
    counts = (
        labelled.unpivot(["country_code", "voucher_amount"], list(labels), "segment_name", "segment_value")
        .where("segment_value is not null")
        .groupBy("country_code", "segment_name", "segment_value", "voucher_amount")
        .agg(F.count("*").alias("events"))
    )
    schema = "country_code string, segment_name string, segment_value string, events long, voucher_amount double, share double"
    found = counts.groupBy("segment_name", "segment_value").applyInPandas(offers, schema)
    return label_grid(prepared).join(found, list(SEGMENT_KEY), "left").fillna(0, ["events"])


def best_split(counts: np.ndarray, cost: float) -> tuple[list[int], float]:
    """The first row of each period, and the score, of the best split of ``counts`` (dates by amounts) into periods.

    A period scores the log-likelihood of its own shares of amounts, and every further one costs ``cost``. Going
    through the dates, only those beginnings are kept that can still be the last one of a best split.
    """
    so_far = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, axis=0)])

    def times_log(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    score, before = np.full(len(so_far), float(cost)), np.zeros(len(so_far), dtype=int)
    starts = np.array([0])
    for end in range(1, len(so_far)):
        inside = so_far[end] - so_far[starts]
        reached = score[starts] + times_log(inside).sum(axis=1) - times_log(inside.sum(axis=1))
        best = int(np.argmax(reached))
        score[end], before[end] = reached[best] - cost, starts[best]
        starts = np.append(starts[reached > score[end]], end)
    found, at = [], len(counts)
    while at:
        at = int(before[at])
        found.append(at)
    return found[::-1], float(score[-1])


def offer_shifts(prepared: DataFrame, cost: float = 50.0) -> DataFrame:
    """The periods of each country between which the mix of issued amounts changed.

    Events without a country or a time are left out. ``voucher_amount`` is the period's most frequent amount (ties to the
    lowest). A higher ``cost`` gives fewer periods.
    """

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="event_date", columns="voucher_amount", values="events", aggfunc="sum", fill_value=0)
        starts, score = best_split(table.to_numpy().astype(float), cost)
        found = []
        for period, (start, end) in enumerate(zip(starts, [*starts[1:], len(table)], strict=True), 1):
            events = table.iloc[start:end].sum()
            found.append((key[0], period, table.index[start], table.index[end - 1], events.sum(), events.idxmax(), score))
        return pd.DataFrame(found)

    dated = prepared.where("country_code is not null and event_timestamp is not null")
    counts = dated.groupBy("country_code", F.to_date("event_timestamp").alias("event_date"), "voucher_amount").agg(F.count("*").alias("events"))
    return counts.groupBy("country_code").applyInPandas(
        split, "country_code string, period int, first_date date, last_date date, events long, voucher_amount double, country_score double"
    )


def rising_fit(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The curve that never falls and has the least weighted squared distance to ``means``.

    Neighbours that fall are pooled to their common mean until none does.
    """
    values, sizes, lengths = [], [], []
    for mean, weight in zip(means, weights, strict=True):
        length = 1
        while values and values[-1] >= mean:
            size = sizes.pop()
            mean = (values.pop() * size + mean * weight) / (size + weight)
            weight, length = weight + size, length + lengths.pop()
        values.append(mean)
        sizes.append(weight)
        lengths.append(length)
    return np.repeat(values, lengths)


def rising_offers(prepared: DataFrame) -> DataFrame:
    """Per country and day gap, the mean amount and a fitted one that never falls as the gap grows.

    Events without a country, with a missing or negative day gap or with an infinite amount are left out.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("days_since_last_order")
        return rows.assign(fitted_amount=rising_fit(rows["mean_amount"].to_numpy(), rows["events"].to_numpy()))

    amount = F.col("voucher_amount")
    usable = prepared.where("country_code is not null and days_since_last_order >= 0").where(F.abs(amount) < float("inf"))
    means = usable.groupBy("country_code", "days_since_last_order").agg(F.count("*").alias("events"), F.avg(amount).alias("mean_amount"))
    return means.groupBy("country_code").applyInPandas(
        fit, "country_code string, days_since_last_order double, events long, mean_amount double, fitted_amount double"
    )


def win_probability(counts: np.ndarray, draws: int = 5000, seed: int = 0) -> float:
    """How often the most frequent amount is so again when as many events are drawn anew, with replacement.

    ``counts`` are in the order of the amounts; ties go to the first. The standard error is below 0.01.
    """
    if len(counts) == 1:
        return 1.0
    total = int(counts.sum())
    drawn = np.random.default_rng(seed).multinomial(total, counts / total, size=draws)
    return float((drawn.argmax(axis=1) == counts.argmax()).mean())


def offer_confidence(prepared: DataFrame) -> DataFrame:
    """Each row of the offer model with the probability that its amount would win again on other events of the same kind."""

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("voucher_amount")
        counts = rows["rec_counts"].to_numpy()
        best = int(counts.argmax())
        confidence = win_probability(counts, seed=zlib.crc32(repr(key).encode()))
        return pd.DataFrame([(*key, rows["voucher_amount"].iloc[best], counts[best], counts.sum(), confidence)])

    schema = "country_code string, segment_name string, segment_value string, voucher_amount double, rec_counts long, segment_events long, confidence double"
    return amount_counts(prepared).groupBy(*SEGMENT_KEY).applyInPandas(judge, schema)
