"""Relations between reports that must hold whatever the data: counts add up, winners agree."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from offerlake.plans import history_reports as H
from offerlake.plans import model_reports as M
from tests.conftest import table_folder
from tests.oracle import normalize


def as_set(df, *columns):
    return {tuple(normalize(v) for v in row) for row in df.select(*columns).collect()}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return table_folder(data_root, request.param)


def test_counts_add_up_to_events(spark, folder):
    events = dict(H.vouchers_by_country(spark, folder).collect())
    for dimension in ("recency_segment", "frequent_segment"):
        totals = (
            M.segment_amount_counts(spark, folder)
            .where(F.col("segment_name") == dimension)
            .groupBy("country_code")
            .agg(F.sum("rec_counts"))
        )
        assert dict(totals.collect()) == {k: v for k, v in events.items() if k is not None}
    quality = {r["country_code"]: r["events"] for r in H.history_quality_report(spark, folder).collect()}
    assert quality == events
    placed = H.events_before_first_order(spark, folder).collect()
    assert {r[0]: r[1] + r[2] + r[3] for r in placed} == events


def test_winners_agree(spark, folder):
    model = as_set(M.segment_model(spark, folder), "country_code", "segment_name", "segment_value", "voucher_amount", "rec_counts")
    share = as_set(
        M.segment_winner_share(spark, folder), "country_code", "segment_name", "segment_value", "voucher_amount", "rec_counts"
    )
    assert share == model
    for dimension in ("recency_segment", "frequent_segment"):
        ranking = getattr(M, f"{'recency' if dimension.startswith('recency') else 'frequent'}_amount_ranking")(spark, folder)
        firsts = ranking.where(F.col(f"rownum_{dimension}") == 1).select(
            "country_code", F.lit(dimension).alias("segment_name"), F.col(dimension).alias("segment_value"), "voucher_amount", "rec_counts"
        )
        assert as_set(firsts, *firsts.columns) == {row for row in model if row[1] == dimension}
    ties = M.segment_ties(spark, folder).collect()
    by_key = {row[:3]: row for row in model}
    for tie in ties:
        winner = by_key[(tie[0], tie[1], tie[2])]
        assert tie["tied_amounts"][0] == winner[3] and tie["rec_counts"] == winner[4]
    labels = {(r[0], r[1]): r[3] for r in M.model_row_counts(spark, folder).collect()}
    assert labels == dict(Counter((row[0], row[1]) for row in model))


def test_stored_schemes_reproduce_the_distributions(spark, folder):
    banded = H.banded_segments(spark, folder)
    recency = as_set(banded.where(F.col("scheme") == "history_recency"), "country_code", "label", "events")
    frequency = as_set(banded.where(F.col("scheme") == "history_frequency"), "country_code", "label", "events")
    assert recency == as_set(M.recency_distribution(spark, folder), "country_code", "recency_segment", "count_recs")
    assert frequency == as_set(M.frequent_distribution(spark, folder), "country_code", "frequent_segment", "count_recs")


def test_histogram_expands_to_the_gap_lists(spark, folder):
    expanded = defaultdict(list)
    for row in H.day_gap_histogram_by_amount(spark, folder).collect():
        expanded[(row[0], row[1])] += [int(row[2])] * row[3]
    lists = {(r[0], r[1]): list(r[2]) for r in H.day_gaps_by_amount(spark, folder).collect()}
    for key, gaps in lists.items():
        assert gaps == sorted(expanded.get(key, []), reverse=True)


def test_last_backfill_month_is_the_model_of_dated_events(spark, folder):
    backfill = H.monthly_model_backfill(spark, folder)
    last = backfill.agg(F.max("model_month")).first()[0]
    final = as_set(backfill.where(F.col("model_month") == last), "country_code", "segment_name", "segment_value",
                   "voucher_amount", "rec_counts")
    from offerlake.operators.model import build_model

    dated = M.prepared(spark, folder).where(F.col("event_timestamp").isNotNull())
    assert final == as_set(build_model(dated), "country_code", "segment_name", "segment_value", "voucher_amount",
                           "rec_counts")
