"""History queries against independent reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from offerlake.plans import history_reports as H
from offerlake.plans import model_reports as M
from tests.conftest import table_folder
from tests.oracle import assert_matches_sql

CASES = {
    "prepared_history": (M.prepared_history, M.PREPARED_HISTORY_SQL),
    "segment_amount_counts": (M.segment_amount_counts, M.SEGMENT_AMOUNT_COUNTS_SQL),
    "segment_model": (M.segment_model, M.SEGMENT_MODEL_SQL),
    "recency_amount_ranking": (M.recency_amount_ranking, M.RECENCY_AMOUNT_RANKING_SQL),
    "frequent_amount_ranking": (M.frequent_amount_ranking, M.FREQUENT_AMOUNT_RANKING_SQL),
    "ranking_report": (M.ranking_report, M.RANKING_REPORT_SQL),
    "segment_ties": (M.segment_ties, M.SEGMENT_TIES_SQL),
    "segment_winner_share": (M.segment_winner_share, M.SEGMENT_WINNER_SHARE_SQL),
    "model_row_counts": (M.model_row_counts, M.MODEL_ROW_COUNTS_SQL),
    "model_json_lines": (M.model_json_lines, M.MODEL_JSON_LINES_SQL),
    "recency_distribution": (M.recency_distribution, M.RECENCY_DISTRIBUTION_SQL),
    "frequent_distribution": (M.frequent_distribution, M.FREQUENT_DISTRIBUTION_SQL),
    "vouchers_by_country": (H.vouchers_by_country, H.VOUCHERS_BY_COUNTRY_SQL),
    "events_before_first_order": (H.events_before_first_order, H.EVENTS_BEFORE_FIRST_ORDER_SQL),
    "history_quality_report": (H.history_quality_report, H.HISTORY_QUALITY_REPORT_SQL),
    "repeated_history_rows": (H.repeated_history_rows, H.REPEATED_HISTORY_ROWS_SQL),
    "event_order_date_profile": (H.event_order_date_profile, H.EVENT_ORDER_DATE_PROFILE_SQL),
    "monthly_event_counts": (H.monthly_event_counts, H.MONTHLY_EVENT_COUNTS_SQL),
    "amounts_by_day_gap": (H.amounts_by_day_gap, H.AMOUNTS_BY_DAY_GAP_SQL),
    "amount_summary": (H.amount_summary, H.AMOUNT_SUMMARY_SQL),
    "day_gaps_by_amount": (H.day_gaps_by_amount, H.DAY_GAPS_BY_AMOUNT_SQL),
    "day_gap_histogram_by_amount": (H.day_gap_histogram_by_amount, H.DAY_GAP_HISTOGRAM_BY_AMOUNT_SQL),
    "day_gap_quantiles_by_amount": (H.day_gap_quantiles_by_amount, H.DAY_GAP_QUANTILES_BY_AMOUNT_SQL),
    "longest_gap_events": (H.longest_gap_events, H.LONGEST_GAP_EVENTS_SQL),
    "banded_segments": (H.banded_segments, H.BANDED_SEGMENTS_SQL),
    "monthly_model_backfill": (H.monthly_model_backfill, H.MONTHLY_MODEL_BACKFILL_SQL),
    "offer_backtest": (H.offer_backtest, H.OFFER_BACKTEST_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder_name):
    folder = table_folder(data_root, folder_name)
    query, sql = CASES[name]
    rows = assert_matches_sql(query(spark, folder), folder, sql)
    assert rows > 0
