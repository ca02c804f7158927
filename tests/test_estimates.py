"""Queries without reference SQL: checked by brute force or by held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from offerlake.plans import history_reports, model_reports
from tests.conftest import table_folder


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_meet_the_rank_error(spark, data_root, folder_name):
    folder = table_folder(data_root, folder_name)
    gaps = defaultdict(list)
    for row in model_reports.prepared_history(spark, folder).select(
        "country_code", "voucher_amount", "days_since_last_order"
    ).collect():
        gaps[(row[0], row[1])].append(row[2])
    result = history_reports.day_gap_quantiles_by_amount(spark, folder).collect()
    assert len(result) == len(gaps)
    for row in result:
        values = sorted(v for v in gaps[(row["country_code"], row["voucher_amount"])] if v is not None)
        assert row["gaps"] == len(values)
        if not values:
            assert row["p50"] is None and row["p90"] is None and row["p99"] is None
            continue
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            at_most = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            assert at_most >= (q - 0.01) * len(values) - 1e-9
            assert below <= (q + 0.01) * len(values) + 1e-9


def test_amount_model_report_is_whole(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    result = history_reports.voucher_amount_model(spark, folder)
    total = result.agg(F.sum("train_events") + F.sum("test_events")).first()[0]
    assert total == model_reports.prepared_history(spark, folder).where(F.col("country_code").isNotNull()).count()
    for row in result.collect():
        for name in ("model_error", "recency_lookup_error", "frequency_lookup_error"):
            if row["test_events"] == 0:
                assert row[name] is None
            elif row[name] is not None:
                assert row[name] >= 0.0 and not math.isnan(row[name])
