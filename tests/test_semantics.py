"""Exact semantics on small hand-made inputs: preparation, bands, model, request statuses."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from offerlake.functions.bands import HISTORY_FREQUENCY, HISTORY_RECENCY, REQUEST_FREQUENCY, REQUEST_RECENCY
from offerlake.operators.model import build_model
from offerlake.operators.prepare import prepare_history
from offerlake.operators.scoring import score
from offerlake.sources.requests import parse_payloads

HISTORY_SCHEMA = (
    "timestamp string, country_code string, last_order_ts string, first_order_ts timestamp, "
    "total_orders string, voucher_amount double"
)
FIRST = dt.datetime(2019, 1, 1)

# Made-up history rows, each aimed at one rule (day arithmetic, fills, ties, bands).
HAND_ROWS = [
    ("2020-01-31 01:00:00", "Peru", "2020-01-01 23:00:00", FIRST, "4.0", 200.0),
    ("2020-02-29 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, "", 200.0),
    ("2020-02-15 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, None, 100.0),
    ("2020-03-01 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, "5", 400.0),
    ("2020-03-30 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, "13", 300.0),
    ("2020-06-29 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, "37", None),
    ("2018-06-01 00:00:00", "Peru", "2020-01-01 00:00:00", FIRST, "38", 500.0),
    ("garbage", "Peru", "2020-01-01 00:00:00", FIRST, "4.5", 500.0),
    ("2020-03-31 00:00:00", "China", "2020-01-01 00:00:00", FIRST, "14", 900.0),
]

EXPECTED_MODEL = {
    ("China", "frequent_segment", "13-37", 900.0, 1),
    ("China", "recency_segment", "90-120", 900.0, 1),
    ("Peru", "frequent_segment", "0-4", 200.0, 2),
    ("Peru", "frequent_segment", "5-13", 300.0, 1),
    ("Peru", "frequent_segment", "13-37", 0.0, 1),
    ("Peru", "frequent_segment", "Unknown", 500.0, 2),
    ("Peru", "recency_segment", "30-60", 200.0, 2),
    ("Peru", "recency_segment", "60-90", 300.0, 1),
    ("Peru", "recency_segment", "180+", 0.0, 1),
    ("Peru", "recency_segment", "Unknown", 500.0, 2),
}


def test_hand_made_history_model(spark):
    raw = spark.createDataFrame(HAND_ROWS, HISTORY_SCHEMA)
    got = {tuple(r) for r in build_model(prepare_history(raw)).collect()}
    assert got == EXPECTED_MODEL


def test_model_ignores_row_order_and_partitioning(spark):
    raw = spark.createDataFrame(HAND_ROWS * 3, HISTORY_SCHEMA)
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    first = {tuple(r) for r in build_model(prepare_history(raw)).collect()}
    second = {tuple(r) for r in build_model(prepare_history(shuffled)).collect()}
    assert first == second


def test_preparation_details(spark):
    rows = [
        ("2020-01-31T23:30:00-07:00", "Peru", "2020-01-01", FIRST, " 7 ", float("nan")),
        ("2020-01-31 10:00:00.123456", "Peru", "2020-01-01T00:00:00Z", FIRST, "NaN", -500.0),
        ("31/01/2020 10:00", "Peru", "unknown", None, "n/a", 0.0),
        ("", None, None, None, "15d", None),
    ]
    prepared = prepare_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    first, second, third, fourth = prepared
    assert first["event_timestamp"] == dt.datetime(2020, 2, 1, 6, 30)
    assert first["days_since_last_order"] == 30.0  # the written date, not the UTC one
    assert first["total_orders"] == 7.0 and first["voucher_amount"] == 0.0
    assert second["event_timestamp"] == dt.datetime(2020, 1, 31, 10, 0, 0, 123456)
    assert second["last_order_ts"] == dt.datetime(2020, 1, 1)
    assert second["total_orders"] == 0.0 and second["voucher_amount"] == -500.0
    assert third["event_timestamp"] is None and third["days_since_last_order"] is None
    assert third["recency_segment"] == "Unknown" and third["frequent_segment"] == "0-4"
    assert fourth["country_code"] is None and fourth["total_orders"] == 0.0


DAYS = [None, -1, 0, 29, 30, 59, 60, 89, 90, 119, 120, 179, 180, 9999, 10000]
HISTORY_RECENCY_LABELS = [
    "Unknown", "Unknown", "Unknown", "Unknown", "30-60", "30-60", "60-90", "60-90",
    "90-120", "90-120", "120-180", "120-180", "180+", "180+", "180+",
]
REQUEST_RECENCY_LABELS = [
    None, None, "0-30", "0-30", "30-60", "30-60", "60-90", "60-90",
    "90-120", "90-120", "120-180", "120-180", "180+", "180+", None,
]
ORDERS = [None, -1, 0, 4, 5, 13, 14, 29, 30, 37, 38, 9999, 10000]
HISTORY_FREQUENCY_LABELS = [
    None, "Unknown", "0-4", "0-4", "5-13", "5-13", "13-37", "13-37", "13-37", "13-37", "Unknown", "Unknown", "Unknown",
]
REQUEST_FREQUENCY_LABELS = [None, None, "0-4", "0-4", "5-13", "5-13", "13-37", "13-37", "13-37", "13-37", "37+", "37+", None]


@pytest.mark.parametrize(
    "scheme, values, expected",
    [
        (HISTORY_RECENCY, DAYS, HISTORY_RECENCY_LABELS),
        (REQUEST_RECENCY, DAYS, REQUEST_RECENCY_LABELS),
        (REQUEST_FREQUENCY, ORDERS, REQUEST_FREQUENCY_LABELS),
    ],
)
def test_band_boundaries(spark, scheme, values, expected):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "i int, v double")
    got = [r["label"] for r in df.select("i", scheme.label(F.col("v")).alias("label")).orderBy("i").collect()]
    assert got == expected


def test_history_frequency_boundaries(spark):
    values = ORDERS[1:] + [4.5, 13.5, 37.5, float("nan")]
    expected = HISTORY_FREQUENCY_LABELS[1:] + ["Unknown", "13-37", "Unknown", "Unknown"]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    got = [r["label"] for r in df.select("i", HISTORY_FREQUENCY.label(F.col("v")).alias("label")).orderBy("i").collect()]
    assert got == expected


# An invented model with another amount for every label, so that a wrong lookup shows.
PERU_MODEL = [
    ("Peru", "frequent_segment", "0-4", 310.0),
    ("Peru", "frequent_segment", "5-13", 725.0),
    ("Peru", "frequent_segment", "13-37", 1190.0),
    ("Peru", "recency_segment", "30-60", 455.0),
    ("Peru", "recency_segment", "60-90", 870.0),
]

# An invented request; each case below changes some of its fields.
BASE = {
    "customer_id": 88017,
    "country_code": "Peru",
    "last_order_ts": "2019-11-21 16:40:05",
    "first_order_ts": "2016-02-09 08:15:30",
    "total_orders": 22,
    "segment_name": "recency_segment",
}

AS_OF = dt.datetime(2022, 3, 10, 12)
FREQUENCY = {"segment_name": "frequent_segment"}

# What each case changes, and the status and amount it must get.
REQUEST_CASES = [
    ({}, "NOT_AVAILABLE", None),
    (FREQUENCY, "OK", 1190.0),
    ({**FREQUENCY, "first_order_ts": BASE["last_order_ts"]}, "OK", 1190.0),
    ({**FREQUENCY, "total_orders": 3}, "OK", 310.0),
    ({**FREQUENCY, "total_orders": 12}, "OK", 725.0),
    ({**FREQUENCY, "total_orders": 37}, "OK", 1190.0),
    ({**FREQUENCY, "total_orders": 38}, "NOT_AVAILABLE", None),
    ({**FREQUENCY, "total_orders": -1}, "OUT_OF_RANGE", None),
    ({**FREQUENCY, "total_orders": 10000}, "OUT_OF_RANGE", None),
    ({**FREQUENCY, "country_code": "Latvia"}, "NOT_AVAILABLE", None),
    ({"last_order_ts": "2022-02-08 12:00:00"}, "OK", 455.0),
    ({"last_order_ts": "2022-02-08 12:00:01"}, "NOT_AVAILABLE", None),
    ({"last_order_ts": "2022-1-24   7:5:9", "total_orders": -1}, "OK", 455.0),
    ({"last_order_ts": "2021-12-25 00:00:00"}, "OK", 870.0),
    ({"total_orders": None}, "INVALID_SCHEMA", None),
    ({"total_orders": "22"}, "INVALID_SCHEMA", None),
    ({"total_orders": 22.0}, "INVALID_SCHEMA", None),
    ({"total_orders": False}, "INVALID_SCHEMA", None),
    ({"country_code": ["Peru"]}, "INVALID_SCHEMA", None),
    ({"coupon": "none"}, "INVALID_SCHEMA", None),
    ({"last_order_ts": "2019-11-21"}, "INVALID_DATE_FORMAT", None),
    ({"last_order_ts": "2019-11-21T16:40:05"}, "INVALID_DATE_FORMAT", None),
    ({"last_order_ts": "2019-11-021 16:40:05"}, "INVALID_DATE_FORMAT", None),
    ({"first_order_ts": "0000-01-31 10:00:00"}, "INVALID_DATE_FORMAT", None),
    ({"last_order_ts": "2019-06-31 10:00:00", "country_code": "Atlantis"}, "INVALID_DATE_FORMAT", None),
    ({"first_order_ts": "2019-11-21 16:40:06"}, "FIRST_AFTER_LAST", None),
    ({"last_order_ts": "2022-03-10 12:00:01"}, "LAST_IN_FUTURE", None),
    ({"country_code": "PERU", "segment_name": "spend"}, "INVALID_COUNTRY", None),
    ({"segment_name": "spend"}, "INVALID_SEGMENT", None),
]


def test_request_statuses(spark):
    payloads = [(i, json.dumps({**BASE, **change})) for i, (change, _, _) in enumerate(REQUEST_CASES)]
    parsed = parse_payloads(spark.createDataFrame(payloads, "request_id bigint, payload string"))
    model = spark.createDataFrame(
        PERU_MODEL, "country_code string, segment_name string, segment_value string, voucher_amount double"
    )
    got = {r["request_id"]: r for r in score(parsed, model, F.lit(AS_OF).cast("timestamp")).collect()}
    for i, (change, status, amount) in enumerate(REQUEST_CASES):
        row = got[i]
        assert (row["status"], row["voucher_amount"]) == (status, amount), change
        assert (row["segment_value"] is not None) == (status in ("OK", "NOT_AVAILABLE"))
        assert (row["error_message"] is None) == (status in ("OK", "NOT_AVAILABLE"))


def test_strict_scoring_raises(spark):
    payloads = [(0, json.dumps({**BASE, "segment_name": "other"}))]
    parsed = parse_payloads(spark.createDataFrame(payloads, "request_id bigint, payload string"))
    model = spark.createDataFrame(
        PERU_MODEL, "country_code string, segment_name string, segment_value string, voucher_amount double"
    )
    with pytest.raises(Exception, match="rejected request"):
        score(parsed, model, F.current_timestamp(), strict=True).collect()


def test_country_variants(spark):
    from offerlake.operators.profiles import country_variants

    # Invented country texts: spelling variants of allowed names, and others that don't belong in the result.
    variants = {
        "peru": "Peru", " Peru": "Peru", "Perú": "Peru", "PERU": "Peru", "Latvia ": "Latvia", "Lātvia": "Latvia",
        "Latvi\u0061\u0301": "Latvia", "Australia\t": "Australia", "China\u00a0": "China",
    }
    texts = [*variants, "Peru", "China", "Chile", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "country_code string")
    found = country_variants({"t": df}, ("Peru", "Latvia", "Australia", "China")).collect()
    assert {r["country_code"]: r["resembles"] for r in found} == variants
    assert [r["rows"] for r in found] == [1] * len(variants)
