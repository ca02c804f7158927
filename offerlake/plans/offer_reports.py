"""Reports on how good and how lasting offers are, over the tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import offers
from offerlake.plans.model_reports import PREPARED_HISTORY_CTE, prepared
from offerlake.session import fresh_location


def gap_quantiles_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Day-gap quantiles over the last 28 days for every country and date, from one stored summary per day."""
    path = fresh_location(spark, "day-gap-summaries")
    offers.day_gap_summaries(prepared(spark, root)).write.parquet(path)
    return offers.gap_quantiles_over_time(spark.read.parquet(path))


def offers_for_all_labels(spark: SparkSession, root: str) -> DataFrame:
    """An offer for every label a request can get, leaning on all countries where one has little history."""
    return offers.offers_for_all_labels(prepared(spark, root))


def offer_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The periods of each country between which the mix of issued amounts changed."""
    return offers.offer_shifts(prepared(spark, root))


def rising_offers(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day gap, the best-fitting amount that never falls as customers stay away longer."""
    return offers.rising_offers(prepared(spark, root))


def offer_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How surely each segment's winning amount would win again on other vouchers of the same kind."""
    return offers.offer_confidence(prepared(spark, root))


# Reference SQL (DuckDB dialect): the offer model before and after all events dated before the first order are withdrawn.
WITHDRAWN_EVENTS_SQL = PREPARED_HISTORY_CTE.rstrip() + """,
events AS (
    SELECT country_code, unnest(['recency_segment', 'frequent_segment']) AS segment_name,
           unnest([recency_segment, frequent_segment]) AS segment_value, voucher_amount, coalesce(event_timestamp < first_order_ts, false) AS withdrawn
    FROM prepared WHERE country_code IS NOT NULL
),
counted AS (
    SELECT country_code, segment_name, segment_value, voucher_amount, count(*) AS n, count(*) FILTER (NOT withdrawn) AS remaining
    FROM events GROUP BY ALL
),
before AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY country_code, segment_name, segment_value ORDER BY n DESC, voucher_amount) = 1
),
after AS (
    SELECT * FROM counted WHERE remaining > 0
    QUALIFY row_number() OVER (PARTITION BY country_code, segment_name, segment_value ORDER BY remaining DESC, voucher_amount) = 1
)
SELECT country_code, segment_name, segment_value, b.voucher_amount AS amount_before, b.n AS counts_before, a.voucher_amount AS amount_after, a.remaining AS counts_after
FROM before b LEFT JOIN after a USING (country_code, segment_name, segment_value)
"""
