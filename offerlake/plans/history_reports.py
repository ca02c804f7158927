"""Data-quality and distribution reports over the voucher history of a table folder.

Each function takes ``(spark, root)``, where ``root`` holds
``voucher_history.parquet`` (and ``segment_bands.parquet`` for the banding
report), and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import banding, fitted_bands, profiles
from offerlake.operators import model as model_ops
from offerlake.plans.model_reports import PREPARED_HISTORY_CTE, history_input, prepared
from offerlake.session import fresh_location, use_utc
from offerlake.sources.history import require_columns
from offerlake.sources.tables import SEGMENT_BANDS, read_table


def raw_history(spark: SparkSession, root: str) -> DataFrame:
    """The voucher history as exported, with its columns checked."""
    use_utc(spark)
    return require_columns(history_input(spark, root))


def vouchers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact country text, before any country filter."""
    return profiles.vouchers_by_country(raw_history(spark, root))


def events_before_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Per country: events before, at or after, or not placeable against the first order."""
    return profiles.events_before_first_order(prepared(spark, root))


def history_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per country: unreadable, missing, contradictory, repeated values."""
    return profiles.history_quality(raw_history(spark, root))


def repeated_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw records occurring more than once, with their number of copies."""
    return profiles.repeated_rows(raw_history(spark, root))


def event_order_date_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events per country, event date, last-order date and day gap."""
    return profiles.event_order_date_profile(prepared(spark, root))


def monthly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per country and calendar month."""
    return profiles.monthly_event_counts(prepared(spark, root))


def amounts_by_day_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day gap: events, largest amount, distinct positive amounts."""
    return profiles.amounts_by_day_gap(prepared(spark, root))


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country and amount: events and the largest order count."""
    return profiles.amount_summary(prepared(spark, root))


def day_gaps_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per country and amount: the full descending list of day gaps."""
    return profiles.day_gaps_by_amount(prepared(spark, root))


def day_gap_histogram_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Events per country, amount and non-NULL day gap."""
    return profiles.day_gap_histogram(prepared(spark, root)).drop("max_order")


def day_gap_quantiles_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile day gap per country and amount."""
    return profiles.day_gap_quantiles(prepared(spark, root))


def longest_gap_events(spark: SparkSession, root: str) -> DataFrame:
    """The twenty events with the largest day gap."""
    return profiles.longest_gap_events(prepared(spark, root))


def banded_segments(spark: SparkSession, root: str) -> DataFrame:
    """Events per scheme, country and label under every scheme of the bands table."""
    bands = read_table(spark, root, SEGMENT_BANDS)
    return banding.banded_counts(prepared(spark, root), bands)


def monthly_model_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The offer model as of the end of every month of the history."""
    staging = fresh_location(spark, "monthly-counts")
    return model_ops.monthly_backfill(prepared(spark, root), staging)


# Reference SQL (DuckDB dialect) for the reports above, used by the tests.

HISTORY_COPIES_CTE = """
copies AS (
    SELECT country_code, count(*) AS copies
    FROM voucher_history
    GROUP BY "timestamp", country_code, last_order_ts, first_order_ts, total_orders, voucher_amount
)
"""

VOUCHERS_BY_COUNTRY_SQL = "SELECT country_code, count(*) AS vouchers FROM voucher_history GROUP BY country_code"

EVENTS_BEFORE_FIRST_ORDER_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code,
       count(*) FILTER (WHERE event_timestamp < first_order_ts) AS before_first_order,
       count(*) FILTER (WHERE event_timestamp >= first_order_ts) AS since_first_order,
       count(*) FILTER (WHERE event_timestamp IS NULL OR first_order_ts IS NULL) AS undetermined
FROM prepared GROUP BY country_code
"""

HISTORY_QUALITY_REPORT_SQL = PREPARED_HISTORY_CTE.rstrip() + "," + HISTORY_COPIES_CTE + """,
repeats AS (
    SELECT country_code, sum(copies - 1) AS repeated_rows FROM copies GROUP BY country_code
),
flags AS (
    SELECT t.country_code,
           count(*) AS events,
           count(*) FILTER (WHERE t.event_timestamp IS NULL) AS bad_timestamp,
           count(*) FILTER (WHERE t.last_order_ts IS NULL) AS bad_last_order,
           count(*) FILTER (WHERE t.orders_read IS NULL OR isnan(t.orders_read)) AS missing_orders,
           count(*) FILTER (WHERE t.amount_read IS NULL OR isnan(t.amount_read)) AS missing_amount,
           count(*) FILTER (WHERE CAST(date_diff('day', CAST(t.last_order_ts AS DATE), t.written_date) AS DOUBLE) < 0)
               AS negative_gap,
           count(*) FILTER (WHERE t.event_timestamp < t.first_order_ts) AS before_first_order
    FROM typed t GROUP BY t.country_code
)
SELECT f.country_code, f.events, f.bad_timestamp, f.bad_last_order, f.missing_orders, f.missing_amount,
       f.negative_gap, f.before_first_order, CAST(r.repeated_rows AS BIGINT) AS repeated_rows
FROM flags f JOIN repeats r ON f.country_code IS NOT DISTINCT FROM r.country_code
"""

REPEATED_HISTORY_ROWS_SQL = """
SELECT "timestamp", country_code, last_order_ts, timezone('UTC', first_order_ts) AS first_order_ts,
       total_orders, voucher_amount, count(*) AS copies
FROM voucher_history
GROUP BY "timestamp", country_code, last_order_ts, first_order_ts, total_orders, voucher_amount
HAVING count(*) >= 2
"""

EVENT_ORDER_DATE_PROFILE_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, CAST(event_timestamp AS DATE) AS event_date, CAST(last_order_ts AS DATE) AS last_order_date,
       days_since_last_order, count(*) AS rec_count
FROM prepared GROUP BY ALL
"""

MONTHLY_EVENT_COUNTS_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, strftime(event_timestamp, '%Y-%m') AS event_month, count(*) AS rec_count
FROM prepared GROUP BY ALL
"""

AMOUNTS_BY_DAY_GAP_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, days_since_last_order, count(*) AS count_recs, max(voucher_amount) AS max_voucher,
       coalesce(list_reverse_sort(list(DISTINCT voucher_amount) FILTER (WHERE voucher_amount > 0)), [])
           AS unique_voucher_amounts,
       CAST(coalesce(len(list(DISTINCT voucher_amount) FILTER (WHERE voucher_amount > 0)), 0) AS INTEGER)
           AS unique_voucher_amounts_len
FROM prepared GROUP BY ALL
"""

AMOUNT_SUMMARY_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, voucher_amount, count(*) AS count_recs, max(voucher_amount) AS max_voucher,
       max(total_orders) AS max_order
FROM prepared GROUP BY ALL
"""

DAY_GAPS_BY_AMOUNT_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, voucher_amount,
       coalesce(list(CAST(days_since_last_order AS INTEGER) ORDER BY days_since_last_order DESC)
                    FILTER (WHERE days_since_last_order IS NOT NULL), []) AS days_since_last_order,
       max(total_orders) AS max_order, count(*) AS num_orders
FROM prepared GROUP BY country_code, voucher_amount
"""

DAY_GAP_HISTOGRAM_BY_AMOUNT_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, voucher_amount, days_since_last_order, count(*) AS events
FROM prepared WHERE days_since_last_order IS NOT NULL GROUP BY ALL
"""

LONGEST_GAP_EVENTS_SQL = PREPARED_HISTORY_CTE + """
SELECT "timestamp", country_code, event_timestamp, last_order_ts, first_order_ts, total_orders,
       voucher_amount, days_since_last_order, recency_segment, frequent_segment
FROM prepared
ORDER BY days_since_last_order DESC NULLS LAST, "timestamp" ASC NULLS FIRST, country_code ASC NULLS FIRST,
         last_order_ts ASC NULLS FIRST, first_order_ts ASC NULLS FIRST, total_orders ASC NULLS FIRST,
         voucher_amount ASC NULLS FIRST
LIMIT 20
"""

BANDED_SEGMENTS_SQL = PREPARED_HISTORY_CTE.rstrip() + """,
cells AS (
    SELECT country_code, 'recency' AS kind, days_since_last_order AS value FROM prepared
    UNION ALL
    SELECT country_code, 'frequency', total_orders FROM prepared
),
schemes AS (
    SELECT DISTINCT scheme,
           CASE WHEN suffix(scheme, 'recency') THEN 'recency' WHEN suffix(scheme, 'frequency') THEN 'frequency' END
               AS kind
    FROM segment_bands
)
SELECT s.scheme, c.country_code,
       coalesce((SELECT b.label FROM segment_bands b
                 WHERE b.scheme = s.scheme AND c.value IS NOT NULL
                   AND CASE WHEN b.lower_inclusive THEN c.value >= b.lower ELSE c.value > b.lower END
                   AND (b.upper IS NULL OR CASE WHEN b.upper_inclusive THEN c.value <= b.upper
                                                ELSE c.value < b.upper END)
                 ORDER BY b.priority, b.band_id LIMIT 1), 'Unknown') AS label,
       count(*) AS events
FROM cells c JOIN schemes s ON c.kind = s.kind
GROUP BY ALL
"""

MONTHLY_MODEL_BACKFILL_SQL = PREPARED_HISTORY_CTE.rstrip() + """,
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(event_timestamp)),
                                  date_trunc('month', max(event_timestamp)), INTERVAL 1 MONTH)) AS month_start
    FROM prepared
),
monthly_counts AS (
    SELECT strftime(m.month_start, '%Y-%m') AS model_month, l.country_code, l.segment_name, l.segment_value,
           l.voucher_amount, count(*) AS rec_counts
    FROM months m JOIN labelled l
      ON l.event_timestamp IS NOT NULL AND l.event_timestamp < m.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT model_month, country_code, segment_name, segment_value, voucher_amount, rec_counts
FROM (SELECT *, row_number() OVER (PARTITION BY model_month, country_code, segment_name, segment_value
                                   ORDER BY rec_counts DESC, voucher_amount ASC) AS rn
      FROM monthly_counts)
WHERE rn = 1
"""


def fitted_recency_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the six recency bands whose most frequent amounts match the most vouchers."""
    return fitted_bands.fitted_recency_bands(prepared(spark, root))


def voucher_amount_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error per country of a learned amount model and of the segment lookups."""
    from offerlake.operators.learning import evaluate_amount_model

    return evaluate_amount_model(prepared(spark, root), staging=fresh_location(spark, "amount-features"))


DAY_GAP_QUANTILES_BY_AMOUNT_SQL = PREPARED_HISTORY_CTE.rstrip() + """,
cells AS (
    SELECT country_code, voucher_amount, days_since_last_order AS gap,
           CASE WHEN days_since_last_order IS NULL THEN 0 ELSE count(*) END AS weight
    FROM prepared GROUP BY country_code, voucher_amount, days_since_last_order
),
running AS (
    SELECT *,
           sum(weight) OVER (PARTITION BY country_code, voucher_amount ORDER BY gap ASC NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
           sum(weight) OVER (PARTITION BY country_code, voucher_amount) AS total
    FROM cells
)
SELECT country_code, voucher_amount, CAST(max(total) AS BIGINT) AS gaps,
       min(gap) FILTER (WHERE gap IS NOT NULL AND cumulative >= 0.5 * total - 1e-9) AS p50,
       min(gap) FILTER (WHERE gap IS NOT NULL AND cumulative >= 0.9 * total - 1e-9) AS p90,
       min(gap) FILTER (WHERE gap IS NOT NULL AND cumulative >= 0.99 * total - 1e-9) AS p99
FROM running
GROUP BY country_code, voucher_amount
"""


def offer_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often each month's vouchers carried the amount that the model built before that month would offer."""
    return model_ops.offer_backtest(prepared(spark, root), staging=fresh_location(spark, "monthly-counts"))


OFFER_BACKTEST_SQL = PREPARED_HISTORY_CTE.rstrip() + """,
dated AS (
    SELECT *, date_trunc('month', event_timestamp) AS month_start FROM labelled WHERE event_timestamp IS NOT NULL
),
past AS (
    SELECT m.month_start, d.country_code, d.segment_name, d.segment_value, d.voucher_amount, count(*) AS n
    FROM (SELECT DISTINCT month_start FROM dated) m JOIN dated d ON d.event_timestamp < m.month_start
    GROUP BY ALL
),
offers AS (
    SELECT * FROM past
    QUALIFY row_number() OVER (PARTITION BY month_start, country_code, segment_name, segment_value
                               ORDER BY n DESC, voucher_amount ASC) = 1
)
SELECT strftime(d.month_start, '%Y-%m') AS event_month, d.country_code, d.segment_name, count(*) AS events,
       count(o.voucher_amount) AS offered, count(*) FILTER (d.voucher_amount = o.voucher_amount) AS hits,
       count(*) FILTER (d.voucher_amount = o.voucher_amount) / nullif(count(o.voucher_amount), 0) AS hit_rate
FROM dated d LEFT JOIN offers o
  ON o.month_start = d.month_start AND o.country_code = d.country_code AND o.segment_name = d.segment_name
     AND o.segment_value = d.segment_value
GROUP BY ALL
"""
