"""Model and ranking reports over a table folder.

Each function takes ``(spark, root)``, where ``root`` is a folder holding
``voucher_history.parquet``, and returns a lazy DataFrame; only the caller's
action runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.bands import FREQUENT_SEGMENT, RECENCY_SEGMENT
from offerlake.operators import model as model_ops
from offerlake.operators.prepare import prepare_history
from offerlake.session import use_utc
from offerlake.sources.tables import VOUCHER_HISTORY, read_table


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared voucher history of the folder ``root``."""
    use_utc(spark)
    return prepare_history(history_input(spark, root))


def history_input(spark: SparkSession, root: str) -> DataFrame:
    """The raw history of ``root``, spread over the cores when its files are coarse."""
    return read_table(spark, root, VOUCHER_HISTORY)


def prepared_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed, filled and labelled history: one row per raw event."""
    return prepared(spark, root)


def segment_amount_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per country, dimension, label and amount."""
    return model_ops.amount_counts(prepared(spark, root))


def segment_model(spark: SparkSession, root: str) -> DataFrame:
    """The offer model: most often issued amount per country, dimension and label."""
    return model_ops.build_model(prepared(spark, root))


def recency_amount_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Amounts ranked by event count within each country and recency label."""
    return model_ops.dimension_ranking(prepared(spark, root), RECENCY_SEGMENT)


def frequent_amount_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Amounts ranked by event count within each country and frequency label."""
    return model_ops.dimension_ranking(prepared(spark, root), FREQUENT_SEGMENT)


def ranking_report(spark: SparkSession, root: str) -> DataFrame:
    """All amount counts numbered in report order per country and dimension."""
    return model_ops.ranking_report(segment_amount_counts(spark, root))


def segment_ties(spark: SparkSession, root: str) -> DataFrame:
    """Segments whose first place is shared, with every tied amount."""
    return model_ops.segment_ties(segment_amount_counts(spark, root))


def segment_winner_share(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's winner, its share and the runner-up."""
    return model_ops.winner_share(segment_amount_counts(spark, root))


def model_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and label counts per country and dimension."""
    return model_ops.model_row_counts(segment_amount_counts(spark, root))


def model_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """The built model as one JSON text per row."""
    return model_ops.model_json_lines(segment_model(spark, root))


def recency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events per country and recency label (NULL country is its own group)."""
    return (
        prepared(spark, root)
        .groupBy("country_code", RECENCY_SEGMENT)
        .agg(F.count(F.lit(1)).alias("count_recs"))
    )


def frequent_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events per country and frequency label (NULL country is its own group)."""
    return (
        prepared(spark, root)
        .groupBy("country_code", FREQUENT_SEGMENT)
        .agg(F.count(F.lit(1)).alias("count_recs"))
    )


# Reference SQL (DuckDB dialect) stating what each query returns, written
# independently of the DataFrame code and used by the tests. The input tables
# are visible as views under their own names; times are reported as UTC
# timestamps without a zone.

PREPARED_HISTORY_CTE = r"""
WITH read_times AS (
    SELECT *,
        CASE WHEN regexp_matches("timestamp", '\A\s*\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\s*\z')
                  AND NOT regexp_matches("timestamp", '\A\s*0000')
             THEN CASE WHEN regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})\s*\z')
                       THEN timezone('UTC', try_cast(regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ))
                       ELSE try_cast(regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS TIMESTAMP) END
             END AS event_read,
        CASE WHEN regexp_matches(last_order_ts, '\A\s*\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\s*\z')
                  AND NOT regexp_matches(last_order_ts, '\A\s*0000')
             THEN CASE WHEN regexp_matches(last_order_ts, '(?:Z|[+-]\d{2}:\d{2})\s*\z')
                       THEN timezone('UTC', try_cast(regexp_replace(last_order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ))
                       ELSE try_cast(regexp_replace(last_order_ts, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END
             END AS last_read
    FROM voucher_history
),
typed AS (
    SELECT
        "timestamp",
        country_code,
        CASE WHEN event_read BETWEEN TIMESTAMP '0001-01-01 00:00:00' AND TIMESTAMP '9999-12-31 23:59:59.999999'
             THEN event_read END AS event_timestamp,
        CASE WHEN event_read BETWEEN TIMESTAMP '0001-01-01 00:00:00' AND TIMESTAMP '9999-12-31 23:59:59.999999'
             THEN try_cast(substr(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), 1, 10) AS DATE) END AS written_date,
        CASE WHEN last_read BETWEEN TIMESTAMP '0001-01-01 00:00:00' AND TIMESTAMP '9999-12-31 23:59:59.999999'
             THEN last_read END AS last_order_ts,
        timezone('UTC', first_order_ts) AS first_order_ts,
        CASE WHEN regexp_matches(total_orders, '\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z')
             THEN try_cast(regexp_replace(total_orders, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS orders_read,
        voucher_amount AS amount_read
    FROM read_times
),
filled AS (
    SELECT
        "timestamp", country_code, event_timestamp, last_order_ts, first_order_ts,
        CASE WHEN orders_read IS NULL OR isnan(orders_read) THEN 0.0 ELSE orders_read END AS total_orders,
        CASE WHEN amount_read IS NULL OR isnan(amount_read) THEN 0.0 ELSE amount_read END AS voucher_amount,
        CAST(date_diff('day', CAST(last_order_ts AS DATE), written_date) AS DOUBLE) AS days_since_last_order
    FROM typed
),
prepared AS (
    SELECT *,
        CASE WHEN days_since_last_order >= 30 AND days_since_last_order < 60 THEN '30-60'
             WHEN days_since_last_order >= 60 AND days_since_last_order < 90 THEN '60-90'
             WHEN days_since_last_order >= 90 AND days_since_last_order < 120 THEN '90-120'
             WHEN days_since_last_order >= 120 AND days_since_last_order < 180 THEN '120-180'
             WHEN days_since_last_order >= 180 THEN '180+'
             ELSE 'Unknown' END AS recency_segment,
        CASE WHEN total_orders >= 0 AND total_orders <= 4 THEN '0-4'
             WHEN total_orders >= 5 AND total_orders <= 13 THEN '5-13'
             WHEN total_orders > 13 AND total_orders <= 37 THEN '13-37'
             ELSE 'Unknown' END AS frequent_segment
    FROM filled
),
labelled AS (
    SELECT country_code, 'recency_segment' AS segment_name, recency_segment AS segment_value, voucher_amount, event_timestamp
    FROM prepared WHERE country_code IS NOT NULL
    UNION ALL
    SELECT country_code, 'frequent_segment', frequent_segment, voucher_amount, event_timestamp
    FROM prepared WHERE country_code IS NOT NULL
),
amount_counts AS (
    SELECT country_code, segment_name, segment_value, voucher_amount, count(*) AS rec_counts
    FROM labelled GROUP BY ALL
),
model AS (
    SELECT country_code, segment_name, segment_value, voucher_amount, rec_counts
    FROM (SELECT *, row_number() OVER (PARTITION BY country_code, segment_name, segment_value
                                       ORDER BY rec_counts DESC, voucher_amount ASC) AS rn
          FROM amount_counts)
    WHERE rn = 1
)
"""

PREPARED_HISTORY_SQL = PREPARED_HISTORY_CTE + """
SELECT "timestamp", country_code, event_timestamp, last_order_ts, first_order_ts, total_orders,
       voucher_amount, days_since_last_order, recency_segment, frequent_segment
FROM prepared
"""

SEGMENT_AMOUNT_COUNTS_SQL = PREPARED_HISTORY_CTE + "SELECT * FROM amount_counts"

SEGMENT_MODEL_SQL = PREPARED_HISTORY_CTE + "SELECT * FROM model"

RECENCY_AMOUNT_RANKING_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, recency_segment, voucher_amount, rec_counts,
       CAST(row_number() OVER (PARTITION BY country_code, recency_segment
                               ORDER BY rec_counts DESC, voucher_amount ASC) AS INTEGER) AS rownum_recency_segment
FROM (SELECT country_code, recency_segment, voucher_amount, count(*) AS rec_counts
      FROM prepared WHERE country_code IS NOT NULL GROUP BY ALL)
"""

FREQUENT_AMOUNT_RANKING_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, frequent_segment, voucher_amount, rec_counts,
       CAST(row_number() OVER (PARTITION BY country_code, frequent_segment
                               ORDER BY rec_counts DESC, voucher_amount ASC) AS INTEGER) AS rownum_frequent_segment
FROM (SELECT country_code, frequent_segment, voucher_amount, count(*) AS rec_counts
      FROM prepared WHERE country_code IS NOT NULL GROUP BY ALL)
"""

RANKING_REPORT_SQL = PREPARED_HISTORY_CTE + """
SELECT *, CAST(row_number() OVER (PARTITION BY country_code, segment_name
                                  ORDER BY segment_value DESC, rec_counts DESC, voucher_amount ASC) AS INTEGER)
          AS report_position
FROM amount_counts
"""

SEGMENT_TIES_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, segment_name, segment_value, max(rec_counts) AS rec_counts,
       list_sort(list(voucher_amount)) AS tied_amounts
FROM (SELECT *, max(rec_counts) OVER (PARTITION BY country_code, segment_name, segment_value) AS top
      FROM amount_counts)
WHERE rec_counts = top
GROUP BY country_code, segment_name, segment_value
HAVING count(*) >= 2
"""

SEGMENT_WINNER_SHARE_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, segment_name, segment_value,
       max(CASE WHEN rn = 1 THEN voucher_amount END) AS voucher_amount,
       max(CASE WHEN rn = 1 THEN rec_counts END) AS rec_counts,
       CAST(max(events) AS BIGINT) AS segment_events,
       max(CASE WHEN rn = 1 THEN rec_counts END) / max(events) AS share,
       max(CASE WHEN rn = 2 THEN voucher_amount END) AS runner_up_amount,
       max(CASE WHEN rn = 2 THEN rec_counts END) AS runner_up_counts
FROM (SELECT *,
             row_number() OVER (PARTITION BY country_code, segment_name, segment_value
                                ORDER BY rec_counts DESC, voucher_amount ASC) AS rn,
             sum(rec_counts) OVER (PARTITION BY country_code, segment_name, segment_value) AS events
      FROM amount_counts)
WHERE rn <= 2
GROUP BY country_code, segment_name, segment_value
"""

MODEL_ROW_COUNTS_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, segment_name, CAST(sum(rec_counts) AS BIGINT) AS events,
       CAST(count(DISTINCT segment_value) AS BIGINT) AS labels
FROM amount_counts GROUP BY ALL
"""

MODEL_JSON_LINES_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, segment_name, segment_value,
       to_json({'country_code': country_code, 'segment_name': segment_name, 'segment_value': segment_value,
                'voucher_amount': voucher_amount, 'rec_counts': rec_counts}) AS json
FROM model
"""

RECENCY_DISTRIBUTION_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, recency_segment, count(*) AS count_recs FROM prepared GROUP BY ALL
"""

FREQUENT_DISTRIBUTION_SQL = PREPARED_HISTORY_CTE + """
SELECT country_code, frequent_segment, count(*) AS count_recs FROM prepared GROUP BY ALL
"""
