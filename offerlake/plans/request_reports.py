"""Request scoring and offer-document reports over a table folder.

Each function takes ``(spark, root)``, where ``root`` holds
``customer_requests.parquet``, ``request_payloads.parquet``,
``segment_documents.parquet`` and ``voucher_history.parquet`` as needed, and
returns a lazy DataFrame. Typed requests are judged as of their
``requested_at``; payloads as of their ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators import archive, scoring
from offerlake.operators import model as model_ops
from offerlake.operators.validation import CHECK_NAMES, NOT_AVAILABLE, OK, check_columns
from offerlake.plans.model_reports import PREPARED_HISTORY_CTE, segment_model
from offerlake.session import fresh_location, use_utc
from offerlake.sources.documents import document_rows
from offerlake.sources.requests import REQUEST_FIELDS, parse_payloads
from offerlake.sources.tables import CUSTOMER_REQUESTS, DOCUMENT_ARCHIVE, REQUEST_PAYLOADS, SEGMENT_DOCUMENTS, read_table

PAYLOAD_SCORE_COLUMNS = (
    "request_id",
    "received_at",
    *REQUEST_FIELDS,
    "segment_value",
    "voucher_amount",
    "status",
)


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, CUSTOMER_REQUESTS)


def payload_input(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, REQUEST_PAYLOADS)


def stored_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-country documents as one row per country, dimension and label."""
    use_utc(spark)
    return document_rows(read_table(spark, root, SEGMENT_DOCUMENTS))


def scored_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every typed request scored against the stored documents, with messages."""
    return scoring.score(typed_requests(spark, root), stored_model_rows(spark, root), F.col("requested_at"))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate, label and price every typed request; one row per request."""
    return scored_requests(spark, root).select(*scoring.SCORE_COLUMNS)


def score_with_fresh_model(spark: SparkSession, root: str) -> DataFrame:
    """Score typed requests against a model built from the history instead of the stored documents."""
    scored = scoring.score(typed_requests(spark, root), segment_model(spark, root), F.col("requested_at"))
    return scored.select(*scoring.SCORE_COLUMNS)


def scored_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Raw payloads parsed, checked and scored; keeps ``payload`` and ``error_message``."""
    payloads = parse_payloads(payload_input(spark, root))
    return scoring.score(payloads, stored_model_rows(spark, root), F.col("received_at"))


def score_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Score raw JSON request bodies; redeliveries are scored again."""
    return scored_payloads(spark, root).select(*PAYLOAD_SCORE_COLUMNS)


def payload_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payloads with their raw text, status and message, for inspection."""
    return scored_payloads(spark, root).where(~F.col("status").isin(OK, NOT_AVAILABLE)).select(
        "request_id", "received_at", "payload", "status", "error_message"
    )


def country_variants(spark: SparkSession, root: str) -> DataFrame:
    """Country texts in the history and the requests that miss an allowed country only by spelling."""
    from offerlake.operators.profiles import country_variants as variants
    from offerlake.operators.validation import ALLOWED_COUNTRIES
    from offerlake.plans.model_reports import history_input

    sources = {"voucher_history": history_input(spark, root), "customer_requests": typed_requests(spark, root)}
    return variants({name: df.select("country_code") for name, df in sources.items()}, ALLOWED_COUNTRIES)


def request_checks(spark: SparkSession, root: str) -> DataFrame:
    """One never-NULL flag per request check, each judged on its own."""
    checks = check_columns(F.col("requested_at"), last=F.col("_last_ts"), first=F.col("_first_ts"))
    parsed = scoring.with_parsed_times(typed_requests(spark, root), F.col("requested_at"))
    return parsed.select("request_id", *[checks[name].alias(name) for name in CHECK_NAMES])


def write_scored(scored: DataFrame, path: str) -> tuple[str, str]:
    """Write priced (OK, NOT_AVAILABLE) and rejected requests to separate outputs in one pass.

    The rows are scored once and written once, split into the folders
    ``outcome=priced`` and ``outcome=rejected`` under ``path``, which must not
    exist yet; the two paths are returned. Rejected rows keep their
    ``error_message``.
    """
    accepted = F.col("status").isin(OK, NOT_AVAILABLE)
    outcome = F.when(accepted, F.lit("priced")).otherwise(F.lit("rejected"))
    scored.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=priced", f"{path}/outcome=rejected"


def request_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Rejected typed requests with reason code and message, written to their own output."""
    _, rejected = write_scored(scored_requests(spark, root), fresh_location(spark, "scored-requests"))
    return spark.read.parquet(rejected).select("request_id", "customer_id", "status", "error_message")


def response_json(spark: SparkSession, root: str) -> DataFrame:
    """The service's JSON response text per typed request; NULL for rejections."""
    scored = scored_requests(spark, root)
    return scored.select(
        "request_id", "status", scoring.response_text(F.col("status"), F.col("voucher_amount")).alias("response")
    )


def score_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per exact requested country and status."""
    return scored_requests(spark, root).groupBy("country_code", "status").agg(F.count(F.lit(1)).alias("requests"))


def request_segment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed days and both request labels for every request passing all checks."""
    return scoring.request_labels(typed_requests(spark, root), F.col("requested_at"))


def request_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each allowed country and request label, whether the stored documents price it."""
    return scoring.label_coverage(stored_model_rows(spark, root))


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Built model against stored documents: same, changed, added or removed per segment."""
    return model_ops.model_drift(segment_model(spark, root), stored_model_rows(spark, root))


def customer_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests per customer: how many, on how many UTC days, first and last, and share of all requests.

    One aggregate by customer; partial aggregation absorbs a customer who sends
    a large share of all requests. The total comes from a scalar subquery
    that reads only the row count.
    """
    requests = typed_requests(spark, root)
    total = requests.select(F.count(F.lit(1))).scalar()
    return requests.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.to_date("requested_at")).alias("active_days"),
        F.min("requested_at").alias("first_request_at"),
        F.max("requested_at").alias("last_request_at"),
        (F.count(F.lit(1)) / total).alias("request_share"),
    )


def duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request ids delivered more than once, with delivery counts and arrival span."""
    payloads = payload_input(spark, root)
    return (
        payloads.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("payload").alias("distinct_payloads"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


def model_release_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many requests a model built from the history would answer differently than the stored documents."""
    answered = scored_requests(spark, root).where(F.col("status").isin(OK, NOT_AVAILABLE))
    return scoring.release_impact(answered, segment_model(spark, root))


def offer_periods(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each amount was on offer, per country and segment label, by all archived documents."""
    use_utc(spark)
    return archive.offer_periods(read_table(spark, root, DOCUMENT_ARCHIVE))


def stored_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing dimensions, extra keys and foreign labels of every stored and archived offer document."""
    stored = read_table(spark, root, SEGMENT_DOCUMENTS).withColumn("document_id", F.lit(None).cast("bigint"))
    columns = ["document_id", "country_code", "document"]
    archived = read_table(spark, root, DOCUMENT_ARCHIVE)
    return archive.document_quality(stored.select(*columns).unionByName(archived.select(*columns)))


def score_at_request_time(spark: SparkSession, root: str) -> DataFrame:
    """Every typed request priced from the archived document that was in force when it arrived."""
    staging = fresh_location(spark, "checked-requests")
    return archive.score_as_answered(typed_requests(spark, root), read_table(spark, root, DOCUMENT_ARCHIVE), staging)


# Reference SQL (DuckDB dialect) for the reports above, used by the tests.

STORED_ROWS_CTE = """
stored AS (
    SELECT country_code, 'frequent_segment' AS segment_name, e.key AS segment_value, e.value AS voucher_amount
    FROM (SELECT country_code,
                 unnest(map_entries(json_transform(document, '{"frequent_segment": "MAP(VARCHAR, DOUBLE)"}')
                                    .frequent_segment)) AS e
          FROM segment_documents)
    UNION ALL
    SELECT country_code, 'recency_segment', e.key, e.value
    FROM (SELECT country_code,
                 unnest(map_entries(json_transform(document, '{"recency_segment": "MAP(VARCHAR, DOUBLE)"}')
                                    .recency_segment)) AS e
          FROM segment_documents)
)
"""

STORED_MODEL_ROWS_SQL = "WITH " + STORED_ROWS_CTE + "SELECT * FROM stored"

REQUEST_CHECKS_TEMPLATE = r"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(last_order_ts, '\A\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}\z')
                  AND NOT starts_with(last_order_ts, '0000')
             THEN try_strptime(regexp_replace(last_order_ts, '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS last_ts,
        CASE WHEN regexp_matches(first_order_ts, '\A\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}\z')
                  AND NOT starts_with(first_order_ts, '0000')
             THEN try_strptime(regexp_replace(first_order_ts, '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS first_ts,
        timezone('UTC', {as_of}) AS as_of
    FROM {source}
),
checked AS (
    SELECT *,
        (customer_id IS NOT NULL AND country_code IS NOT NULL AND last_order_ts IS NOT NULL
         AND first_order_ts IS NOT NULL AND total_orders IS NOT NULL AND segment_name IS NOT NULL) AS fields_present,
        coalesce(last_ts IS NOT NULL AND first_ts IS NOT NULL, false) AS dates_valid,
        coalesce(first_ts <= last_ts, false) AS date_order_valid,
        coalesce(last_ts <= as_of, false) AS not_future,
        coalesce(country_code IN ('Peru', 'Latvia', 'Australia', 'China'), false) AS country_valid,
        coalesce(segment_name IN ('recency_segment', 'frequent_segment'), false) AS segment_valid,
        CAST(floor((epoch_us(as_of) - epoch_us(last_ts)) / 86400000000.0) AS BIGINT) AS elapsed_days
    FROM parsed
),
judged AS (
    SELECT *,
        CASE WHEN elapsed_days >= 0 AND elapsed_days < 30 THEN '0-30'
             WHEN elapsed_days >= 30 AND elapsed_days < 60 THEN '30-60'
             WHEN elapsed_days >= 60 AND elapsed_days < 90 THEN '60-90'
             WHEN elapsed_days >= 90 AND elapsed_days < 120 THEN '90-120'
             WHEN elapsed_days >= 120 AND elapsed_days < 180 THEN '120-180'
             WHEN elapsed_days >= 180 AND elapsed_days < 10000 THEN '180+' END AS recency_label,
        CASE WHEN total_orders >= 0 AND total_orders < 5 THEN '0-4'
             WHEN total_orders >= 5 AND total_orders < 14 THEN '5-13'
             WHEN total_orders >= 14 AND total_orders < 38 THEN '13-37'
             WHEN total_orders >= 30 AND total_orders < 10000 THEN '37+' END AS frequency_label,
        CASE WHEN NOT fields_present THEN 'INVALID_SCHEMA'
             WHEN NOT dates_valid THEN 'INVALID_DATE_FORMAT'
             WHEN NOT date_order_valid THEN 'FIRST_AFTER_LAST'
             WHEN NOT not_future THEN 'LAST_IN_FUTURE'
             WHEN NOT country_valid THEN 'INVALID_COUNTRY'
             WHEN NOT segment_valid THEN 'INVALID_SEGMENT' END AS rejected
    FROM checked
)
"""


def request_checks_cte(source: str, as_of: str) -> str:
    """The check, label and rejection CTEs over ``source`` judged as of its column ``as_of``."""
    return REQUEST_CHECKS_TEMPLATE.replace("{source}", source).replace("{as_of}", as_of)


REQUEST_CHECKS_CTE = request_checks_cte("customer_requests", "requested_at")


def _scored_sql(model_cte: str, checks_cte: str = REQUEST_CHECKS_CTE) -> str:
    return "WITH " + model_cte.rstrip() + "," + checks_cte + """,
priced AS (
    SELECT l.*,
           CASE WHEN l.rejected IS NULL AND l.segment_name = 'recency_segment' THEN l.recency_label
                WHEN l.rejected IS NULL AND l.segment_name = 'frequent_segment' THEN l.frequency_label END AS label
    FROM judged l
),
scored AS (
    SELECT p.*, s.voucher_amount AS amount, s.segment_value IS NOT NULL AS found,
           CASE WHEN p.rejected IS NOT NULL THEN p.rejected
                WHEN p.label IS NULL THEN 'OUT_OF_RANGE'
                WHEN s.segment_value IS NOT NULL THEN 'OK'
                ELSE 'NOT_AVAILABLE' END AS status
    FROM priced p
    LEFT JOIN stored s
      ON s.country_code = p.country_code AND s.segment_name = p.segment_name AND s.segment_value = p.label
)
"""


SCORED_REQUESTS_CTE = _scored_sql(STORED_ROWS_CTE)

SCORE_REQUESTS_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, customer_id, country_code, segment_name,
       CASE WHEN status IN ('OK', 'NOT_AVAILABLE') THEN label END AS segment_value,
       CASE WHEN status = 'OK' THEN amount END AS voucher_amount,
       status
FROM scored
"""

FRESH_MODEL_CTE = (
    PREPARED_HISTORY_CTE.strip().removeprefix("WITH").rstrip()
    + ",\nstored AS (SELECT country_code, segment_name, segment_value, voucher_amount FROM model)"
)

SCORE_WITH_FRESH_MODEL_SQL = _scored_sql(FRESH_MODEL_CTE) + """
SELECT request_id, customer_id, country_code, segment_name,
       CASE WHEN status IN ('OK', 'NOT_AVAILABLE') THEN label END AS segment_value,
       CASE WHEN status = 'OK' THEN amount END AS voucher_amount,
       status
FROM scored
"""

REQUEST_CHECKS_SQL = "WITH " + REQUEST_CHECKS_CTE + """
SELECT request_id, fields_present, dates_valid, date_order_valid, not_future, country_valid, segment_valid
FROM judged
"""

ERROR_MESSAGE_SQL = """CASE status
           WHEN 'INVALID_SCHEMA' THEN 'provide a valid payload'
           WHEN 'INVALID_DATE_FORMAT' THEN 'Incorrect data format, should be YYYY-MM-DD'
           WHEN 'FIRST_AFTER_LAST' THEN 'Error in dates passed, first_order_ts cannot be greater than last_order_ts'
           WHEN 'LAST_IN_FUTURE' THEN 'Error in dates passed, last_order_ts cannot be greater than current_ts'
           WHEN 'INVALID_COUNTRY' THEN 'provide valid country_codes'
           WHEN 'INVALID_SEGMENT' THEN 'Provide valid customer segment'
           WHEN 'OUT_OF_RANGE' THEN 'value is outside every segment' END"""

REQUEST_REJECTIONS_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, customer_id, status,
       """ + ERROR_MESSAGE_SQL + """ AS error_message
FROM scored
WHERE status NOT IN ('OK', 'NOT_AVAILABLE')
"""

RESPONSE_JSON_SQL = SCORED_REQUESTS_CTE + """
SELECT request_id, status,
       CASE WHEN status = 'OK' THEN to_json({'statusCode': 200, 'body': {'voucher amount': amount}})
            WHEN status = 'NOT_AVAILABLE' THEN to_json({'statusCode': 200, 'body': {'voucher amount': 'Not available'}})
       END AS response
FROM scored
"""

SCORE_STATUS_SUMMARY_SQL = SCORED_REQUESTS_CTE + """
SELECT country_code, status, count(*) AS requests FROM scored GROUP BY ALL
"""

REQUEST_SEGMENT_LABELS_SQL = "WITH " + REQUEST_CHECKS_CTE + """
SELECT request_id, elapsed_days, recency_label, frequency_label
FROM judged
WHERE fields_present AND dates_valid AND date_order_valid AND not_future AND country_valid AND segment_valid
"""

REQUEST_LABEL_COVERAGE_SQL = "WITH " + STORED_ROWS_CTE + """,
grid AS (
    SELECT c.country_code, l.segment_name, l.segment_value
    FROM (VALUES ('Peru'), ('Latvia'), ('Australia'), ('China')) AS c(country_code)
    CROSS JOIN (VALUES ('recency_segment', '0-30'), ('recency_segment', '30-60'), ('recency_segment', '60-90'),
                       ('recency_segment', '90-120'), ('recency_segment', '120-180'), ('recency_segment', '180+'),
                       ('frequent_segment', '0-4'), ('frequent_segment', '5-13'), ('frequent_segment', '13-37'),
                       ('frequent_segment', '37+')) AS l(segment_name, segment_value)
)
SELECT g.country_code, g.segment_name, g.segment_value, s.voucher_amount IS NOT NULL AS has_amount, s.voucher_amount
FROM grid g LEFT JOIN stored s
  ON s.country_code = g.country_code AND s.segment_name = g.segment_name AND s.segment_value = g.segment_value
"""

MODEL_DRIFT_SQL = PREPARED_HISTORY_CTE.rstrip() + "," + STORED_ROWS_CTE + """
SELECT coalesce(s.country_code, m.country_code) AS country_code,
       coalesce(s.segment_name, m.segment_name) AS segment_name,
       coalesce(s.segment_value, m.segment_value) AS segment_value,
       s.voucher_amount AS stored_amount, m.voucher_amount AS built_amount,
       CASE WHEN s.segment_value IS NOT NULL AND m.segment_value IS NOT NULL
                 AND s.voucher_amount = m.voucher_amount THEN 'same'
            WHEN s.segment_value IS NOT NULL AND m.segment_value IS NOT NULL THEN 'changed'
            WHEN m.segment_value IS NOT NULL THEN 'added'
            ELSE 'removed' END AS change
FROM stored s FULL OUTER JOIN model m
  ON s.country_code = m.country_code AND s.segment_name = m.segment_name AND s.segment_value = m.segment_value
"""

DUPLICATE_REQUESTS_SQL = """
SELECT request_id, count(*) AS deliveries, count(DISTINCT payload) AS distinct_payloads,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM request_payloads
GROUP BY request_id
HAVING count(*) >= 2
"""

PARSED_PAYLOADS_CTE = """
payload_text AS (
    SELECT request_id, received_at, payload, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM request_payloads
),
payload_shape AS (
    SELECT *,
        coalesce(doc IS NOT NULL
                 AND json_type(doc) = 'OBJECT'
                 AND list_sort(json_keys(doc)) = ['country_code', 'customer_id', 'first_order_ts',
                                                  'last_order_ts', 'segment_name', 'total_orders']
                 AND json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(json_extract_string(doc, '$.customer_id') AS BIGINT) IS NOT NULL
                 AND json_type(doc, '$.total_orders') IN ('BIGINT', 'UBIGINT')
                 AND try_cast(json_extract_string(doc, '$.total_orders') AS BIGINT) IS NOT NULL
                 AND json_type(doc, '$.country_code') = 'VARCHAR'
                 AND json_type(doc, '$.last_order_ts') = 'VARCHAR'
                 AND json_type(doc, '$.first_order_ts') = 'VARCHAR'
                 AND json_type(doc, '$.segment_name') = 'VARCHAR', false) AS schema_valid
    FROM payload_text
),
parsed_payloads AS (
    SELECT request_id, received_at, payload,
        CASE WHEN schema_valid THEN CAST(json_extract_string(doc, '$.customer_id') AS BIGINT) END AS customer_id,
        CASE WHEN schema_valid THEN json_extract_string(doc, '$.country_code') END AS country_code,
        CASE WHEN schema_valid THEN json_extract_string(doc, '$.last_order_ts') END AS last_order_ts,
        CASE WHEN schema_valid THEN json_extract_string(doc, '$.first_order_ts') END AS first_order_ts,
        CASE WHEN schema_valid THEN CAST(json_extract_string(doc, '$.total_orders') AS BIGINT) END AS total_orders,
        CASE WHEN schema_valid THEN json_extract_string(doc, '$.segment_name') END AS segment_name
    FROM payload_shape
)
"""

SCORED_PAYLOADS_CTE = _scored_sql(
    STORED_ROWS_CTE.rstrip() + "," + PARSED_PAYLOADS_CTE, request_checks_cte("parsed_payloads", "received_at")
)

SCORE_PAYLOADS_SQL = SCORED_PAYLOADS_CTE + """
SELECT request_id, timezone('UTC', received_at) AS received_at, customer_id, country_code, last_order_ts,
       first_order_ts, total_orders, segment_name,
       CASE WHEN status IN ('OK', 'NOT_AVAILABLE') THEN label END AS segment_value,
       CASE WHEN status = 'OK' THEN amount END AS voucher_amount,
       status
FROM scored
"""

REQUEST_STATUS_COUNTS_SQL = SCORED_PAYLOADS_CTE + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, country_code, status, count(*) AS requests
FROM scored
GROUP BY ALL
"""

PAYLOAD_REJECTIONS_SQL = SCORED_PAYLOADS_CTE + """
SELECT request_id, timezone('UTC', received_at) AS received_at, payload, status,
       """ + ERROR_MESSAGE_SQL + """ AS error_message
FROM scored
WHERE status NOT IN ('OK', 'NOT_AVAILABLE')
"""

COUNTRY_VARIANTS_SQL = r"""
WITH allowed(name) AS (VALUES ('Peru'), ('Latvia'), ('Australia'), ('China')),
texts AS (
    SELECT 'voucher_history' AS source, country_code FROM voucher_history
    UNION ALL
    SELECT 'customer_requests', country_code FROM customer_requests
)
SELECT t.source, t.country_code, a.name AS resembles, count(*) AS rows
FROM texts t
JOIN allowed a ON lower(a.name) = lower(strip_accents(regexp_replace(t.country_code, '[\s\x{00A0}]+', '', 'g')))
WHERE t.country_code NOT IN (SELECT name FROM allowed)
GROUP BY ALL
"""

CUSTOMER_REQUEST_VOLUME_SQL = """
SELECT customer_id, count(*) AS requests,
       count(DISTINCT CAST(timezone('UTC', requested_at) AS DATE)) AS active_days,
       timezone('UTC', min(requested_at)) AS first_request_at, timezone('UTC', max(requested_at)) AS last_request_at,
       count(*) / (SELECT count(*) FROM customer_requests) AS request_share
FROM customer_requests
GROUP BY customer_id
"""

MODEL_RELEASE_IMPACT_SQL = _scored_sql(
    PREPARED_HISTORY_CTE.strip().removeprefix("WITH").rstrip() + "," + STORED_ROWS_CTE
) + """,
compared AS (
    SELECT s.country_code, s.segment_name, s.label AS segment_value,
           CASE WHEN s.status = 'OK' THEN s.amount END AS before, m.voucher_amount AS after
    FROM scored s LEFT JOIN model m
      ON m.country_code = s.country_code AND m.segment_name = s.segment_name AND m.segment_value = s.label
    WHERE s.status IN ('OK', 'NOT_AVAILABLE')
)
SELECT country_code, segment_name, segment_value, count(*) AS requests,
       count(*) FILTER (before IS NULL AND after IS NOT NULL) AS gained,
       count(*) FILTER (before IS NOT NULL AND after IS NULL) AS lost,
       count(*) FILTER (before != after) AS changed,
       count(*) FILTER (before IS NOT DISTINCT FROM after) AS unchanged,
       coalesce(sum(before), 0) AS amount_before, coalesce(sum(after), 0) AS amount_after
FROM compared
GROUP BY ALL
"""


def _priced_sql(source: str, asked_at: str, scored_cte: str) -> str:
    return f"""
SELECT '{source}' AS source, request_id, timezone('UTC', {asked_at}) AS asked_at, customer_id, country_code, segment_name,
       CASE WHEN status IN ('OK', 'NOT_AVAILABLE') THEN label END AS segment_value,
       CASE WHEN status = 'OK' THEN amount END AS voucher_amount,
       status, {ERROR_MESSAGE_SQL} AS error_message
FROM ({scored_cte} SELECT * FROM scored)
"""


PRICE_REQUESTS_SQL = _priced_sql("typed", "requested_at", _scored_sql(FRESH_MODEL_CTE)) + "UNION ALL" + _priced_sql(
    "raw",
    "received_at",
    _scored_sql(FRESH_MODEL_CTE + "," + PARSED_PAYLOADS_CTE, request_checks_cte("parsed_payloads", "received_at")),
)

PRICED_ONCE_SQL = f"SELECT * FROM ({SCORE_PAYLOADS_SQL}) QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1"
