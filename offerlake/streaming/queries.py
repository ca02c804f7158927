"""The streaming jobs run over a table folder until all of its rows are processed.

Each function takes ``(spark, root)``, streams the folder's table with an
``availableNow`` trigger into a fresh folder under the session's checkpoint
folder, and returns the published result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.model import MODEL_COLUMNS, build_model
from offerlake.operators.prepare import prepare_history
from offerlake.operators.scoring import score
from offerlake.session import fresh_location, use_utc
from offerlake.sources.documents import document_rows
from offerlake.sources.history_table import read_history_by_country
from offerlake.sources.requests import parse_payloads
from offerlake.sources.tables import CUSTOMER_REQUESTS, REQUEST_PAYLOADS, SEGMENT_DOCUMENTS, VOUCHER_HISTORY, read_table, table_path
from offerlake.streaming import jobs
from offerlake.streaming.common import read_appended, read_latest_snapshot

PAYLOAD_RESULT_COLUMNS = jobs.SCORED_PAYLOAD_COLUMNS[:-2]


def _prepared_schema(spark: SparkSession, root: str):
    return prepare_history(read_table(spark, root, VOUCHER_HISTORY)).schema


def _scored_schema(spark: SparkSession, root: str):
    payloads = parse_payloads(read_table(spark, root, REQUEST_PAYLOADS))
    documents = document_rows(read_table(spark, root, SEGMENT_DOCUMENTS))
    return score(payloads, documents, F.col("received_at")).select(*jobs.SCORED_PAYLOAD_COLUMNS).schema


def history_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the history into a prepared, country-partitioned table; return the table."""
    use_utc(spark)
    base = fresh_location(spark, "history-ingest")
    query = jobs.start_history_ingest(spark, table_path(root, VOUCHER_HISTORY), f"{base}/table", f"{base}/checkpoint")
    jobs.run_to_end(query)
    return read_history_by_country(spark, f"{base}/table", _prepared_schema(spark, root))


def score_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream request payloads through scoring against the stored documents; return all results."""
    use_utc(spark)
    base = fresh_location(spark, "payload-scoring")
    query = jobs.start_payload_scoring(
        spark,
        table_path(root, REQUEST_PAYLOADS),
        table_path(root, SEGMENT_DOCUMENTS),
        f"{base}/results",
        f"{base}/checkpoint",
    )
    jobs.run_to_end(query)
    return read_appended(spark, f"{base}/results", _scored_schema(spark, root)).select(*PAYLOAD_RESULT_COLUMNS)


def price_once_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream request payloads and price each request once, by its earliest delivery; return all results."""
    use_utc(spark)
    base = fresh_location(spark, "priced-once")
    payloads, documents = table_path(root, REQUEST_PAYLOADS), table_path(root, SEGMENT_DOCUMENTS)
    jobs.run_to_end(jobs.start_pricing_once(spark, payloads, documents, f"{base}/results", f"{base}/checkpoint"))
    return jobs.read_priced_once(spark, f"{base}/results", _scored_schema(spark, root)).select(*PAYLOAD_RESULT_COLUMNS)


def busiest_callers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream typed requests into a sketch of callers; return those with a hundredth of all requests or more."""
    use_utc(spark)
    base = fresh_location(spark, "busiest-callers")
    jobs.run_to_end(jobs.start_caller_watch(spark, table_path(root, CUSTOMER_REQUESTS), f"{base}/sketch", f"{base}/checkpoint"))
    return jobs.read_busiest_callers(spark, f"{base}/sketch")


def request_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream payloads into running counts per arrival day, country and status; return the counts."""
    use_utc(spark)
    base = fresh_location(spark, "request-status")
    query = jobs.start_request_status_counts(
        spark,
        table_path(root, REQUEST_PAYLOADS),
        table_path(root, SEGMENT_DOCUMENTS),
        f"{base}/counts",
        f"{base}/checkpoint",
    )
    jobs.run_to_end(query)
    schema = "received_date date, country_code string, status string, requests bigint"
    return read_latest_snapshot(spark, f"{base}/counts", _ddl(spark, schema))


def segment_model_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the history into a continuously published offer model; return the final model."""
    use_utc(spark)
    base = fresh_location(spark, "model-upkeep")
    query = jobs.start_model_upkeep(spark, table_path(root, VOUCHER_HISTORY), f"{base}/model", f"{base}/checkpoint")
    jobs.run_to_end(query)
    schema = build_model(prepare_history(read_table(spark, root, VOUCHER_HISTORY))).select(*MODEL_COLUMNS).schema
    return read_latest_snapshot(spark, f"{base}/model", schema)


def _ddl(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
