"""Written outputs and streams: equal to their batch results, across restarts and replays."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerlake.operators.model import build_model, model_documents
from offerlake.operators.prepare import prepare_history
from offerlake.plans import jobs, model_reports, request_reports
from offerlake.sources.documents import read_documents
from offerlake.sources.history_table import read_history_by_country, write_history_by_country
from offerlake.sources.tables import table_path
from offerlake.streaming import jobs as stream_jobs
from offerlake.streaming.common import read_appended, read_latest_snapshot
from offerlake.streaming.queries import PAYLOAD_RESULT_COLUMNS, _scored_schema
from tests.conftest import table_folder
from tests.oracle import normalize


def bag(df, columns=None):
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def split_table(source: str, parts: int) -> list[str]:
    """Copy a Parquet table into ``parts`` files in a new folder, in row order, oldest first."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="offerlake-split-")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


def staged_source(paths: list[str], count: int) -> str:
    """A folder holding the first ``count`` split files (links keep their times)."""
    folder = os.path.dirname(paths[0]) + "-landed"
    os.makedirs(folder, exist_ok=True)
    for path in paths[:count]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
    return folder


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_model_job_writes_the_model(spark, data_root, folder_name):
    folder = table_folder(data_root, folder_name)
    written = jobs.segment_model_job(spark, folder)
    expected = model_documents(model_reports.segment_model(spark, folder))
    assert bag(written) == bag(expected)
    assert written.where(F.size("frequent_segment") == 0).count() == 0
    assert written.where(F.size("recency_segment") == 0).count() == 0


def test_model_job_replaces_only_its_countries(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    history = table_path(folder, "voucher_history")
    output = tempfile.mkdtemp(prefix="offerlake-docs-")
    first = bag(jobs.run_segment_model_job(spark, history, output))
    again = bag(jobs.run_segment_model_job(spark, history, output))
    assert first == again
    # A smaller history for Peru only: Peru's document changes, the others stay.
    small = tempfile.mkdtemp(prefix="offerlake-small-") + "/history"
    spark.read.parquet(history).where(F.col("country_code") == "Peru").limit(50).write.parquet(small)
    jobs.run_segment_model_job(spark, small, output, ["Peru", "Nowhere"])
    after = {r["country_code"]: r for r in read_documents(spark, output).collect()}
    expected_peru = model_documents(build_model(prepare_history(spark.read.parquet(small)))).collect()[0]
    assert after["Peru"]["recency_segment"] == expected_peru["recency_segment"]
    before = {key[0]: key for key in first}
    for country, row in after.items():
        if country != "Peru":
            assert tuple(normalize(v) for v in row) == before[country]
    assert "Nowhere" not in after and set(after) == set(before)


def test_history_by_country_round_trip(spark, data_root):
    folder = table_folder(data_root, "odd")
    written = jobs.history_by_country_write(spark, folder)
    expected = model_reports.prepared_history(spark, folder)
    assert bag(written) == bag(expected)
    output = tempfile.mkdtemp(prefix="offerlake-history-")
    write_history_by_country(expected, output)
    countries = [r[0] for r in expected.select("country_code").distinct().collect() if r[0] is not None]
    for country in [c for c in countries if c == "" or len(c) > 100 or c.strip() != c][:4] + ["Peru"]:
        part = read_history_by_country(spark, output, expected.schema, [country])
        assert bag(part) == bag(expected.where(F.col("country_code") == country))
    # Rewriting Peru alone replaces its partition and keeps every other one.
    peru_only = expected.where(F.col("country_code") == "Peru").limit(5)
    write_history_by_country(peru_only, output)
    table = read_history_by_country(spark, output, expected.schema)
    assert bag(table.where(F.col("country_code") == "Peru")) == bag(peru_only)
    rest = F.col("country_code").isNull() | (F.col("country_code") != "Peru")
    assert bag(table.where(rest)) == bag(expected.where(rest))


def test_history_ingest_survives_restart(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    parts = split_table(table_path(folder, "voucher_history"), 3)
    base = tempfile.mkdtemp(prefix="offerlake-ingest-")
    for landed in (2, 3):
        source = staged_source(parts, landed)
        query = stream_jobs.start_history_ingest(spark, source, f"{base}/table", f"{base}/ck", max_files_per_trigger=1)
        stream_jobs.run_to_end(query)
    expected = model_reports.prepared_history(spark, folder)
    assert bag(read_history_by_country(spark, f"{base}/table", expected.schema)) == bag(expected)


def test_score_stream_survives_restart_and_replay(spark, data_root):
    folder = table_folder(data_root, "sf0.01")
    parts = split_table(table_path(folder, "request_payloads"), 3)
    documents = table_path(folder, "segment_documents")
    base = tempfile.mkdtemp(prefix="offerlake-score-")
    for landed in (1, 3):
        source = staged_source(parts, landed)
        query = stream_jobs.start_payload_scoring(
            spark, source, documents, f"{base}/out", f"{base}/ck", max_files_per_trigger=1
        )
        stream_jobs.run_to_end(query)
    # Replaying a finished batch rewrites it instead of adding rows.
    writer = stream_jobs.scored_batch_writer(spark, documents, f"{base}/out")
    writer(spark.read.parquet(parts[0]), 0)
    result = read_appended(spark, f"{base}/out", _scored_schema(spark, folder)).select(*PAYLOAD_RESULT_COLUMNS)
    assert bag(result) == bag(request_reports.score_payloads(spark, folder))


def test_status_counts_survive_restart(spark, data_root):
    folder = table_folder(data_root, "sf0.01")
    parts = split_table(table_path(folder, "request_payloads"), 3)
    base = tempfile.mkdtemp(prefix="offerlake-status-")
    for landed in (2, 3):
        query = stream_jobs.start_request_status_counts(
            spark,
            staged_source(parts, landed),
            table_path(folder, "segment_documents"),
            f"{base}/out",
            f"{base}/ck",
            max_files_per_trigger=1,
        )
        stream_jobs.run_to_end(query)
    schema = spark.createDataFrame([], "received_date date, country_code string, status string, requests bigint").schema
    counts = read_latest_snapshot(spark, f"{base}/out", schema)
    expected = (
        request_reports.score_payloads(spark, folder)
        .groupBy(F.to_date("received_at").alias("received_date"), "country_code", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    assert bag(counts) == bag(expected)
    assert counts.agg(F.sum("requests")).first()[0] == spark.read.parquet(table_path(folder, "request_payloads")).count()


def test_model_upkeep_survives_restart(spark, data_root):
    folder = table_folder(data_root, "odd")
    parts = split_table(table_path(folder, "voucher_history"), 4)
    base = tempfile.mkdtemp(prefix="offerlake-model-")
    expected = model_reports.segment_model(spark, folder)
    for landed in (1, 4):
        query = stream_jobs.start_model_upkeep(
            spark, staged_source(parts, landed), f"{base}/out", f"{base}/ck", max_files_per_trigger=1
        )
        stream_jobs.run_to_end(query)
        if landed == 1:
            first_file = build_model(prepare_history(spark.read.parquet(parts[0])))
            assert bag(read_latest_snapshot(spark, f"{base}/out", expected.schema)) == bag(first_file)
    assert bag(read_latest_snapshot(spark, f"{base}/out", expected.schema)) == bag(expected)


def test_score_stream_reloads_documents_per_batch(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    parts = split_table(table_path(folder, "request_payloads"), 2)
    base = tempfile.mkdtemp(prefix="offerlake-reload-")
    documents = f"{base}/documents"
    stored = spark.read.parquet(table_path(folder, "segment_documents"))
    stored.write.parquet(documents)
    query = stream_jobs.start_payload_scoring(
        spark, staged_source(parts, 1), documents, f"{base}/out", f"{base}/ck", max_files_per_trigger=1
    )
    stream_jobs.run_to_end(query)
    # A rebuilt model without any documents: later batches can price nothing.
    stored.limit(0).write.mode("overwrite").parquet(documents)
    query = stream_jobs.start_payload_scoring(
        spark, staged_source(parts, 2), documents, f"{base}/out", f"{base}/ck", max_files_per_trigger=1
    )
    stream_jobs.run_to_end(query)
    result = read_appended(spark, f"{base}/out", _scored_schema(spark, folder))
    first_ids = {r[0] for r in spark.read.parquet(parts[0]).select("request_id").collect()}
    statuses = {(r["request_id"] in first_ids, r["status"]) for r in result.collect()}
    assert (True, "OK") in statuses
    assert (False, "OK") not in statuses
    assert (False, "NOT_AVAILABLE") in statuses


def test_model_job_accepts_typed_history_and_checks_columns(spark, data_root):
    from offerlake.sources.history import MissingColumnsError

    folder = table_folder(data_root, "sf0.001")
    raw = spark.read.parquet(table_path(folder, "voucher_history"))
    prepared = model_reports.prepared_history(spark, folder)
    typed = prepared.select(
        F.col("event_timestamp").alias("timestamp"),
        "country_code",
        "last_order_ts",
        "first_order_ts",
        "total_orders",
        "voucher_amount",
    )
    path = tempfile.mkdtemp(prefix="offerlake-typed-") + "/history"
    typed.write.parquet(path)
    written = jobs.run_segment_model_job(spark, path, tempfile.mkdtemp(prefix="offerlake-typed-docs-"))
    assert written.count() > 0
    assert {r["country_code"] for r in written.collect()} == {
        r[0] for r in raw.select("country_code").distinct().collect() if r[0] is not None
    }
    missing = tempfile.mkdtemp(prefix="offerlake-missing-") + "/history"
    raw.drop("total_orders").write.parquet(missing)
    with pytest.raises(MissingColumnsError, match="total_orders"):
        jobs.run_segment_model_job(spark, missing, tempfile.mkdtemp(prefix="offerlake-missing-docs-"))


def test_read_document_files(spark):
    from offerlake.sources.documents import read_document_files

    folder = tempfile.mkdtemp(prefix="offerlake-docfiles-")
    # An invented stored model in the per-country file layout.
    document = {
        "recency_segment": {"60-90": 540.0, "120-180": 985.0, "180+": 1410.0},
        "frequent_segment": {"5-13": 275.0, "0-4": 130.0},
    }
    with open(os.path.join(folder, "China_customer_segment_data.json"), "w") as handle:
        json.dump(document, handle, indent=2)
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not a document")
    rows = {tuple(r) for r in read_document_files(spark, folder).collect()}
    assert rows == {("China", name, label, x) for name, labels in document.items() for label, x in labels.items()}


def test_small_public_helpers(spark, data_root):
    from offerlake.operators.profiles import sorted_day_gaps
    from offerlake.operators.validation import CHECK_NAMES, with_checks
    from offerlake.sources.documents import read_document_table, write_documents, written_document_rows

    folder = table_folder(data_root, "sf0.001")
    stored = read_document_table(spark, table_path(folder, "segment_documents"))
    assert bag(stored) == bag(request_reports.stored_model_rows(spark, folder))

    documents = model_documents(model_reports.segment_model(spark, folder))
    path = tempfile.mkdtemp(prefix="offerlake-helpers-") + "/docs"
    write_documents(documents, path)
    assert bag(written_document_rows(spark, path)) == bag(
        model_reports.segment_model(spark, folder).select("country_code", "segment_name", "segment_value", "voucher_amount")
    )

    checked = with_checks(spark.read.parquet(table_path(folder, "customer_requests")), F.col("requested_at"))
    flags = checked.select(*CHECK_NAMES)
    assert bag(flags) == bag(request_reports.request_checks(spark, folder).select(*CHECK_NAMES))

    gaps = spark.createDataFrame([([3, -1, 3, 40],)], "g array<int>").select(sorted_day_gaps(F.col("g"))).first()[0]
    assert gaps == [40, 3, 3, -1]
