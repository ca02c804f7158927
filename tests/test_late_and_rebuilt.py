"""Streams that meet late files and rebuilt documents, and jobs that use each other's outputs."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from offerlake.operators.model import monthly_backfill
from offerlake.operators.prepare import prepare_history
from offerlake.plans import jobs, request_reports
from offerlake.sources.tables import table_path
from offerlake.streaming import jobs as streams
from offerlake.streaming.common import finished_batches, read_appended, read_latest_snapshot
from tests.conftest import table_folder

HISTORY = (
    "timestamp string, country_code string, last_order_ts string, first_order_ts timestamp, "
    "total_orders string, voucher_amount double"
)


def history(spark, *events):
    """An invented history with one voucher for each (time, country)."""
    rows = [(time, country, "2019-01-01 00:00:00", None, "7", 50.0) for time, country in events]
    return spark.createDataFrame(rows, HISTORY)


def test_streams_read_files_that_arrive_a_month_late(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    payloads = spark.read.parquet(table_path(folder, "request_payloads")).limit(60)
    documents = table_path(folder, "segment_documents")
    base = tempfile.mkdtemp(prefix="offerlake-late-")

    def land(part, age_days):
        path = f"{base}/new-{part}"
        payloads.where(F.pmod(F.xxhash64("payload"), F.lit(2)) == part).coalesce(1).write.parquet(path)
        name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
        os.makedirs(f"{base}/landing", exist_ok=True)
        target = f"{base}/landing/{part}.parquet"
        os.link(f"{path}/{name}", target)
        os.utime(target, (time.time() - age_days * 86400,) * 2)

    def run():
        for start, name in ((streams.start_payload_scoring, "scored"), (streams.start_request_status_counts, "counts")):
            args = (f"{base}/landing", documents, f"{base}/{name}", f"{base}/{name}-checkpoint")
            streams.run_to_end(start(spark, *args))

    land(0, age_days=0)
    run()
    land(1, age_days=30)
    run()
    assert len(finished_batches(spark, f"{base}/scored")) == 2
    scored = read_appended(spark, f"{base}/scored", spark.read.parquet(f"{base}/scored/batch_id=0").schema)
    assert scored.count() == payloads.count()
    counts = read_latest_snapshot(spark, f"{base}/counts", spark.read.parquet(f"{base}/counts/batch_id=0").schema)
    assert counts.agg(F.sum("requests")).first()[0] == payloads.count()


def test_scoring_uses_the_documents_of_the_model_job(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="offerlake-priced-")
    jobs.run_segment_model_job(spark, table_path(folder, "voucher_history"), f"{base}/documents")
    requests = table_path(folder, "customer_requests")
    priced = jobs.run_scoring_job(spark, requests, f"{base}/documents", f"{base}/priced")
    wanted = request_reports.score_with_fresh_model(spark, folder)
    columns = ["request_id", "status", "voucher_amount"]
    assert sorted(map(tuple, priced.select(columns).collect()), key=str) == sorted(
        map(tuple, wanted.select(columns).collect()), key=str
    )


def test_model_job_returns_only_what_it_wrote(spark):
    base = tempfile.mkdtemp(prefix="offerlake-runs-")
    history(spark, ("2020-01-05 00:00:00", "China"), ("2020-01-05 00:00:00", "Latvia")).write.parquet(f"{base}/one")
    history(spark, ("2020-01-05 00:00:00", "Peru")).write.parquet(f"{base}/two")
    first = jobs.run_segment_model_job(spark, f"{base}/one", f"{base}/documents")
    assert {r["country_code"] for r in first.collect()} == {"China", "Latvia"}
    second = jobs.run_segment_model_job(spark, f"{base}/two", f"{base}/documents")
    assert {r["country_code"] for r in second.collect()} == {"Peru"}


def test_backfill_reaches_the_last_month_of_any_event(spark):
    events = history(spark, ("2020-01-05 00:00:00", "Peru"), ("2020-03-09 00:00:00", None))
    months = {r["model_month"] for r in monthly_backfill(prepare_history(events)).collect()}
    assert months == {"2020-01", "2020-02", "2020-03"}


def test_first_order_times_are_unchanged(spark):
    far = spark.sql("SELECT timestamp_seconds(253402300800 + 86400) AS far")
    raw = history(spark, ("2020-01-05 00:00:00", "Peru")).drop("first_order_ts").crossJoin(far.toDF("first_order_ts"))
    assert prepare_history(raw).select(F.unix_seconds("first_order_ts")).first()[0] == 253402300800 + 86400


def test_stored_amounts_are_read_one_by_one(spark):
    from offerlake.sources.documents import document_rows

    text = '{"recency_segment": {"30-60": "soon", "60-90": 75, "60-90": 80}}'
    rows = document_rows(spark.createDataFrame([("Peru", text)], "country_code string, document string")).collect()
    assert {(r["segment_value"], r["voucher_amount"]) for r in rows} == {("30-60", None), ("60-90", 80.0)}

