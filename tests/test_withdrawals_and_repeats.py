"""Corrected documents after withdrawals, requests delivered again, periods of offers, and customers who ask alike."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.operators.archive import offer_periods
from offerlake.plans import jobs, request_reports
from offerlake.sources.documents import read_documents
from offerlake.streaming import jobs as streams
from offerlake.streaming import queries
from tests.conftest import table_folder

HISTORY = "timestamp string, country_code string, last_order_ts string, first_order_ts timestamp, total_orders string, voucher_amount double"


def event(country: str | None, amount: float | None) -> tuple:
    return "2020-03-01 10:00:00", country, "2020-01-01 00:00:00", dt.datetime(2019, 1, 1), "3", amount


def test_withdrawal_corrects_only_what_it_touches(spark, tmp_path):
    history = [event("Peru", 10.0)] * 3 + [event("Peru", 20.0)] * 2 + [event("China", 5.0)] * 2 + [event("Chile", 7.0), event(None, 1.0)]
    history += [event("Peru", float("nan"))]
    # One copy too many for China, which loses all its events, and records that the history doesn't have.
    withdrawn = [event("Peru", 10.0)] * 2 + [event("China", 5.0)] * 3 + [event("Chile", 8.0), event(None, 1.0), event("Peru", float("nan"))]
    folders = [str(tmp_path / name) for name in ("history", "withdrawn", "documents")]
    for rows, folder in zip((history, withdrawn), folders, strict=False):
        spark.createDataFrame(rows, HISTORY).write.parquet(folder)
    jobs.run_segment_model_job(spark, folders[0], folders[2])
    files = {path: path.read_bytes() for path in (tmp_path / "documents").glob("country_key=Chile/*.json")}
    rows = jobs.run_withdrawal_job(spark, *folders).where("segment_name = 'frequent_segment'").collect()
    assert {tuple(r)[0]: tuple(r)[3:] for r in rows} == {"Peru": (10.0, 3, 20.0, 2), "China": (5.0, 2, None, None), "Chile": (7.0, 1, 7.0, 1)}
    documents = {r["country_code"]: r["frequent_segment"] for r in read_documents(spark, folders[2]).collect()}
    assert documents == {"Peru": {"0-4": 20.0}, "Chile": {"0-4": 7.0}}
    assert files and all(path.read_bytes() == content for path, content in files.items())


def test_requests_are_priced_once_across_restarts(spark, data_root, tmp_path):
    folder = table_folder(data_root, "sf0.001")
    payloads = spark.read.parquet(f"{folder}/request_payloads.parquet")
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    schema = queries._scored_schema(spark, folder)
    # Deliveries land in an order of their own, in several files and runs.
    parts = payloads.withColumn("part", F.pmod(F.xxhash64("received_at"), F.lit(3))).persist()
    for part in range(3):
        parts.where(F.col("part") == part).drop("part").coalesce(2).write.mode("append").parquet(landing)
        query = streams.start_pricing_once(spark, landing, f"{folder}/segment_documents.parquet", output, checkpoint, max_files_per_trigger=1)
        streams.run_to_end(query)
        seen = parts.where(F.col("part") <= part).select("request_id").distinct().count()
        assert streams.read_priced_once(spark, output, schema).count() == seen
    found = streams.read_priced_once(spark, output, schema).select(*queries.PAYLOAD_RESULT_COLUMNS)
    wanted = queries.price_once_stream(spark, folder)
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_busiest_callers(spark, data_root, tmp_path):
    folder = table_folder(data_root, "sf0.01")
    (hot,) = queries.busiest_callers_stream(spark, folder).collect()
    requests = request_reports.typed_requests(spark, folder)
    count = requests.where(F.col("customer_id") == hot["customer_id"]).count()
    assert hot["customer_id"] == 100001 and count <= hot["requests"] <= count + 0.001 * requests.count()
    # Far more callers than the sketch keeps, in several batches.
    random = np.random.default_rng(2)
    callers = np.append(random.integers(1000, 10**9, 60_000), np.repeat(np.arange(20), 40 * np.arange(1, 21) ** 2 // 10))
    random.shuffle(callers)
    landing, output, checkpoint = (str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    spark.createDataFrame([(int(c),) for c in callers], "customer_id long").repartition(3).write.parquet(landing)
    streams.run_to_end(streams.start_caller_watch(spark, landing, output, checkpoint, max_files_per_trigger=1))
    found = {r["customer_id"]: r["requests"] for r in streams.read_busiest_callers(spark, output).collect()}
    counts = {c: int((callers == c).sum()) for c in range(20)}
    assert {c for c, n in counts.items() if n >= 0.01 * len(callers)} <= set(found) <= {c for c, n in counts.items() if n >= 0.009 * len(callers)}
    assert all(counts[c] <= n <= counts[c] + 0.001 * len(callers) for c, n in found.items())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_offer_periods_agree_with_past_answers(spark, data_root, name):
    folder = table_folder(data_root, name)
    periods = request_reports.offer_periods(spark, folder)
    keys = ["country_code", "segment_name", "segment_value"]
    answers = request_reports.score_at_request_time(spark, folder).where("status in ('OK', 'NOT_AVAILABLE')")
    asked = answers.join(request_reports.typed_requests(spark, folder).select("request_id", "requested_at"), "request_id")
    offered = periods.withColumnRenamed("voucher_amount", "amount")
    inside = (F.col("valid_from") <= F.col("requested_at")) & (F.col("valid_to").isNull() | (F.col("requested_at") < F.col("valid_to")))
    joined = asked.alias("a").join(offered.alias("p"), [F.col(f"a.{k}") == F.col(f"p.{k}") for k in keys] + [inside], "left")
    assert joined.count() == asked.count()
    assert joined.where("not (amount <=> voucher_amount)").count() == 0


def test_offer_periods(spark):
    def written(number: int, day: int, document: str) -> tuple:
        return number, "Peru", dt.datetime(2021, 1, day), document

    rows = [
        written(1, 1, '{"recency_segment": {"30-60": 5, "": 0}}'),
        written(2, 2, '{"recency_segment": {"30-60": 5.0}}'),
        written(4, 3, '{"recency_segment": {"30-60": 7}}'),
        written(3, 3, '{"recency_segment": {"30-60": 99}}'),
        written(5, 4, "broken"),
        written(6, 5, '{"recency_segment": {"30-60": 7}, "frequent_segment": {"0-4": "5"}}'),
    ]
    found = offer_periods(spark.createDataFrame(rows, "document_id long, country_code string, written_at timestamp, document string")).collect()
    periods = sorted((r["segment_value"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["voucher_amount"], r["documents"]) for r in found)
    assert periods == [("", 1, 2, 0.0, 1), ("30-60", 1, 3, 5.0, 2), ("30-60", 3, 4, 7.0, 1), ("30-60", 5, None, 7.0, 1)]
