"""The command-line entry points of the batch and streaming jobs, run in-process."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from offerlake.plans import jobs, request_reports
from offerlake.sources.documents import read_documents
from offerlake.sources.tables import table_path
from offerlake.streaming import jobs as stream_jobs
from offerlake.streaming.common import read_appended
from offerlake.streaming.queries import PAYLOAD_RESULT_COLUMNS, _scored_schema
from tests.conftest import table_folder
from tests.oracle import normalize


def rows(df):
    return sorted(tuple(normalize(v) for v in row) for row in df.collect())


def test_batch_commands(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="offerlake-cli-")
    history = table_path(folder, "voucher_history")
    jobs.main(["segment-model", "--history", history, "--output", f"{base}/docs", "--country", "Peru"])
    written = read_documents(spark, f"{base}/docs")
    assert [r["country_code"] for r in written.collect()] == ["Peru"]
    jobs.main(["history-by-country", "--history", history, "--output", f"{base}/table"])
    jobs.main(["segment-model-from-table", "--table", f"{base}/table", "--output", f"{base}/docs2", "--country", "Peru"])
    assert rows(read_documents(spark, f"{base}/docs2")) == rows(written)


def test_stream_command(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    base = tempfile.mkdtemp(prefix="offerlake-cli-stream-")
    stream_jobs.main(
        [
            "score-payloads",
            "--payloads",
            table_path(folder, "request_payloads"),
            "--documents",
            table_path(folder, "segment_documents"),
            "--output",
            f"{base}/out",
            "--checkpoint",
            f"{base}/ck",
        ]
    )
    assert os.path.isdir(f"{base}/ck")
    result = read_appended(spark, f"{base}/out", _scored_schema(spark, folder)).select(*PAYLOAD_RESULT_COLUMNS)
    assert rows(result) == rows(request_reports.score_payloads(spark, folder))
    assert result.where(F.col("status").isNull()).count() == 0
