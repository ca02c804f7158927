"""Physical plans: one scan, pruned columns, pushed filters, broadcast lookup, no Python."""

from __future__ import annotations

from offerlake.operators.prepare import prepare_history
from offerlake.plans import model_reports, request_reports
from offerlake.sources.tables import read_table
from tests.conftest import table_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_model_plan(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    plan = plan_text(model_reports.segment_model(spark, folder))
    assert plan.count("FileScan parquet") == 1
    assert "first_order_ts" not in plan.split("FileScan parquet")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_country_filter_reaches_scan(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    raw = read_table(spark, folder, "voucher_history")
    plan = plan_text(prepare_history(raw, countries=["Peru"]))
    assert "PushedFilters: [IsNotNull(country_code), In(country_code, [Peru])]" in plan or (
        "PushedFilters" in plan and "country_code" in plan.split("PushedFilters")[1].split("]")[0]
    )


def test_scoring_broadcasts_the_lookup(spark, data_root):
    folder = table_folder(data_root, "sf0.001")
    plan = plan_text(request_reports.score_requests(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_partitioned_history_prunes_countries(spark, data_root):
    import tempfile

    from pyspark.sql import functions as F

    from offerlake.sources.history import read_history

    folder = table_folder(data_root, "sf0.001")
    raw = read_table(spark, folder, "voucher_history")
    path = tempfile.mkdtemp(prefix="offerlake-partitioned-") + "/history"
    raw.where(F.col("country_code").isin("Peru", "China", "Latvia")).write.partitionBy("country_code").parquet(path)
    plan = plan_text(prepare_history(read_history(spark, path), countries=["Peru"]))
    assert "PartitionFilters: [isnotnull(country_code" in plan and "Peru" in plan.split("PartitionFilters")[1][:120]


def test_model_from_country_table_reads_only_its_countries(spark, data_root):
    import tempfile

    from offerlake.operators.model import build_model, model_documents
    from offerlake.plans import jobs
    from offerlake.sources.history_table import read_history_by_country
    from offerlake.operators.prepare import PREPARED_SCHEMA
    from tests.oracle import normalize

    folder = table_folder(data_root, "sf0.001")
    table = tempfile.mkdtemp(prefix="offerlake-table-") + "/history"
    jobs.run_history_by_country_write(spark, f"{folder}/voucher_history.parquet", table)
    plan = plan_text(read_history_by_country(spark, table, PREPARED_SCHEMA, ["Peru"]))
    assert "PartitionFilters: [isnotnull(country_key" in plan
    written = jobs.run_segment_model_from_table(spark, table, tempfile.mkdtemp(prefix="offerlake-docs-"), ["Peru", "China"])
    expected = model_documents(
        build_model(prepare_history(read_table(spark, folder, "voucher_history"), countries=["Peru", "China"]))
    )
    assert sorted(tuple(normalize(v) for v in r) for r in written.collect()) == sorted(
        tuple(normalize(v) for v in r) for r in expected.collect()
    )
