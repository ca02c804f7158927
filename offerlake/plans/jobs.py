"""Batch jobs that write outputs: the offer model documents and the partitioned history.

Run the model job from the command line::

    python -m offerlake.plans.jobs segment-model \\
        --history <history folder> --output <documents folder> --country Peru --country China

(on a cluster: ``spark-submit --py-files offerlake.zip offerlake/plans/jobs.py ...``)

or call :func:`run_segment_model_job` from Python. Unreadable values never stop
the job; they are read as NULL and filled as in the prepared history.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.parsing import history_time
from offerlake.operators.model import build_model, model_changes, model_documents, remaining_counts, top_amounts, withdrawn_counts
from offerlake.operators.prepare import PREPARED_SCHEMA, prepare_history
from offerlake.operators.scoring import score
from offerlake.session import build_session, fresh_location, use_utc
from offerlake.sources.documents import read_documents, read_stored_rows, write_documents
from offerlake.sources.history import read_history
from offerlake.sources.history_table import read_history_by_country, write_history_by_country
from offerlake.sources.requests import REQUEST_FIELDS, parse_payloads
from offerlake.sources.tables import CUSTOMER_REQUESTS, REQUEST_PAYLOADS, VOUCHER_HISTORY, table_path


def run_segment_model_job(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    countries: Iterable[str] | None = None,
    **read_options: str,
) -> DataFrame:
    """Read, clean, filter, build and write the offer model; return the documents written.

    One JSON document per selected country with events is written under
    ``output_path``; documents of other countries are left as they were, and a
    selected country without events keeps its earlier document. The whole
    pipeline is one Spark job ending in the write: the country filter is pushed
    to the scan, and only the small per-segment counts are shuffled.
    """
    use_utc(spark)
    selected = None if countries is None else list(countries)
    raw = read_history(spark, history_path, **read_options)
    return _write_model(spark, prepare_history(raw, selected), output_path)


def _write_model(spark: SparkSession, prepared: DataFrame, output_path: str) -> DataFrame:
    """Write the model's documents and read back those of this run."""
    run_id = uuid.uuid4().hex
    write_documents(model_documents(build_model(prepared)), output_path, run_id)
    return read_documents(spark, output_path, run_id=run_id)


def segment_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the model job over every country of ``root``'s history into a fresh output folder."""
    output = fresh_location(spark, "offer-documents")
    return run_segment_model_job(spark, table_path(root, VOUCHER_HISTORY), output)


def run_segment_model_from_table(
    spark: SparkSession,
    table_path_: str,
    output_path: str,
    countries: Iterable[str] | None = None,
) -> DataFrame:
    """Build and write the model from a country-partitioned prepared table (see ``history-by-country``).

    The rows are already prepared and labelled, and selecting countries prunes
    the table's partition folders, so a run for a few countries reads only
    their files.
    """
    use_utc(spark)
    selected = None if countries is None else list(countries)
    prepared = read_history_by_country(spark, table_path_, PREPARED_SCHEMA, selected)
    return _write_model(spark, prepared, output_path)


def run_history_by_country_write(
    spark: SparkSession, history_path: str, output_path: str, countries: Iterable[str] | None = None
) -> DataFrame:
    """Write the prepared history partitioned by country and return the table read back."""
    use_utc(spark)
    selected = None if countries is None else list(countries)
    prepared = prepare_history(read_history(spark, history_path), selected)
    write_history_by_country(prepared, output_path)
    return read_history_by_country(spark, output_path, prepared.schema)


def history_by_country_write(spark: SparkSession, root: str) -> DataFrame:
    """Write ``root``'s prepared history partitioned by country into a fresh folder; read it back."""
    output = fresh_location(spark, "history-by-country")
    return run_history_by_country_write(spark, table_path(root, VOUCHER_HISTORY), output)


def run_scoring_job(spark: SparkSession, requests_path: str, documents_path: str, output_path: str) -> DataFrame:
    """Price a table of typed requests from the stored documents; return the written results.

    ``documents_path`` is the output of the model job, or any other layout that
    :func:`offerlake.sources.documents.read_stored_rows` reads. The output must not exist yet.
    """
    use_utc(spark)
    documents = read_stored_rows(spark, documents_path)
    score(spark.read.parquet(requests_path), documents, F.col("requested_at")).write.parquet(output_path)
    return spark.read.parquet(output_path)


def run_withdrawal_job(spark: SparkSession, history_path: str, withdrawn_path: str, documents_path: str) -> DataFrame:
    """Correct the offer documents after history records turn out to be wrong; return the model before and after.

    ``withdrawn_path`` lists records with the history's columns, each taking out one copy of itself. Only
    countries that lose events get a new document under ``documents_path``, and one that
    loses all of them is written as having none. The history files themselves stay as they are.
    """
    use_utc(spark)
    staged = fresh_location(spark, "withdrawn-counts")
    withdrawn_counts(read_history(spark, history_path), read_history(spark, withdrawn_path)).write.parquet(staged)
    counts = spark.read.parquet(staged)
    touched = counts.where("removed > 0").select("country_code").distinct()
    documents = model_documents(top_amounts(remaining_counts(counts)))
    write_documents(touched.join(documents, "country_code", "left"), documents_path)
    return model_changes(counts)


def withdraw_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the model's documents, then withdraw all events dated before the customer's first order."""
    history, documents, withdrawn = table_path(root, VOUCHER_HISTORY), *(fresh_location(spark, x) for x in ("offer-documents", "withdrawn"))
    run_segment_model_job(spark, history, documents)
    raw = read_history(spark, history)
    event, first = (history_time(F.col(c), raw.schema[c].dataType) for c in ("timestamp", "first_order_ts"))
    raw.where(event < first).write.parquet(withdrawn)
    return run_withdrawal_job(spark, history, withdrawn, documents)


PRICED_COLUMNS = (
    "source", "request_id", "asked_at", "customer_id", "country_code", "segment_name", "segment_value", "voucher_amount",
    "status", "error_message",
)


def run_pricing_job(
    spark: SparkSession, requests_path: str, payloads_path: str, documents_path: str, output_path: str
) -> DataFrame:
    """Price typed requests and raw request bodies from the stored documents; return all written results.

    The output, which must not exist yet, has the folders ``rejected=false`` and
    ``rejected=true``, so that rejected requests lie apart, with their messages.
    """
    use_utc(spark)
    documents = read_stored_rows(spark, documents_path)
    typed = spark.read.parquet(requests_path).withColumns({"source": F.lit("typed"), "asked_at": F.col("requested_at")})
    raw = parse_payloads(spark.read.parquet(payloads_path)).withColumns({"source": F.lit("raw"), "asked_at": F.col("received_at")})
    inputs = [df.select("source", "request_id", "asked_at", *REQUEST_FIELDS) for df in (typed, raw)]
    priced = score(inputs[0].unionByName(inputs[1]), documents, F.col("asked_at")).select(*PRICED_COLUMNS)
    rejected = F.col("error_message").isNotNull().alias("rejected")
    priced.select("*", rejected).write.partitionBy("rejected").parquet(output_path)
    return spark.read.parquet(output_path).select(*PRICED_COLUMNS)


def price_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Price all of ``root``'s requests from documents that the model job writes from its whole history."""
    documents = fresh_location(spark, "offer-documents")
    run_segment_model_job(spark, table_path(root, VOUCHER_HISTORY), documents)
    return run_pricing_job(
        spark,
        table_path(root, CUSTOMER_REQUESTS),
        table_path(root, REQUEST_PAYLOADS),
        documents,
        fresh_location(spark, "priced-requests"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="offerlake.plans.jobs", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    model = commands.add_parser("segment-model", help="build the offer model and write one document per country")
    model.add_argument("--history", required=True, help="voucher history Parquet location")
    model.add_argument("--output", required=True, help="folder for the offer documents")
    model.add_argument("--country", action="append", help="country to include (repeatable); default all")
    history = commands.add_parser("history-by-country", help="write the prepared history partitioned by country")
    history.add_argument("--history", required=True)
    history.add_argument("--output", required=True)
    history.add_argument("--country", action="append")
    from_table = commands.add_parser(
        "segment-model-from-table", help="build the offer model from the country-partitioned prepared table"
    )
    from_table.add_argument("--table", required=True, help="table written by history-by-country")
    from_table.add_argument("--output", required=True)
    from_table.add_argument("--country", action="append")
    scoring = commands.add_parser("score-requests", help="price a table of requests from the stored documents")
    scoring.add_argument("--requests", required=True)
    scoring.add_argument("--documents", required=True, help="output of segment-model, or another document store")
    scoring.add_argument("--output", required=True)
    pricing = commands.add_parser("price-requests", help="price typed requests and raw request bodies together")
    pricing.add_argument("--requests", required=True)
    pricing.add_argument("--payloads", required=True)
    pricing.add_argument("--documents", required=True)
    pricing.add_argument("--output", required=True)
    withdrawal = commands.add_parser("withdraw-events", help="correct the offer documents after records are withdrawn")
    withdrawal.add_argument("--history", required=True)
    withdrawal.add_argument("--withdrawn", required=True, help="records to take out, with the history's columns")
    withdrawal.add_argument("--documents", required=True, help="output of segment-model, to be corrected")
    args = parser.parse_args(argv)
    spark = build_session("offerlake-" + args.command)
    if args.command == "segment-model":
        run_segment_model_job(spark, args.history, args.output, args.country)
    elif args.command == "history-by-country":
        run_history_by_country_write(spark, args.history, args.output, args.country)
    elif args.command == "score-requests":
        run_scoring_job(spark, args.requests, args.documents, args.output)
    elif args.command == "withdraw-events":
        run_withdrawal_job(spark, args.history, args.withdrawn, args.documents)
    elif args.command == "price-requests":
        run_pricing_job(spark, args.requests, args.payloads, args.documents, args.output)
    else:
        run_segment_model_from_table(spark, args.table, args.output, args.country)


if __name__ == "__main__":
    main()
