"""Structured Streaming jobs: ingest history, keep the model current, score requests.

Every job reads Parquet files as they land (oldest first), keeps its progress
in a checkpoint folder, and writes outputs that survive stops, restarts and
replayed batches without losing or repeating rows:

* :func:`start_history_ingest` appends prepared rows to a country-partitioned
  table through the file sink, whose commit log makes each batch land once.
* :func:`start_payload_scoring` scores each batch against the stored
  documents loaded again for that batch, and writes it to its own folder.
* :func:`start_pricing_once` prices each request once, however often it is delivered.
* :func:`start_request_status_counts` adds each batch's counts to the last
  published ones.
* :func:`start_caller_watch` keeps a sketch of the busiest callers.
* :func:`start_model_upkeep` keeps running counts in Spark's state store and
  publishes a complete snapshot after every batch.

None of them uses a watermark: late rows are counted like any other. The
state they keep is bounded by (day, country, status) or by (country,
dimension, label, amount) groups, not by rows; only pricing once keeps a delivery of every request.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offerlake.operators.model import amount_counts, top_amounts
from offerlake.operators.prepare import prepare_history
from offerlake.operators.scoring import score
from offerlake.session import build_session, use_utc
from offerlake.sources.documents import PARTITION_COLUMN, read_stored_rows
from offerlake.sources.history_table import with_country_key
from offerlake.sources.requests import REQUEST_FIELDS, parse_payloads
from offerlake.streaming.common import file_stream, read_first, read_latest_snapshot, write_batch

SCORED_PAYLOAD_COLUMNS = (
    "request_id",
    "received_at",
    *REQUEST_FIELDS,
    "segment_value",
    "voucher_amount",
    "status",
    "error_message",
    "payload",
)

Trigger = dict

#: How many files at most a batch of the history writes for each country.
FILES_PER_COUNTRY = 4


def _apply_trigger(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _schema_of(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def start_history_ingest(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Append prepared history rows to a table partitioned by country, exactly once.

    Nothing is dropped, de-duplicated or held back; repeated input rows stay repeated.
    """
    use_utc(spark)
    raw = file_stream(spark, history_path, _schema_of(spark, history_path), max_files_per_trigger)
    # A few tasks share each country, so that a batch writes few files and a large country isn't one task's work.
    part = F.pmod(F.xxhash64("timestamp", "voucher_amount"), F.lit(FILES_PER_COUNTRY))
    prepared = with_country_key(prepare_history(raw)).repartition(PARTITION_COLUMN, part)
    writer = (
        prepared.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_COLUMN)
        .outputMode("append")
    )
    return _apply_trigger(writer, trigger).start(output_path)


def scored_batch_writer(spark: SparkSession, documents_path: str, output_path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the scoring stream.

    The stored documents are read again for every batch, so a model rebuilt
    between batches applies from the next batch on. Each batch is written to
    its own folder, so a replayed batch replaces its earlier attempt.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        documents = read_stored_rows(spark, documents_path)
        scored = score(parse_payloads(batch), documents, F.col("received_at"))
        write_batch(scored.select(*SCORED_PAYLOAD_COLUMNS), output_path, batch_id)

    return process


def start_payload_scoring(
    spark: SparkSession,
    payloads_path: str,
    documents_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Score request payloads as they land; one output row per input row, across restarts."""
    use_utc(spark)
    payloads = file_stream(spark, payloads_path, _schema_of(spark, payloads_path), max_files_per_trigger)
    writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        scored_batch_writer(spark, documents_path, output_path)
    )
    return _apply_trigger(writer, trigger).start()


def start_pricing_once(
    spark: SparkSession,
    payloads_path: str,
    documents_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Price each request by its earliest delivery, however often and however late others of it land.

    The state store keeps the earliest delivery of every request, for good. A batch prices those of the
    requests it has deliveries of. :func:`read_priced_once` then gives one result for each request: that
    of the earliest delivery, as it was priced first.
    """
    use_utc(spark)
    payloads = file_stream(spark, payloads_path, _schema_of(spark, payloads_path), max_files_per_trigger)
    earliest = payloads.groupBy("request_id").agg(F.min(F.struct("received_at", "payload")).alias("delivery"))
    writer = (
        earliest.select("request_id", "delivery.*")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(scored_batch_writer(spark, documents_path, output_path))
    )
    return _apply_trigger(writer, trigger).start()


def read_priced_once(spark: SparkSession, output_path: str, schema: StructType) -> DataFrame:
    """The results of :func:`start_pricing_once` up to the last finished batch, one for each request."""
    return read_first(spark, output_path, schema, "request_id", "received_at")


def snapshot_writer(output_path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing the complete result of each batch as a snapshot."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch) if finish else batch, output_path, batch_id)

    return process


def start_request_status_counts(
    spark: SparkSession,
    payloads_path: str,
    documents_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Running payload counts per UTC arrival day, parsed country and status.

    Each batch is scored against the stored documents as they are then. Its counts are
    added to the snapshot of the batch before it and published as a new one, so
    a replayed batch replaces its own snapshot and adds nothing twice.
    """
    use_utc(spark)
    payloads = file_stream(spark, payloads_path, _schema_of(spark, payloads_path), max_files_per_trigger)
    key = ["received_date", "country_code", "status"]

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = score(parse_payloads(batch), read_stored_rows(spark, documents_path), F.col("received_at"))
        dated = scored.withColumn("received_date", F.to_date("received_at"))
        added = dated.groupBy(*key).agg(F.count(F.lit(1)).alias("requests"))
        before = read_latest_snapshot(spark, output_path, added.schema, before=batch_id)
        total = before.unionByName(added).groupBy(*key).agg(F.sum("requests").alias("requests"))
        write_batch(total, output_path, batch_id)

    writer = payloads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _apply_trigger(writer, trigger).start()


#: The sketch of callers keeps so many of them. Its counts are never too low, and too high by less than a thousandth of all requests.
TRACKED_CALLERS = 10_000
CALLER_SKETCH = "struct<sketch:binary,maxItemsTracked:int,itemDataType:bigint,itemDataTypeDDL:string>"


def start_caller_watch(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Keep a sketch of the customers who send the most requests, in one small row whatever their number.

    Each batch's sketch is merged with the snapshot of the batch before it. Requests without a customer
    count towards the total only. :func:`read_busiest_callers` reads the result.
    """
    use_utc(spark)
    requests = file_stream(spark, requests_path, _schema_of(spark, requests_path), max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        total = F.count("*").alias("requests")
        added = batch.agg(F.expr(f"approx_top_k_accumulate(customer_id, {TRACKED_CALLERS})").cast(CALLER_SKETCH).alias("callers"), total)
        before = read_latest_snapshot(spark, output_path, added.schema, before=batch_id)
        merged = F.expr(f"approx_top_k_combine(callers, {TRACKED_CALLERS})").cast(CALLER_SKETCH).alias("callers")
        # Both are one row, and merging sketches fails in a task without any.
        write_batch(before.unionByName(added).coalesce(1).agg(merged, F.sum("requests").alias("requests")), output_path, batch_id)

    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _apply_trigger(writer, trigger).start()


def read_busiest_callers(spark: SparkSession, output_path: str, least_share: float = 0.01) -> DataFrame:
    """Every customer with at least ``least_share`` of all requests so far, with their estimated number.

    One with very slightly less may be listed too.
    """
    schema = spark.createDataFrame([], f"callers {CALLER_SKETCH}, requests long").schema
    latest = read_latest_snapshot(spark, output_path, schema).where("requests > 0")
    # No more than this can have the share, even with counts that are a thousandth too high.
    most = int(1.2 / least_share) + 1
    callers = latest.select(F.col("requests").alias("total"), F.expr(f"inline(approx_top_k_estimate(callers, {most}))").alias("customer_id", "requests"))
    return callers.select("customer_id", "requests", (F.col("requests") / F.col("total")).alias("share")).where(F.col("share") >= least_share)


def start_model_upkeep(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Keep the offer model current while history rows stream in.

    Per-label amount counts are kept in the state store; after every batch
    the winners are taken from the complete counts and published, so each
    snapshot is the model over exactly the rows processed so far.
    """
    use_utc(spark)
    raw = file_stream(spark, history_path, _schema_of(spark, history_path), max_files_per_trigger)
    counts = amount_counts(prepare_history(raw))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(output_path, top_amounts))
    )
    return _apply_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def main(argv=None) -> None:
    """Command line: run one streaming job continuously, or until the landed files are processed."""
    parser = argparse.ArgumentParser(prog="offerlake.streaming.jobs", description=main.__doc__)
    parser.add_argument("--every", help="run a batch every N seconds (default: process what has landed, then stop)")
    parser.add_argument("--max-files", type=int, help="at most this many new files per batch")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest-history", help="append prepared history to a country-partitioned table")
    ingest.add_argument("--history", required=True)
    model = commands.add_parser("model-upkeep", help="publish the offer model after every batch of history")
    model.add_argument("--history", required=True)
    for name, text in (("score-payloads", "score request payloads"), ("price-once", "price each request once"), ("status-counts", "count payload outcomes")):
        command = commands.add_parser(name, help=text)
        command.add_argument("--payloads", required=True)
        command.add_argument("--documents", required=True, help="stored offer documents: the model job's output, a folder of files, or a table")
    callers = commands.add_parser("busiest-callers", help="keep a sketch of the customers who send the most requests")
    callers.add_argument("--requests", required=True)
    for command in (ingest, model, callers, *[commands.choices[n] for n in ("score-payloads", "price-once", "status-counts")]):
        command.add_argument("--output", required=True)
        command.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    spark = build_session("offerlake-" + args.command)
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    common = {"max_files_per_trigger": args.max_files, "trigger": trigger}
    if args.command == "ingest-history":
        query = start_history_ingest(spark, args.history, args.output, args.checkpoint, **common)
    elif args.command == "model-upkeep":
        query = start_model_upkeep(spark, args.history, args.output, args.checkpoint, **common)
    elif args.command == "score-payloads":
        query = start_payload_scoring(spark, args.payloads, args.documents, args.output, args.checkpoint, **common)
    elif args.command == "busiest-callers":
        query = start_caller_watch(spark, args.requests, args.output, args.checkpoint, **common)
    elif args.command == "price-once":
        query = start_pricing_once(spark, args.payloads, args.documents, args.output, args.checkpoint, **common)
    else:
        query = start_request_status_counts(spark, args.payloads, args.documents, args.output, args.checkpoint, **common)
    run_to_end(query)


if __name__ == "__main__":
    main()
