"""Archived offer documents: what is wrong with them, and which one answered a past request.

Archived texts may be anything, so they are read strictly: a document is exactly
one JSON object, and of a repeated key the last value counts. Spark's JSON
functions ignore text after the object, so Python's parser reads the texts, one at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.bands import (
    FREQUENT_SEGMENT,
    HISTORY_FREQUENCY,
    HISTORY_RECENCY,
    RECENCY_SEGMENT,
    REQUEST_FREQUENCY,
    REQUEST_RECENCY,
)
from offerlake.operators.scoring import judged
from offerlake.operators.validation import ALLOWED_COUNTRIES, NOT_AVAILABLE, OK, OUT_OF_RANGE

PARTS = f"keys array<string>, {FREQUENT_SEGMENT} map<string,double>, {RECENCY_SEGMENT} map<string,double>"
KNOWN_LABELS = {
    FREQUENT_SEGMENT: {*HISTORY_FREQUENCY.labels, *REQUEST_FREQUENCY.labels, "Unknown"},
    RECENCY_SEGMENT: {*HISTORY_RECENCY.labels, *REQUEST_RECENCY.labels, "Unknown"},
}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _storable(key: str) -> str:
    """The key with halves of surrogate pairs replaced, which JSON can escape but UTF-8 cannot hold."""
    return key.encode("utf-8", "replace").decode("utf-8")


def read_parts(document: str | None) -> tuple | None:
    """A document's top-level keys and the amounts of both dimensions; None unless it is one JSON object.

    A dimension that is no object is None, and so is an amount that is no number.
    """
    try:
        parsed = json.loads(document or "", parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(parsed, dict):
        return None
    dimensions = [parsed.get(name) for name in (FREQUENT_SEGMENT, RECENCY_SEGMENT)]
    amounts = [
        {_storable(k): v if isinstance(v, float) else None for k, v in labels.items()} if isinstance(labels, dict) else None
        for labels in dimensions
    ]
    return [_storable(key) for key in parsed], *amounts


def document_parts(document: Column) -> Column:
    """:func:`read_parts` as a column."""
    return F.udf(read_parts, PARTS, useArrow=True)(document)


def document_quality(documents: DataFrame) -> DataFrame:
    """Per document: whether it is readable, missing dimensions, extra keys and labels outside the schemes.

    Lists are sorted and never NULL. An unreadable document misses both dimensions.
    """

    def unknown(found: Column, known: set[str]) -> Column:
        listed = F.sort_array(F.array_except(found, F.array(*map(F.lit, sorted(known)))))
        return F.coalesce(listed, F.array().cast("array<string>"))

    missing = [F.when(F.col("parts")[name].isNull(), F.lit(name)) for name in (FREQUENT_SEGMENT, RECENCY_SEGMENT)]
    return documents.withColumn("parts", document_parts(F.col("document"))).select(
        "document_id",
        "country_code",
        F.col("parts").isNotNull().alias("readable"),
        F.array_compact(F.array(*missing)).alias("missing_dimensions"),
        unknown(F.col("parts.keys"), set(KNOWN_LABELS)).alias("extra_keys"),
        unknown(F.map_keys(f"parts.{FREQUENT_SEGMENT}"), KNOWN_LABELS[FREQUENT_SEGMENT]).alias("foreign_frequent_labels"),
        unknown(F.map_keys(f"parts.{RECENCY_SEGMENT}"), KNOWN_LABELS[RECENCY_SEGMENT]).alias("foreign_recency_labels"),
    )


def _with_document_in_force(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Each request with the latest document (``in_force``) of its country written up to ``requested_at``.

    Requests and documents are sorted together within each country and hour, so that one
    busy country is spread over many tasks. The document in force at the start of an hour is
    carried there first, by a window over the hours, whose number doesn't grow with the requests.
    """
    key = ["country_code", "hour"]
    asked = requests.withColumns({"at": F.col("requested_at"), "hour": F.date_trunc("hour", "requested_at")})
    written = documents.select(
        "country_code",
        F.date_trunc("hour", "written_at").alias("hour"),
        F.col("written_at").alias("at"),
        F.struct("written_at", "document_id").alias("in_force"),
    )
    latest = written.groupBy(*key).agg(F.max_by("in_force", F.struct("at", "in_force.document_id")).alias("in_force"))
    hours = latest.unionByName(asked.select(*key).distinct(), allowMissingColumns=True)
    hours = hours.groupBy(*key).agg(F.any_value("in_force", F.lit(True)).alias("in_force"))
    earlier = Window.partitionBy("country_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*key, F.last("in_force", ignorenulls=True).over(earlier).alias("in_force"))
    carried = carried.where("in_force is not null").withColumn("at", F.col("in_force.written_at"))
    events = asked.withColumn("asked", F.lit(True)).unionByName(written.unionByName(carried), allowMissingColumns=True)
    # Of equal times, documents come before requests, and the highest id last.
    so_far = (
        Window.partitionBy(*key)
        .orderBy("at", F.col("asked").isNotNull(), "in_force.document_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.withColumn("in_force", F.last("in_force", ignorenulls=True).over(so_far)).where("asked")


def score_as_answered(requests: DataFrame, archive: DataFrame, staging: str, countries: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Score every request from the archived document that was in force when it arrived.

    Requests are checked once, and the result is written to the new folder ``staging`` for the steps that follow.

    Checks and labels are those of ordinary scoring, judged at ``requested_at``. An
    unreadable or incomplete document in force means ``NOT_AVAILABLE``; older ones never step in.
    """
    status = F.coalesce("_rejected", F.when(F.col("_label").isNull(), F.lit(OUT_OF_RANGE)))
    checked = judged(requests, F.col("requested_at"), countries).select(
        "request_id", "country_code", "segment_name", F.col("_label").alias("segment_value"), "requested_at", status.alias("status")
    )
    checked.write.parquet(staging)
    checked = requests.sparkSession.read.parquet(staging)
    documents = archive.where(F.col("country_code").isin(list(countries)))
    # Only ids of documents are sorted together with the requests. Their amounts are looked up afterwards.
    answered = _with_document_in_force(checked.where("status is null").drop("status"), documents.select("country_code", "written_at", "document_id"))
    key = ["country_code", "written_at", "document_id"]
    parts = documents.dropDuplicates(key).select(*key, document_parts(F.col("document")).alias("parts"))
    answered = answered.withColumns({name: F.col(f"in_force.{name}") for name in key[1:]}).join(parts, key, "left")
    labels = F.when(F.col("segment_name") == FREQUENT_SEGMENT, F.col(f"parts.{FREQUENT_SEGMENT}")).otherwise(F.col(f"parts.{RECENCY_SEGMENT}"))
    request = ["request_id", "country_code", "segment_name", "segment_value"]
    priced = answered.select(
        *request, "document_id", F.try_element_at(labels, F.col("segment_value")).alias("voucher_amount")
    ).withColumn("status", F.when(F.col("voucher_amount").isNull(), NOT_AVAILABLE).otherwise(OK))
    rejected = checked.where("status is not null").select(
        *request, F.lit(None).cast("bigint").alias("document_id"), F.lit(None).cast("double").alias("voucher_amount"), "status"
    )
    return priced.unionByName(rejected)


def offer_periods(archive: DataFrame) -> DataFrame:
    """From when to when each amount was on offer, per country, dimension and label.

    A document is in force until its country's next one; of several written at the same time, only the one with the
    highest id is. A period is as long as the same amount stays on offer without a break. ``valid_to`` is null while it still is.
    """
    country = Window.partitionBy("country_code").orderBy("written_at")
    in_force = archive.groupBy("country_code", "written_at").agg(F.max_by("document", "document_id").alias("document"))
    # Only times are sorted per country. The documents' texts stay out of it.
    times = in_force.select("country_code", "written_at").withColumns(
        {"position": F.row_number().over(country), "replaced_at": F.lead("written_at").over(country)}
    )
    parts = in_force.select("country_code", "written_at", document_parts(F.col("document")).alias("parts"))
    dimensions = F.array(*(F.struct(F.lit(name).alias("segment_name"), F.col(f"parts.{name}").alias("labels")) for name in (FREQUENT_SEGMENT, RECENCY_SEGMENT)))
    offered = (
        parts.select("country_code", "written_at", F.inline(dimensions))
        .select("country_code", "written_at", "segment_name", F.explode("labels").alias("segment_value", "voucher_amount"))
        .where("voucher_amount is not null")
        .join(times, ["country_code", "written_at"])
    )
    segment = ["country_code", "segment_name", "segment_value"]
    label = Window.partitionBy(*segment).orderBy("position")
    goes_on = (F.lag("position").over(label) == F.col("position") - 1) & (F.lag("voucher_amount").over(label) == F.col("voucher_amount"))
    numbered = offered.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(label))
    return numbered.groupBy(*segment, "period").agg(
        F.min("written_at").alias("valid_from"),
        F.max_by("replaced_at", "position").alias("valid_to"),
        F.first("voucher_amount").alias("voucher_amount"),
        F.count("*").alias("documents"),
    ).drop("period")
