"""Bulk scoring of requests: validate, label in the requested dimension, price.

The requests (the largest input) are never shuffled: checks and labels are
projections, and the price lookup is a left join against model rows that are
first cut down to the allowed countries and the request labels. That bounds
the lookup side to countries x labels rows whatever the model holds, so it is
broadcast; a hot customer or country therefore costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.bands import FREQUENT_SEGMENT, RECENCY_SEGMENT, REQUEST_FREQUENCY, REQUEST_RECENCY, Scheme
from offerlake.functions.parsing import request_time, whole_days_between
from offerlake.operators.validation import (
    ALLOWED_COUNTRIES,
    NOT_AVAILABLE,
    OK,
    OUT_OF_RANGE,
    check_columns,
    error_message,
    rejection_status,
)

SCORE_COLUMNS = (
    "request_id",
    "customer_id",
    "country_code",
    "segment_name",
    "segment_value",
    "voucher_amount",
    "status",
)


PARSED_TIMES = {"_last_ts": "last_order_ts", "_first_ts": "first_order_ts"}


def with_parsed_times(requests: DataFrame, as_of: Column) -> DataFrame:
    """Parse both order times and the elapsed days once per row into helper columns.

    Checks and labels refer to these columns, so the regular expression and
    the date parse run once per value instead of once per band test.
    """
    parsed = requests.withColumns({name: request_time(F.col(source)) for name, source in PARSED_TIMES.items()})
    return parsed.withColumn("_elapsed", whole_days_between(F.col("_last_ts"), as_of))


def requested_label(
    elapsed: Column, recency: Scheme = REQUEST_RECENCY, frequency: Scheme = REQUEST_FREQUENCY
) -> Column:
    """The request's label in the dimension it asks for; NULL when its value lies in no band."""
    segment = F.col("segment_name")
    return F.when(segment == RECENCY_SEGMENT, recency.label(elapsed)).when(
        segment == FREQUENT_SEGMENT, frequency.label(F.col("total_orders"))
    )


def pricing_rows(
    model_rows: DataFrame,
    countries: Sequence[str] = ALLOWED_COUNTRIES,
    recency: Scheme = REQUEST_RECENCY,
    frequency: Scheme = REQUEST_FREQUENCY,
) -> DataFrame:
    """Model rows a request can reach: allowed countries and request labels only, one per key.

    The result has at most ``len(countries) x (labels of both schemes)`` rows,
    which is the size bound that makes broadcasting it safe.
    """
    reachable = (
        (F.col("segment_name") == RECENCY_SEGMENT) & F.col("segment_value").isin(list(recency.labels))
    ) | ((F.col("segment_name") == FREQUENT_SEGMENT) & F.col("segment_value").isin(list(frequency.labels)))
    return (
        model_rows.where(F.col("country_code").isin(list(countries)) & reachable & F.col("voucher_amount").isNotNull())
        .groupBy("country_code", "segment_name", F.col("segment_value").alias("_label"))
        .agg(F.max("voucher_amount").alias("_amount"))
        .withColumn("_found", F.lit(True))
    )


def judged(requests: DataFrame, as_of: Column, countries: Sequence[str]) -> DataFrame:
    """Requests with the status of a failed check (``_rejected``, else NULL) and the label to price (``_label``)."""
    checks = check_columns(as_of, countries, last=F.col("_last_ts"), first=F.col("_first_ts"))
    staged = with_parsed_times(requests, as_of).withColumns(checks).withColumn("_rejected", rejection_status())
    return staged.withColumn("_label", F.when(F.col("_rejected").isNull(), requested_label(F.col("_elapsed"))))


def score(
    requests: DataFrame,
    model_rows: DataFrame,
    as_of: Column | None = None,
    countries: Sequence[str] = ALLOWED_COUNTRIES,
    strict: bool = False,
) -> DataFrame:
    """Score every request: one output row per input row, in the input's partitions.

    ``as_of`` is the moment requests are judged at (a column, such as the
    arrival time, or a literal); by default the query's current time, read
    once per query. Adds ``segment_value`` (for OK and NOT_AVAILABLE),
    ``voucher_amount`` (for OK), ``status`` and ``error_message`` (for
    rejections). With ``strict`` the job fails on the first rejected request
    instead of recording it.
    """
    as_of = F.current_timestamp() if as_of is None else as_of
    lookup = F.broadcast(pricing_rows(model_rows, countries))
    joined = judged(requests, as_of, countries).join(lookup, on=["country_code", "segment_name", "_label"], how="left")
    status = (
        F.when(F.col("_rejected").isNotNull(), F.col("_rejected"))
        .when(F.col("_label").isNull(), F.lit(OUT_OF_RANGE))
        .when(F.col("_found"), F.lit(OK))
        .otherwise(F.lit(NOT_AVAILABLE))
    )
    scored = joined.withColumn("status", status).withColumns(
        {
            "segment_value": F.when(F.col("status").isin(OK, NOT_AVAILABLE), F.col("_label")),
            "voucher_amount": F.when(F.col("status") == OK, F.col("_amount")),
            "error_message": error_message(F.col("status")),
        }
    )
    if strict:
        scored = scored.withColumn(
            "status",
            F.when(
                F.col("error_message").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected request: "), F.col("status"))),
            ).otherwise(F.col("status")),
        )
    original = [name for name in requests.columns if name not in ("segment_value", "voucher_amount", "status")]
    return scored.select(*original, "segment_value", "voucher_amount", "status", "error_message")


def response_text(status: Column, amount: Column) -> Column:
    """The service's JSON response body for OK and NOT_AVAILABLE; NULL for rejections."""
    priced = F.to_json(
        F.struct(F.lit(200).alias("statusCode"), F.struct(amount.alias("voucher amount")).alias("body"))
    )
    missing = F.to_json(
        F.struct(F.lit(200).alias("statusCode"), F.struct(F.lit("Not available").alias("voucher amount")).alias("body"))
    )
    return F.when(status == OK, priced).when(status == NOT_AVAILABLE, missing)


def passes_every_check(as_of: Column, countries: Sequence[str] = ALLOWED_COUNTRIES) -> Column:
    """True when a request passes all six checks; each order time is parsed once.

    Spark pushes a filter below the projections that parse the times and
    inlines them into the condition, where each check would parse the text
    again. Binding both parsed times in one higher-order function keeps it to
    one parse per text. The three date checks reduce to ``first <= last <=
    as_of``, which is false whenever either time is unreadable.
    """
    times = F.array(F.struct(request_time(F.col("first_order_ts")).alias("first"),
                             request_time(F.col("last_order_ts")).alias("last")))
    dates_ok = F.exists(times, lambda t: (t["first"] <= t["last"]) & (t["last"] <= as_of))
    checks = check_columns(as_of, countries, last=F.lit(None).cast("timestamp"), first=F.lit(None).cast("timestamp"))
    others = checks["fields_present"] & checks["country_valid"] & checks["segment_valid"]
    return others & F.coalesce(dates_ok, F.lit(False))


def request_labels(requests: DataFrame, as_of: Column, countries: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """For requests passing every check: elapsed days and the labels of both dimensions."""
    return with_parsed_times(requests.where(passes_every_check(as_of, countries)), as_of).select(
        "request_id",
        F.col("_elapsed").alias("elapsed_days"),
        REQUEST_RECENCY.label(F.col("_elapsed")).alias("recency_label"),
        REQUEST_FREQUENCY.label(F.col("total_orders")).alias("frequency_label"),
    )


def release_impact(answered: DataFrame, new_model: DataFrame) -> DataFrame:
    """What a new model changes for requests already answered (``OK`` or ``NOT_AVAILABLE``), per segment.

    The answer depends on the segment alone, so requests are counted first, and the few
    counts are compared with the new model's amounts.
    """
    segment = ["country_code", "segment_name", "segment_value"]
    counted = answered.groupBy(*segment).agg(
        F.count(F.lit(1)).alias("requests"), F.max("voucher_amount").alias("_before")
    )
    offers = pricing_rows(new_model).select(*segment[:2], F.col("_label").alias("segment_value"), F.col("_amount").alias("_after"))
    before, after = F.col("_before"), F.col("_after")

    def requests(condition: Column) -> Column:
        return F.when(condition, F.col("requests")).otherwise(0)

    return counted.join(offers, segment, "left").select(
        *segment,
        "requests",
        requests(before.isNull() & after.isNotNull()).alias("gained"),
        requests(before.isNotNull() & after.isNull()).alias("lost"),
        requests(before != after).alias("changed"),
        requests(before.eqNullSafe(after)).alias("unchanged"),
        (F.coalesce(before, F.lit(0.0)) * F.col("requests")).alias("amount_before"),
        (F.coalesce(after, F.lit(0.0)) * F.col("requests")).alias("amount_after"),
    )


def label_grid(
    spark_frame: DataFrame,
    countries: Sequence[str] = ALLOWED_COUNTRIES,
    recency: Scheme = REQUEST_RECENCY,
    frequency: Scheme = REQUEST_FREQUENCY,
) -> DataFrame:
    """Every allowed country with every label a request can get (a fixed, small grid)."""
    spark = spark_frame.sparkSession
    labels = [(RECENCY_SEGMENT, label) for label in recency.labels] + [
        (FREQUENT_SEGMENT, label) for label in frequency.labels
    ]
    rows = [(country, name, label) for country in countries for name, label in labels]
    return spark.createDataFrame(rows, "country_code string, segment_name string, segment_value string")


def label_coverage(model_rows: DataFrame, countries: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Whether each allowed country's model can price each request label, and the amount."""
    stored = pricing_rows(model_rows, countries).select(
        "country_code", "segment_name", F.col("_label").alias("segment_value"), F.col("_amount").alias("voucher_amount")
    )
    return (
        label_grid(model_rows, countries)
        .join(F.broadcast(stored), ["country_code", "segment_name", "segment_value"], "left")
        .select(
            "country_code",
            "segment_name",
            "segment_value",
            F.col("voucher_amount").isNotNull().alias("has_amount"),
            "voucher_amount",
        )
    )
