"""Preparing the voucher history: typed values, fills, day gap and segment labels.

``prepare_history`` is a single projection, so Spark fuses it with the scan
and with whatever aggregate follows; filters on ``country_code`` are pushed
to the Parquet reader because the column passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from offerlake.functions import parsing
from offerlake.functions.bands import HISTORY_FREQUENCY, HISTORY_RECENCY, Scheme
from offerlake.sources.history import require_columns

PREPARED_COLUMNS = (
    "timestamp",
    "country_code",
    "event_timestamp",
    "last_order_ts",
    "first_order_ts",
    "total_orders",
    "voucher_amount",
    "days_since_last_order",
    "recency_segment",
    "frequent_segment",
)


# The schema of prepared rows.
PREPARED_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("country_code", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("last_order_ts", TimestampType()),
        StructField("first_order_ts", TimestampType()),
        StructField("total_orders", DoubleType()),
        StructField("voucher_amount", DoubleType()),
        StructField("days_since_last_order", DoubleType()),
        StructField("recency_segment", StringType()),
        StructField("frequent_segment", StringType()),
    ]
)


def filter_countries(raw: DataFrame, countries: Iterable[str] | None) -> DataFrame:
    """Keep rows whose ``country_code`` text equals one of ``countries`` exactly.

    ``None`` keeps every row. The filter is on the raw column, so it reaches
    the Parquet scan (and prunes ``country_code`` partitions when present).
    """
    if countries is None:
        return raw
    wanted = list(countries)
    return raw.where(F.col("country_code").isin(wanted))


def typed_history(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed history values (all prepared columns but the labels), plus the ``keep`` columns.

    Each time text is read once into a helper column by a first projection;
    the range check, the written date and the day gap read that column. Spark
    does not merge a costly expression that is used several times back into
    its users, so every text is parsed once per row.
    """
    require_columns(raw)
    types = {field.name: field.dataType for field in raw.schema.fields}
    stamp_is_text = isinstance(types["timestamp"], StringType)
    read = raw.select(
        *keep,
        F.col("timestamp").cast("string").alias("timestamp"),
        F.col("country_code").cast("string").alias("country_code"),
        parsing.history_time_read(F.col("timestamp"), types["timestamp"]).alias("_event_read"),
        parsing.history_time_read(F.col("last_order_ts"), types["last_order_ts"]).alias("_last_read"),
        parsing.history_time(F.col("first_order_ts"), types["first_order_ts"]).alias("first_order_ts"),
        parsing.order_count(F.col("total_orders"), types["total_orders"]).alias("total_orders"),
        parsing.amount(F.col("voucher_amount"), types["voucher_amount"]).alias("voucher_amount"),
    )
    event_ts = parsing.within_time_range(F.col("_event_read"))
    last_ts = parsing.within_time_range(F.col("_last_read"))
    if stamp_is_text:
        written = parsing.written_date_of(F.col("timestamp"), event_ts.isNotNull())
    else:
        written = event_ts.cast("date")
    return read.select(
        *keep,
        "timestamp",
        "country_code",
        event_ts.alias("event_timestamp"),
        last_ts.alias("last_order_ts"),
        "first_order_ts",
        "total_orders",
        "voucher_amount",
        parsing.calendar_days_between(last_ts.cast("date"), written).alias("days_since_last_order"),
    )


def prepare_history(
    raw: DataFrame,
    countries: Iterable[str] | None = None,
    recency: Scheme = HISTORY_RECENCY,
    frequency: Scheme = HISTORY_FREQUENCY,
) -> DataFrame:
    """One prepared row per raw history row; no row is dropped or de-duplicated.

    * ``event_timestamp`` / ``last_order_ts``: the text read as a UTC time, NULL when unreadable.
    * ``total_orders`` / ``voucher_amount``: doubles; missing, unreadable or NaN become 0.0.
    * ``days_since_last_order``: calendar days from the UTC date of the last order
      to the date written in the event text (its offset is not applied).
    * ``recency_segment`` / ``frequent_segment``: labels from the two schemes, never NULL.
    """
    typed = typed_history(filter_countries(raw, countries))
    return with_segments(typed, recency, frequency).select(*PREPARED_COLUMNS)


def with_segments(
    typed: DataFrame, recency: Scheme = HISTORY_RECENCY, frequency: Scheme = HISTORY_FREQUENCY
) -> DataFrame:
    """Add ``recency_segment`` and ``frequent_segment`` labels to typed history rows."""
    return typed.withColumns(
        {
            "recency_segment": recency.label(F.col("days_since_last_order")),
            "frequent_segment": frequency.label(F.col("total_orders")),
        }
    )
