"""Profiles of the voucher history: volumes, anomalies and amount distributions.

Every profile is a grouped aggregate that Spark plans as a partial aggregate
before the shuffle and a final one after it, so hot countries or amounts are
combined map-side. Lists that grow with the number of events
(:func:`day_gaps_by_amount`) are built from the compact histogram
(:func:`day_gap_histogram`), whose size depends on distinct day gaps only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions import parsing
from offerlake.operators.prepare import PREPARED_COLUMNS, typed_history
from offerlake.sources.history import HISTORY_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def vouchers_by_country(raw: DataFrame) -> DataFrame:
    """Rows per exact ``country_code`` text, NULL as its own group."""
    return raw.groupBy("country_code").agg(_count().alias("vouchers"))


def events_before_first_order(prepared: DataFrame) -> DataFrame:
    """Per country: events before the first order, at or after it, and undetermined."""
    event, first = F.col("event_timestamp"), F.col("first_order_ts")
    return prepared.groupBy("country_code").agg(
        F.count_if(event < first).alias("before_first_order"),
        F.count_if(event >= first).alias("since_first_order"),
        F.count_if(event.isNull() | first.isNull()).alias("undetermined"),
    )


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw records occurring twice or more, with their number of ``copies``.

    Grouping compares text exactly and treats NULL as equal to NULL and NaN as
    equal to NaN.
    """
    return (
        raw.groupBy(*HISTORY_COLUMNS)
        .agg(_count().alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*HISTORY_COLUMNS, "copies")
    )


def history_quality(raw: DataFrame) -> DataFrame:
    """One data-quality line per country in a single pass over the history.

    The rows are first grouped by all six raw columns (the only shuffle that
    grows with the data, and the one exact repeat detection needs). Every flag
    depends on the raw values alone, so each distinct record is judged once and
    weighted by its number of copies; a record occurring ``n`` times adds
    ``n - 1`` repeated rows.
    """
    types = {field.name: field.dataType for field in raw.schema.fields}
    distinct = raw.groupBy(*HISTORY_COLUMNS).agg(_count().alias("_copies")).withColumns(
        {
            "missing_orders": parsing.missing_count(F.col("total_orders"), types["total_orders"]),
            "missing_amount": parsing.missing_amount(F.col("voucher_amount"), types["voucher_amount"]),
        }
    )
    typed = typed_history(distinct, keep=("_copies", "missing_orders", "missing_amount"))
    flags = {
        "bad_timestamp": F.col("event_timestamp").isNull(),
        "bad_last_order": F.col("last_order_ts").isNull(),
        "missing_orders": F.col("missing_orders"),
        "missing_amount": F.col("missing_amount"),
        "negative_gap": F.coalesce(F.col("days_since_last_order") < 0, F.lit(False)),
        "before_first_order": F.coalesce(F.col("event_timestamp") < F.col("first_order_ts"), F.lit(False)),
    }
    weighted = typed.select(
        "country_code",
        "_copies",
        *[F.when(flag, F.col("_copies")).otherwise(F.lit(0)).alias(name) for name, flag in flags.items()],
    )
    return weighted.groupBy("country_code").agg(
        F.sum("_copies").cast("bigint").alias("events"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"),
    )


def event_order_date_profile(prepared: DataFrame) -> DataFrame:
    """Events per country, UTC event date, UTC last-order date and day gap."""
    return prepared.groupBy(
        "country_code",
        F.to_date("event_timestamp").alias("event_date"),
        F.to_date("last_order_ts").alias("last_order_date"),
        "days_since_last_order",
    ).agg(_count().alias("rec_count"))


def event_month(timestamp: Column) -> Column:
    """Year and month of a UTC timestamp as `yyyy-MM`; NULL stays NULL."""
    return F.date_format(timestamp, "yyyy-MM")


def monthly_event_counts(prepared: DataFrame) -> DataFrame:
    """Events per country and calendar month of the event."""
    return prepared.groupBy("country_code", event_month(F.col("event_timestamp")).alias("event_month")).agg(
        _count().alias("rec_count")
    )


def distinct_positive_amounts(amounts: Column) -> Column:
    """Distinct amounts above 0 of an array, in descending order."""
    return F.sort_array(F.array_distinct(F.filter(amounts, lambda x: x > 0)), asc=False)


def amounts_by_day_gap(prepared: DataFrame) -> DataFrame:
    """Per country and day gap: events, largest amount and the distinct positive amounts.

    The set of amounts is kept per group during aggregation (bounded by the
    distinct amounts), never a list of events.
    """
    amount = F.col("voucher_amount")
    grouped = prepared.groupBy("country_code", "days_since_last_order").agg(
        _count().alias("count_recs"),
        F.max(amount).alias("max_voucher"),
        F.collect_set(F.when(amount > 0, amount)).alias("_amounts"),
    )
    return grouped.select(
        "country_code",
        "days_since_last_order",
        "count_recs",
        "max_voucher",
        distinct_positive_amounts(F.col("_amounts")).alias("unique_voucher_amounts"),
        F.size(distinct_positive_amounts(F.col("_amounts"))).alias("unique_voucher_amounts_len"),
    )


def amount_summary(prepared: DataFrame) -> DataFrame:
    """Per country and amount: events, the amount itself as maximum, and the largest order count."""
    return prepared.groupBy("country_code", "voucher_amount").agg(
        _count().alias("count_recs"),
        F.max("voucher_amount").alias("max_voucher"),
        F.max("total_orders").alias("max_order"),
    )


def day_gap_histogram(prepared: DataFrame, keep_null_gaps: bool = False) -> DataFrame:
    """Events per country, amount and day gap: the compact form of the gap lists.

    Rows with a NULL gap are left out unless ``keep_null_gaps``; the extra
    ``max_order`` column carries the largest order count of each cell.
    """
    source = prepared if keep_null_gaps else prepared.where(F.col("days_since_last_order").isNotNull())
    return source.groupBy("country_code", "voucher_amount", "days_since_last_order").agg(
        _count().alias("events"), F.max("total_orders").alias("max_order")
    )


def expand_gap_histogram(entries: Column) -> Column:
    """Turn an array of (gap, events) structs into the full descending gap list."""
    ordered = F.sort_array(entries, asc=False)
    return F.flatten(
        F.transform(ordered, lambda e: F.array_repeat(e["gap"].cast("int"), e["events"].cast("int")))
    )


def day_gaps_by_amount(prepared: DataFrame) -> DataFrame:
    """Per country and amount: every non-NULL day gap (one per event, descending), max orders, events.

    The aggregate collects one (gap, events) entry per distinct gap, not one per
    event; the per-event list is only expanded in the final projection.
    """
    cells = day_gap_histogram(prepared, keep_null_gaps=True)
    gap = F.col("days_since_last_order")
    grouped = cells.groupBy("country_code", "voucher_amount").agg(
        F.collect_list(F.when(gap.isNotNull(), F.struct(gap.alias("gap"), F.col("events").alias("events")))).alias(
            "_entries"
        ),
        F.max("max_order").alias("max_order"),
        F.sum("events").cast("bigint").alias("num_orders"),
    )
    return grouped.select(
        "country_code",
        "voucher_amount",
        expand_gap_histogram(F.col("_entries")).alias("days_since_last_order"),
        "max_order",
        "num_orders",
    )


def day_gap_quantiles(prepared: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of the day gap per country and amount.

    Computed exactly from the gap histogram: the q-quantile is the smallest gap
    whose cumulative count reaches ``q * gaps``. That is within any rank error
    and costs one small window over distinct gaps per group, so skewed groups
    are no more expensive than others.
    """
    group = ("country_code", "voucher_amount")
    gap = F.col("days_since_last_order")
    # NULL gaps stay in as zero-weight cells so that groups without any gap
    # still get a row (with NULL quantiles).
    cells = day_gap_histogram(prepared, keep_null_gaps=True).withColumn(
        "_weight", F.when(gap.isNotNull(), F.col("events")).otherwise(F.lit(0))
    )
    ordered = Window.partitionBy(*group).orderBy(gap.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = cells.withColumns(
        {
            "_cumulative": F.sum("_weight").over(ordered),
            "_gaps": F.sum("_weight").over(Window.partitionBy(*group)),
        }
    )
    names = [f"p{round(q * 100)}" for q in quantiles]

    def reached(q: float) -> Column:
        # The tolerance absorbs rounding of q * gaps when it is a whole number.
        target = F.lit(q) * F.col("_gaps") - F.lit(1e-9)
        return gap.isNotNull() & (F.col("_cumulative") >= target)

    return running.groupBy(*group).agg(
        F.max("_gaps").cast("bigint").alias("gaps"),
        *[F.min(F.when(reached(q), gap)).alias(name) for q, name in zip(quantiles, names)],
    )


def longest_gap_events(prepared: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` events with the largest day gap; ties broken on every other column.

    Spark plans this as a per-partition top-``n`` followed by one small merge.
    """
    order = [F.col("days_since_last_order").desc_nulls_last()] + [
        F.col(name).asc_nulls_first()
        for name in ("timestamp", "country_code", "last_order_ts", "first_order_ts", "total_orders", "voucher_amount")
    ]
    return prepared.orderBy(*order).limit(n).select(*PREPARED_COLUMNS)


def resembled_country(country: Column, allowed: tuple[str, ...]) -> Column:
    """The allowed country from which a text differs only by case, white space or accents, else NULL."""
    folded = F.collate(F.regexp_replace(country, r"[\s\u00a0]+", ""), "UNICODE_CI_AI")
    return F.coalesce(*(F.when(folded == F.collate(F.lit(name.replace(" ", "")), "UNICODE_CI_AI"), name) for name in allowed))


def country_variants(sources: dict[str, DataFrame], allowed: tuple[str, ...]) -> DataFrame:
    """Country texts that miss an allowed country only by their spelling.

    For each named source, one row per distinct ``country_code`` text that is not in
    ``allowed`` but resembles one of them (see :func:`resembled_country`), with
    the number of its ``rows``. Other countries, empty texts and NULL don't appear.
    """
    parts = [
        frame.where(~F.col("country_code").isin(list(allowed)))
        .groupBy("country_code")
        .agg(_count().alias("rows"))
        .select(
            F.lit(source).alias("source"),
            "country_code",
            resembled_country(F.col("country_code"), allowed).alias("resembles"),
            "rows",
        )
        .where(F.col("resembles").isNotNull())
        for source, frame in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def sorted_day_gaps(gaps: Column) -> Column:
    """A list of day gaps sorted descending, duplicates and negatives kept."""
    return F.sort_array(gaps, asc=False)
