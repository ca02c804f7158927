"""The offer model: the most often issued amount per country, dimension and label.

Plan shape: one scan of the history, an unpivot of the two label columns
(an ``Expand`` inside the scan stage), a partial count per
``(country, dimension, label, amount)`` before the shuffle, a final count, and
a top-1 window that Spark turns into a ``WindowGroupLimit``. The shuffled data
is bounded by countries x labels x distinct amounts, not by the number of
events, so a hot country or label costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.bands import FREQUENT_SEGMENT, RECENCY_SEGMENT, SEGMENT_NAMES
from offerlake.operators.prepare import prepare_history, typed_history, with_segments
from offerlake.sources.history import HISTORY_COLUMNS

SEGMENT_KEY = ("country_code", "segment_name", "segment_value")
MODEL_COLUMNS = (*SEGMENT_KEY, "voucher_amount", "rec_counts")


def long_labels(prepared: DataFrame, keep: tuple[str, ...] = ("voucher_amount",)) -> DataFrame:
    """Unpivot the two label columns into ``segment_name`` / ``segment_value`` rows.

    Rows with a NULL country are dropped, as the model has no such country.
    Each event yields one row per dimension.
    """
    return (
        prepared.where(F.col("country_code").isNotNull())
        .select("country_code", *keep, *SEGMENT_NAMES)
        .unpivot(["country_code", *keep], list(SEGMENT_NAMES), "segment_name", "segment_value")
    )


def amount_counts(prepared: DataFrame) -> DataFrame:
    """Events per country, dimension, label and prepared amount (``rec_counts``)."""
    return (
        long_labels(prepared)
        .groupBy(*SEGMENT_KEY, "voucher_amount")
        .agg(F.count(F.lit(1)).alias("rec_counts"))
        .select(*MODEL_COLUMNS)
    )


def amount_order() -> list:
    """Ranking order inside a segment: more events first, then the lower amount."""
    return [F.col("rec_counts").desc(), F.col("voucher_amount").asc()]


def rank_amounts(counts: DataFrame, group: tuple[str, ...], rank_column: str = "amount_rank") -> DataFrame:
    """Number amounts 1, 2, ... within each ``group`` in :func:`amount_order`."""
    window = Window.partitionBy(*group).orderBy(*amount_order())
    return counts.withColumn(rank_column, F.row_number().over(window))


def top_amounts(counts: DataFrame, group: tuple[str, ...] = SEGMENT_KEY) -> DataFrame:
    """The first amount of each group; ties go to the lowest amount."""
    return rank_amounts(counts, group, "_rank").where(F.col("_rank") == 1).drop("_rank")


def build_model(prepared: DataFrame) -> DataFrame:
    """The offer model over prepared history: one row per country, dimension and label."""
    return top_amounts(amount_counts(prepared)).select(*MODEL_COLUMNS)


def dimension_ranking(prepared: DataFrame, dimension: str) -> DataFrame:
    """Ranking of amounts within each country and label of one dimension.

    Columns: ``country_code, <dimension>, voucher_amount, rec_counts,
    rownum_<dimension>``. Rank 1 rows are that dimension's model rows.
    """
    if dimension not in (RECENCY_SEGMENT, FREQUENT_SEGMENT):
        raise ValueError(f"unknown dimension {dimension!r}")
    counts = (
        prepared.where(F.col("country_code").isNotNull())
        .groupBy("country_code", dimension, "voucher_amount")
        .agg(F.count(F.lit(1)).alias("rec_counts"))
    )
    rank_column = f"rownum_{dimension}"
    return rank_amounts(counts, ("country_code", dimension), rank_column).select(
        "country_code", dimension, "voucher_amount", "rec_counts", rank_column
    )


def ranking_report(counts: DataFrame) -> DataFrame:
    """Amount counts numbered in report order within each country and dimension.

    Order: label descending as text (so `Unknown` leads and `90-120` precedes
    `180+`), then count descending, then amount ascending.
    """
    window = Window.partitionBy("country_code", "segment_name").orderBy(
        F.col("segment_value").desc(), F.col("rec_counts").desc(), F.col("voucher_amount").asc()
    )
    return counts.withColumn("report_position", F.row_number().over(window))


def segment_ties(counts: DataFrame) -> DataFrame:
    """Segments whose largest count is shared by two or more amounts."""
    by_segment = Window.partitionBy(*SEGMENT_KEY)
    leaders = counts.withColumn("_top", F.max("rec_counts").over(by_segment)).where(
        F.col("rec_counts") == F.col("_top")
    )
    return (
        leaders.groupBy(*SEGMENT_KEY)
        .agg(
            F.max("rec_counts").alias("rec_counts"),
            F.sort_array(F.collect_list("voucher_amount")).alias("tied_amounts"),
        )
        .where(F.size("tied_amounts") >= 2)
    )


def winner_share(counts: DataFrame) -> DataFrame:
    """Per segment: the winner, its share of the segment's events and the runner-up."""
    ranked = rank_amounts(counts, SEGMENT_KEY, "_rank").withColumn(
        "_events", F.sum("rec_counts").over(Window.partitionBy(*SEGMENT_KEY))
    )
    first, second = F.col("_rank") == 1, F.col("_rank") == 2
    return (
        ranked.where(F.col("_rank") <= 2)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.max(F.when(first, F.col("voucher_amount"))).alias("voucher_amount"),
            F.max(F.when(first, F.col("rec_counts"))).alias("rec_counts"),
            F.max("_events").cast("bigint").alias("segment_events"),
            F.max(F.when(second, F.col("voucher_amount"))).alias("runner_up_amount"),
            F.max(F.when(second, F.col("rec_counts"))).alias("runner_up_counts"),
        )
        .withColumn("share", F.col("rec_counts") / F.col("segment_events"))
        .select(
            *SEGMENT_KEY,
            "voucher_amount",
            "rec_counts",
            "segment_events",
            "share",
            "runner_up_amount",
            "runner_up_counts",
        )
    )


def model_row_counts(counts: DataFrame) -> DataFrame:
    """Events per country and dimension, and the number of labels each dimension holds."""
    return counts.groupBy("country_code", "segment_name").agg(
        F.sum("rec_counts").cast("bigint").alias("events"),
        F.count_distinct("segment_value").cast("bigint").alias("labels"),
    )


def model_json_lines(model: DataFrame) -> DataFrame:
    """One compact JSON object per model row, ready for a key-value store."""
    payload = F.to_json(
        F.struct(
            F.col("country_code"),
            F.col("segment_name"),
            F.col("segment_value"),
            F.col("voucher_amount"),
            F.col("rec_counts"),
        )
    )
    return model.select(*SEGMENT_KEY, payload.alias("json"))


def model_documents(model: DataFrame) -> DataFrame:
    """Fold model rows into one document per country: dimension -> label -> amount.

    Both maps are built in one aggregate; the entries of each map are sorted by
    label so the document is the same however the input was partitioned.
    """

    def dimension_map(name: str):
        entries = F.collect_list(
            F.when(F.col("segment_name") == name, F.struct(F.col("segment_value"), F.col("voucher_amount")))
        )
        return F.map_from_entries(F.sort_array(entries)).alias(name)

    return model.groupBy("country_code").agg(dimension_map(FREQUENT_SEGMENT), dimension_map(RECENCY_SEGMENT))


def _event_month() -> Column:
    return F.trunc(F.col("event_timestamp").cast("date"), "month")


def _monthly_counts(prepared: DataFrame, staging: str | None) -> DataFrame:
    """Dated events per segment, amount and month (``_added``), kept in the folder ``staging`` if given."""
    dated = prepared.where(F.col("event_timestamp").isNotNull()).withColumn("_month", _event_month())
    monthly = (
        long_labels(dated, keep=("voucher_amount", "_month"))
        .groupBy(*SEGMENT_KEY, "voucher_amount", "_month")
        .agg(F.count(F.lit(1)).alias("_added"))
    )
    if staging is None:
        return monthly
    monthly.write.mode("errorifexists").parquet(staging)
    return prepared.sparkSession.read.parquet(staging)


def _winners_by_month(monthly: DataFrame) -> DataFrame:
    """For each segment and month with events, the total and negated amount (``_best``) that lead at its end."""
    so_far = Window.partitionBy(*SEGMENT_KEY, "voucher_amount").orderBy("_month")
    totals = monthly.withColumn("_total", F.sum("_added").over(so_far))
    # Totals never fall, so the best of all totals up to a month belongs to that month's winner.
    best = totals.groupBy(*SEGMENT_KEY, "_month").agg(
        F.max(F.struct("_total", (-F.col("voucher_amount")).alias("_negative"))).alias("_best")
    )
    months = Window.partitionBy(*SEGMENT_KEY).orderBy("_month")
    return best.withColumn("_best", F.max("_best").over(months))


def monthly_backfill(prepared: DataFrame, staging: str | None = None) -> DataFrame:
    """The model as it stood at the end of every month, from the first to the last event month.

    Rather than rebuilding the model once per month, events are counted once
    per (segment, amount, month) and added up along the months that have
    events. Each segment's winner so far then holds until the next such month.

    With ``staging`` (a new folder in shared storage), the monthly counts are
    written there once and everything after reads that small table. Only the
    last month is looked up in the history again, which reads one column.
    """
    winners = _winners_by_month(_monthly_counts(prepared, staging))
    last_month = prepared.select(F.max(_event_month())).scalar()
    months = Window.partitionBy(*SEGMENT_KEY).orderBy("_month")
    until = F.coalesce(F.add_months(F.lead("_month").over(months), -1), last_month)
    return winners.withColumn("_until", until).select(
        *SEGMENT_KEY, "_best", F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_in")
    ).select(
        F.date_format("_in", "yyyy-MM").alias("model_month"),
        *SEGMENT_KEY,
        (-F.col("_best._negative")).alias("voucher_amount"),
        F.col("_best._total").alias("rec_counts"),
    )


def offer_backtest(prepared: DataFrame, staging: str | None = None) -> DataFrame:
    """Per event month, country and dimension: events, those with an offer, and those whose amount it hit.

    An event's offer comes from the model as it stood before the event's month, which
    is the one after the latest earlier month in which the segment had events. Only monthly
    counts are compared. ``staging`` works as in :func:`monthly_backfill`.
    """
    monthly = _monthly_counts(prepared, staging)
    months = Window.partitionBy(*SEGMENT_KEY).orderBy("_month")
    offers = _winners_by_month(monthly).select(
        *SEGMENT_KEY, "_month", (-F.lag("_best").over(months)["_negative"]).alias("_offer")
    )
    compared = monthly.join(offers, [*SEGMENT_KEY, "_month"])

    def events(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_added")).otherwise(0))

    return (
        compared.groupBy(F.date_format("_month", "yyyy-MM").alias("event_month"), "country_code", "segment_name")
        .agg(
            F.sum("_added").alias("events"),
            events(F.col("_offer").isNotNull()).alias("offered"),
            events(F.col("_offer") == F.col("voucher_amount")).alias("hits"),
        )
        .withColumn("hit_rate", F.try_divide("hits", "offered"))
    )


def model_drift(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare built and stored model rows: `same`, `changed`, `added` or `removed`.

    A full outer join on the exact segment key; both sides are bounded by
    countries x labels, so the join is small whatever the history size.
    """
    b = built.select(*SEGMENT_KEY, F.col("voucher_amount").alias("built_amount"))
    s = stored.select(*SEGMENT_KEY, F.col("voucher_amount").alias("stored_amount"), F.lit(True).alias("_stored"))
    b = b.withColumn("_built", F.lit(True))
    joined = s.join(b, list(SEGMENT_KEY), "full_outer")
    change = (
        F.when(F.col("_stored") & F.col("_built") & (F.col("stored_amount") == F.col("built_amount")), F.lit("same"))
        .when(F.col("_stored") & F.col("_built"), F.lit("changed"))
        .when(F.col("_built"), F.lit("added"))
        .otherwise(F.lit("removed"))
    )
    return joined.select(*SEGMENT_KEY, "stored_amount", "built_amount", change.alias("change"))


def withdrawn_counts(raw: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Amount counts of the history (``rec_counts``), and how many of them the withdrawn records take away (``removed``).

    Every withdrawn record takes out one exact copy of itself, as long as there is one. Only records
    on the list are prepared again; everything else is a difference of counts.
    """
    columns = list(HISTORY_COLUMNS)
    copies = raw.select(*columns, F.lit(1).alias("copies"), F.lit(0).alias("listed"))
    both = copies.unionByName(withdrawn.select(*columns, F.lit(0).alias("copies"), F.lit(1).alias("listed")))
    matched = both.groupBy(*columns).agg(F.least(F.sum("copies"), F.sum("listed")).alias("removed")).where("removed > 0")
    removed = long_labels(with_segments(typed_history(matched, keep=("removed",))), keep=("voucher_amount", "removed"))
    removed = removed.groupBy(*SEGMENT_KEY, "voucher_amount").agg(F.sum("removed").alias("removed"))
    return amount_counts(prepare_history(raw)).join(removed, [*SEGMENT_KEY, "voucher_amount"], "left").fillna(0, ["removed"])


def model_changes(counts: DataFrame) -> DataFrame:
    """The offer model before and after a withdrawal, side by side, from :func:`withdrawn_counts`."""

    def model(counts: DataFrame, side: str) -> DataFrame:
        return top_amounts(counts).select(*SEGMENT_KEY, F.col("voucher_amount").alias(f"amount_{side}"), F.col("rec_counts").alias(f"counts_{side}"))

    before = model(counts.select(*MODEL_COLUMNS), "before")
    return before.join(model(remaining_counts(counts), "after"), list(SEGMENT_KEY), "left")


def remaining_counts(counts: DataFrame) -> DataFrame:
    """The amount counts that a withdrawal leaves."""
    return counts.withColumn("rec_counts", F.col("rec_counts") - F.col("removed")).where("rec_counts > 0").select(*MODEL_COLUMNS)
