"""Applying band schemes stored as data (one row per band) to the history.

Users try their own segment boundaries by adding rows to a bands table
instead of changing code. The bands are applied with a join, not by reading
them into the driver:

1. the history is reduced to a histogram of (country, value kind, value),
   whose size depends on distinct values, not on events;
2. each histogram cell is joined on its value kind with the bands containing
   it, plus one catch-all `Unknown` candidate per scheme (so every scheme
   labels every cell);
3. per cell and scheme the containing band with the lowest priority wins;
4. the cells' events are summed per scheme, country and label.

The join fans out by the number of bands of a kind only, and the bands side is
small enough for Spark to broadcast by its own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENCY_KIND = "recency"
FREQUENCY_KIND = "frequency"

# Which prepared column a scheme reads, by the ending of the scheme's name.
KIND_VALUES = {RECENCY_KIND: "days_since_last_order", FREQUENCY_KIND: "total_orders"}


def scheme_kind(scheme: F.Column) -> F.Column:
    """`recency` for schemes named `...recency`, `frequency` for `...frequency`, else NULL."""
    return F.when(scheme.endswith(RECENCY_KIND), F.lit(RECENCY_KIND)).when(
        scheme.endswith(FREQUENCY_KIND), F.lit(FREQUENCY_KIND)
    )


def value_histogram(prepared: DataFrame) -> DataFrame:
    """Events per country, value kind and value (NULL values kept as their own cell)."""
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.col(column).cast("double").alias("value"))
        for kind, column in KIND_VALUES.items()
    ]
    return (
        prepared.select("country_code", F.inline(F.array(*kinds)))
        .groupBy("country_code", "kind", "value")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def band_candidates(bands: DataFrame, default_label: str = "Unknown") -> DataFrame:
    """Bands with their value kind, plus one lowest-precedence catch-all per scheme."""
    typed = bands.select(
        F.col("scheme"),
        scheme_kind(F.col("scheme")).alias("kind"),
        F.col("label"),
        F.col("lower").cast("double").alias("lower"),
        F.col("upper").cast("double").alias("upper"),
        F.col("lower_inclusive"),
        F.col("upper_inclusive"),
        F.col("priority").cast("bigint").alias("priority"),
        F.col("band_id").cast("bigint").alias("band_id"),
        F.lit(False).alias("catch_all"),
    ).where(F.col("kind").isNotNull())
    catch_all = typed.select("scheme", "kind").distinct().select(
        "scheme",
        "kind",
        F.lit(default_label).alias("label"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        F.lit(None).cast("boolean").alias("lower_inclusive"),
        F.lit(None).cast("boolean").alias("upper_inclusive"),
        F.lit(None).cast("bigint").alias("priority"),
        F.lit(None).cast("bigint").alias("band_id"),
        F.lit(True).alias("catch_all"),
    )
    return typed.unionByName(catch_all)


def banded_counts(prepared: DataFrame, bands: DataFrame, default_label: str = "Unknown") -> DataFrame:
    """Events per scheme, exact country and label under every scheme of ``bands``.

    A band contains a value above ``lower`` (or equal when ``lower_inclusive``)
    and below ``upper`` (or equal when ``upper_inclusive``); a NULL ``upper`` has
    no bound. The containing band with the lowest priority (then band id) wins;
    NULL values and values in no band get ``default_label``.
    """
    cells = value_histogram(prepared).alias("c")
    candidates = band_candidates(bands, default_label).alias("b")
    value = F.col("c.value")
    above = F.when(F.col("b.lower_inclusive"), value >= F.col("b.lower")).otherwise(value > F.col("b.lower"))
    below = F.col("b.upper").isNull() | F.when(F.col("b.upper_inclusive"), value <= F.col("b.upper")).otherwise(
        value < F.col("b.upper")
    )
    contains = F.col("b.catch_all") | (value.isNotNull() & ~F.isnan(value) & above & below)
    matched = cells.join(candidates, (F.col("c.kind") == F.col("b.kind")) & contains, "inner")
    # Catch-alls sort after every real band: (catch_all, priority, band_id) ascending.
    chosen = matched.groupBy(
        F.col("b.scheme").alias("scheme"),
        F.col("c.country_code").alias("country_code"),
        F.col("c.value").alias("value"),
        F.col("c.events").alias("events"),
    ).agg(
        F.min_by(
            F.col("b.label"), F.struct(F.col("b.catch_all"), F.col("b.priority"), F.col("b.band_id"))
        ).alias("label")
    )
    return chosen.groupBy("scheme", "country_code", "label").agg(F.sum("events").cast("bigint").alias("events"))
