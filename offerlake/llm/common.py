"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.session import checkpoint_root, fresh_location


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    Later jobs then start from files that survive a lost executor. Spark removes
    them with the DataFrame when ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Like ``saved``, as compressed Parquet files that stay: for large tables of which later jobs read some columns or parts."""
    path = fresh_location(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    # An empty table that is dealt into folders leaves no file to read a schema from.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_fingerprint(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes that together identify a row by these columns.

    Rows that agree in all of them get the same pair, nulls included, so results
    computed per pair can be joined back even where ids repeat or are missing.
    """
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


#: Beyond the so many most frequent keys, none has more than a thousandth of the rows.
FREQUENT_KEYS = 1000


def _dealt(rows: DataFrame, keys: list[str], parts: Column) -> DataFrame:
    """``rows`` with a ``_part`` from 0 to ``parts - 1``, taken from what is not in the key."""
    others = [c for c in rows.columns if c not in (*keys, "_parts")]
    return rows.withColumn("_part", F.pmod(F.xxhash64(*(others or keys)), parts.cast("long")))


def _repeated(keyed: DataFrame, parts: Column) -> DataFrame:
    """``keyed`` once for every ``_part``."""
    return keyed.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)))


def join_few(rows: DataFrame, keyed: DataFrame, keys: list[str], how: str = "inner", parts: int | Column = 32) -> DataFrame:
    """Equi-join ``rows`` with a far smaller ``keyed`` (one row per key), dealing every key over ``parts`` tasks.

    A key that a third of ``rows`` share would otherwise land in one task.
    All of ``keyed`` is repeated ``parts`` times, which may be a column of the key.
    """
    return _dealt(rows, keys, F.lit(parts)).join(_repeated(keyed, F.lit(parts)), [*keys, "_part"], how).drop("_part")


def join_spread(rows: DataFrame, keyed: DataFrame, keys: list[str], how: str = "inner", parts: int = 32) -> DataFrame:
    """Equi-join ``rows`` with a ``keyed`` of any size (one row per key), dealing only frequent keys over ``parts`` tasks.

    The most frequent keys are counted first and broadcast, at most ``FREQUENT_KEYS`` of
    them. Only their rows of ``keyed`` are repeated. ``rows`` must give the same keys
    whenever it is computed.
    """
    counted = rows.groupBy(*keys).count().where("count > 1")
    # The keys break ties, so both sides see the same list.
    frequent = F.broadcast(counted.orderBy(F.desc("count"), *keys).limit(FREQUENT_KEYS).select(*keys, F.lit(parts).alias("_parts")))
    own_parts = F.coalesce("_parts", F.lit(1))
    dealt = _dealt(rows.join(frequent, keys, "left"), keys, own_parts)
    copies = _repeated(keyed.join(frequent, keys, "left"), own_parts)
    return dealt.drop("_parts").join(copies.drop("_parts"), [*keys, "_part"], how).drop("_part")
