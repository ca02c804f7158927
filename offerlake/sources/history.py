"""Voucher history input: one row per voucher issued, as exported, no key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_COLUMNS = (
    "timestamp",
    "country_code",
    "last_order_ts",
    "first_order_ts",
    "total_orders",
    "voucher_amount",
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the job needs."""


def require_columns(df: DataFrame, columns: tuple[str, ...] = HISTORY_COLUMNS) -> DataFrame:
    """Check that ``columns`` exist (as text or already typed) and return ``df``.

    Only the schema is inspected, so this triggers no Spark job.
    """
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"history input lacks columns: {', '.join(missing)}")
    return df


def read_history(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a voucher history from Parquet at ``path`` and check its columns.

    ``path`` may be a file, a folder, or a folder partitioned by
    ``country_code``; filters on the country prune partitions in that case.
    ``options`` are passed to the reader (for example object-store settings).
    """
    return require_columns(spark.read.options(**options).parquet(path))
