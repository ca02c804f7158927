"""Locating and reading the input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files). Readers take the folder as an
argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOUCHER_HISTORY = "voucher_history"
CUSTOMER_REQUESTS = "customer_requests"
REQUEST_PAYLOADS = "request_payloads"
SEGMENT_DOCUMENTS = "segment_documents"
SEGMENT_BANDS = "segment_bands"
DOCUMENT_ARCHIVE = "document_archive"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, **options: str) -> DataFrame:
    """Read table ``name`` from ``root`` with the Parquet reader.

    ``options`` go to the reader unchanged (for example object-store settings
    or ``mergeSchema``).
    """
    return spark.read.options(**options).parquet(table_path(root, name))
