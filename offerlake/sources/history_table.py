"""The prepared history as a table partitioned by country.

Partition folders are keyed by :func:`offerlake.sources.documents.country_key`
(the country text, or a digest for empty and very long texts), while the exact
``country_code`` stays a data column. Readers that select countries prune
folders by key and then match the exact text, so NULL, empty, long and variant
country texts all survive a write and read unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from offerlake.operators.prepare import PREPARED_COLUMNS
from offerlake.sources.documents import PARTITION_COLUMN, country_key


def with_country_key(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn(PARTITION_COLUMN, country_key(F.col("country_code")))


def write_history_by_country(prepared: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Write prepared rows partitioned by country, replacing only the countries present.

    Rows are dealt out by country first. Spark splits countries that are too large for
    one task and joins small ones, so each gets few files of a good size. Dynamic partition overwrite replaces the folders of countries in
    ``prepared`` and keeps all other folders.
    """
    keyed = with_country_key(prepared.select(*PREPARED_COLUMNS)).hint("rebalance", PARTITION_COLUMN)
    writer = keyed.write.mode("overwrite")
    writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.partitionBy(PARTITION_COLUMN).parquet(path)


def table_schema(prepared_schema: StructType) -> StructType:
    """Schema of the written table: the prepared columns plus the string partition key."""
    return StructType([*prepared_schema.fields, StructField(PARTITION_COLUMN, StringType())])


def read_history_by_country(
    spark: SparkSession, path: str, schema: StructType, countries: Iterable[str] | None = None
) -> DataFrame:
    """Read a table written by :func:`write_history_by_country`, optionally only some countries.

    ``schema`` is the prepared schema; giving it keeps the partition key a
    string for any country text.
    """
    table = spark.read.schema(table_schema(schema)).parquet(path)
    if countries is not None:
        wanted = list(countries)
        table = table.where(
            F.col(PARTITION_COLUMN).isin(*[country_key(F.lit(name)) for name in wanted])
            & F.col("country_code").isin(wanted)
        )
    return table.select(*PREPARED_COLUMNS)
