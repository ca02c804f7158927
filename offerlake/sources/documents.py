"""Offer documents: one JSON object per country, dimension -> label -> amount.

Documents arrive in three forms:

* a table with one row per country and the document as JSON text
  (``country_code``, ``document``, ...), read by :func:`document_rows`;
* files written by the model job (:func:`write_documents`), one JSON line per
  country under a folder per country, read by :func:`read_documents`;
* one JSON file per country named ``<country>_customer_segment_data.json``,
  read by :func:`read_document_files`.

All are turned into model rows ``country_code, segment_name, segment_value,
voucher_amount``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from offerlake.functions.bands import FREQUENT_SEGMENT, RECENCY_SEGMENT, SEGMENT_NAMES

DOCUMENT_SCHEMA = StructType(
    [
        # Amounts are read as text first, so that one that is no number costs only itself.
        StructField(FREQUENT_SEGMENT, MapType(StringType(), StringType())),
        StructField(RECENCY_SEGMENT, MapType(StringType(), StringType())),
    ]
)

STORED_ROW_COLUMNS = ("country_code", "segment_name", "segment_value", "voucher_amount")

# Partition folders use a key derived from the country text: the text itself
# when it is a short, non-empty value not starting with `~`, otherwise `~`
# followed by its SHA-256. Empty texts and texts too long for a folder name
# thus stay apart, and the exact country text is kept inside each document.
PARTITION_COLUMN = "country_key"
MAX_KEY_BYTES = 100


def country_key(country: Column) -> Column:
    """Folder-safe partition key for a country text; NULL stays NULL."""
    plain = (F.octet_length(country) >= 1) & (F.octet_length(country) <= MAX_KEY_BYTES) & ~country.startswith("~")
    return F.when(country.isNull(), F.lit(None).cast("string")).when(plain, country).otherwise(
        F.concat(F.lit("~"), F.sha2(country, 256))
    )


def document_rows(documents: DataFrame, document_column: str = "document") -> DataFrame:
    """Explode stored JSON documents into one row per country, dimension and label.

    Keys other than the two dimensions are ignored; a missing dimension gives no
    rows for it. Countries are taken as stored.
    """
    parsed = documents.select("country_code", F.from_json(F.col(document_column), DOCUMENT_SCHEMA).alias("_doc"))
    return _explode_dimensions(parsed.select("country_code", *[F.col(f"_doc.{name}").alias(name) for name in SEGMENT_NAMES]))


def _explode_dimensions(maps: DataFrame) -> DataFrame:
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("segment_name"), F.col(name).alias("labels"))
            for name in (FREQUENT_SEGMENT, RECENCY_SEGMENT)
        ]
    )
    per_dimension = maps.select("country_code", F.inline(entries))
    entries = F.map_entries("labels")
    # Of a label that is given twice, the last amount counts.
    last = F.filter(
        entries,
        lambda entry, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == entry["key"]),
    )
    return per_dimension.select("country_code", "segment_name", F.inline(last).alias("segment_value", "amount")).select(
        "country_code", "segment_name", "segment_value", F.col("amount").try_cast("double").alias("voucher_amount")
    )


def read_document_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of stored documents (Parquet) and explode it into model rows."""
    return document_rows(spark.read.parquet(path))


def write_documents(documents: DataFrame, path: str, run_id: str | None = None) -> None:
    """Write one JSON document per country, replacing only the countries present.

    ``documents`` has ``country_code`` and the two dimension maps. Each country
    gets a folder ``country_key=<key>`` holding one JSON line with the exact
    country text and both maps. Dynamic partition overwrite replaces the
    folders of the countries in ``documents`` and leaves all others as they were.
    A ``run_id`` is written into each document, so that a run can tell its own.
    """
    (
        documents.withColumns({"run_id": F.lit(run_id), PARTITION_COLUMN: country_key(F.col("country_code"))})
        .repartition(PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .json(path)
    )


WRITTEN_DOCUMENT_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField(FREQUENT_SEGMENT, MapType(StringType(), DoubleType())),
        StructField(RECENCY_SEGMENT, MapType(StringType(), DoubleType())),
        StructField("run_id", StringType()),
        StructField(PARTITION_COLUMN, StringType()),
    ]
)


def read_documents(
    spark: SparkSession, path: str, countries: Iterable[str] | None = None, run_id: str | None = None
) -> DataFrame:
    """Read documents written by :func:`write_documents`; optionally only some countries, or one run's.

    Selecting countries prunes partition folders by their key and then keeps
    the exact country texts. A country written without either dimension has no document any more.
    """
    docs = spark.read.schema(WRITTEN_DOCUMENT_SCHEMA).json(path)
    if countries is not None:
        wanted = list(countries)
        keys = [country_key(F.lit(name)) for name in wanted]
        docs = docs.where(F.col(PARTITION_COLUMN).isin(*keys) & F.col("country_code").isin(wanted))
    if run_id is not None:
        docs = docs.where(F.col("run_id") == run_id)
    return docs.select("country_code", FREQUENT_SEGMENT, RECENCY_SEGMENT).dropna("all", subset=list(SEGMENT_NAMES))


def read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Model rows from stored documents in any layout that this module reads or writes.

    ``path`` is a folder written by :func:`write_documents`, one with a JSON file per
    country, or a Parquet table with the JSON text in ``document``.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(hadoop_path)]
    if any(name.startswith(f"{PARTITION_COLUMN}=") for name in names):
        return written_document_rows(spark, path)
    if any(name.endswith(DOCUMENT_FILE_SUFFIX) for name in names):
        return read_document_files(spark, path)
    return read_document_table(spark, path)


def written_document_rows(spark: SparkSession, path: str) -> DataFrame:
    """Model rows from documents written by :func:`write_documents`."""
    return _explode_dimensions(read_documents(spark, path))


# Documents kept as one JSON file per country, named `<country>_customer_segment_data.json`.
DOCUMENT_FILE_SUFFIX = "_customer_segment_data.json"


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows from a folder of per-country document files, the country taken from each file name.

    Each file holds one JSON object (possibly spread over several lines);
    files not ending in the document suffix are ignored.
    """
    docs = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .option("multiLine", "true")
        .option("pathGlobFilter", f"*{DOCUMENT_FILE_SUFFIX}")
        .json(folder)
    )
    pattern = "^(.*)" + DOCUMENT_FILE_SUFFIX.replace(".", r"\.") + "$"
    named = docs.select(
        F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).alias("country_code"), *SEGMENT_NAMES
    )
    return _explode_dimensions(named)
