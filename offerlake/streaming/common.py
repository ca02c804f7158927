"""Shared pieces of the streaming jobs: file sources, batch-keyed outputs, snapshots.

Outputs written from ``foreachBatch`` go to one folder per micro-batch,
``<output>/batch_id=<n>``, written in overwrite mode. A batch that is replayed
after a failure (same id, same input) rewrites its own folder, so every batch
lands exactly once; the checkpoint records which batches are finished, so a
restart resumes after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Spark skips files that are older than the newest one by more than this; its own default is a week.
MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """A Parquet file stream over ``path``, which may be a folder or a single file.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each batch. Files
    that arrive late are read too, unless they are ``max_file_age`` older than the newest.
    """
    reader: DataStreamReader = (
        spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    try:
        hadoop_path, fs = _hadoop_path(spark, path)
        single_file = fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
    except Exception:
        # Without file-system access, a path ending in `.parquet` is taken as one file.
        single_file = path.rstrip("/").endswith(".parquet") and "/" in path
        if single_file:
            folder, name = path.rstrip("/").rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
    if single_file:
        reader = reader.option("pathGlobFilter", hadoop_path.getName())
        path = hadoop_path.getParent().toString()
    return reader.parquet(path)


def write_batch(batch: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing any earlier attempt of it.

    The marker of a finished write is asked for here, as readers rely on it and a session may leave it out.
    """
    writer = batch.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def finished_batches(spark: SparkSession, output: str) -> list[int]:
    """Ids of the finished batch folders under ``output`` (a metadata listing only).

    A folder counts once its write committed (``_SUCCESS`` is present).
    """
    try:
        hadoop_path, fs = _hadoop_path(spark, output)
    except Exception:
        return _batches_from_data(spark, output)
    markers = fs.globStatus(hadoop_path.suffix(f"/{BATCH_COLUMN}=*/_SUCCESS")) or []
    return sorted(int(marker.getPath().getParent().getName().split("=", 1)[1]) for marker in markers)


def _batches_from_data(spark: SparkSession, output: str) -> list[int]:
    """Batch ids found by reading the partition column, for sessions without file-system access."""
    try:
        rows = spark.read.parquet(output).select(BATCH_COLUMN).distinct().collect()
    except Exception:
        return []
    return sorted(int(row[0]) for row in rows)


def read_appended(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All finished batches of an append-style output, without the batch column."""
    batches = finished_batches(spark, output)
    if not batches:
        return spark.createDataFrame([], schema)
    # Batches finish in order, so only what follows the last finished one can be incomplete.
    table = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(output)
    return table.where(F.col(BATCH_COLUMN) <= batches[-1]).drop(BATCH_COLUMN)


def read_first(spark: SparkSession, output: str, schema: StructType, key: str, order: str) -> DataFrame:
    """Of all finished batches, the row with the smallest ``order`` for every ``key``; of equal ones that of the first batch."""
    batches = finished_batches(spark, output)
    if not batches:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(output)
    rows = table.where(F.col(BATCH_COLUMN) <= batches[-1]).select(key, F.struct(order, BATCH_COLUMN).alias("place"), F.struct(*schema.names).alias("row"))
    return rows.groupBy(key).agg(F.min_by("row", "place").alias("row")).select("row.*")


def read_latest_snapshot(
    spark: SparkSession, output: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """The newest complete snapshot of a snapshot-style output (one folder per batch).

    With ``before``, only batches with a smaller id count.
    """
    batches = [i for i in finished_batches(spark, output) if before is None or i < before]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batches[-1]}")
