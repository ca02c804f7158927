"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last one returns their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.decontamination import without_benchmark_leaks
from offerlake.llm.line_duplicates import drop_shared_lines
from offerlake.llm.near_duplicates import without_near_duplicates
from offerlake.llm.packing import pack_documents
from offerlake.llm.quality import quality_scores
from offerlake.llm.queries import tokenizer_content
from offerlake.session import fresh_location
from offerlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifiers find more likely good than bad."""
    return quality_scores(docs, read_table(spark, folder, "labels")).where("quality >= 0.5").select("document.*")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    cleaned = drop_shared_lines(docs)
    return cleaned.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_content()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("line_duplicates", drop_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
