"""One function per corpus job over a folder of tables: ``(spark, folder) -> DataFrame``.

Each applies an operator of this package, with production parameters, to every row of its table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.decontamination import benchmark_leaks
from offerlake.llm.exact_duplicates import exact_duplicates
from offerlake.llm.language_model import score_texts
from offerlake.llm.line_duplicates import drop_shared_lines
from offerlake.llm.near_duplicates import near_duplicates
from offerlake.llm.packing import pack_documents
from offerlake.llm.personal_data import BASE_KINDS, personal_data
from offerlake.llm.quality import quality_scores
from offerlake.llm.sharding import shard_by_bytes
from offerlake.llm.toxicity import toxicity_scores
from offerlake.llm.url_filter import judge_urls
from offerlake.llm.whitening import whiten
from offerlake.sources.tables import read_table

#: Hosts and paths that a crawl may or may not use, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Words whose presence in a text labelled toxic makes it an insult, or contempt.
INSULTS = ("idiot", "moron", "loser", "clown", "scum", "trash")
CONTEMPT = ("stupid", "pathetic", "worthless", "disgusting")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", *columns)


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays of its group of equal texts, and the group's size."""
    return exact_duplicates(_documents(spark, folder, "text")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("text_hash")).alias("text_sha256")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    return shard_by_bytes(_documents(spark, folder, "text"), shards=16).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_content(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, folder, "text"), tokenizer_content()).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact forms, and all spans."""
    found = personal_data(_documents(spark, folder, "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    base = of(*BASE_KINDS)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by its words, its page and both, and whether it is good enough to keep."""
    scored = quality_scores(_documents(spark, folder, "text", "source", "lang"), read_table(spark, folder, "labels"))
    return scored.select("document.doc_id", "words", "page", "quality", (F.col("quality") >= 0.5).alias("kept"))


def toxicity_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxic labels with two narrower categories, taken from the words of the labelled texts."""

    def has(words: tuple[str, ...]) -> Column:
        return F.coalesce(F.col("text").rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int"), F.lit(0))

    flags = documents.select("doc_id", has(INSULTS).alias("insult"), has(CONTEMPT).alias("contempt"))
    toxic = F.col("toxic")
    return flags.join(labels.select("doc_id", "toxic").dropna(), "doc_id").select(
        "doc_id", (toxic * F.col("insult")).alias("insult"), (toxic * F.col("contempt")).alias("contempt"), "toxic"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is an insult, shows contempt or is toxic at all."""
    documents = _documents(spark, folder, "text")
    labels = toxicity_labels(documents, read_table(spark, folder, "labels"))
    scored = toxicity_scores(documents, labels, ["insult", "contempt", "toxic"])
    return scored.select(
        F.col("id").alias("doc_id"),
        F.col("scores.insult").alias("insult_score"),
        F.col("scores.contempt").alias("contempt_score"),
        F.col("scores.toxic").alias("toxic_score"),
        (F.col("scores.toxic") >= 0.5).alias("toxic"),
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, also with other numbers and names."""
    found = benchmark_leaks(_documents(spark, folder, "text"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "windows", "changed")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest doc_id."""
    found = near_duplicates(_documents(spark, folder, "text"))
    return found.select(F.col("id").alias("doc_id"), "class_id", F.col("first").alias("kept"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's url, and by which rule."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listed)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses to the shared-line filter, and the hash of what it keeps."""
    cleaned = drop_shared_lines(_documents(spark, folder, "text"))
    return cleaned.select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model trained on six sevenths of them, dealt by id."""
    documents = _documents(spark, folder, "text")
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(documents, training=remainder != 2).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest components of all distinct ones, scaled to variance one."""
    return whiten(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
