"""Removing lines that many documents share, such as menus, notices and footers.

Lines are exploded and hashed, documents are counted per hash, and the lines of
frequent hashes are cut out of every document, the rest staying in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_few, row_fingerprint, saved

WHITE_SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer ASCII white space stripped, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents contain.

    Returns one row per input row with the columns ``document`` (the whole input
    row as a struct, so its names can't clash), ``text`` (what is left),
    ``n_lines`` and ``n_dropped``. Lines end at a line feed. Keys shorter than
    ``min_length`` code points never count as shared, so blank lines stay. A null
    or empty text is one empty line, and a null text stays null. A document that
    loses all its lines keeps the empty text. Rows that repeat both id and text
    count as one document. An empty table gives an empty result.
    """
    first, second = row_fingerprint(F.col(id_col), F.col(text_col))
    texts = docs.select(
        F.struct("*").alias("document"), F.col(text_col).alias("text"), first.alias("row_a"), second.alias("row_b")
    )
    key = line_key(F.col("line"))
    key_a, key_b = row_fingerprint(F.col("key"))
    lines = saved(
        texts.select("row_a", "row_b", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("row_a", "row_b", "position", key.alias("key"))
        .where(F.length("key") >= max(min_length, 1))
        .select("row_a", "row_b", "position", key_a.alias("key_a"), key_b.alias("key_b"))
    )
    shared = (
        lines.select("key_a", "key_b", "row_a", "row_b")
        .distinct()
        .groupBy("key_a", "key_b")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("key_a", "key_b")
    )
    dropped = (
        join_few(lines, shared, ["key_a", "key_b"])
        .groupBy("row_a", "row_b")
        .agg(F.collect_set("position").alias("dropped"))
    )
    # array_except hashes its arguments, so a document with very many lines stays cheap.
    # The one-element array holds the split text, which is then split once, not once a line.
    kept = F.transform(
        F.array(F.split("text", "\n")),
        lambda split: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped")),
                lambda position: F.get(split, position),
            ),
            "\n",
        ),
    )[0]
    return texts.join(dropped, ["row_a", "row_b"], "left").select(
        "document",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
