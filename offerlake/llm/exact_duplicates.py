"""Exact deduplication that shuffles only rows whose text may occur more than once.

A first pass marks, in a Bloom filter, the cells that were hit more than once. A
second pass probes it: a text with a cell that was hit only once is unique and
passes straight through. Only the rest is shuffled and grouped by its full hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_spread, saved, written
from offerlake.llm.screening import CELLS_PER_KEY, screen


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_cells: int = 1 << 29) -> DataFrame:
    """For every document, which row of its group of equal texts stays.

    Returns one row per input row: ``id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_hash`` (SHA-256, binary). A null text
    counts as empty. Where the largest id repeats within a group, exactly one of its
    rows is kept; null ids sort below all others. An empty table gives an empty
    result.

    The filter has eight cells a row, and at most ``most_cells`` (64 MB) are ever broadcast. Larger tables are
    split by hash into parts, which are screened one after the other with a filter each.
    """
    hashed = docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("text_hash"))
    parts = max(1, -(-docs.count() * CELLS_PER_KEY // most_cells))
    keyed = hashed.withColumns({"key": F.xxhash64("text_hash"), "row": F.monotonically_increasing_id()})
    rows = written(keyed.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "text_hash"), F.lit(parts))), "text-hashes", "part")
    probed = []
    for part, count in rows.groupBy("part").count().orderBy("part").collect():
        own = rows.where(F.col("part") == part)
        suspect, flags = screen(own, count, most_cells)
        probed.append(saved(own.select("id", "text_hash", "row", suspect("key").alias("suspect"))))
        flags.destroy()
    found = reduce(DataFrame.unionByName, probed) if probed else rows.select("id", "text_hash", "row", F.lit(True).alias("suspect"))
    unique = found.where("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_hash"
    )
    suspects = found.where("suspect").select("id", "row", "text_hash")
    groups = suspects.groupBy("text_hash").agg(
        F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    grouped = join_spread(suspects, groups, ["text_hash"]).select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_hash"
    )
    return unique.unionByName(grouped)
