"""The tree of all beginnings that conversations share.

A node stands for a distinct sequence of first turns. Most conversations soon differ from all
others, so most nodes have one member. A count-min sketch over digests of all beginnings
proves this for nearly all of them, and their rows are finished where they are. Only
beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.common import join_spread, row_fingerprint, saved
from offerlake.llm.screening import CELLS_PER_KEY, screen
from offerlake.session import fresh_location

KEY, PARENT = ["node_a", "node_b"], ["parent_a", "parent_b"]


def _beginnings(turns: DataFrame, parts: int) -> DataFrame:
    """A row per turn with two 64-bit digests of the turns up to it, and of those before it.

    The digest joins hashes of (turn, position) by exclusive or, so a window of any length adds it up in passing.
    """
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "turn_a", "turn_b")
    placed = turns.withColumns({"depth": F.row_number().over(order), "last": F.lead("conversation").over(order).isNull()})
    own = {"own_a": F.xxhash64("turn_a", "turn_b", "depth"), "own_b": F.xxhash64(F.lit(1), "turn_b", "turn_a", "depth")}
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    digests = {node: F.bit_xor(own).over(so_far) for node, own in zip(KEY, own, strict=True)}
    first = F.first("own_a").over(so_far)
    return placed.withColumns(own).withColumns({**digests, "part": F.pmod(first, F.lit(parts).cast("long"))}).select(
        "conversation", "depth", "last", "words", "part", *KEY,
        F.col("node_a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("node_b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
    )


def id_digests(members: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the SHA-256 (hexadecimal) of its members' ids in ascending order, joined by commas.

    Ids are read in order and forgotten, so a key may have any number of them.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            found = []
            for key, rows in batch.groupby(keys, sort=False)["conversation"]:
                text = ",".join(map(str, rows)).encode()
                if key == current:
                    state.update(b"," + text)
                    continue
                if state:
                    found.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(text)
            yield pd.DataFrame(found, columns=[*keys, "ends_sha256"])
        if state:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*keys, "ends_sha256"])

    schema = ", ".join(f"{k} long" for k in keys) + ", ends_sha256 string"
    return members.select(*keys, "conversation").repartition(*keys).sortWithinPartitions(*keys, "conversation").mapInPandas(digest, schema)


def _no_members() -> Column:
    return F.sha2(F.lit(""), 256)


def _part_of_trie(rows: DataFrame, count: int, most_cells: int, root: int) -> DataFrame:
    """All nodes below the root for conversations that share no first turn with those of other parts."""
    suspect, flags = screen(rows.select(F.col("node_a").alias("key")), count, most_cells)
    below_root = F.col("depth") == 1
    screened = saved(rows.withColumns({"suspect": suspect("node_a"), "parent_suspect": ~below_root & suspect("parent_a")}))
    flags.destroy()

    suspects = screened.where("suspect")
    grouped = saved(
        suspects.groupBy(*KEY).agg(
            F.first("depth").alias("depth"), F.min("conversation").alias("conversation"), F.count("*").alias("n_convs"),
            F.bool_and("last").alias("last"), F.first("words").alias("words"), *(F.first(c).alias(c) for c in PARENT),
        )
    )
    shared = grouped.where("n_convs > 1")

    # Nodes whose parent may be shared look it up; all others have one member, and so do their parents.
    plain = ["conversation", "depth", "last", "n_convs", *KEY, *PARENT]
    alone = screened.where("not suspect").withColumn("n_convs", F.lit(1).cast("long"))
    parents = shared.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT, strict=True)), F.col("conversation").alias("parent"))
    searching = alone.where("parent_suspect").select(*plain).unionByName(grouped.where(~below_root).select(*plain))
    placed = saved(join_spread(searching, parents, PARENT, "left"))
    own_parent = F.when(below_root, root).otherwise(F.col("conversation"))
    settled = alone.where("not parent_suspect").unionByName(grouped.where(below_root), allowMissingColumns=True).select(*plain, own_parent.alias("parent"))
    nodes = settled.unionByName(placed.withColumn("parent", F.coalesce("parent", "conversation")))

    # A node with one member below a shared one is the head of a tail, which has one leaf.
    heads = placed.where("n_convs = 1 and parent is not null")
    children = shared.where(~below_root).select(*PARENT).unionByName(heads.select(*PARENT)).groupBy(*PARENT).agg(F.count("*").alias("n_children"))

    # Leaves and savings go up along the smallest member of their node, whose beginnings are all nodes above.
    amounts = shared.select("conversation", "depth", F.col("last").cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    tails = heads.select("conversation", (F.col("depth") - 1).alias("depth"), F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    deeper = Window.partitionBy("conversation").orderBy(F.desc("depth"))
    climbed = (
        suspects.select("conversation", "depth", *KEY)
        .unionByName(amounts.unionByName(tails), allowMissingColumns=True)
        .withColumns({c: F.sum(c).over(deeper) for c in ("leaves", "saved")})
        .where("node_a is not null")
        .groupBy(*KEY)
        .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    ends = id_digests(suspects.where("last").join(shared.select(*KEY), KEY, "left_semi"), KEY)
    several = (
        shared.select(*KEY)
        .join(children.withColumnsRenamed(dict(zip(PARENT, KEY, strict=True))), KEY, "left")
        .join(climbed, KEY, "left")
        .join(ends, KEY, "left")
        .fillna(0, ["n_children"])
        .withColumn("ends_sha256", F.coalesce("ends_sha256", _no_members()))
    )
    one = nodes.where("n_convs = 1").withColumns(
        {
            "n_children": (~F.col("last")).cast("long"),
            "n_leaves": F.lit(1).cast("long"),
            "saved_tokens": F.lit(0).cast("long"),
            "ends_sha256": F.when(F.col("last"), F.sha2(F.col("conversation").cast("string"), 256)).otherwise(_no_members()),
        }
    )
    return saved(one.unionByName(nodes.where("n_convs > 1").join(several, KEY)).drop(*KEY, *PARENT, "last"))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    most_cells: int = 1 << 29,
) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has a row per turn, in the order of ``turn_col`` (null first; turns of equal number are put
    in an order that depends on their content alone). Null roles and texts are empty, and repeated rows are turns of their
    own. ``conversations`` may list ids that have no turns; these end at the root. Turns without an id are left out.
    An empty table gives an empty result. Ids are whole numbers.

    Columns: ``conv_id`` (the smallest member) and ``depth``, which name the node; ``parent_conv_id``
    (null for the root); ``n_convs``; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_tokens``, the words in all last texts from here down that needn't be processed again for the other members;
    ``ends_sha256``, a digest of the members that end here.

    The sketch has eight bits a turn, and at most ``most_cells`` (64 MB) are ever broadcast. Larger
    tables are split by the conversations' first turns and screened one part after the other.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turn_a, turn_b = row_fingerprint(role, text)
    hashed = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), turn_a.alias("turn_a"), turn_b.alias("turn_b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ids = hashed.select("conversation").distinct()
    silent = hashed.select("conversation").limit(0)
    if conversations is not None:
        silent = saved(conversations.select(F.col(id_col).alias("conversation")).dropna().distinct().join(ids, "conversation", "left_anti"))
    members = ids.unionByName(silent).agg(F.min("conversation").alias("conversation"), F.count("*").alias("n_convs")).first()

    turn_count, parts = hashed.count(), []
    if turn_count:
        path = fresh_location(spark, "beginnings")
        _beginnings(hashed, -(-turn_count * CELLS_PER_KEY // most_cells)).write.partitionBy("part").parquet(path)
        rows = spark.read.parquet(path)
        for part, count in rows.groupBy("part").count().orderBy("part").collect():
            parts.append(_part_of_trie(rows.where(F.col("part") == part).drop("part"), count, most_cells, members["conversation"]))

    sums = ["n_children", "n_leaves", "saved_tokens"]
    tops = [part.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first() for part in parts]
    totals = [sum(top[i] for top in tops) for i in range(len(sums))] if tops else [0, 1, 0]
    silent_ends = id_digests(silent.withColumn("node", F.lit(0).cast("long")), ["node"])
    nodes = silent_ends.agg(F.coalesce(F.max("ends_sha256"), _no_members()).alias("ends_sha256")).where(F.lit(members["n_convs"] > 0)).select(
        F.lit(members["conversation"]).cast("long").alias("conversation"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.lit(members["n_convs"]).cast("long").alias("n_convs"), *(F.lit(x).cast("long").alias(c) for c, x in zip(sums, totals, strict=True)), "ends_sha256",
    )
    for part in parts:
        nodes = nodes.unionByName(part)
    return nodes.select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("long"), F.col("parent").alias("parent_conv_id"), "n_convs", *sums, "ends_sha256"
    )
