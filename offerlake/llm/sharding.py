"""Dealing documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours.
Keys drawn in proportion to their size give the boundaries of many narrow
ranges. A range with far more bytes or rows than others, as one very common text
makes it, is subdivided. The ranges then go to the shards, largest first, each to the
shard with the fewest bytes so far.
"""

from __future__ import annotations

import heapq
import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.common import saved

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 32
#: Keys have 52 bits, which percentiles return exactly.
KEY_SHIFT = 12


def _longs(values: list[int]) -> Column:
    """A constant array, which Spark folds into a single literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _range_of(key: Column, starts: list[int]) -> Column:
    """Index of the range that holds the key: the last of the sorted ``starts`` that is not above it."""
    halvings = [1 << bit for bit in reversed(range(max(len(starts) - 1, 1).bit_length()))]
    return F.transform(
        F.array(_longs(starts)),
        lambda bounds: F.aggregate(
            F.array(*map(F.lit, halvings)),
            F.lit(0),
            lambda low, step: F.when(F.coalesce(F.get(bounds, low + step) <= key, F.lit(False)), low + step).otherwise(low),
        ),
    )[0]


def subdivisions(held: list[tuple[int, int]], total: int, n_rows: int, ranges: int) -> list[int]:
    """Into how many pieces to divide each range, given the bytes and rows that it holds.

    On average no piece has more than twice a range's even share of either.
    """
    return [math.ceil(max(size / total, count / n_rows) * ranges / 2) or 1 for size, count in held]


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document a shard from 0 to ``shards - 1`` and a slot in it.

    A document's size is its text in UTF-8 bytes plus one; a null text has size 1.
    Equal texts share a shard unless together they exceed a shard's share of
    all bytes. Returns one row per input row: ``id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, 2 ... within the shard). Repeated rows get
    slots of their own. An empty table gives an empty result.

    The plan that reaches the driver has at most a few hundred ranges a shard, however
    many documents there are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), KEY_SHIFT).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total, n_rows = (value or 1 for value in rows.agg(F.sum("size"), F.count("*")).first())
    ranges = shards * RANGES_PER_SHARD
    share = total / shards

    # A row is drawn once for every time its size takes it past the next random threshold.
    draws = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    chance = F.pmod(F.xxhash64("row", "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.select("key", F.floor(draws + chance).cast("int").alias("times")).where("times > 0")
    sample = sample.select("key", F.explode(F.sequence(F.lit(1), "times")))
    quantiles = [i / ranges for i in range(1, ranges)]
    drawn = sample.agg(F.percentile("key", F.array(*map(F.lit, quantiles)))).first()[0] or []
    splitters = [int(value) for value in drawn]
    # A key that fills several quantiles gets a range of its own.
    starts = sorted({0, *splitters, *(a + 1 for a, b in pairwise(splitters) if a == b)})
    rows = rows.withColumn("range", _range_of(F.col("key"), starts))

    held = {i: (size, count) for i, size, count in rows.groupBy("range").agg(F.sum("size"), F.count("*")).collect()}
    held = [held.get(i, (0, 0)) for i in range(len(starts))]
    parts = subdivisions(held, total, n_rows, ranges)
    first = list(accumulate(parts, initial=0))[:-1]
    part = F.pmod(F.xxhash64("row", "id"), F.get(_longs(parts), F.col("range")))
    rows = rows.withColumn("piece", (F.get(_longs(first), F.col("range")) + part).cast("int"))

    pieces = {piece: (size, count) for piece, size, count in rows.groupBy("piece").agg(F.sum("size"), F.count("*")).collect()}
    units = []
    for i, count in enumerate(parts):
        own = [piece for piece in range(first[i], first[i] + count) if piece in pieces]
        units += [[piece] for piece in own] if held[i][0] > share else [own]
    shard_of, slots_before = _spread(units, pieces, shards, sum(parts))

    order = Window.partitionBy("piece").orderBy("key", "row")
    return rows.select(
        "id",
        "size",
        "text_crc32",
        F.get(_longs(shard_of), F.col("piece")).cast("int").alias("shard"),
        (F.get(_longs(slots_before), F.col("piece")) + F.row_number().over(order) - 1).alias("slot"),
    )


def _spread(units: list[list[int]], pieces: dict[int, tuple[int, int]], shards: int, n: int) -> tuple[list[int], list[int]]:
    """For each of ``n`` pieces its shard and how many rows precede it there; a unit's pieces stay together."""
    shard_of, slots_before = [0] * n, [0] * n
    filled, rows_in = [(0, shard) for shard in range(shards)], [0] * shards
    bytes_of = {id(unit): sum(pieces[piece][0] for piece in unit) for unit in units}
    for unit in sorted(units, key=lambda unit: (-bytes_of[id(unit)], unit)):
        size, shard = heapq.heappop(filled)
        for piece in unit:
            shard_of[piece], slots_before[piece] = shard, rows_in[shard]
            rows_in[shard] += pieces[piece][1]
        heapq.heappush(filled, (size + bytes_of[id(unit)], shard))
    return shard_of, slots_before
