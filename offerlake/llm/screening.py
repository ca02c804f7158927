"""A filter that tells which keys occur only once, built from any number of tasks.

Each key has one cell in every row of the filter. The smallest count in its cells is never
below the true one, as in any count-min sketch. What matters here is whether a cell was hit more than
once, so one bit a cell is kept, as in a Bloom filter. Tasks send the cells that they hit, two bytes
each, never whole tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.words import MULTIPLIER

ROWS = 2
PAGE = 1 << 16
#: Cells for each key, in all rows together.
CELLS_PER_KEY = 8
#: A task's cells are sorted and sent when it has so many.
BUFFER = 1 << 21


def cells_for(keys: int, most: int) -> int:
    """How many cells a sketch of so many keys gets: whole pages in each row, and at most ``most``."""
    pages = -(-min(keys * CELLS_PER_KEY, most) // (ROWS * PAGE))
    return max(1, pages) * ROWS * PAGE


def _cells(keys: np.ndarray, cells: int) -> list[np.ndarray]:
    mixed, span, found = keys.astype(np.int64).view(np.uint64), np.uint64(cells // ROWS), []
    for row in range(ROWS):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLIER
        found.append((mixed >> np.uint64(16)) % span + np.uint64(row) * span)
    return found


def repeated_cells(keys: DataFrame, cells: int) -> np.ndarray:
    """The cells that the column ``key`` hits at least twice, as packed bits."""

    def pages(found: np.ndarray) -> pd.DataFrame:
        distinct, hits = np.unique(found, return_counts=True)
        page = distinct >> np.uint64(16)
        starts = np.flatnonzero(np.append(True, page[1:] != page[:-1]))
        offsets, again = distinct.astype("<u2"), hits > 1
        parts = [(offsets[a:b], again[a:b]) for a, b in zip(starts, [*starts[1:], len(page)], strict=True)]
        return pd.DataFrame(
            {"page": page[starts].astype(np.int64), "once": [x[~y].tobytes() for x, y in parts], "again": [x[y].tobytes() for x, y in parts]}
        )

    def hit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting += _cells(batch["key"].to_numpy(), cells)
            if sum(map(len, waiting)) >= BUFFER:
                yield pages(np.concatenate(waiting))
                waiting = []
        if sum(map(len, waiting)):
            yield pages(np.concatenate(waiting))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(PAGE, dtype=np.int64)
        for once, again in zip(group["once"], group["again"], strict=True):
            counts[np.frombuffer(once, "<u2")] += 1
            counts[np.frombuffer(again, "<u2")] += 2
        return pd.DataFrame({"page": group["page"][:1], "bits": [np.packbits(counts > 1, bitorder="little").tobytes()]})

    flags = np.zeros(cells // 8, dtype=np.uint8)
    merged = keys.select("key").mapInPandas(hit, "page long, once binary, again binary").groupBy("page").applyInPandas(merge, "page long, bits binary")
    for page, bits in merged.toLocalIterator():
        flags[page * PAGE // 8 : (page + 1) * PAGE // 8] = np.frombuffer(bits, dtype=np.uint8)
    return flags


def may_repeat(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """For every key, false only if it is certain to occur once at most."""
    result = np.ones(len(keys), dtype=bool)
    for cells in _cells(keys, len(flags) * 8):
        result &= (flags[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return result


def screen(keys: DataFrame, count: int, most_cells: int):
    """A column function that is false for keys which are certain to occur only once in ``keys``, and its broadcast."""
    flags = keys.sparkSession.sparkContext.broadcast(repeated_cells(keys, cells_for(count, most_cells)))

    @F.pandas_udf("boolean")
    def suspect(key: pd.Series) -> pd.Series:
        return pd.Series(may_repeat(key.to_numpy(), flags.value))

    return suspect, flags
