"""Grouping near-duplicate documents by consistent weighted sampling.

Documents are sets of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws shingles so that two documents draw the same one with the
probability of their weighted Jaccard similarity. Documents that agree in a whole band
of draws are compared exactly, and links of at least the wanted similarity are joined
into classes. Families of similar texts, which share bands without all being near each
other, are searched again by the shingles that are rare among them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_few, row_fingerprint, saved
from offerlake.llm.components import connected_components
from offerlake.llm.words import MULTIPLIER, chunks, flatten, hashes, windows

SHINGLE = 5
BANDS, DRAWS_PER_BAND = 20, 4
#: Documents per shingle are counted in so many cells (4 MB), whatever the size of the corpus.
COUNT_BITS = 20
PAGE = 1 << 14
#: Shingles share so many sets of random numbers, which are computed once. Among those with equal numbers the hash decides.
RANDOM_SETS = 1 << 16
#: A shingle that more texts of a family have is dealt over several tasks.
HOT_SHINGLE = 1000
#: So many nodes at most are broadcast, in some 16 MB.
BROADCAST_NODES = 1_000_000
#: A shingle that all documents have still weighs this much of one that is unique.
LEAST_IDF, IDF_LEVELS, FREQUENCY_LEVELS = 0.75, 5, 24


def shingles(words: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of several texts: hash, number of occurrences, and where each text's begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    codes, distinct, starts = flatten(words)
    hashed = hashes(distinct)[codes] if len(codes) else np.empty(0, dtype=np.uint64)
    sizes = np.diff(starts)
    text_of = np.repeat(np.arange(len(words)), sizes)
    keys = windows(hashed, SHINGLE)
    at = np.arange(len(keys))
    inside = text_of[at] == text_of[at + SHINGLE - 1] if len(keys) else np.empty(0, dtype=bool)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    alone = [windows(hashed[starts[i] : starts[i + 1]], int(sizes[i]))[0] for i in short]
    owners = np.concatenate([text_of[at][inside], short])
    keys = np.concatenate([keys[inside], np.array(alone, dtype=np.uint64)])
    order = np.lexsort((keys, owners))
    owners, keys = owners[order], keys[order]
    new = np.append(True, (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)]
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(keys)))
    return keys[first], times, np.searchsorted(owners[first], np.arange(len(words) + 1))


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, cells_of: Callable[[pd.DataFrame], Iterator[np.ndarray]]) -> tuple[np.ndarray, int]:
    """How often each cell of the count sketch occurs in ``texts``, and the number of texts.

    ``cells_of`` gives the cells of a batch of rows, one for each distinct shingle of a text.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, documents = np.zeros(1 << COUNT_BITS, dtype=np.int32), 0
        for batch in batches:
            documents += len(batch)
            for found in cells_of(batch):
                np.add.at(cells, found, 1)
        if documents:
            pages = cells.reshape(-1, PAGE)
            yield pd.DataFrame({"page": range(len(pages)), "counts": [page.tobytes() for page in pages], "documents": documents})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        documents: dict[int, int] = {}
        for batch in batches:
            for page, counts, n in batch.itertuples(index=False):
                total[page] = total.get(page, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
                documents[page] = documents.get(page, 0) + n
        for page, counts in total.items():
            yield pd.DataFrame({"page": [page], "counts": [counts.tobytes()], "documents": [documents[page]]})

    schema = "page int, counts binary, documents long"
    frequency, documents = np.zeros(1 << COUNT_BITS), 1
    for page, counts, n in texts.mapInPandas(count, schema).repartition("page").mapInPandas(add, schema).toLocalIterator():
        frequency[page * PAGE : (page + 1) * PAGE] = np.frombuffer(counts, dtype=np.int64)
        documents = max(documents, n)
    return frequency, documents


def idf_levels(texts: DataFrame) -> np.ndarray:
    """For every cell of the count sketch, the level of its shingles' inverse document frequency.

    All documents are counted. A cell's count is reduced by what rare shingles add to
    every cell, which leaves the frequent ones standing out in a corpus of any size.
    """
    frequency, documents = shingle_counts(
        texts.select("text"), lambda batch: (_cell(shingles(words)[0]) for _, words in chunks(batch["text"]))
    )
    noise = np.median(frequency)
    frequency = np.clip(frequency - noise - 4 * np.sqrt(noise), 1, documents)
    idf = np.log((documents + 1) / frequency) / np.log(documents + 1)
    return np.round(np.clip(idf, 0, 1) * (IDF_LEVELS - 1)).astype(np.uint8)


def level_weights() -> np.ndarray:
    """The weight that each level of inverse document frequency gives a shingle."""
    return np.linspace(LEAST_IDF, 1, IDF_LEVELS)


def sampling_table() -> np.ndarray:
    """For each weight and set of random numbers, the value by which a shingle competes to be drawn.

    Values agree between weights exactly when sampling would draw the same (shingle, step)
    pair, so the smallest value and the shingle's hash identify what was drawn. Values are unsigned integers in the
    order of the numbers that they stand for. Occurrences count in steps of a half power of two.
    """
    random = np.random.default_rng(7)
    r, c = random.gamma(2, 1, RANDOM_SETS), random.gamma(2, 1, RANDOM_SETS)
    beta = random.random(RANDOM_SETS)
    weights = np.outer(2 ** (np.arange(FREQUENCY_LEVELS) / 2), level_weights()).ravel()
    step = np.floor(np.log(weights)[:, None] / r + beta)
    bits = (np.log(c) - r * (step + 1 - beta)).astype(np.float32).ravel().view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


def band_keys(keys: np.ndarray, times: np.ndarray, starts: np.ndarray, levels: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each text with shingles, a hash of the draws of every band."""
    frequency = np.minimum(np.round(2 * np.log2(times)), FREQUENCY_LEVELS - 1).astype(np.int64)
    base = (frequency * IDF_LEVELS + levels[_cell(keys)]) * RANDOM_SETS
    odd = np.random.default_rng(11).integers(1, 1 << 62, BANDS * DRAWS_PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    first = starts[:-1][np.diff(starts) > 0]
    bands = np.zeros((len(first), BANDS), dtype=np.uint64)
    for draw, factor in enumerate(odd):
        hashed = keys * factor
        values = table[base + (hashed >> np.uint64(48)).astype(np.int64)].astype(np.uint64) << np.uint64(32)
        values |= (hashed >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
        drawn = np.minimum.reduceat(values, first)
        band = bands[:, draw // DRAWS_PER_BAND]
        band ^= drawn + np.uint64(draw)
        band *= MULTIPLIER
        band ^= band >> np.uint64(31)
    return bands.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray, levels: np.ndarray) -> float:
    """The larger of the weighted Jaccard similarity with and without document frequencies.

    Each array has the short hashes of a text's shingles, one for each occurrence. Within a large group
    of near copies the shared shingles are frequent, and only the plain weights show how much they share.
    """
    (keys_a, times_a), (keys_b, times_b) = (np.unique(x, return_counts=True) for x in (one, other))
    _, a, b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    idf_a, idf_b = (level_weights()[levels[keys >> (32 - COUNT_BITS)]] for keys in (keys_a, keys_b))
    best = 0.0
    for weights_a, weights_b in ((times_a, times_b), (times_a * idf_a, times_b * idf_b)):
        shared = np.minimum(weights_a[a], weights_b[b]).sum()
        best = max(best, shared / (weights_a.sum() + weights_b.sum() - shared))
    return best


def _sampled(texts: DataFrame, shared: Broadcast[np.ndarray]) -> DataFrame:
    """Each text's bands, and the short hashes of its shingles for the exact comparison."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = sampling_table()
        for batch in batches:
            for first, words in chunks(batch["text"]):
                keys, times, starts = shingles(words)
                filled = np.flatnonzero(np.diff(starts) > 0)
                if not len(filled):
                    continue
                packed = np.repeat(keys >> np.uint64(32), times).astype("<u4")
                ends = np.append(0, np.cumsum(times))[starts]
                rows = batch.iloc[first + filled]
                yield pd.DataFrame(
                    {
                        "text_a": rows["text_a"].to_numpy(),
                        "text_b": rows["text_b"].to_numpy(),
                        "bands": list(band_keys(keys, times, starts, shared.value, table)),
                        "shingles": [packed[ends[i] : ends[i + 1]].tobytes() for i in filled],
                    }
                )

    return texts.mapInPandas(sample, "text_a long, text_b long, bands array<long>, shingles binary")


def _short_cell(keys: np.ndarray) -> np.ndarray:
    return keys >> (32 - COUNT_BITS)


def rare_shingles(packed: np.ndarray, frequency: np.ndarray, threshold: float) -> tuple[float, np.ndarray]:
    """How common a text's shingles are on average, and the rarest of them that other texts have too.

    Two texts of similarity ``threshold`` overlap so much that these rarest shingles of both have one in common.
    """
    keys, times = np.unique(packed, return_counts=True)
    found = frequency[_short_cell(keys)]
    order = np.lexsort((keys, found))
    # Document frequencies can raise the similarity of texts that share less than the threshold.
    least = 1 / (1 + (1 / threshold - 1) / LEAST_IDF)
    may_differ = len(packed) - int(np.ceil(least * len(packed)))
    rarest = order[: np.searchsorted(np.cumsum(times[order]), may_differ + 1) + 1]
    return float(np.average(found, weights=times)), keys[rarest[found[rarest] > 1]]


def _pairs_in_families(family: DataFrame, threshold: float) -> DataFrame:
    """Pairs of similar texts (``node``, ``root``, ``shingles``) with different roots that may be near each other.

    Texts that share a rare shingle meet the one among them whose shingles are the most common. It is
    closest to what all were made from, so texts that are near each other by having few changes are mostly near it too.
    Others are near because one was made from the other, and they share shingles that few texts have.
    """
    frequency, _ = shingle_counts(
        family.select("shingles"), lambda batch: (_short_cell(np.unique(np.frombuffer(x, "<u4"))) for x in batch["shingles"])
    )
    shared = family.sparkSession.sparkContext.broadcast(frequency.astype(np.float32))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, root, packed in batch.itertuples(index=False):
                common, keys = rare_shingles(np.frombuffer(packed, "<u4"), shared.value, threshold)
                spread = np.where(shared.value[_short_cell(keys)] > HOT_SHINGLE, 32, 1)
                yield pd.DataFrame({"shingle": keys.astype(np.int64), "spread": spread, "common": common, "node": node, "root": root})

    schema = "shingle long, spread int, common double, node long, root long"
    members = family.select("node", "root", "shingles").mapInPandas(rare, schema)
    text = F.struct("common", "node", "root")
    centres = members.groupBy("shingle", "spread").agg(F.max(text).alias("centre"), F.count("*").alias("n")).where("n > 1")
    return (
        join_few(members, centres, ["shingle", "spread"], parts=F.col("spread"))
        .where("root != centre.root")
        .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
        .distinct()
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that represent their class of near-duplicates, with all their columns."""
    chosen = near_duplicates(docs, id_col, text_col).where("first").select("row_a", "row_b")
    row_a, row_b = row_fingerprint(F.col("document")[id_col], F.coalesce(F.col("document")[text_col], F.lit("")))
    marked = docs.select(F.struct("*").alias("document")).withColumns({"row_a": row_a, "row_b": row_b})
    # Rows that repeat both id and text have the same mark, and one of them is enough.
    return marked.join(chosen, ["row_a", "row_b"], "left_semi").dropDuplicates(["row_a", "row_b"]).select("document.*")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns one row per input row: ``id``, ``class_id`` (the smallest id of the
    class, which may be the row's own), ``first`` (whether the row represents its class;
    exactly one row does, also where ids repeat) and ``row_a``, ``row_b`` (a fingerprint of id and text). Equal texts always share a class. Null and
    empty texts are equal to each other; texts of fewer than five words are near only to equal word sequences.
    An empty table gives an empty result.

    Two texts of similarity ``threshold`` share a band with probability 0.9999. A
    band's documents are compared with its smallest and largest member, never all with all. Where that
    leaves members of a band unlinked, they are compared with the texts that share their rarest shingles.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    text_a, text_b = row_fingerprint(text)
    texts = docs.select(text.alias("text"), text_a.alias("text_a"), text_b.alias("text_b"))
    row_a, row_b = row_fingerprint(F.col(id_col), text)
    rows = docs.select(
        F.col(id_col).alias("id"), row_a.alias("row_a"), row_b.alias("row_b"), text_a.alias("text_a"), text_b.alias("text_b")
    ).withColumn("row", F.monotonically_increasing_id())
    levels = docs.sparkSession.sparkContext.broadcast(idf_levels(texts))
    sampled = saved(_sampled(texts, levels).withColumn("node", F.monotonically_increasing_id()))
    # One node for each distinct text.
    nodes = sampled.groupBy("text_a", "text_b").agg(F.min(F.struct("node", "bands")).alias("x")).select("text_a", "text_b", "x.*")
    nodes = saved(nodes)

    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    ends = members.groupBy("band", "key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), (F.count("*") > 2).alias("crowded")
    )
    met = saved(join_few(members, ends.where("low < high"), ["band", "key"]).select("node", "low", "high", "crowded").distinct())
    edges = (
        met.select("node", F.explode(F.array("low", "high")).alias("end"))
        .where("node != end")
        .select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b"))
        .distinct()
    )

    @F.pandas_udf("double")
    def compare(one: pd.Series, other: pd.Series) -> pd.Series:
        pairs = zip(one, other, strict=True)
        return pd.Series(
            [similarity(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), levels.value) for a, b in pairs], dtype=float
        )

    def near(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
        return saved(
            pairs.join(shingled.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(shingled.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b")
            .where(compare("one", "other") >= threshold)
            .select("a", "b")
        )

    shingled = sampled.select("node", "shingles")
    links = near(edges, shingled)
    roots = connected_components(links)
    # Bands whose members are not all linked yet may hide links between members other than the ends.
    crowd = join_few(met.where("crowded"), roots, ["node"], "left").withColumn("root", F.coalesce("root", "node"))
    unlinked = crowd.groupBy("low", "high").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    similar = saved(join_few(crowd, unlinked, ["low", "high"]).select("node", "root").distinct())
    n_similar = similar.count()
    if n_similar:
        own = F.broadcast(similar) if n_similar <= BROADCAST_NODES else similar
        family = saved(shingled.join(own, "node"))
        roots = connected_components(links.unionByName(near(_pairs_in_families(family, threshold), family)))
    found = nodes.select("text_a", "text_b", "node").join(roots, "node").select("text_a", "text_b", "root")
    # A text without near-duplicates is a class of its own, named by its fingerprint.
    alone = F.col("root").isNull()
    classed = saved(
        join_few(rows, found, ["text_a", "text_b"], "left").select(
            "id", "row", "row_a", "row_b", "root", *(F.when(alone, F.col(c)).otherwise(0).alias(c) for c in ("text_a", "text_b"))
        ).fillna(-1, ["root"])
    )
    first = classed.groupBy("root", "text_a", "text_b").agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("best"))
    return join_few(classed, first, ["root", "text_a", "text_b"]).select(
        "id", F.col("best.id").alias("class_id"), (F.col("row") == F.col("best.row")).alias("first"), "row_a", "row_b"
    )
