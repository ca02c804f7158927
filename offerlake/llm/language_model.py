"""Scoring texts by a language model of word pairs that is spread over all workers.

The number of occurrences of each word pair is rounded to a level on a logarithmic scale, and
the pair is put into a Bloom filter once for every level up to its own. A count is found again by asking
for level after level until one is missing, and smoothed by absolute discounting towards the
words' own probabilities, which come from exact word counts.

The filter has pages. No worker ever needs all of them: runs of texts are coded once, their distinct pairs
and words are dealt to the pages that may hold them, and the levels found there are sent back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import written
from offerlake.llm.words import MULTIPLIER

#: The end of a text as a token; no word holds a space.
END = b" "
#: A pair or word is kept in the filter if it occurs so many times, whatever the size of the corpus.
LEAST_TIMES = 2
#: Each level stands for so many times the count of the one before it.
STEP = 1.5
BITS_PER_ENTRY, PROBES = 10, 4
#: What a count in the filter is of: a pair, a word, and for a first word its pairs in and outside the filter.
PAIR, WORD, INSIDE, OUTSIDE = range(4)
#: Marks exact word counts among what is sent back to texts.
EXACT = 4
#: Texts are handled in runs of about so many characters.
CHUNK_CHARACTERS = 1 << 21
#: A pair is named by 32 bits for its first word, 16 bits for both, and its range.
CONTEXT_BITS, PAIR_BITS = np.uint64(32), np.uint64(16)
LEAST_RANGES, MOST_RANGES, LEAST_PAGE_BITS = 512, 1 << 16, 512
#: The range stands above the 48 bits of a key.
RANGE_BITS = np.uint64(48)


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z lower-cased, and its end. Bytes are split at exactly the ASCII white space."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _chunks(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The tokens of runs of whole texts, with the position of the first."""
    start, size, found = 0, 0, []
    for i, text in enumerate(texts):
        found.append(tokens(text))
        size += len(text or "")
        if size >= CHUNK_CHARACTERS:
            yield start, found
            start, size, found = i + 1, 0, []
    if found:
        yield start, found


def _coded(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens as codes, the distinct tokens and their hashes, and for every token whether it begins a text."""
    codes, distinct = pd.factorize(np.array([word for text in texts for word in text], dtype=object))
    first = np.zeros(len(codes), dtype=bool)
    first[np.cumsum([0, *map(len, texts)])[:-1]] = True
    return codes, distinct, pd.util.hash_array(distinct, categorize=False), first


def _pairs(first: np.ndarray, second: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """A 48-bit key for each pair of hashed words, which starts with the first word's own bits, and the pair's range."""
    mixed = (first * MULTIPLIER ^ second) * MULTIPLIER
    return (first >> CONTEXT_BITS) << PAIR_BITS | mixed >> np.uint64(48), (mixed >> np.uint64(16) & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level, from 1, of each count of one or more."""
    return np.floor(np.log(np.maximum(counts, 1)) / np.log(STEP) + 1e-9).astype(np.int64) + 1


def counts_at(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for, and 0 for no level. The first level has most counts near its start."""
    return np.where(levels > 1, STEP ** (levels - 0.6), np.where(levels > 0, 1.0, 0.0))


class CountFilter:
    """A log-frequency Bloom filter in pages, each with room for its own entries.

    ``units`` are the least counts of each kind, which levels are relative to.
    """

    def __init__(self, pages: dict[int, bytes], number: int, units: dict[int, float]):
        sizes = np.array([len(pages.get(i, b"\0")) for i in range(number)], dtype=np.uint64)
        self.flags = np.frombuffer(b"".join(pages.get(i, b"\0") for i in range(number)), dtype=np.uint8)
        self.starts, self.sizes, self.units = (np.cumsum(sizes) - sizes) * np.uint64(8), sizes * np.uint64(8), units

    @staticmethod
    def _mixed(keys: np.ndarray, kinds: np.ndarray | int, levels: np.ndarray) -> np.ndarray:
        entry = levels.astype(np.uint64) * np.uint64(4) + np.asarray(kinds).astype(np.uint64)
        mixed = (keys ^ entry * np.uint64(0xD6E8FEB86659FD93)) * MULTIPLIER
        return mixed ^ mixed >> np.uint64(32)

    @staticmethod
    def page(keys: np.ndarray, kinds: np.ndarray | int, counts: np.ndarray) -> bytes:
        """A page that holds these keys. Counts are multiples of their kind's unit."""
        levels = levels_of(counts)
        row = np.repeat(np.arange(len(keys)), levels)
        level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        # Very small pages would often find what they don't hold.
        flags = np.zeros(max(-(-len(row) * BITS_PER_ENTRY // 8) * 8, LEAST_PAGE_BITS), dtype=bool)
        mixed = CountFilter._mixed(keys[row], np.broadcast_to(kinds, len(keys))[row], level)
        for _ in range(PROBES):
            mixed = mixed * MULTIPLIER + np.uint64(1)
            flags[(mixed >> np.uint64(24)) % np.uint64(len(flags))] = True
        return np.packbits(flags, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray, places: np.ndarray, kind: int) -> np.ndarray:
        """The levels of keys in their pages, found by asking for one after the other until one is missing."""
        levels = np.zeros(len(keys), dtype=np.int64)
        asked, starts, sizes = np.arange(len(keys)), self.starts[places], self.sizes[places]
        while len(asked):
            mixed = self._mixed(keys[asked], kind, levels[asked] + 1)
            for _ in range(PROBES):
                mixed = mixed * MULTIPLIER + np.uint64(1)
                cells = starts + (mixed >> np.uint64(24)) % sizes
                found = np.flatnonzero(self.flags[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1)
                asked, mixed, starts, sizes = asked[found], mixed[found], starts[found], sizes[found]
            levels[asked] += 1
        return levels

    def counts(self, keys: np.ndarray, places: np.ndarray, kind: int) -> np.ndarray:
        """The counts of keys in their pages."""
        return counts_at(self.levels(keys, places, kind)) * self.units[kind]


class FoundCounts:
    """What a filter's pages hold of some keys, named in ascending order, and asked for in the same way as the filter."""

    def __init__(self, names: np.ndarray, levels: dict[int, np.ndarray], number: int, units: dict[int, float]):
        self.names, self.levels, self.sizes, self.units = names, levels, range(number), units

    def counts(self, keys: np.ndarray, places: np.ndarray, kind: int) -> np.ndarray:
        return counts_at(self.levels[kind][np.searchsorted(self.names, _names(keys, places))]) * self.units[kind]


def _packed(values: bytes) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def coded_texts(texts: DataFrame) -> DataFrame:
    """Runs of about ``CHUNK_CHARACTERS``, each a row: its texts' ``ids``, ``held_out`` and ``sizes`` in tokens, and the tokens.

    These are ``codes`` into the run's distinct ``words``, which occur so many ``times`` in texts that aren't held out.
    All but the first two are packed.
    ``texts`` needs only the column ``text``.
    """
    others = {"id": F.lit(None).cast("long"), "held_out": F.lit(False)}
    rows = texts.select("text", *(F.col(c) if c in texts.columns else value.alias(c) for c, value in others.items()))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found in _chunks(batch.column("text").to_pandas()):
                codes, distinct, _, _ = _coded(found)
                sizes = np.array([len(text) for text in found])
                ids, held_out = (batch.column(c).slice(start, len(found)) for c in ("id", "held_out"))
                learned = np.repeat(~held_out.to_numpy(zero_copy_only=False).astype(bool), sizes)
                times = np.bincount(codes[learned], minlength=len(distinct))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, held_out)]
                packed = [pa.array([_packed(x)], pa.binary()) for x in (b"\n".join(distinct), *(x.astype("<i4").tobytes() for x in (times, sizes, codes)))]
                yield pa.RecordBatch.from_arrays([*lists, *packed], names=["ids", "held_out", "words", "times", "sizes", "codes"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"ids array<{kind}>, held_out array<boolean>, words binary, times binary, sizes binary, codes binary"
    return rows.mapInArrow(code, schema).withColumn("run", F.monotonically_increasing_id())


def _as_coded(texts: DataFrame) -> DataFrame:
    return texts if "codes" in texts.columns else coded_texts(texts)


def _words_of(run: Any) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a row of coded texts, and their hashes."""
    words = np.array(_unpacked(run.words).split(b"\n"), dtype=object)
    return words, pd.util.hash_array(words, categorize=False)


def _tokens_of(run: Any) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a row of coded texts: the tokens' codes, the distinct words' hashes, whether a token begins a text, and the texts' sizes."""
    codes, sizes = (np.frombuffer(_unpacked(x), "<i4").astype(np.int64) for x in (run.codes, run.sizes))
    first = np.zeros(len(codes), dtype=bool)
    first[np.cumsum(sizes) - sizes] = True
    return codes, _words_of(run)[1], first, sizes


def _names(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Keys with their ranges, which sort by range."""
    return keys | places.astype(np.uint64) << RANGE_BITS


def _pair_names(codes: np.ndarray, hashed: np.ndarray, first: np.ndarray, ranges: int) -> np.ndarray:
    """The name of each pair of neighbouring tokens of a text."""
    words, inner = hashed[codes], ~first[1:]
    return _names(*_pairs(words[:-1][inner], words[1:][inner], ranges))


def _word_names(hashed: np.ndarray, ranges: int) -> np.ndarray:
    """The distinct names of hashed words."""
    halves = np.unique(hashed >> CONTEXT_BITS)
    return np.sort(_names(halves, halves % np.uint64(ranges)))


def _dealt(run: int, names: np.ndarray, times: np.ndarray) -> pd.DataFrame:
    """Sorted names as a row for each range, with six bytes for a key and four for how often it occurs."""
    places = names >> RANGE_BITS
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])
    ends = [*starts[1:], len(names)]
    used = np.ascontiguousarray(names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    columns = {c: [x[a:b].tobytes() for a, b in zip(starts, ends, strict=False)] for c, x in (("keys", used), ("times", times.astype("<u4")))}
    return pd.DataFrame({"range": places[starts].astype(np.int64), "run": run, **columns})


def _keys_of(packed: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The keys of several rows, and where all but the first of these begin."""
    used = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, 6)
    keys = np.zeros((len(used), 8), dtype=np.uint8)
    keys[:, :6] = used
    return keys.view("<u8").ravel(), np.cumsum([len(x) // 6 for x in packed])[:-1]


def _by_range(hashed: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashed words by range, and their ranges in that order."""
    places = (hashed % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(places, kind="stable")
    return order, places[order]


def counted_words(texts: DataFrame, ranges: int) -> DataFrame:
    """All words, dealt by hash into so many ranges, and their ``occurrences`` in texts that aren't held out, ends of texts included.

    Each ``range`` also has these ``counts`` for the distinct words of each of the ``runs`` of coded texts.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                words, hashed = _words_of(run)
                order, places = _by_range(hashed, ranges)
                words, times = words[order], np.frombuffer(_unpacked(run.times), "<u4")[order]
                starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
                parts = list(zip(starts, [*starts[1:], len(places)], strict=True))
                yield pd.DataFrame(
                    {"range": places[starts], "run": run.run, "words": [b"\n".join(words[a:b]) for a, b in parts], "times": [times[a:b].tobytes() for a, b in parts]}
                )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        codes, distinct = pd.factorize(np.array(b"\n".join(group["words"]).split(b"\n"), dtype=object))
        total = np.bincount(codes, np.frombuffer(b"".join(group["times"]), "<u4")).astype("<i8")
        starts = np.cumsum([len(x) // 4 for x in group["times"]])[:-1]
        counts = [x.tobytes() for x in np.split(total[codes], starts)]
        return pd.DataFrame(
            {"range": group["range"][:1], "words": [list(distinct)], "occurrences": [total], "runs": [group["run"].to_numpy()], "counts": [counts]}
        )

    coded = _as_coded(texts).select("run", "words", "times")
    dealt = coded.mapInPandas(deal, "range long, run long, words binary, times binary")
    return dealt.groupBy("range").applyInPandas(
        add, "range long, words array<binary>, occurrences array<long>, runs array<long>, counts array<binary>"
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (bytes) of texts, or of what ``counted_words`` gave for them, occurs."""
    counted = texts if "counts" in texts.columns else counted_words(texts, LEAST_RANGES)
    each = counted.select(F.explode(F.arrays_zip("words", "occurrences")).alias("x"))
    return each.select(F.col("x.words").alias("word"), "x.occurrences").where("occurrences > 0")


def pair_pages(texts: DataFrame, ranges: int, least: int) -> DataFrame:
    """Pairs of neighbouring tokens, counted over all texts that aren't held out and dealt by hash into so many ranges.

    Each ``range`` has a filter ``page`` of its pairs that occur ``least`` times or more; for every first word of those
    (``contexts``, as half hashes) the number of such ``pairs`` and their ``occurrences``; and how many pairs occur ``once`` and ``twice``.
    It also has the ``levels`` that the page gives for the distinct pairs of each of the ``runs`` of coded texts, held-out ones included.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                codes, hashed, first, sizes = _tokens_of(run)
                learned = np.repeat(~np.asarray(run.held_out, dtype=bool), sizes)[1:][~first[1:]]
                names, place = np.unique(_pair_names(codes, hashed, first, ranges), return_inverse=True)
                if len(names):
                    yield _dealt(run.run, names, np.bincount(place, learned, minlength=len(names)))

    def add(group: pd.DataFrame) -> pd.DataFrame:
        keys, starts = _keys_of(group["keys"])
        keys, asked = np.unique(keys, return_inverse=True)
        times = np.bincount(asked, np.frombuffer(b"".join(group["times"]), "<u4"), minlength=len(keys)).astype(np.int64)
        often = times >= least
        kept, counts = keys[often], times[often]
        contexts, place = np.unique((kept >> PAIR_BITS).astype("<u4"), return_inverse=True)
        page = CountFilter.page(kept, PAIR, counts / least)
        levels = CountFilter({0: page}, 1, {}).levels(keys, np.zeros(len(keys), dtype=np.int64), PAIR).astype(np.uint8)
        return pd.DataFrame(
            {
                "range": group["range"][:1],
                "page": [page],
                "contexts": [contexts.tobytes()],
                "pairs": [np.bincount(place, minlength=len(contexts)).astype("<u4").tobytes()],
                "occurrences": [np.bincount(place, counts, minlength=len(contexts)).astype("<u8").tobytes()],
                "once": [(times == 1).sum()],
                "twice": [(times == 2).sum()],
                "runs": [group["run"].to_numpy()],
                "levels": [[x.tobytes() for x in np.split(levels[asked], starts)]],
            }
        )

    coded = _as_coded(texts).select("run", "held_out", "words", "sizes", "codes")
    return coded.mapInPandas(collect, "range long, run long, keys binary, times binary").groupBy("range").applyInPandas(
        add,
        "range long, page binary, contexts binary, pairs binary, occurrences binary, once long, twice long, runs array<long>, levels array<binary>",
    )


def word_pages(pages: DataFrame, words: DataFrame, ranges: int, discount: float, least: int) -> DataFrame:
    """A filter ``page`` for each ``range`` of words, and of what their pairs as a first word add up to.

    A kept pair counts ``discount`` less than it occurs. What a first word's kept pairs don't cover is
    left for all other words.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            halves, pairs, occurrences = (
                np.frombuffer(b"".join(batch[c]), kind).astype(np.int64) for c, kind in (("contexts", "<u4"), ("pairs", "<u4"), ("occurrences", "<u8"))
            )
            yield pd.DataFrame({"half": halves, "inside": occurrences - discount * pairs})

    @F.pandas_udf("long")
    def half(word: pd.Series) -> pd.Series:
        hashed = pd.util.hash_array(word.to_numpy(dtype=object), categorize=False)
        return pd.Series((hashed >> CONTEXT_BITS).astype(np.int64))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys, total, inside = group["half"].to_numpy().astype(np.uint64), group["total"].to_numpy(), group["inside"].to_numpy()
        begins = np.flatnonzero(inside > 0)
        outside = np.maximum(total - inside, discount)[begins]
        counts = np.concatenate([total / least, inside[begins] / (least - discount), outside / discount])
        kinds = np.repeat([WORD, INSIDE, OUTSIDE], [len(keys), len(begins), len(begins)])
        return pd.DataFrame({"range": group["range"][:1], "page": [CountFilter.page(np.concatenate([keys, keys[begins], keys[begins]]), kinds, counts)]})

    first_words = pages.select("contexts", "pairs", "occurrences").mapInPandas(contexts, "half long, inside double")
    frequent = words.where(F.col("occurrences") >= least).select(half("word").alias("half"), F.col("occurrences").cast("double").alias("total"))
    # Words whose half hashes agree are taken for one.
    both = frequent.withColumn("inside", F.lit(0.0)).unionByName(first_words.withColumn("total", F.lit(0.0)))
    added = both.groupBy("half").agg(F.sum("total").alias("total"), F.sum("inside").alias("inside")).where("total > 0")
    return added.withColumn("range", F.col("half") % ranges).groupBy("range").applyInPandas(build, "range long, page binary")


def word_levels(coded: DataFrame, pages: DataFrame, ranges: int) -> DataFrame:
    """For each ``run`` of coded texts and ``range``, the ``levels`` of its distinct words in the word ``pages``, for one kind after the other."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                names = _word_names(_words_of(run)[1], ranges)
                yield _dealt(run.run, names, np.empty(0)).drop(columns="times")

    def answer(asked: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"run": [], "range": [], "levels": []})
        keys, starts = _keys_of(asked["keys"])
        held = CountFilter({0: page["page"][0]} if len(page) else {}, 1, {})
        levels = np.stack([held.levels(keys, np.zeros(len(keys), dtype=np.int64), kind) for kind in (WORD, INSIDE, OUTSIDE)]).astype(np.uint8)
        return pd.DataFrame({"run": asked["run"], "range": asked["range"], "levels": [x.tobytes() for x in np.split(levels, starts, axis=1)]})

    dealt = coded.select("run", "words").mapInPandas(ask, "range long, run long, keys binary")
    return dealt.groupBy("range").cogroup(pages.groupBy("range")).applyInPandas(answer, "run long, range long, levels binary")


def pair_gain(
    pairs: CountFilter | FoundCounts, words: CountFilter | FoundCounts, hashed: np.ndarray, exact: np.ndarray, codes: np.ndarray, first: np.ndarray, discount: float, total: float
) -> np.ndarray:
    """For each token, by how much its log10 probability after the word before it exceeds its own.

    ``exact`` has the counts of words, and 0 where the filter has to tell. ``total`` is what one occurrence is divided by in a
    word's own probability.
    """
    gain = np.zeros(len(codes))
    at = np.flatnonzero(~first)
    halves = hashed >> CONTEXT_BITS
    places = halves % np.uint64(len(words.sizes))
    inside = words.counts(halves, places, INSIDE)
    begins = np.flatnonzero(inside > 0)
    outside = np.ones(len(hashed))
    outside[begins] = np.maximum(words.counts(halves[begins], places[begins], OUTSIDE), discount)
    left = outside / (inside + outside)
    gain[at] = np.log10(left)[codes[at - 1]]
    # Only a first word with pairs in the filter can have this one.
    at = at[inside[codes[at - 1]] > 0]
    # Frequent pairs take longest to look up, so each is looked up once.
    place, asked = pd.factorize(codes[at - 1] * len(hashed) + codes[at])
    before, second = np.divmod(asked, len(hashed))
    times = pairs.counts(*_pairs(hashed[before], hashed[second], len(pairs.sizes)), PAIR)[place]
    at, times = at[times > 0], times[times > 0]
    before, (second, place) = codes[at - 1], np.unique(codes[at], return_inverse=True)
    counts = exact[second].astype(float)
    rare = second[counts == 0]
    counts[counts == 0] = words.counts(halves[rare], places[rare], WORD)
    own = ((counts + 1) / total)[place]
    # Rounding must not give a pair more than all pairs of its first word have.
    share = np.minimum(times - discount, inside[before]) / (inside[before] + outside[before])
    gain[at] = np.log10((share + left[before] * own) / own)
    return gain


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely every text is under a model of the texts for which ``training`` is true.

    Returns one row per input row: ``id``; ``held_out`` (not trained on); ``n_tokens`` (words and one end);
    ``n_known`` (tokens that occur in training); ``train_tokens``; ``base_score``, the log10 probability by words
    alone, each counted once more than it occurs; and ``score``, that of the model, in which a word depends
    on the one before it. A null text counts as empty and has only its end. Repeated rows count again. Without
    training texts every token has probability 1. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), (~F.coalesce(training, F.lit(False))).alias("held_out"))
    coded = written(coded_texts(rows), "coded")
    counted = written(counted_words(coded, LEAST_RANGES), "words")
    words = word_counts(counted)
    n, distinct = words.agg(F.coalesce(F.sum("occurrences"), F.lit(0)), F.count("*")).first()
    total = float(n + distinct + 1)
    # Some four million tokens each, so that a range fits into a task.
    ranges = min(max(LEAST_RANGES, n >> 22), MOST_RANGES)
    pages = written(pair_pages(coded, ranges, LEAST_TIMES), "pairs")
    once, twice = pages.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first()
    # The usual estimate from how many pairs occur once and twice.
    discount = (once + 0.5) / (once + 2 * twice + 1)
    units = {PAIR: LEAST_TIMES, WORD: LEAST_TIMES, INSIDE: LEAST_TIMES - discount, OUTSIDE: discount}

    of_words = word_levels(coded, word_pages(pages, words, LEAST_RANGES, discount, LEAST_TIMES), LEAST_RANGES)

    def sent_back(ranges: DataFrame, column: str, kind: int) -> DataFrame:
        each = ranges.select("range", F.explode(F.arrays_zip("runs", column)).alias("x"))
        return each.select(F.col("x.runs").alias("asker"), F.lit(kind).alias("kind"), "range", F.col(f"x.{column}").alias("found"))

    found = (
        sent_back(counted, "counts", EXACT)
        .unionByName(sent_back(pages, "levels", PAIR))
        .unionByName(of_words.select(F.col("run").alias("asker"), F.lit(WORD).alias("kind"), "range", F.col("levels").alias("found")))
    )

    def score(run: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        codes, hashed, first, sizes = _tokens_of(next(run.itertuples()))
        exact, of_pair, of_word = (found[found["kind"] == kind].sort_values("range")["found"] for kind in (EXACT, PAIR, WORD))
        counts = np.zeros(len(hashed), dtype=np.int64)
        counts[_by_range(hashed, LEAST_RANGES)[0]] = np.frombuffer(b"".join(exact), "<i8")
        of_pair = {PAIR: np.frombuffer(b"".join(of_pair), np.uint8)}
        of_word = np.hstack([np.frombuffer(x, np.uint8).reshape(3, -1) for x in of_word])
        pairs = FoundCounts(np.unique(_pair_names(codes, hashed, first, ranges)), of_pair, ranges, units)
        single = FoundCounts(_word_names(hashed, LEAST_RANGES), dict(zip((WORD, INSIDE, OUTSIDE), of_word, strict=True)), LEAST_RANGES, units)
        gain = pair_gain(pairs, single, hashed, counts, codes, first, discount, total)
        starts = np.flatnonzero(first)
        sums = {
            "n_tokens": sizes,
            "n_known": np.add.reduceat(counts[codes] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10((counts + 1) / total)[codes], starts),
            "gain": np.add.reduceat(gain, starts),
        }
        return pd.DataFrame({"run": run["run"], **{name: [values] for name, values in sums.items()}})

    sums = ["n_tokens", "n_known", "base_score", "gain"]
    scored = written(
        coded.select("run", "words", "sizes", "codes")
        .groupBy("run")
        .cogroup(found.groupBy("asker"))
        .applyInPandas(score, "run long, n_tokens array<long>, n_known array<long>, base_score array<double>, gain array<double>"),
        "scores",
    )
    texts = coded.select("run", "ids", "held_out").join(scored, "run").select(F.explode(F.arrays_zip("ids", "held_out", *sums)).alias("x"))
    return texts.select(
        F.col("x.ids").alias("id"),
        "x.held_out",
        "x.n_tokens",
        "x.n_known",
        F.lit(n).cast("long").alias("train_tokens"),
        "x.base_score",
        F.least(F.col("x.base_score") + F.col("x.gain"), F.lit(0.0)).alias("score"),
    )
