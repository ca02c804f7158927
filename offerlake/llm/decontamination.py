"""Finding benchmark questions in documents, also with other numbers and names.

Numbers, names and units become typed placeholders. Windows of such template
words are joined with those of the benchmark by their hash. The names in the
placeholders must then correspond: one name of the question to one name in
the document. Numbers and units need not, as a question may have the same one twice by
chance. Windows of the bare words are joined as well, so that a word-for-word copy is found
whatever its words are taken for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import join_few, row_fingerprint, saved
from offerlake.llm.words import chunks, flatten, hashes, windows

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms hz khz mhz ghz w kw kwh v a j kj "
    "kb mb gb tb percent % $ € £ usd eur dollars cents euros meters metres miles feet inches grams kilograms liters "
    "litres seconds minutes hours days weeks months years degrees".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
MARKS = "\"'()[]{}<>.,;:!?*_-–—…«»„“”‘’¿¡"
FILTER_BITS = 24
#: So many windows of the benchmark at most are broadcast, in some 40 MB.
BROADCAST_WINDOWS = 100_000
#: What a word is taken for.
PLAIN, NUMERIC, UNIT, NAME = range(4)
#: Set the hashes of bare words, and of templates whose sentences begin with a name, apart from those of other templates.
EXACT, OPENING = np.uint64(0x5DEECE66D1CE4E5B), np.uint64(0x3C6EF372FE94F82B)


def template(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words in a row: hash, template hash, kind of placeholder, the bare word, whether it may be a name; and each text's start.

    Words lose outer punctuation and capitals. A name is a capitalized word that doesn't
    begin a sentence; one that does may be a name or not. A unit follows a number.
    """
    codes, distinct, starts = flatten(texts)
    bare = np.array([word.strip(MARKS) or word for word in distinct], dtype=object)
    number = np.array([NUMBER.fullmatch(word) is not None for word in bare], dtype=bool)[codes]
    unit = np.array([word.lower() in UNITS for word in bare], dtype=bool)[codes]
    capital = np.array([word[:1].isupper() and not word.isupper() for word in bare], dtype=bool)[codes]
    ends = np.array([word[-1:] in ".!?:" for word in distinct], dtype=bool)[codes]
    begins = np.append(True, ends[:-1])[: len(codes)]
    begins[starts[:-1][starts[:-1] < len(codes)]] = True
    unit &= np.append(False, number[:-1])[: len(codes)]
    name = capital & ~begins & ~number
    lower = np.array([word.lower() for word in bare], dtype=object)
    exact = hashes(lower)[codes] if len(codes) else np.empty(0, dtype=np.uint64)
    hashed, slots = exact.copy(), np.full(len(codes), PLAIN)
    for kind, placeholder in ((number, NUMERIC), (unit, UNIT), (name, NAME)):
        hashed[kind] = slots[kind] = placeholder
    return exact, hashed, slots, lower[codes] if len(codes) else lower, capital & begins & ~number, starts


def _window_rows(texts: DataFrame, lengths: list[int], listed: np.ndarray | None) -> DataFrame:
    """Every window of template words and of bare words; only those that pass the filter ``listed``, if given.

    Windows with capitalized words at the start of a sentence occur a second time, with these taken for names.

    Without a filter, a text's windows have the first of ``lengths``, or the text's own
    length if it is shorter and among them. The other columns of ``texts`` are kept.
    """
    others = [field for field in texts.schema if field.name != "text"]
    shared = texts.sparkSession.sparkContext.broadcast(listed)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words in chunks(batch["text"]):
                exact, hashed, slots, bare, opening, starts = template(words)
                opened, open_slots = np.where(opening, np.uint64(NAME), hashed), np.where(opening, NAME, slots)
                forms = ((hashed, np.uint64(0), slots), (exact, EXACT, slots), (opened, OPENING, open_slots))
                openings = np.append(0, np.cumsum(opening))
                sizes = np.diff(starts)
                text_of = np.repeat(np.arange(len(words)), sizes)
                rows = []
                for length, (form, mark, kinds) in product(lengths, forms):
                    keys = windows(form, length) ^ mark
                    at = np.arange(len(keys))
                    inside = text_of[at] == text_of[at + length - 1]
                    if mark == OPENING:
                        inside &= openings[at + length] > openings[at]
                    if shared.value is None:
                        inside &= (sizes[text_of[at]] == length) | (length == lengths[0])
                    else:
                        low = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        inside &= (shared.value[low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool)
                    rows += [
                        (first + text_of[i], sizes[text_of[i]], i - starts[text_of[i]], length, mark == EXACT, keys[i].astype(np.int64), kinds[i : i + length].tolist(), bare[i : i + length].tolist())
                        for i in np.flatnonzero(inside)
                    ]
                table = pd.DataFrame(rows, columns=["row", "size", "position", "length", "exact", "key", "slots", "words"])
                kept = batch.drop(columns="text").iloc[table.pop("row").to_numpy(dtype=int)]
                yield pd.concat([kept.reset_index(drop=True), table], axis=1)

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in others)
    return texts.mapInPandas(
        found, f"{kept}, size long, position long, length int, exact boolean, key long, slots array<int>, words array<string>"
    )


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that contain no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).select("row_a", "row_b").distinct()
    row_a, row_b = row_fingerprint(F.col("document")[id_col], F.col("document")[text_col])
    marked = docs.select(F.struct("*").alias("document")).withColumns({"row_a": row_a, "row_b": row_b})
    return marked.join(leaks, ["row_a", "row_b"], "left_anti").select("document.*")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 8,
    shortest: int = 4,
) -> DataFrame:
    """Which documents contain which benchmark items, word for word or with other values.

    Returns one row per document and item that share at least one window of
    ``window`` template words, half of them plain ones: ``id``, ``item``, ``windows``
    (how many they share), ``changed`` (whether a placeholder's value differs) and ``row_a``,
    ``row_b`` (a fingerprint of id and text, which tells documents apart whose ids repeat or are missing).
    Shorter items must be contained whole; those of fewer than ``shortest`` words
    only count word for word. An item contained whole and word for word is always found, also if
    it consists of numbers and names. Null and empty texts contain nothing. An empty table on
    either side gives an empty result.

    Documents are first probed in a bit table of the benchmark's hashes with a fixed
    size of 2 MB, and only the hits are joined.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    lengths = list(range(window, 0, -1))
    telling = F.size(F.filter("slots", lambda slot: slot == PLAIN)) * 2 >= F.col("length")
    listed = _window_rows(items, lengths, None).withColumn("telling", telling & (F.col("length") >= shortest))
    listed = saved(listed.where("exact or telling").withColumnRenamed("id", "item"))
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    cells = listed.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("cell"), "length").groupBy("cell").agg(F.collect_set("length").alias("lengths"))
    present = set()
    for cell, of_length in cells.toLocalIterator():
        bits[cell] = True
        present.update(of_length)
    row_a, row_b = row_fingerprint(F.col(id_col), F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), row_a.alias("row_a"), row_b.alias("row_b"), F.col(text_col).alias("text"))
    hits = _window_rows(texts, sorted(present, reverse=True) or [window], np.packbits(bits, bitorder="little"))

    asked = listed.select("item", "size", "length", "exact", "telling", "key", "slots", F.col("position").alias("item_position"), F.col("words").alias("item_words"))
    pairs = F.filter(F.arrays_zip("slots", "item_words", "words"), lambda x: x["slots"] != PLAIN)
    hits = hits.select("id", "row_a", "row_b", "position", "length", "key", "words")
    # Left to itself, Spark may broadcast the copies that dealing frequent keys over several tasks needs.
    few = listed.count() <= BROADCAST_WINDOWS
    met = hits.join(F.broadcast(asked), ["key", "length"]) if few else join_few(hits, asked, ["key", "length"])
    joined = met.select(
        "id",
        "row_a",
        "row_b",
        "item",
        "size",
        "length",
        "exact",
        "telling",
        "item_position",
        # Windows of one occurrence of an item are all shifted by the same number of words.
        (F.col("position") - F.col("item_position")).alias("shift"),
        F.transform(pairs, lambda x: F.struct(x["slots"].alias("kind"), x["item_words"].alias("asked"), x["words"].alias("found"))).alias("values"),
    )
    occurrences = joined.groupBy("id", "row_a", "row_b", "item", "size", "length", "shift").agg(
        F.size(F.collect_set("item_position")).cast("long").alias("windows"),
        F.size(F.collect_set(F.when(F.col("exact"), F.col("item_position")))).alias("copied"),
        F.bool_or(F.col("exact") & F.col("telling")).alias("telling_copy"),
        F.bool_or(~F.col("exact")).alias("similar"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
    )
    whole = F.col("copied") == F.col("size") - F.col("length") + 1
    names = F.filter("values", lambda x: x["kind"] == NAME)
    # Each name of the item stands for one name in the document, and the other way round.
    asked_names, found_names = F.transform(names, lambda x: x["asked"]), F.transform(names, lambda x: x["found"])
    consistent = (F.size(names) == F.size(F.array_distinct(asked_names))) & (F.size(names) == F.size(F.array_distinct(found_names)))
    changed = F.exists("values", lambda x: x["asked"] != x["found"])
    return (
        occurrences.where(whole | F.col("telling_copy") | (F.col("similar") & consistent))
        .groupBy("id", "row_a", "row_b", "item")
        .agg(F.max("windows").alias("windows"), F.min(changed).alias("changed"))
        .select("id", "item", "windows", "changed", "row_a", "row_b")
    )
