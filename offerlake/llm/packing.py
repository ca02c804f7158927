"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut. Everything then depends on lengths
alone, and there are no more lengths than tokens in a sequence, so the sequences
are planned on the histogram of lengths: each plan entry is one filling of a
sequence and how often it is used. Documents find their place by their rank
among those of equal length.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.common import saved

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Gaps that a plan may leave alone, as parts of a sequence.
TOLERATED_GAPS = (1 << 20, 128, 32, 8)


def byte_bpe_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from text to the token ids of a byte-level BPE tokenizer file's content."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
    # The file writes each byte as a printable character: itself, or the next free one from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    ranks = {bytes(map(byte_of.get, token)): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            ids = fast.encode(text, allowed_special="all")
        except ValueError:  # white space in a row beyond what its regular expressions can take
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4")

    return encode


def plan_sequences(counts: Counter[int], capacity: int) -> list[tuple[list[int], int]]:
    """Fillings of a sequence, each with the number of sequences that get it, by best-two-fit.

    ``counts`` has how many documents there are of each length up to ``capacity``.
    Short documents that close small gaps early are missed at the end, so several
    plans are made that leave ever larger gaps alone, and the one with the fewest sequences is used.
    """
    plans = [_best_two_fit(counts, capacity, capacity // part) for part in TOLERATED_GAPS]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _best_two_fit(counts: Counter[int], capacity: int, tolerated: int) -> list[tuple[list[int], int]]:
    """A plan in which a sequence takes the longest documents that still fit.

    If this leaves more room than ``tolerated``, its shortest document gives way to two
    others that leave less. The same choice is repeated for as many sequences as the documents allow.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        spare, chosen, room = left.copy(), [], capacity
        while (fitting := np.flatnonzero(spare[: room + 1])).size:
            length = int(fitting[-1])
            take = min(int(spare[length]), room // length)
            chosen += [length] * take
            spare[length] -= take
            room -= length * take
        if room > tolerated and len(chosen) > 1 and (pair := _best_pair(spare, chosen[-1], room + chosen[-1])):
            chosen[-1:] = pair
        times = min(int(left[length]) // n for length, n in Counter(chosen).items())
        for length in chosen:
            left[length] -= times
        plan.append((chosen, times))
    return plan


def _best_pair(spare: np.ndarray, beaten: int, room: int) -> list[int] | None:
    """The two available lengths with the largest sum up to ``room``, if it is above ``beaten``."""
    available = spare[: room + 1] > 0
    longest_up_to = np.maximum.accumulate(np.where(available, np.arange(room + 1), 0))
    first = np.flatnonzero(available)
    second = longest_up_to[room - first]
    alone = (second == first) & (spare[first] < 2)
    second[alone] = longest_up_to[np.maximum(first[alone] - 1, 0)]
    sums = np.where(second > 0, first + second, 0)
    if not sums.size or sums.max() <= beaten:
        return None
    best = int(sums.argmax())
    return sorted([int(first[best]), int(second[best])], reverse=True)


def _tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """The pieces of every document, with their rank among the task's pieces of the same length."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ranks = byte_bpe_encoder(content.value), Counter()
        for batch in batches:
            rows = []
            for doc, part, text in zip(batch["id"], batch["part"], batch["text"], strict=True):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(end - capacity, 0)
                    own = ids[start:end]
                    rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes()), part, ranks[len(own)]))
                    rows[-1] += (own.tolist(),) if with_ids else ()
                    ranks[len(own)] += 1
            names = ["id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"]
            yield pd.DataFrame(rows, columns=names[: 7 + with_ids])

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long"
    return docs.mapInPandas(pieces, schema + ", ids array<long>" * with_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """A place in a sequence of at most ``capacity`` tokens for every document.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file; every
    document ends with ``end_id``. Only documents longer than a sequence are cut, so
    that all pieces but the first fill one.

    Returns one row per piece: ``id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``, and the token ``ids`` if asked for.
    A null or empty text is a document of one token. Repeated rows are packed each for
    themselves. An empty table gives an empty result.

    The driver handles the histogram of lengths and the plan, whose size depends on
    ``capacity`` and not on the number of documents.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.spark_partition_id().alias("part"),
    )
    pieces = saved(_tokenize(texts, tokenizer_json, end_id, capacity, with_ids))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))

    counts = Counter(dict(by_part.groupBy("length").agg(F.sum("count")).collect()))
    slots, used, next_sequence = [], Counter(), 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], next_sequence, offset))
            used[length] += times
            offset += length
        next_sequence += times
    # Of each slot: the length and first rank that it takes, its first sequence, and its offset there.
    places = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    shared = docs.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        own = shared.value
        at = np.searchsorted(own[:, 0] << 48 | own[:, 1], length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": own[at, 2] + rank.to_numpy() - own[at, 1], "offset": own[at, 3]})

    placed = ranked.withColumn("place", place("length", "rank"))
    ids = ["ids"] if with_ids else []
    return placed.select("id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences (``sequence_id`` and ``ids``) of documents packed with their ids."""
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])).alias("ids")
    )
