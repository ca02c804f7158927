"""The language model against plain counts, and the texts that it finds likely."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake.llm import language_model as model

SCHEMA = "doc_id long, text string, row long, word string"


def plain_tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def test_levels_cover_all_counts():
    counts = np.arange(1, 10_000)
    levels = model.levels_of(counts)
    assert levels[0] == 1 and (np.diff(levels) >= 0).all()
    assert (np.abs(np.log(model.counts_at(levels) / counts)) < 0.35).all() and model.counts_at(np.array([0, 1])).tolist() == [0, 1]


def test_filter_gives_counts_back():
    random = np.random.default_rng(1)
    keys, kinds, counts = random.integers(0, 1 << 62, 3000, dtype=np.uint64), random.integers(0, 4, 3000), random.zipf(1.5, 3000).clip(1, 10**7)
    pages = {n: model.CountFilter.page(keys[keys % 3 == n], kinds[keys % 3 == n], counts[keys % 3 == n]) for n in (0, 2)}
    sketch = model.CountFilter(pages, 4, dict.fromkeys(range(4), 2))
    wrong = 0
    for kind in range(4):
        own = kinds == kind
        wanted = np.where(keys[own] % 3 == 1, 0, 2 * model.counts_at(model.levels_of(counts[own])))
        found = sketch.counts(keys[own], keys[own] % np.uint64(3), kind)
        assert (found >= wanted).all()
        wrong += (found > wanted).sum()
        wrong += (sketch.counts(random.integers(0, 1 << 62, 1000, dtype=np.uint64), np.full(1000, 2), kind) > 0).sum()
    assert wrong < 150


def test_repeated_pairs_are_looked_up_once():
    asked = []

    class Recorded(model.CountFilter):
        def counts(self, keys: np.ndarray, places: np.ndarray, kind: int) -> np.ndarray:
            asked.append(len(keys))
            return super().counts(keys, places, kind)

    codes, _, hashed, first = model._coded([[b"a", b"b"] * 500])
    units = dict.fromkeys(range(4), 1)
    words = model.CountFilter({0: model.CountFilter.page(hashed >> model.CONTEXT_BITS, model.INSIDE, np.array([8, 8]))}, 1, units)
    model.pair_gain(Recorded({}, 1, units), words, hashed, np.array([500, 500]), codes, first, 0.5, 1000.0)
    assert asked == [2]


def test_scores(spark):
    random = np.random.default_rng(2)
    words = [f"W{i}é" for i in range(400)]

    def prose(length: int) -> str:
        """Made-up text in which a word is often followed by the next one of the list."""
        at, found = 0, []
        for _ in range(length):
            at = (at + 1) % 400 if random.random() < 0.7 else int(random.integers(400))
            found.append(words[at])
        return " ".join(found)

    texts = [prose(int(n)) for n in random.integers(1, 200, 400)] + [None, "", " \t\v", "new WORDS only here x", "w1é " * 5000, "İß \x1c\x85 K"]
    texts += [" ".join(random.permutation(texts[0].split()))]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "w1É", None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows)
    learned = [plain_tokens(text) for i, text, *_ in rows if i is not None and i % 5]
    counts = Counter(token for text in learned for token in text)
    total = sum(counts.values())
    gains = []
    for row in found:
        own = plain_tokens(texts[row["id"]] if row["id"] is not None else "w1É")
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row["held_out"] == (row["id"] is None or row["id"] % 5 == 0)
        assert row["score"] < 0
        if row["held_out"] and len(own) > 50:
            gains.append((row["score"] - row["base_score"]) / len(own))
    # Knowing the word before makes most words of new texts far likelier.
    assert np.mean(gains) > 0.8
    assert model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {r["score"] for r in model.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_pairs_that_occur_twice_count_in_a_large_corpus(spark):
    many = spark.range(70, numPartitions=8).select("id", F.expr("repeat('a ', 1000000)").alias("text"))
    few = spark.createDataFrame([(100, "x y"), (101, "x y"), (102, "x y"), (103, "y x")], "id long, text string")
    docs = many.unionByName(few)
    found = {row["id"]: row for row in model.score_texts(docs, F.col("id") < 102, "id").where("id >= 102").collect()}
    assert found[102]["train_tokens"] > 1 << 26 and found[102]["base_score"] == found[103]["base_score"]
    # Only the first one has pairs that the corpus has.
    assert found[102]["score"] > found[103]["score"] + 3


def test_probabilities_add_up(spark):
    """Over all tokens that may follow a word, the model's probabilities add up to about one."""
    texts = (["a b", "a b", "a c", "a c", "a c", "a d", "b a", "b a", "c"] * 6 + ["e f"]) * 3
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    words = model.word_counts(docs)
    pages = model.pair_pages(docs, ranges=3, least=2)
    units = {model.PAIR: 2, model.WORD: 2, model.INSIDE: 1.5, model.OUTSIDE: 0.5}
    found = pages.select("range", "page"), model.word_pages(pages, words, 3, discount=0.5, least=2)
    filters = [model.CountFilter({n: bytes(page) for n, page in x.collect()}, 3, units) for x in found]
    counts = {bytes(word): n for word, n in words.collect()}
    assert counts == Counter(t for text in texts for t in model.tokens(text))
    total = sum(counts.values()) + len(counts) + 1
    for before in (b"a", b"b", b"c", b"e"):
        codes, distinct, hashed, first = model._coded([[before, word] for word in counts])
        # These few words are all frequent ones, whose own counts are exact.
        exact = np.array([counts[word] for word in distinct])
        gain = model.pair_gain(*filters, hashed, exact, codes, first, 0.5, total)[1::2]
        own = np.array([(n + 1) / total for n in counts.values()])
        assert (own * 10**gain).sum() == pytest.approx(1, abs=model.STEP**0.6 - 1), before
