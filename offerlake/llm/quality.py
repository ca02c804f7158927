"""Scoring documents by quality with two classifiers that teach each other.

One classifier sees the text's words: which they are, how varied and how plain. The
other sees the page: where it comes from, its language and its layout. Starting from the
labelled documents, each hands the unlabelled ones that it is sure about to the other,
round after round. Both are then calibrated and combined.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import saved
from offerlake.llm.linear import LinearModel, drawn, fit_logistic, hash_order

WORD_FEATURES = ["word_evidence", "log_words", "log_distinct", "repeated", "word_length", "odd_words"]
LAYOUT_FEATURES = ["log_length", "log_lines", "log_line_length", "capitals", "symbols", "spaces"]
#: A word or a page's source counts as evidence if so many labelled documents have it; at most so many are kept.
LEAST_DOCUMENTS, MOST_EVIDENCE = 5, 50_000

PLAIN_MARKS = b".,;:?'\"()-"
#: The class of every byte of a UTF-8 text: 1 capital, 2 symbol, 3 white space, 0 all else.
BYTE_CLASSES = np.array(
    [
        1 if 65 <= byte <= 90 else 3 if byte in b" \t\n\r" else 2 if byte < 128 and not chr(byte).isalnum() and byte not in PLAIN_MARKS else 0
        for byte in range(256)
    ],
    dtype=np.uint8,
)


def text_features(text: str, evidence: dict[str, float]) -> tuple[float, ...]:
    """A text's words (which they are, how varied, long and plain), then its layout (length, lines, characters)."""
    words = text.split()
    known = [evidence[word] for word in set(text.lower().split()) if word in evidence]
    n = len(words) + 1
    encoded = text.encode("utf-8", "replace")
    _, capitals, symbols, spaces = np.bincount(BYTE_CLASSES[np.frombuffer(encoded, dtype=np.uint8)], minlength=4)
    size, lines = len(encoded) + 1, text.count("\n") + 1
    return (
        sum(known) / (len(known) + LEAST_DOCUMENTS),
        math.log(n),
        math.log(len(set(words)) + 1),
        sum(map(eq, words, words[1:])) / n,
        len(text) / n,
        sum(not word[-2:].isalnum() and not word[-2:-1].isalnum() for word in words) / n,
        math.log(size),
        math.log(lines),
        math.log(size / lines),
        capitals / size,
        symbols / size,
        spaces / size,
    )


def _page_key(column: str) -> Column:
    """A metadata value as a key of the evidence. No word holds a line break."""
    return F.concat(F.lit(f"{column}\n"), F.coalesce(F.col(column).cast("string"), F.lit("")))


def evidence_of(labelled: DataFrame, text_col: str, page_cols: list[str]) -> dict[str, float]:
    """For every frequent word and metadata value, the log-odds of ``label`` in documents that have it, less those of all."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"))
    keys = F.concat(words, F.array(*map(_page_key, page_cols)).cast("array<string>"))
    good, count = F.sum("label"), F.count("*")
    all_good, all_count = labelled.agg(F.coalesce(good, F.lit(0)), count).first()
    odds = F.log((F.col("good") + 0.5) / (F.col("count") - F.col("good") + 0.5)) - math.log((all_good + 0.5) / (all_count - all_good + 0.5))
    counted = labelled.select("label", F.explode(keys).alias("key")).groupBy("key").agg(good.alias("good"), count.alias("count"))
    kept = counted.where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "key").limit(MOST_EVIDENCE)
    return dict(kept.select("key", odds).collect())


def features_of(text_col: str, page_cols: list[str], evidence: dict[str, float]) -> Column:
    """The features of a document by its text and metadata, as a struct."""
    names = WORD_FEATURES + LAYOUT_FEATURES + _page_features(page_cols)

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def compute(texts: pd.Series, *pages: pd.Series) -> pd.DataFrame:
        known = [page.map(evidence).fillna(0.0).to_numpy(dtype=float) for page in pages]
        table = np.array([text_features(text or "", evidence) for text in texts], dtype=float).reshape(len(texts), -1)
        return pd.DataFrame(np.column_stack([table, *known]) if len(texts) else [], columns=names, dtype=float)

    return compute(text_col, *map(_page_key, page_cols))


def _page_features(page_cols: list[str]) -> list[str]:
    return [f"page_{i}" for i in range(len(page_cols))]


def co_train(
    views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pools: tuple[np.ndarray, np.ndarray], rounds: int, sure: float
) -> tuple[LinearModel, LinearModel]:
    """A classifier per view, each also trained on what the other was sure about in the pool."""
    models = [fit_logistic(view, labels) for view in views]
    for _ in range(rounds if len(pools[0]) else 0):
        beliefs = [model.probability(pool) for model, pool in zip(models, pools, strict=True)]
        for own, other in ((0, 1), (1, 0)):
            taught = np.abs(beliefs[other] - 0.5) > sure - 0.5
            models[own] = fit_logistic(
                np.vstack([views[own], pools[own][taught]]), np.append(labels, beliefs[other][taught] > 0.5)
            )
    return models[0], models[1]


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    page_cols: tuple[str, ...] = ("source", "lang"),
    training_rows: int = 20_000,
    rounds: int = 5,
    sure: float = 0.95,
) -> DataFrame:
    """The probability that each document is good, trained on ``labels`` (1 good, 0 bad).

    Returns one row per input row: ``document`` (the row as a struct), ``words`` and
    ``page`` (the calibrated probability by each view) and ``quality`` (both
    combined). A null text counts as empty and is scored like any other, and so is null metadata. Those of
    ``page_cols`` that ``docs`` lacks are left out. Without labels of both
    kinds, all documents get the same score. An empty table gives an empty result.

    Training uses at most ``training_rows`` labelled and as many unlabelled documents,
    drawn evenly by id; of documents that share an id, one is used. A fifth of the labelled ones tells what words and
    sources say, a fifth calibrates the classifiers, and the others train them.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().groupBy("id").agg(F.min("label").alias("label"))
    pages = [c for c in page_cols if c in docs.columns]
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col), *pages)
    # Both samples are at most training_rows pairs of numbers.
    chosen = drawn(known.select("id"), training_rows).join(known, "id")
    others = drawn(own.select("id").where("id is not null").join(known, "id", "left_anti"), training_rows)
    sample = chosen.unionByName(others.withColumn("label", F.lit(None).cast("int")))
    rows = saved(own.join(F.broadcast(sample), "id").dropDuplicates(["id"]).withColumn("part", F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(5))))
    evidence = evidence_of(rows.where("part = 0 and label is not null"), text_col, pages)
    features = features_of(text_col, pages, evidence)
    table = rows.where("part > 0 or label is null").select("id", "part", "label", features.alias("features")).select("id", "part", "label", "features.*")
    table = table.toPandas().sort_values("id", key=hash_order)
    label = table["label"].to_numpy(dtype=float, na_value=np.nan)
    page_features = LAYOUT_FEATURES + _page_features(pages)
    word_part, page_part = table[WORD_FEATURES].to_numpy(), table[page_features].to_numpy()

    known_rows = ~np.isnan(label)
    held = known_rows & (table["part"] == 1).to_numpy()
    training, pool = known_rows & ~held, ~known_rows
    models = co_train(
        (word_part[training], page_part[training]), label[training], (word_part[pool], page_part[pool]), rounds, sure
    )
    odds = [model.log_odds(part[held])[:, None] for model, part in zip(models, (word_part, page_part), strict=True)]
    calibrated = [fit_logistic(view, label[held]) for view in odds]
    combined = fit_logistic(np.hstack(odds), label[held])

    word_odds, page_odds = (
        model.column([F.col(f"features.{name}") for name in names])
        for model, names in zip(models, (WORD_FEATURES, page_features), strict=True)
    )

    def probability(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))

    return (
        docs.select(F.struct("*").alias("document"), features.alias("features"))
        .select("document", word_odds.alias("words"), page_odds.alias("page"))
        .select(
            "document",
            probability(calibrated[0].column([F.col("words")])).alias("words"),
            probability(calibrated[1].column([F.col("page")])).alias("page"),
            probability(combined.column([F.col("words"), F.col("page")])).alias("quality"),
        )
    )
