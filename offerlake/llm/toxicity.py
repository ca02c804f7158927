"""Predicting categories of toxicity one after the other with a chain of classifiers.

Every category has a linear model over word beginnings, which also sees the
probabilities of the categories before it. While training, these come from models that
have not seen the document, as they won't have when new documents are scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import saved
from offerlake.llm.linear import LinearModel, drawn, fit_logistic, hash_order

FOLDS = 3


WORD = r"[^\W\d_]{4,}"
#: How many first letters make a beginning; inflected words share the shorter ones.
BEGINNING_LENGTHS = range(4, 9)


def word_beginnings(text: str | None) -> set[str]:
    """The distinct beginnings of a text's words in lower case; a ``$`` marks the end of a word."""
    words = {word + "$" for word in re.findall(WORD, (text or "").lower())}
    return {word[:length] for word in words for length in BEGINNING_LENGTHS}


def telling_beginnings(sample: DataFrame, categories: list[str], most: int, least_evidence: float) -> list[str]:
    """The beginnings most associated with any category, by the log-likelihood ratio of their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts_with = {name: Counter() for name in ["n", *categories]}
        for batch in batches:
            for text, *flags in batch[["text", *categories]].itertuples(index=False):
                beginnings = word_beginnings(text)
                for name, flag in zip(texts_with, [1, *flags], strict=True):
                    if flag:
                        texts_with[name].update(beginnings)
        found = list(texts_with["n"])
        yield pd.DataFrame({"beginning": pd.Series(found, dtype=object), **{name: [c[b] for b in found] for name, c in texts_with.items()}})

    totals = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    names = ["n", *categories]
    counted = sample.mapInPandas(count, "beginning string, " + ", ".join(f"`{name}` long" for name in names))
    counts = counted.groupBy("beginning").agg(*(F.sum(name).alias(name) for name in names))

    def evidence(category: str) -> Column:
        share = (totals[category] or 0) / max(totals["n"], 1)
        with_it, n = F.col(category), F.col("n")
        if not 0 < share < 1:
            return F.lit(0.0)
        part = F.when(with_it > 0, with_it * F.log(with_it / (n * share))).otherwise(0.0)
        rest = F.when(n > with_it, (n - with_it) * F.log((n - with_it) / (n * (1 - share)))).otherwise(0.0)
        return F.when(with_it > n * share, 2 * (part + rest)).otherwise(0.0)

    scored = counts.select("beginning", F.greatest(F.lit(0.0), *map(evidence, categories)).alias("evidence"))
    kept = scored.where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), "beginning").limit(most)
    return [row["beginning"] for row in kept.collect()]


def fit_chain(features: np.ndarray, targets: np.ndarray) -> list[LinearModel]:
    """One model per column of ``targets``, each with the earlier columns' out-of-fold probabilities as features."""
    folds = np.arange(len(features)) % FOLDS
    chain = []
    for target in targets.T:
        unseen = np.zeros(len(features))
        for fold in range(FOLDS):
            model = fit_logistic(features[folds != fold], target[folds != fold])
            unseen[folds == fold] = model.probability(features[folds == fold])
        chain.append(fit_logistic(features, target))
        features = np.column_stack([features, unseen])
    return chain


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = 20_000,
    vocabulary: int = 300,
    least_evidence: float = 20.0,
) -> DataFrame:
    """The probability of each category of toxicity for every document.

    ``labels`` has the id and a 0/1 column for each of ``categories``, in the order of
    the chain. Returns one row per input row: ``id`` and ``scores``, a struct with a
    probability per category. A null or empty text has no words and gets what the
    models give a text without telling ones. With no labels, every document has the same scores. An
    empty table gives an empty result.

    Training uses at most ``training_rows`` labelled documents, drawn evenly by id, and
    the ``vocabulary`` most telling word beginnings.
    """
    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    known = known.groupBy("id").agg(*(F.max(c).alias(c) for c in categories))
    known = saved(known)
    chosen = drawn(known.select("id"), training_rows).join(known, "id")
    # The sample is at most training_rows rows of a few numbers.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "id"))
    telling = telling_beginnings(sample, categories, vocabulary, least_evidence)
    number = {beginning: i for i, beginning in enumerate(telling)}

    def presence(texts: pd.Series) -> np.ndarray:
        rows = np.zeros((len(texts), len(number)), dtype=bool)
        for row, text in zip(rows, texts, strict=True):
            row[[number[b] for b in number.keys() & word_beginnings(text)]] = True
        return rows

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in presence(texts)], dtype=object)

    table = sample.select("id", *categories, packed("text").alias("present")).toPandas().sort_values("id", key=hash_order)
    features = np.frombuffer(b"".join(table["present"]), dtype=bool).reshape(len(table), len(number)).astype(float)
    chain = fit_chain(features, table[categories].to_numpy(dtype=float).reshape(-1, len(categories)))

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        features = presence(texts).astype(float)
        for model in chain:
            features = np.column_stack([features, model.probability(features)])
        return pd.DataFrame(features[:, len(number) :], columns=categories)

    return docs.select(F.col(id_col).alias("id"), score(text_col).alias("scores"))
