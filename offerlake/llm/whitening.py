"""Whitening of embeddings along their strongest components.

The covariance is added up over the distinct vectors. Its leading eigenvalues are found by
slicing the spectrum: the signs in an LDLᵀ factorization of the shifted covariance tell how
many eigenvalues lie above the shift. Halving the shifts isolates each eigenvalue, Rayleigh
quotient iteration then converges on it, and two last counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.common import saved

#: Partial sums of all tasks meet in so many groups before the driver adds those up.
GROUPS = 64


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    The matrix less the shift is factorized with symmetric pivoting into blocks of one or two
    rows. By Sylvester's law it has as many positive eigenvalues as the blocks have.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        own = int(np.argmax(np.diag(size)))
        row, column = divmod(int(np.argmax(size)), len(rest))
        # The usual bound on growth: a single row unless two rows give a far larger pivot.
        pair = size[own, own] < 0.64 * size[row, column]
        pivot = [row, column] if pair else [own]
        block = rest[np.ix_(pivot, pivot)]
        above += 1 if pair else int(block[0, 0] > 0)
        if not size[row, column]:
            break
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(block, across.T)
    return above


def _refined(matrix: np.ndarray, value: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The eigenvalue and vector that Rayleigh quotient iteration reaches from ``value``, at right angles to ``found``."""
    vector = np.random.default_rng(3).standard_normal(len(matrix))
    scale = np.abs(matrix).max()
    for step in range(50):
        for other in found:
            vector = vector - other * (other @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:
            value = vector @ matrix @ vector
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-15 * len(matrix) * scale:
            break
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + 1e-15 * scale * np.eye(len(matrix)), vector)
    for other in found:
        vector = vector - other * (other @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Eigenvalues that agree to about 12 digits count as equal, and any vectors at right angles
    in their common space may be returned. Each vector's largest entry is positive.
    """
    count = min(count, len(matrix))
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.zeros(count), np.eye(len(matrix), count)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, count + 1):
        low, high, close = -2 * bound, 2 * bound, 1e-12 * bound
        above_low, above_high = len(matrix), 0
        while True:
            # At least ``number`` eigenvalues lie above ``low``, and fewer above ``high``.
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            alone = above_low == number and above_high == number - 1 and high - low < 0.1 * abs(low + high)
            if alone or high - low <= close:
                value, vector = _refined(matrix, (low + high) / 2, vectors)
                # Outside these limits it went to a neighbour, and has to start from closer by.
                if low - close <= value <= high + close or high - low <= close:
                    break
        certified = eigenvalues_above(matrix, value - 2 * close) >= number > eigenvalues_above(matrix, value + 2 * close)
        if not certified:
            raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
        values.append(value)
        vectors.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
    return np.array(values), np.array(vectors).reshape(count, len(matrix)).T


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type = float) -> np.ndarray:
    """The sum of the arrays that ``products`` makes of every batch of vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, group = np.zeros(shape, dtype=kind), None
        for batch in batches:
            if len(batch):
                total += products(np.stack(batch["x"].to_numpy()))
                group = batch["group"].iloc[0]
        if group is not None:
            yield pd.DataFrame({"group": [group], "total": [total.tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=kind) for x in group["total"])
        return pd.DataFrame({"group": group["group"][:1], "total": [total.tobytes()]})

    schema = "group long, total binary"
    grouped = vectors.select("x", (F.spark_partition_id() % GROUPS).cast("long").alias("group"))
    parts = grouped.mapInPandas(partial, schema).groupBy("group").applyInPandas(add, schema).collect()
    return sum((np.frombuffer(x["total"], dtype=kind).reshape(shape) for x in parts), np.zeros(shape, dtype=kind))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Every vector along the strongest components of all distinct vectors, each scaled to variance one.

    Entries are first rounded down to whole multiples of ``1/steps``, so that sums are exact and
    don't depend on the order of rows. Repeated vectors count once in all statistics.

    Returns a row per vector and component: ``id``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (n² times the squared distance to the mean, in steps; null where it
    exceeds 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from the identity, measured on them).

    Left out are null vectors, those with null or non-finite entries, and those whose length is not
    the most frequent one. Components without variance, as with a single vector or only equal ones, have null in
    ``whitened`` and ``explained``. An empty table gives an empty result.
    """
    entries = F.col(vector_col)
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    in_steps = F.transform(entries, lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = vectors.where(entries.isNotNull() & finite).select(F.col(id_col).alias("id"), in_steps.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    rows = rows.where(F.size("x") == length)
    fit = saved(rows.select("x").distinct())

    # The last entry counts the vectors.
    *totals, n = (int(x) for x in _summed(fit, lambda x: np.append(x.sum(axis=0), len(x)), (length + 1,), np.int64))
    mean = np.array(totals, dtype=float) / max(n, 1)
    covariance = _summed(fit, lambda x: (x - mean).T @ (x - mean), (length, length)) / max(n, 1)
    values, directions = leading_components(covariance, components)
    variance = float(np.trace(covariance))
    real = values > 1e-12 * variance
    scaled = directions[:, real] / np.sqrt(values[real])

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *squares, centre = _summed(fit, moments, (scaled.shape[1] + 1, scaled.shape[1])) / max(n, 1)
    error = float(np.abs(np.array(squares) - np.outer(centre, centre) - np.eye(len(centre))).max()) if len(centre) else 0.0

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x.to_numpy()) - mean) @ scaled) if len(x) else [], dtype=object)

    # The try functions give null instead of failing where a value exceeds 64 bits.
    count = F.lit(n).cast("long")
    total = F.array(*(F.lit(t).cast("long") for t in totals)).cast("array<long>")
    apart = F.zip_with("x", total, lambda x, s: F.try_subtract(F.try_multiply(x, count), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda so_far, d: F.try_add(so_far, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / variance)) for v in values[real])).cast("array<double>")
    numbers = F.array(*(F.lit(i + 1) for i in range(len(values)))).cast("array<int>")
    return rows.select("id", deviation.alias("deviation"), project("x").alias("white"), F.explode(numbers).alias("component")).select(
        "id",
        "component",
        count.alias("n"),
        "deviation",
        F.get("white", F.col("component") - 1).alias("whitened"),
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
