"""Band schemes: ordered numeric ranges with labels, first containing band wins.

The job that builds the model and the request service label values with
different schemes. They look alike but differ at the edges (the history
schemes have an `Unknown` default and no `0-30` or `37+` band; the request
schemes reject values outside every band), so they are kept separate and
callers may pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A labelled value range; ``upper=None`` means no upper bound."""

    label: str
    lower: float
    upper: float | None
    lower_inclusive: bool = True
    upper_inclusive: bool = False

    def contains(self, value: Column) -> Column:
        low = value >= F.lit(self.lower) if self.lower_inclusive else value > F.lit(self.lower)
        if self.upper is None:
            return low
        high = value <= F.lit(self.upper) if self.upper_inclusive else value < F.lit(self.upper)
        return low & high


@dataclass(frozen=True)
class Scheme:
    """Bands in priority order. ``default`` labels NULL values and values in no band."""

    name: str
    bands: tuple[Band, ...]
    default: str | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(band.label for band in self.bands)

    def label(self, value: Column) -> Column:
        """A `when` chain: the first band containing ``value`` gives the label."""
        chain = None
        for band in self.bands:
            test = band.contains(value)
            chain = F.when(test, F.lit(band.label)) if chain is None else chain.when(test, F.lit(band.label))
        if chain is None:
            return F.lit(self.default).cast("string")
        return chain.otherwise(F.lit(self.default).cast("string"))


# The model job's recency bands over calendar days since the last order:
# 30-60, 60-90, 90-120, 120-180 half-open, 180+ open-ended; NULL or below 30 is Unknown.
HISTORY_RECENCY = Scheme(
    "history_recency",
    (
        Band("30-60", 30, 60),
        Band("60-90", 60, 90),
        Band("90-120", 90, 120),
        Band("120-180", 120, 180),
        Band("180+", 180, None),
    ),
    default="Unknown",
)

# The model job's order-count bands: 0-4 and 5-13 closed, 13-37 above 13 up to
# and including 37; everything else (fractions 4 to 5, negatives, above 37) is Unknown.
HISTORY_FREQUENCY = Scheme(
    "history_frequency",
    (
        Band("0-4", 0, 4, True, True),
        Band("5-13", 5, 13, True, True),
        Band("13-37", 13, 37, False, True),
    ),
    default="Unknown",
)

# The request service's recency bands over whole 24-hour periods: 0-30 up to
# 180+ half-open, with 180+ ending before 10000; no band means out of range.
REQUEST_RECENCY = Scheme(
    "request_recency",
    (
        Band("0-30", 0, 30),
        Band("30-60", 30, 60),
        Band("60-90", 60, 90),
        Band("90-120", 90, 120),
        Band("120-180", 120, 180),
        Band("180+", 180, 10000),
    ),
)

# The request service's order-count bands over integers, half-open: 0-4 is
# [0,5), 5-13 is [5,14), 13-37 is [14,38), 37+ is [30,10000); the 13-37 band
# is listed first, so 30 to 37 stay in it.
REQUEST_FREQUENCY = Scheme(
    "request_frequency",
    (
        Band("0-4", 0, 5),
        Band("5-13", 5, 14),
        Band("13-37", 14, 38),
        Band("37+", 30, 10000),
    ),
)

RECENCY_SEGMENT = "recency_segment"
FREQUENT_SEGMENT = "frequent_segment"
SEGMENT_NAMES = (RECENCY_SEGMENT, FREQUENT_SEGMENT)
