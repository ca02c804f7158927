"""Randomised checks of the text readers against plain-Python readings of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.functions.parsing import history_time, order_count, request_time, written_date

HISTORY_SHAPE = re.compile(
    r"\s*(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?\s*", re.ASCII
)
REQUEST_SHAPE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def python_history_time(text):
    """Expected UTC time of a history text, or None."""
    if text is None:
        return None
    match = HISTORY_SHAPE.fullmatch(text)
    if not match or match.group(1) == "0000":
        return None
    year, month, day, hour, minute, second, fraction, zone = match.groups()
    try:
        value = dt.datetime(int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0),
                            int((fraction or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        try:
            value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        except OverflowError:
            return None  # the UTC time falls outside years 0001 to 9999
    return value


def python_written_date(text):
    if python_history_time(text) is None:
        return None
    return dt.date.fromisoformat(text.strip()[:10])


def python_request_time(text):
    """Expected time of a request form text read as %Y-%m-%d %H:%M:%S, or None."""
    if text is None:
        return None
    match = REQUEST_SHAPE.fullmatch(text)
    if not match or match.group(1) == "0000":
        return None
    try:
        return dt.datetime(*[int(part) for part in match.groups()])
    except ValueError:
        return None


def python_order_count(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*", text, re.ASCII):
        return 0.0
    value = float(text)
    return 0.0 if value != value else value


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
near_dates = st.builds(
    lambda y, m, d, h, mi, s, frac, zone, sep, pad: f"{pad}{y:04d}-{m}-{d}{sep}{h}:{mi}:{s}{frac}{zone}{pad}",
    st.integers(min_value=0, max_value=9999),
    st.sampled_from(["01", "02", "12", "13", "00", "1"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32", "7"]),
    st.sampled_from(["00", "23", "24", "9"]),
    digits,
    digits,
    st.sampled_from(["", ".5", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+05:00", "-07:30", "+5"]),
    st.sampled_from([" ", "T", "  ", "\t", "\u00a0", " \u3000"]),
    st.sampled_from(["", " "]),
)
texts = st.one_of(near_dates, near_dates.map(lambda t: t.strip()[:10]), st.text(max_size=25), st.none())
numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=False).map(repr),
    st.integers().map(str),
    st.sampled_from(["", " 7 ", "n/a", "NaN", "15.0", "-1", "1e3", "15d", "0x10", ".5", "5."]),
    st.text(max_size=8),
    st.none(),
)


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(texts, min_size=50, max_size=150))
def test_history_and_request_times(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select(
        "i",
        history_time(F.col("t")).alias("h"),
        written_date(F.col("t")).alias("d"),
        request_time(F.col("t")).alias("r"),
    ).collect()
    for row in rows:
        text = values[row["i"]]
        assert row["h"] == python_history_time(text), repr(text)
        assert row["d"] == python_written_date(text), repr(text)
        assert row["r"] == python_request_time(text), repr(text)


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(numbers, min_size=50, max_size=150))
def test_order_counts(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    for row in df.select("i", order_count(F.col("t")).alias("o")).collect():
        assert row["o"] == python_order_count(values[row["i"]]), repr(values[row["i"]])


def python_model(rows):
    """Brute-force offer model: per country and label, the most frequent amount (lowest on ties)."""
    from collections import Counter, defaultdict

    counts = defaultdict(Counter)
    for event, country, last, orders, amount in rows:
        if country is None:
            continue
        start, end = python_history_time(last), python_written_date(event)
        gap = None if start is None or end is None else (end - start.date()).days
        if gap is None or gap < 30:
            recency = "Unknown"
        else:
            recency = next(label for low, label in ((180, "180+"), (120, "120-180"), (90, "90-120"), (60, "60-90"), (30, "30-60")) if gap >= low)
        total = python_order_count(orders)
        if 0 <= total <= 4:
            frequency = "0-4"
        elif 5 <= total <= 13:
            frequency = "5-13"
        elif 13 < total <= 37:
            frequency = "13-37"
        else:
            frequency = "Unknown"
        value = 0.0 if amount is None or amount != amount else amount
        counts[(country, "recency_segment", recency)][value] += 1
        counts[(country, "frequent_segment", frequency)][value] += 1
    model = set()
    for key, by_amount in counts.items():
        best = max(by_amount.values())
        model.add((*key, min(a for a, n in by_amount.items() if n == best), best))
    return model


history_rows = st.tuples(
    st.one_of(near_dates, st.sampled_from(["2020-03-01", "2020-01-31T23:30:00-07:00", "garbage", ""])),
    st.sampled_from(["Peru", "peru", " Peru", "", None, "China"]),
    st.sampled_from(["2020-01-01 00:00:00", "2019-06-30", "2020-03-15T10:00:00Z", "unknown", None]),
    st.sampled_from(["4", "4.5", "5", "13", "13.5", "37", "38", "", None, "NaN", " 7 ", "-1"]),
    st.one_of(st.sampled_from([0.0, 500.0, 2500.0, -500.0, float("nan")]), st.none()),
)


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(history_rows, min_size=1, max_size=200))
def test_model_against_brute_force(spark, rows):
    from offerlake.operators.model import build_model
    from offerlake.operators.prepare import prepare_history

    raw = spark.createDataFrame(
        [(e, c, lt, None, o, a) for e, c, lt, o, a in rows],
        "timestamp string, country_code string, last_order_ts string, first_order_ts timestamp, "
        "total_orders string, voucher_amount double",
    )
    got = {tuple(r) for r in build_model(prepare_history(raw)).collect()}
    assert got == python_model(rows)


ALLOWED = ("Peru", "Latvia", "Australia", "China")
# A made-up stored model: Peru prices some labels of both dimensions, China only recency.
STORED = {
    ("Peru", "recency_segment", "0-30"): 100.0,
    ("Peru", "recency_segment", "180+"): 0.0,
    ("Peru", "frequent_segment", "13-37"): 300.0,
    ("Peru", "frequent_segment", "37+"): 400.0,
    ("China", "recency_segment", "30-60"): 500.0,
}


def python_score(request, as_of):
    """Status, label and amount of one typed request, read from the request rules."""
    fields = [request[k] for k in ("customer_id", "country_code", "last_order_ts", "first_order_ts",
                                   "total_orders", "segment_name")]
    if any(v is None for v in fields):
        return "INVALID_SCHEMA", None, None
    last, first = python_request_time(request["last_order_ts"]), python_request_time(request["first_order_ts"])
    if last is None or first is None:
        return "INVALID_DATE_FORMAT", None, None
    if first > last:
        return "FIRST_AFTER_LAST", None, None
    if last > as_of:
        return "LAST_IN_FUTURE", None, None
    if request["country_code"] not in ALLOWED:
        return "INVALID_COUNTRY", None, None
    if request["segment_name"] not in ("recency_segment", "frequent_segment"):
        return "INVALID_SEGMENT", None, None
    if request["segment_name"] == "recency_segment":
        days = (as_of - last) // dt.timedelta(days=1)
        bands = [(0, 30, "0-30"), (30, 60, "30-60"), (60, 90, "60-90"), (90, 120, "90-120"), (120, 180, "120-180"),
                 (180, 10000, "180+")]
        value = days
    else:
        bands = [(0, 5, "0-4"), (5, 14, "5-13"), (14, 38, "13-37"), (30, 10000, "37+")]
        value = request["total_orders"]
    label = next((name for low, high, name in bands if low <= value < high), None)
    if label is None:
        return "OUT_OF_RANGE", None, None
    amount = STORED.get((request["country_code"], request["segment_name"], label))
    return ("OK", label, amount) if amount is not None else ("NOT_AVAILABLE", label, None)


AS_OF = dt.datetime(2021, 5, 4, 12, 30, 15, 250000)
edge_days = st.sampled_from([0, 1, 29, 30, 59, 60, 89, 90, 119, 120, 179, 180, 9999, 10000, -1])
edge_micros = st.sampled_from([-1_000_000, -1, 0, 1, 1_000_000, 250_000])


@st.composite
def typed_requests(draw):
    days = draw(edge_days)
    shift = draw(edge_micros)
    last = AS_OF - dt.timedelta(days=days) + dt.timedelta(microseconds=shift)
    last_text = draw(st.sampled_from([
        last.strftime("%Y-%m-%d %H:%M:%S"),
        f"{last.year}-{last.month}-{last.day}  {last.hour}:{last.minute}:{last.second}",
        last.strftime("%Y-%m-%dT%H:%M:%S"),
        "2021-02-30 00:00:00",
    ]))
    first_text = draw(st.sampled_from(["2001-01-01 00:00:00", "2030-01-01 00:00:00", "not a date", None]))
    return {
        "customer_id": draw(st.one_of(st.none(), st.integers(min_value=1, max_value=10**12))),
        "country_code": draw(st.sampled_from([*ALLOWED, "peru", "Chile", None])),
        "last_order_ts": last_text,
        "first_order_ts": first_text,
        "total_orders": draw(st.one_of(st.none(), st.sampled_from([-1, 0, 4, 5, 13, 14, 29, 30, 37, 38, 9999, 10000]))),
        "segment_name": draw(st.sampled_from(["recency_segment", "frequent_segment", "recency", None])),
    }


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(typed_requests(), min_size=50, max_size=200))
def test_scoring_against_the_request_rules(spark, requests):
    from offerlake.operators.scoring import score

    schema = (
        "request_id bigint, customer_id bigint, country_code string, last_order_ts string, "
        "first_order_ts string, total_orders bigint, segment_name string"
    )
    df = spark.createDataFrame(
        [(i, r["customer_id"], r["country_code"], r["last_order_ts"], r["first_order_ts"], r["total_orders"],
          r["segment_name"]) for i, r in enumerate(requests)],
        schema,
    )
    model = spark.createDataFrame(
        [(*key, amount) for key, amount in STORED.items()],
        "country_code string, segment_name string, segment_value string, voucher_amount double",
    )
    as_of = F.lit(AS_OF).cast("timestamp")
    for row in score(df, model, as_of).collect():
        expected = python_score(requests[row["request_id"]], AS_OF)
        assert (row["status"], row["segment_value"], row["voucher_amount"]) == expected, requests[row["request_id"]]
