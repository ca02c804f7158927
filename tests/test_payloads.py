"""The strict payload schema check against a brute-force Python reading of each payload."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerlake.sources.requests import INTEGER_FIELDS, REQUEST_FIELDS, parse_payloads
from tests.conftest import table_folder

INT64 = (-(2**63), 2**63 - 1)


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def brute_force(payload: str):
    """The six typed fields of a valid payload, or None when the payload fails the schema."""
    try:
        value = json.loads(payload, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except (ValueError, _Duplicate, RecursionError):
        return None
    if not isinstance(value, dict) or set(value) != set(REQUEST_FIELDS):
        return None
    for name in REQUEST_FIELDS:
        field = value[name]
        if name in INTEGER_FIELDS:
            if type(field) is not int or not INT64[0] <= field <= INT64[1]:
                return None
        elif type(field) is not str:
            return None
    return tuple(value[name] for name in REQUEST_FIELDS)


# Made-up request bodies covering each way a payload can fail or pass.
BASE = {
    "customer_id": 5120,
    "country_code": "Latvia",
    "last_order_ts": "2020-08-14 19:02:47",
    "first_order_ts": "2015-12-01 06:30:00",
    "total_orders": 9,
    "segment_name": "frequent_segment",
}
HAND_MADE = [
    json.dumps(BASE),
    json.dumps(BASE, indent=2),
    "  " + json.dumps(BASE, separators=(",", ":")) + "\n",
    json.dumps(dict(reversed(list(BASE.items())))),
    json.dumps({**BASE, "total_orders": None}),
    json.dumps({**BASE, "total_orders": "15"}),
    json.dumps({**BASE, "total_orders": 15.0}),
    json.dumps({**BASE, "total_orders": True}),
    json.dumps({**BASE, "country_code": 51}),
    json.dumps({**BASE, "extra": 1}),
    json.dumps({k: v for k, v in BASE.items() if k != "segment_name"}),
    json.dumps({**BASE, "customer_id": 2**64}),
    json.dumps({**BASE, "customer_id": -(2**63)}),
    json.dumps({**BASE, "customer_id": 2**63}),
    json.dumps({**BASE, "total_orders": 1e3}),
    json.dumps({**BASE, "country_code": "Perú"}),
    json.dumps({**BASE, "country_code": "Perú"}, ensure_ascii=False),
    json.dumps(BASE)[:-1] + ', "total_orders": 15}',
    json.dumps(BASE) + " trailing",
    json.dumps(BASE) + json.dumps(BASE),
    json.dumps(BASE) + "]",
    json.dumps(BASE)[:-5],
    "[]",
    "null",
    '"hello"',
    "42",
    "",
    "{}",
    json.dumps([BASE]),
    json.dumps({**BASE, "country_code": {"name": "Peru"}}),
    json.dumps({**BASE, "country_code": "x" * 6000}),
    json.dumps({**BASE, "note": "x" * 6000}),
    '{"customer_id": 01, "country_code": "Peru", "last_order_ts": "a", "first_order_ts": "b", '
    '"total_orders": 1, "segment_name": "c"}',
    json.dumps(BASE).replace('"Peru"', '"Pe\\u0072u"'),
    json.dumps(BASE).replace('"customer_id"', '"customer\\u005fid"'),
]


def test_hand_made_payloads(spark):
    rows = [(i, text) for i, text in enumerate(HAND_MADE)]
    df = parse_payloads(spark.createDataFrame(rows, "request_id bigint, payload string"))
    got = {r["request_id"]: r for r in df.collect()}
    for i, text in rows:
        expected = brute_force(text)
        row = got[i]
        assert row["schema_valid"] == (expected is not None), text[:120]
        if expected is not None:
            assert tuple(row[name] for name in REQUEST_FIELDS) == expected, text[:120]
        else:
            assert all(row[name] is None for name in REQUEST_FIELDS)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_payload_table_against_brute_force(spark, data_root, folder_name):
    folder = table_folder(data_root, folder_name)
    path = os.path.join(folder, "request_payloads.parquet")
    table = pq.read_table(path, columns=["request_id", "received_at", "payload"]).to_pylist()
    df = parse_payloads(spark.read.parquet(path)).select(
        "request_id", "received_at", "payload", "schema_valid", *REQUEST_FIELDS
    )
    actual = sorted(
        (r["request_id"], r["payload"], r["schema_valid"], tuple(r[n] for n in REQUEST_FIELDS)) for r in df.collect()
    )
    expected = []
    for row in table:
        fields = brute_force(row["payload"])
        expected.append(
            (row["request_id"], row["payload"], fields is not None, fields or tuple(None for _ in REQUEST_FIELDS))
        )
    assert actual == sorted(expected)
    assert any(valid for _, _, valid, _ in actual) and not all(valid for _, _, valid, _ in actual)


def test_rejected_payload_text_kept(spark, data_root):
    from offerlake.plans.request_reports import payload_rejections

    folder = table_folder(data_root, "sf0.001")
    rejected = payload_rejections(spark, folder)
    assert rejected.where(F.col("payload").isNull()).count() == 0
    assert rejected.where(F.col("error_message").isNull()).count() == 0
