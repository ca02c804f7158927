"""Customer requests for an offer: typed request rows and raw JSON payloads.

A request carries six fields: ``customer_id`` and ``total_orders`` (64-bit
integers) and ``country_code``, ``last_order_ts``, ``first_order_ts`` and
``segment_name`` (strings). Raw payloads are checked against that exact
schema without coercion: numbers written as text, fractions, Booleans, extra,
missing or repeated keys, and integers beyond 64 bits all fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_FIELDS = ("customer_id", "country_code", "last_order_ts", "first_order_ts", "total_orders", "segment_name")
INTEGER_FIELDS = ("customer_id", "total_orders")

# The exact shape of a valid payload as Spark's variant schema reports it
# (object keys sorted by name).
PAYLOAD_SCHEMA_TEXT = (
    "OBJECT<country_code: STRING, customer_id: BIGINT, first_order_ts: STRING, "
    "last_order_ts: STRING, segment_name: STRING, total_orders: BIGINT>"
)

# A whole text that is one flat JSON object whose members are JSON strings or
# JSON integers, with JSON white space around tokens and nothing else around
# it. The JSON parser alone would accept trailing text after the object.
_WS = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_MEMBER = f"{_WS}{_STRING}{_WS}:{_WS}(?:{_STRING}|{_INTEGER}){_WS}"
FLAT_OBJECT_PATTERN = rf"\A{_WS}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_WS}\z"


def payload_matches_schema(payload: Column, variant: Column | None = None) -> Column:
    """True when the payload text is exactly one request object; never NULL.

    ``variant`` is the payload parsed with ``try_parse_json``; pass a column
    parsed once when the fields are extracted from it too.
    """
    variant = F.try_parse_json(payload) if variant is None else variant
    matches = payload.rlike(FLAT_OBJECT_PATTERN) & (F.schema_of_variant(variant) == F.lit(PAYLOAD_SCHEMA_TEXT))
    return F.coalesce(matches, F.lit(False))


def parse_payloads(payloads: DataFrame, payload_column: str = "payload") -> DataFrame:
    """Add the six typed request fields and ``schema_valid`` to raw payload rows.

    Fields of payloads that fail the schema are NULL; the raw text stays in
    ``payload_column`` for inspection.
    """
    # The JSON text is parsed once, in its own projection; the schema check and
    # the field extraction both read that column.
    valid = payload_matches_schema(F.col(payload_column), F.col("_variant"))
    fields = {
        name: F.when(
            F.col("schema_valid"),
            F.try_variant_get(F.col("_variant"), f"$.{name}", "bigint" if name in INTEGER_FIELDS else "string"),
        )
        for name in REQUEST_FIELDS
    }
    return (
        payloads.withColumn("_variant", F.try_parse_json(F.col(payload_column)))
        .withColumn("schema_valid", valid)
        .withColumns(fields)
        .drop("_variant")
    )
