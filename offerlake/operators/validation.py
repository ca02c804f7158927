"""Table-wide checks of the request form, and the status they imply.

Each check is a Boolean column that is never NULL and does not depend on the
others, so the whole table is judged in one projection and one bad row never
stops a job. The status is the first failing check in a fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.bands import SEGMENT_NAMES
from offerlake.functions.parsing import request_time
from offerlake.sources.requests import REQUEST_FIELDS

# Countries the request service accepts, compared exactly.
ALLOWED_COUNTRIES = ("Peru", "Latvia", "Australia", "China")

OK = "OK"
NOT_AVAILABLE = "NOT_AVAILABLE"
OUT_OF_RANGE = "OUT_OF_RANGE"

# Check name, rejection status and the message the request service returns,
# in order of precedence.
CHECKS = (
    ("fields_present", "INVALID_SCHEMA", "provide a valid payload"),
    ("dates_valid", "INVALID_DATE_FORMAT", "Incorrect data format, should be YYYY-MM-DD"),
    (
        "date_order_valid",
        "FIRST_AFTER_LAST",
        "Error in dates passed, first_order_ts cannot be greater than last_order_ts",
    ),
    (
        "not_future",
        "LAST_IN_FUTURE",
        "Error in dates passed, last_order_ts cannot be greater than current_ts",
    ),
    ("country_valid", "INVALID_COUNTRY", "provide valid country_codes"),
    ("segment_valid", "INVALID_SEGMENT", "Provide valid customer segment"),
)
OUT_OF_RANGE_MESSAGE = "value is outside every segment"
CHECK_NAMES = tuple(name for name, _, _ in CHECKS)
REJECTION_MESSAGES = {status: message for _, status, message in CHECKS} | {OUT_OF_RANGE: OUT_OF_RANGE_MESSAGE}


def _never_null(test: Column) -> Column:
    return F.coalesce(test, F.lit(False))


def check_columns(
    as_of: Column,
    countries: Sequence[str] = ALLOWED_COUNTRIES,
    segments: Sequence[str] = SEGMENT_NAMES,
    last: Column | None = None,
    first: Column | None = None,
) -> dict[str, Column]:
    """The six request checks as never-NULL Boolean columns, keyed by name.

    ``last`` and ``first`` are the parsed order times; by default they are
    parsed here. Callers that need the parsed times elsewhere pass columns
    computed once, so the text is parsed once per row.
    """
    last = request_time(F.col("last_order_ts")) if last is None else last
    first = request_time(F.col("first_order_ts")) if first is None else first
    present = F.lit(True)
    for name in REQUEST_FIELDS:
        present = present & F.col(name).isNotNull()
    return {
        "fields_present": _never_null(present),
        "dates_valid": _never_null(last.isNotNull() & first.isNotNull()),
        "date_order_valid": _never_null(first <= last),
        "not_future": _never_null(last <= as_of),
        "country_valid": _never_null(F.col("country_code").isin(list(countries))),
        "segment_valid": _never_null(F.col("segment_name").isin(list(segments))),
    }


def with_checks(requests: DataFrame, as_of: Column, countries: Sequence[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Add the six check columns to typed requests."""
    return requests.withColumns(check_columns(as_of, countries))


def rejection_status(checks: dict[str, Column] | None = None) -> Column:
    """The status of the first failing check, NULL when every check passes."""
    chain = None
    for name, status, _ in CHECKS:
        failed = ~(checks[name] if checks else F.col(name))
        chain = F.when(failed, F.lit(status)) if chain is None else chain.when(failed, F.lit(status))
    return chain


def error_message(status: Column) -> Column:
    """The service message for a rejection status, NULL for OK and NOT_AVAILABLE."""
    chain = None
    for code, message in REJECTION_MESSAGES.items():
        chain = F.when(status == code, F.lit(message)) if chain is None else chain.when(status == code, F.lit(message))
    return chain
