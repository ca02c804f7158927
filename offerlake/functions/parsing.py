"""Column expressions that read dirty text into typed values.

Every reader here is total: text that does not have the documented shape
becomes NULL (or the documented fill value) instead of raising, so one bad row
never stops a job while ANSI mode stays on. All expressions are built-in Spark
functions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

# History time text: a yyyy-MM-dd date, optionally followed by a space or `T`
# and HH:mm:ss with an optional fraction and an optional `Z` or +hh:mm/-hh:mm
# offset; white space around the value is ignored.
HISTORY_TIME_PATTERN = (
    r"\A\s*(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\s*\z"
)

# Readable times lie within years 0001 to 9999 (UTC), the range every client can represent.
EARLIEST_TIME = "0001-01-01 00:00:00"
LATEST_TIME = "9999-12-31 23:59:59.999999"

# Order counts written as plain decimal numbers, optionally signed, with an
# optional exponent; white space around the value is ignored.
ORDER_COUNT_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"

# All white space of Unicode, of which Java's `\s` covers only the ASCII part.
WHITE_SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Request form time text, read as `%Y-%m-%d %H:%M:%S`: a four-digit year from
# 0001, one or two ASCII digits for the other parts, and one or more white-space
# characters between date and time.
REQUEST_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d{{1,2}}-\d{{1,2}}{WHITE_SPACE}+\d{{1,2}}:\d{{1,2}}:\d{{1,2}}\z"
REQUEST_TIME_FORMAT = "yyyy-M-d H:m:s"

MICROS_PER_DAY = 86_400_000_000


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def _is_text(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def history_time_read(text: Column, data_type: DataType = StringType()) -> Column:
    """The raw reading of a history time value, before the range check of :func:`history_time`.

    Text must match :data:`HISTORY_TIME_PATTERN`; an offset is converted to UTC
    and a bare date means midnight. Columns already typed as timestamps or
    dates are passed through.
    """
    if isinstance(data_type, TimestampType):
        return text
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return text.cast("timestamp")
    if not _is_text(data_type):
        return text.try_cast("string").try_cast("timestamp")
    return F.when(text.rlike(HISTORY_TIME_PATTERN), strip_space(text).try_cast("timestamp"))


def within_time_range(timestamp: Column) -> Column:
    """The timestamp when it lies within years 0001 to 9999, else NULL."""
    in_range = timestamp.between(F.lit(EARLIEST_TIME).cast("timestamp"), F.lit(LATEST_TIME).cast("timestamp"))
    return F.when(in_range, timestamp)


def history_time(text: Column, data_type: DataType = StringType()) -> Column:
    """Read a history time value as a UTC timestamp; unreadable text gives NULL.

    For use on one column at a time; the preparation step reads the text once
    with :func:`history_time_read` and applies :func:`within_time_range` to it.
    Columns already typed as timestamps are passed through unchanged.
    """
    if isinstance(data_type, TimestampType):
        return text
    return within_time_range(history_time_read(text, data_type))


def written_date_of(text: Column, readable: Column) -> Column:
    """The date written at the start of a history time text, when ``readable`` is true."""
    return F.when(readable, F.substring(strip_space(text), 1, 10).try_cast("date"))


def written_date(text: Column, data_type: DataType = StringType()) -> Column:
    """The calendar date as written at the start of a history time text.

    An offset in the text is not applied, so `2020-01-31T23:30:00-07:00` gives
    2020-01-31. Text that does not read as a time (as :func:`history_time`
    reads it) gives NULL. Typed timestamps give their UTC date.
    """
    if not _is_text(data_type):
        return history_time(text, data_type).cast("date")
    return written_date_of(text, history_time(text, data_type).isNotNull())


def order_count(text: Column, data_type: DataType = StringType()) -> Column:
    """Read an order count as a double; NULL, empty, unreadable or NaN give 0.0."""
    if isinstance(data_type, NumericType):
        value = text.cast("double")
    elif _is_text(data_type):
        value = F.when(text.rlike(ORDER_COUNT_PATTERN), strip_space(text).try_cast("double"))
    else:
        value = text.try_cast("double")
    return F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))


def amount(value: Column, data_type: DataType) -> Column:
    """Read a voucher amount as a double; NULL and NaN give 0.0, negatives stay."""
    number = value.cast("double") if isinstance(data_type, NumericType) else value.try_cast("double")
    return F.nanvl(F.coalesce(number, F.lit(0.0)), F.lit(0.0))


def missing_count(text: Column, data_type: DataType = StringType()) -> Column:
    """True when an order count is NULL, empty, unreadable or NaN (so it is filled)."""
    if isinstance(data_type, NumericType):
        value = text.cast("double")
    elif _is_text(data_type):
        value = F.when(text.rlike(ORDER_COUNT_PATTERN), strip_space(text).try_cast("double"))
    else:
        value = text.try_cast("double")
    return F.coalesce(value.isNull() | F.isnan(value), F.lit(True))


def missing_amount(value: Column, data_type: DataType) -> Column:
    """True when a voucher amount is NULL or NaN."""
    number = value.cast("double") if isinstance(data_type, NumericType) else value.try_cast("double")
    return F.coalesce(number.isNull() | F.isnan(number), F.lit(True))


def request_time(text: Column) -> Column:
    """Read request form time text strictly as `%Y-%m-%d %H:%M:%S`.

    Runs of white space between date and time count as one separator. Dates
    that do not exist (`2021-02-30`), year 0000, `T` separators, fractions and
    date-only text give NULL.
    """
    normalized = F.regexp_replace(text, WHITE_SPACE + "+", " ")
    return F.when(text.rlike(REQUEST_TIME_PATTERN), F.try_to_timestamp(normalized, F.lit(REQUEST_TIME_FORMAT)))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (exact integer arithmetic)."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    # Subtracting the non-negative remainder first makes the division exact, so
    # the result is the floor even for negative spans.
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def calendar_days_between(start_date: Column, end_date: Column) -> Column:
    """Calendar days from ``start_date`` to ``end_date`` as a double (may be negative)."""
    return F.datediff(end_date, start_date).cast("double")
