"""UTC timestamp functions for messages and reports, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000

_WIRE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\z"


def now() -> Column:
    """Return the current time, evaluated per row and use; ``current_timestamp`` is per batch."""
    return F.reflect(F.lit("java.time.Instant"), F.lit("now")).cast("timestamp")


def format_seconds(time: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds. Used for post creation times."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def format_micros(time: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. Used for stage timestamps."""
    fraction = F.pmod(F.unix_micros(time), MICROS_PER_SECOND).cast("string")
    return F.concat(format_seconds(time), F.lit("."), F.lpad(fraction, 6, "0"))


def format_iso(time: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ssZ``. Used for the lower bound of a tweet search."""
    return F.concat(F.translate(format_seconds(time), " ", "T"), F.lit("Z"))


def parse(text: Column | str) -> Column:
    """Parse the output of ``format_seconds`` or ``format_micros``; other input yields null."""
    return F.concat(
        F.regexp_extract(text, _WIRE_TIMESTAMP_PATTERN, 0), F.lit("Z")
    ).try_cast("timestamp")


def epoch_period(time: Column | str, seconds: int) -> Column:
    """Return the index, since the epoch, of the ``seconds``-long window containing ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its minute, hour or other ``seconds``-long window."""
    return F.timestamp_seconds(epoch_period(time, seconds) * seconds)


def epoch_day(time: Column | str) -> Column:
    """Return the number of UTC days since the epoch."""
    return epoch_period(time, DAY)


def day(time: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(epoch_day(time))


def is_on_day(column_name: str, utc_day: date) -> Column:
    """Check whether a timestamp falls on ``utc_day``, using a range to allow predicate pushdown."""
    start = (utc_day - date(1970, 1, 1)).days * DAY
    lower_bound, upper_bound = (
        F.timestamp_seconds(F.lit(second)) for second in (start, start + DAY)
    )
    return (F.col(column_name) >= lower_bound) & (F.col(column_name) < upper_bound)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)
