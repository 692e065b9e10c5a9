"""Date and timestamp expressions, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    day,
    hour,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    when,
    year,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MIN_DATE = "0001-01-01"


def run_date_or_today(run_date: date | None) -> Column:
    """Return the run date as a literal column, defaulting to today."""
    return lit(run_date or date.today())


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), day(timestamp), hour(timestamp), zero, zero
    )


def slot_number(timestamp: Column, length: timedelta) -> Column:
    """Return the time slot index of a ``timestamp_ntz``. ``length`` must be whole seconds."""
    seconds = (timestamp - lit(_MIN_DATE).cast("timestamp_ntz")).cast("bigint")
    return call_function("div", seconds, lit(int(length.total_seconds())))


def slot_start(slot_index: int, length: timedelta) -> Column:
    """Return the starting ``timestamp_ntz`` of a slot, given its index from ``slot_number``."""
    return lit(_MIN_DATE).cast("timestamp_ntz") + interval(slot_index * length)


def interval(length: timedelta) -> Column:
    """Convert a timedelta of whole seconds to a day-time interval column."""
    return make_dt_interval(lit(length.days), secs=lit(length.seconds))
