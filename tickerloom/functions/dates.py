"""Date and local time helpers. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    pmod,
    reverse,
    split,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from tickerloom.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "Asia/Ho_Chi_Minh"
SECONDS_PER_DAY = 86_400


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def epoch_date(text: ColumnOrName) -> Column:
    """Parse 9- or 10-digit epoch seconds as a UTC date, returning null for any other input."""
    text = as_column(text)
    return _epoch_seconds_to_date(
        when(text.rlike(r"\A\d{9,10}\z"), text).cast("bigint")
    )


def local_date(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    return _epoch_seconds_to_date(_local_epoch_seconds(instant, zone))


def local_time_text(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp as `dd/MM/yyyy HH:mm` in `zone`."""
    seconds = _local_epoch_seconds(instant, zone)
    minute_of_day = floor(pmod(seconds, SECONDS_PER_DAY) / 60)
    date_text = array_join(
        reverse(split(_epoch_seconds_to_date(seconds).cast("string"), "-")), "/"
    )
    return format_string(
        "%s %02d:%02d", date_text, floor(minute_of_day / 60), minute_of_day % 60
    )


def local_midnight(day: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at which `day` starts in `zone`."""
    wall_clock_time = timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)
    return to_utc_timestamp(wall_clock_time, zone)


def parse_local_timestamp(text: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Parse a strict `yyyy-MM-ddTHH:mm` timestamp in `zone`, returning null if invalid."""
    text = as_column(text)
    text = when(text.rlike(r"\A.{10}T([01]\d|2[0-3]):[0-5]\d\z"), text)
    epoch_days = unix_date(strict_date(text.substr(1, 10))).cast("bigint")
    minutes = text.substr(12, 2).cast("int") * 60 + text.substr(15, 2).cast("int")
    return to_utc_timestamp(
        timestamp_seconds(epoch_days * SECONDS_PER_DAY + minutes * 60), zone
    )


def format_month(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def _local_epoch_seconds(instant: ColumnOrName, zone: str) -> Column:
    """Return epoch seconds shifted by the UTC offset of `zone`."""
    return unix_seconds(from_utc_timestamp(instant, zone))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
