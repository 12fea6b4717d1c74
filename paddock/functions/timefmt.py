"""Logger dates and times: parsing, wall-clock arithmetic, time zones.

Exports carry the logger's local wall clock. A start is parsed into a
`timestamp_ntz`, sample offsets are added on that wall clock, and only then is
the result resolved in the logger's zone. Ambiguous and skipped wall times take
the offset in force before the change. Conversions avoid the session time zone
so results do not depend on it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Chicago"

# English month names, as the logger writes them in its `Date` key.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# `Weekday, Month d, yyyy`; the weekday is not checked.
_DATE = "^[^,]*,\\s+([A-Za-z]+)\\s+([0-9]{1,2}),\\s+([0-9]{4})\\s*$"
# `h:mm AM`
_TIME = "^\\s*([0-9]{1,2}):([0-9]{1,2})\\s+([AaPp][Mm])$"

def parse_local_start(date_text: Column, time_text: Column) -> Column:
    """Local wall-clock start as timestamp_ntz, or null when either part fails."""
    month_name = F.regexp_extract(date_text, _DATE, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(month_name))
    day = F.regexp_extract(date_text, _DATE, 2).try_cast("int")
    year = F.regexp_extract(date_text, _DATE, 3).try_cast("int")
    hour12 = F.regexp_extract(time_text, _TIME, 1).try_cast("int")
    minute = F.regexp_extract(time_text, _TIME, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(time_text, _TIME, 3)) == "PM"
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    ok = (
        date_text.rlike(_DATE)
        & time_text.rlike(_TIME)
        & (month > 0)
        & hour12.between(1, 12)
        & minute.between(0, 59)
    )
    return F.when(
        ok,
        F.try_make_timestamp_ntz(year, month.cast("int"), day, hour, minute, F.lit(0)),
    )


def utc_wall_to_instant(utc_wall: Column) -> Column:
    """Read a UTC wall clock (timestamp_ntz) as an instant (timestamp)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc_wall))


def local_to_instant(local: Column, zone: str) -> Column:
    """Resolve a local wall clock (timestamp_ntz) in `zone` to an instant."""
    return utc_wall_to_instant(F.convert_timezone(F.lit(zone), F.lit("UTC"), local))


def add_wall_micros(local: Column, micros: Column) -> Column:
    """Add a number of microseconds on the wall clock (no zone involved)."""
    return F.timestamp_add("MICROSECOND", micros, local)


def period_micros(rate_hz: Column) -> Column:
    """Sample period in whole microseconds, halves to even, from a rate in Hz."""
    return F.bround(F.lit(1_000_000.0) / rate_hz, 0).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from `earlier` to `later` (exact to the microsecond)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
