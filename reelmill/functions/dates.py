"""Date parsing and UTC timestamp formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.text import matches_pattern, strip

_YEAR = r"(?!0000)[0-9]{4}"
_MONTH_OR_DAY = r"[0-9]{1,2}"
_TIME = r"[ T](?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]++)?)?"
_ZONE = r" ?(?:Z|UTC|GMT|[+-][0-9]{2}(?::?[0-9]{2})?)"


def written_date(text: Column) -> Column:
    """Parse a date such as `7 March 2019`, or return null if invalid. The month name is case-insensitive."""
    is_well_formed = matches_pattern(text, rf"{_MONTH_OR_DAY} [A-Za-z]++ {_YEAR}")
    return F.when(is_well_formed, F.try_to_date(strip(text), "d MMMM yyyy"))


def iso_date(text: Column) -> Column:
    """Parse a full ISO date such as `1994-10-14`, or return null if invalid."""
    return F.when(
        matches_pattern(text, rf"{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}"),
        text.try_cast("date"),
    )


def release_year(text: Column, allow_time: bool = True) -> Column:
    """Extract the year from `1994`, `1994-10` or `1994-10-14`. With `allow_time`, a time may follow a full date."""
    time_pattern = f"(?:{_TIME}(?:{_ZONE})?)?" if allow_time else ""
    date_pattern = rf"{_YEAR}(?:-{_MONTH_OR_DAY}(?:-{_MONTH_OR_DAY}{time_pattern})?)?"
    return F.when(matches_pattern(text, date_pattern), F.year(text.try_cast("date")))


def month_index(date: Column) -> Column:
    """Convert a date to a sequential month index, for arithmetic on month ranges."""
    return F.year(date) * 12 + F.month(date)


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC. `date_format` is unsuitable because it always uses the session time zone."""
    return F.to_csv(
        F.struct(timestamp), {"timeZone": "UTC", "timestampFormat": pattern}
    )


def window_json(window: Column) -> Column:
    """Serialize a time window as `{"start":"...Z","end":"...Z"}` for storage in a database text column."""
    return F.to_json(
        window, {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    )
