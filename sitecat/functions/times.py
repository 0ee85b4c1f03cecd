"""Timestamp expressions that are independent of the session time zone."""

from datetime import datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecat.functions.numbers import floor_div
from sitecat.functions.text import MISSING_PLACEHOLDER

LOCAL_ZONE = "Europe/Madrid"

# Durations in microseconds, the unit of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_CLOCK_FORMAT = "dd MMM yyyy, HH:mm (z)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Any other input returns null."""
    text_with_offset = F.when(
        text.rlike(_DATETIME_PATTERN + r"(Z|[+-]\d\d:\d\d)\z"), text
    ).when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    return text_with_offset.try_cast("timestamp")


def clock_text(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a timestamp in the given time zone, e.g. '05 Mar 2025, 08:00 (CET)'; 'N/A' for null."""
    # date_format always uses the session time zone, whereas to_csv accepts one as an option.
    options = {"timestampFormat": _CLOCK_FORMAT, "timeZone": zone, "sep": "|"}
    text = F.to_csv(F.struct(instant), options)
    # If tasks race on the first lookup of a zone's names, the JVM can lose them and print offsets from then on.
    for offset, abbreviation in _zone_abbreviations(zone).items():
        text = F.replace(text, F.lit(f"({offset})"), F.lit(f"({abbreviation})"))
    return F.when(instant.isNull(), MISSING_PLACEHOLDER).otherwise(text)


def _zone_abbreviations(zone: str) -> dict[str, str]:
    """Map the zone's current UTC offsets to abbreviations, e.g. {'GMT+01:00': 'CET'}. Empty for a bare offset."""
    try:
        now = datetime.now(ZoneInfo(zone))
    except ZoneInfoNotFoundError:
        return {}
    sample_dates = [now.replace(month=month, day=15) for month in (1, 7)]
    return {
        f"GMT{day:%:z}".removesuffix("+00:00"): day.tzname()
        for day in sample_dates
        if day.tzname().isalpha()
    }


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by DST transitions."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), DAY).cast("int"))


def truncate_to_utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_div(F.unix_micros(instant), HOUR) * HOUR)


def utc_monday(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    day = utc_day(instant)
    return F.date_sub(day, F.weekday(day))


def local_day(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return utc_day(F.from_utc_timestamp(instant, zone))


def local_hour_of_day(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return F.pmod(
        floor_div(F.unix_micros(F.from_utc_timestamp(instant, zone)), HOUR), F.lit(24)
    )


def local_midnight(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at which a date starts in the given time zone."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day) * F.lit(DAY)), zone)
