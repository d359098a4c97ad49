"""Reporting years.

Reporting year Y runs from 1 September of Y-1 at 00:00:00 through 31 August of Y at 00:00:00. The
rest of 31 August belongs to no year unless ``include_last_day`` is set. Timestamps are
``timestamp_ntz``, and nothing here depends on the session time zone.
"""

from landtally.functions.sql import Sql


def year_bounds(
    first_year: int, last_year: int, include_last_day: bool = False
) -> tuple[str, str]:
    """Return the first timestamp of ``first_year`` and the last timestamp of ``last_year``."""
    end_time = "23:59:59.999999" if include_last_day else "00:00:00"
    return f"{first_year - 1:04d}-09-01 00:00:00", f"{last_year:04d}-08-31 {end_time}"


def in_reporting_years(
    timestamp: Sql, first_year: int, last_year: int, include_last_day: bool = False
) -> Sql:
    """Check whether a timestamp is between the start of ``first_year`` and the end of ``last_year``, inclusive.

    The bounds are literals, so the predicate is pushed down to the scan.
    """
    start, end = year_bounds(first_year, last_year, include_last_day)
    return f"({timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} <= TIMESTAMP_NTZ '{end}')"


def in_year(timestamp: Sql, year: int, include_last_day: bool = False) -> Sql:
    return in_reporting_years(timestamp, year, year, include_last_day)


def in_reporting_year_gap(timestamp: Sql) -> Sql:
    """Check whether a timestamp falls on 31 August after 00:00:00, and so in no reporting year."""
    return f"(month({timestamp}) = 8 AND day({timestamp}) = 31 AND {timestamp} > CAST(date({timestamp}) AS timestamp_ntz))"


def report_year(timestamp: Sql, include_last_day: bool = False) -> Sql:
    """Return the reporting year that contains a timestamp, or null if there is none."""
    year = f"(year({timestamp}) + int(month({timestamp}) >= 9))"
    return (
        year
        if include_last_day
        else f"IF({in_reporting_year_gap(timestamp)}, NULL, {year})"
    )


def truncate_to_seconds(timestamp: Sql) -> Sql:
    """Drop the fractional seconds from a timestamp."""
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return the number of seconds from ``start`` to ``end``, truncated to an integer."""
    return f"CAST({end} - {start} AS bigint)"
