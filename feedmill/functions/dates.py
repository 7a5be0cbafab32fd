"""SQL expressions for timezone-naive datetimes. Results never depend on the session time zone."""

import re

from feedmill.functions.cells import matches, number
from feedmill.functions.sql import Sql, case_when, let, literal, regex_quoted

# Weekday names by language, starting with Monday.
WEEKDAYS = {
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
    "de": (
        "Montag",
        "Dienstag",
        "Mittwoch",
        "Donnerstag",
        "Freitag",
        "Samstag",
        "Sonntag",
    ),
    "es": ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"),
    "fr": ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"),
}

_SESSION_IS_UTC = "current_timezone() IN ('UTC', 'Etc/UTC')"
_YEAR = "(?!0000)[0-9]{4}"
_ISO = _YEAR + "-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_PATTERN_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.", re.DOTALL)


def parse_iso_datetime(cell: Sql) -> Sql:
    """Parse `yyyy-MM-dd` with an optional `HH:mm:ss` after a `T` or a space; otherwise null."""
    return f"IF({matches(cell, _ISO)}, try_cast({cell} AS TIMESTAMP_NTZ), NULL)"


def parse_datetime(cell: Sql, pattern: str) -> Sql:
    """Parse with a Spark datetime pattern; null unless the entire cell is a valid datetime."""
    regex = _PATTERN_TOKEN.sub(lambda match: _token_regex(match[0]), pattern)
    # Spark's only parser that returns null on invalid input is timezone-aware, so parse as UTC.
    timestamp = f"try_to_timestamp(concat({cell}, ' Z'), {literal(pattern + ' X')})"
    return f"IF({matches(cell, regex)}, {to_utc(timestamp)}, NULL)"


def parse_excel_datetime(cell: Sql) -> Sql:
    """Parse an Excel serial date, rounded to the nearest second; null for any other value.

    Serial numbers below 61 are rejected because Excel treats 1900 as a leap year.
    """
    seconds = "bigint(round(days * 86400)) * INTERVAL '1' SECOND"
    timestamp = (
        f"IF(days BETWEEN 61 AND 2958465, TIMESTAMP_NTZ '1899-12-30' + {seconds}, NULL)"
    )
    return let("days", number(cell), timestamp)


def to_utc(timestamp: Sql) -> Sql:
    """Convert a timezone-aware timestamp to a TIMESTAMP_NTZ in UTC.

    In a UTC session this is a plain cast, which preserves predicate pushdown.
    """
    since_epoch = f"unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    direct_cast = f"CAST({timestamp} AS TIMESTAMP_NTZ)"
    return f"IF({_SESSION_IS_UTC}, {direct_cast}, TIMESTAMP_NTZ '1970-01-01' + {since_epoch})"


def _token_regex(token: str) -> str:
    """Return the validation regex for a datetime pattern token, as Spark accepts extra digits."""
    if token == "yyyy":
        return _YEAR
    if token[0] in "MdHhms" and len(token) <= 2:
        return f"[0-9]{{{len(token)},2}}"
    return ".*?" if token[0].isalpha() or token[0] == "'" else regex_quoted(token)


def format_datetime(timestamp: Sql, pattern: str) -> Sql:
    """Format a datetime as a string.

    `date_format` first converts to the session time zone, which shifts times that fall in a
    daylight saving gap. Non-UTC sessions therefore use the slower JSON writer.
    """
    as_json = (
        f"to_json(array({timestamp}), map('timestampNTZFormat', {literal(pattern)}))"
    )
    return case_when(
        [
            (_SESSION_IS_UTC, f"date_format({timestamp}, {literal(pattern)})"),
            (f"{timestamp} IS NOT NULL", f"get_json_object({as_json}, '$[0]')"),
        ]
    )


def seconds_between(start: Sql, end: Sql) -> Sql:
    return f"CAST({end} - {start} AS BIGINT)"


def seconds_since_year_one(timestamp: Sql) -> Sql:
    """Return the number of whole seconds since 0001-01-01."""
    return seconds_between("TIMESTAMP_NTZ '0001-01-01'", timestamp)


def epoch_micros(timestamp: Sql) -> Sql:
    """Convert a UTC datetime to Unix epoch microseconds, regardless of the session time zone."""
    return f"unix_micros(CAST(string({timestamp}) || 'Z' AS TIMESTAMP_LTZ))"


def weekday_name(day: Sql, language: Sql) -> Sql:
    """Return the localized name of weekday 0 (Monday) to 6, falling back to English."""
    names = case_when(
        [
            (f"{language} = {literal(code)}", literal(days))
            for code, days in WEEKDAYS.items()
        ],
        otherwise=literal(WEEKDAYS["en"]),
    )
    return f"get({names}, try_cast({day} AS INT))"
