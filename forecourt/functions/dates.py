"""Parsing of manually entered dates. Unparseable values return null and never fail the job.

Spark's pattern parsers throw and catch an exception for each value that does not match, so trying one
format after another is slow. These functions rewrite the text in ISO order and convert it once.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import fold, strip

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Two-digit years up to and including this value map to the 2000s and the rest to the 1900s, as in POSIX.
TWO_DIGIT_YEAR_CUTOFF = 68

_MONTH_NUMBER = "0[1-9]|1[0-2]"
_MONTH_FIRST = rf"(?<m1>{_MONTH_NUMBER})(?<gap1>[-/])(?<d1>\d\d)\k<gap1>"
_DAY_FIRST = rf"(?<d2>\d\d)(?<gap2>[-/])(?<m2>{_MONTH_NUMBER})\k<gap2>"
_TIME_PATTERN = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _to_iso_format(text: Column, day_first: bool, suffix: str) -> Column:
    """Rewrite the date part as yyyy-MM-dd, or return an empty string if none of the five formats matches."""
    alternatives = (
        f"{_DAY_FIRST}|{_MONTH_FIRST}" if day_first else f"{_MONTH_FIRST}|{_DAY_FIRST}"
    )
    normalized = F.regexp_replace(
        strip(text), rf"\A(?:{alternatives})(?<y>\d{{4}})", "${y}-${m1}${m2}-${d1}${d2}"
    )
    return F.regexp_extract(normalized, rf"\A(?!0000){ISO_DATE_PATTERN}{suffix}\z", 0)


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse yyyy-MM-dd, or day and month in either order before the year, separated by ``-`` or ``/``.

    ``day_first`` only affects ambiguous dates, where both orders are valid.
    """
    return _to_iso_format(text, day_first, "").try_cast("date")


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse like ``parse_date``, with an optional `` HH:mm:ss``. The time defaults to midnight."""
    return _to_iso_format(text, day_first, f"({_TIME_PATTERN})?").try_cast(
        "timestamp_ntz"
    )


# Candidate date formats that apply to a whole file, in order of preference.
FILE_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "M-d-yyyy",
    "M.d.yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "d-MMM-yyyy",
    "d MMM yyyy",
    "MMMM d, yyyy",
)
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?<y>(?!0000)\d{4})",
    "MMMM": "(?<m>[A-Za-z]+)",
    "MMM": "(?<m>[A-Za-z]{3})",
    "M": r"(?<m>\d\d?)",
    "d": r"(?<d>\d\d?)",
}


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date using only the given ``FILE_DATE_FORMATS`` entry. Month names are English and case-insensitive."""
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token))
        for token in re.split("([yMd]+)", date_format)
    )

    def date_from_parts(parts: Column) -> Column:
        year, month, day = (F.get(parts, index) for index in range(3))
        if "MMM" in date_format:
            month_names = [
                name if "MMMM" in date_format else name[:3] for name in MONTH_NAMES
            ]
            month = F.array_position(
                F.split(F.lit(" ".join(month_names)), " "), F.lower(month)
            )
        return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")

    matched = F.regexp_extract(text, rf"\A{pattern}\z", 0)
    return _evaluate_once(
        F.split(F.regexp_replace(matched, pattern, "${y} ${m} ${d}"), " "),
        date_from_parts,
    )


# Remove tokens that do not affect the date: weekdays, ordinal suffixes, filler words, punctuation and time zones.
_CLEANUP_RULES = (
    (r"\A(mon|tues?|wed(nes)?|thu(rs?)?|fri|sat(ur)?|sun)(day)?\b\W*", ""),
    (r"(?<=\d)(st|nd|rd|th)\b", ""),
    (r"(?U)(?:[\s,']|\b(?:of|at)\b)++", " "),
    (r"(:\d\d(\.\d+)?( ?[ap]m)?) ?(z|utc|gmt|[+-]\d\d:?\d\d)\z", "$1"),
)
_SEPARATOR = r"(?:[-/.] ?| )"
_DATE_END = r"(?=\z|[ t]\d)"
_YEAR = r"(\d{4}|\d\d)"
_ONE_OR_TWO_DIGITS = r"(\d\d?)"
_SHORT_MONTH = "(0?[1-9]|1[0-2])"
_MONTH_NAME = "([a-z]{3,9})"

# Each rule rewrites one date format to "year|month|day|", which no later rule matches.
_UNAMBIGUOUS_DATE_RULES = (
    (
        rf"\A(\d{{4}}){_SEPARATOR}(\d\d?|[a-z]{{3,9}}){_SEPARATOR}{_ONE_OR_TWO_DIGITS}{_DATE_END}",
        "$1|$2|$3|",
    ),
    (rf"\A(\d{{4}})(\d\d)(\d\d){_DATE_END}", "$1|$2|$3|"),
    (
        rf"\A{_ONE_OR_TWO_DIGITS}{_SEPARATOR}?{_MONTH_NAME}{_SEPARATOR}?{_YEAR}{_DATE_END}",
        "$3|$2|$1|",
    ),
    (
        rf"\A{_MONTH_NAME}{_SEPARATOR}?{_ONE_OR_TWO_DIGITS}{_SEPARATOR}{_YEAR}{_DATE_END}",
        "$3|$1|$2|",
    ),
    (rf"\A{_MONTH_NAME}{_SEPARATOR}(\d{{4}})\z", "$2|$1|1|"),
    (r"\A(\d{4})[-/](\d\d)\z", "$1|$2|1|"),
)
_MONTH_FIRST_RULE = (
    rf"\A{_SHORT_MONTH}{_SEPARATOR}{_ONE_OR_TWO_DIGITS}{_SEPARATOR}{_YEAR}{_DATE_END}",
    "$3|$1|$2|",
)
_DAY_FIRST_RULE = (
    rf"\A{_ONE_OR_TWO_DIGITS}{_SEPARATOR}{_SHORT_MONTH}{_SEPARATOR}{_YEAR}{_DATE_END}",
    "$3|$2|$1|",
)
_DATETIME_PATTERN = (
    r"\A(?!0000)(\d{4}|\d\d)\|(\d\d?|[a-z]+)\|(\d\d?)\|"
    r"(?:[ t](\d\d?)(?=:| ?[ap]m)(?::(\d\d)(?::([0-5]\d(?:\.\d{1,6})?))?)? ?([ap]m)?)?\z"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _timestamp_from_parts(parts: Column) -> Column:
    """Build a timestamp from a string array of year, month, day, hour, minute, second and am/pm."""
    year, day, hour, minute = (parts[index].cast("int") for index in (0, 2, 3, 4))
    month, am_pm = parts[1], parts[6]
    century = (
        F.when(F.length(parts[0]) == 4, 0)
        .when(year <= TWO_DIGIT_YEAR_CUTOFF, 2000)
        .otherwise(1900)
    )
    month_matches = F.transform(
        F.lit(list(MONTH_NAMES)), lambda name: name.startswith(month)
    )
    return F.try_make_timestamp_ntz(
        century + year,
        F.when(month.rlike(r"\d"), month.cast("int")).otherwise(
            F.array_position(month_matches, True).cast("int")
        ),
        day,
        F.when(am_pm == "", hour).when(
            hour <= 12, hour % 12 + (am_pm == "pm").cast("int") * 12
        ),
        minute,
        parts[5].cast("decimal(8,6)"),
    )


def parse_free_form(text: Column, day_first: bool = False) -> Column:
    """Parse a free-form date into a timestamp without time zone.

    In addition to the ``parse_timestamp`` formats, accepts full and abbreviated English month names,
    weekdays, ordinals, dot or space separators, single digits, two-digit years, yyyyMMdd, a month
    without a day (defaults to the first), and 12- or 24-hour times. Any time zone is ignored, so the
    time is not converted.
    """
    ambiguous_rules = (
        (_DAY_FIRST_RULE, _MONTH_FIRST_RULE)
        if day_first
        else (_MONTH_FIRST_RULE, _DAY_FIRST_RULE)
    )
    normalized = fold(text)
    for pattern, replacement in (
        *_CLEANUP_RULES,
        *_UNAMBIGUOUS_DATE_RULES,
        *ambiguous_rules,
    ):
        normalized = F.regexp_replace(normalized, pattern, replacement)
    matched = F.regexp_extract(normalized, _DATETIME_PATTERN, 0)
    parts = F.split(
        F.regexp_replace(matched, _DATETIME_PATTERN, "$1,$2,$3,0$4,0$5,0$6,$7"), ","
    )
    fallback = _evaluate_once(
        parts, lambda fields: F.when(F.size(fields) > 1, _timestamp_from_parts(fields))
    )
    return F.coalesce(parse_timestamp(text, day_first), fallback)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")
