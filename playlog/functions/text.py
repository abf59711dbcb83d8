"""Strict parsing of raw strings into typed values.

Each function takes and returns a Spark SQL expression. Surrounding spaces are ignored, and any value that
does not exactly match the expected format is *unparseable* and becomes null. Spark's casts alone are more
lenient: they accept '1993' as a date, or a number followed by a tab.

The regexes below define the accepted formats. Matching them costs several times as much as scanning the
column, so a cheaper fast-path check handles the most common values first.
"""

_NUMBER = r"^ *[+-]?\d+ *\z"
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE = rf"^ *{_DAY}(?:[ T]|\z)"
_TIME = rf"^ *{_DAY} \d\d:\d\d:\d\d *\z"
_FLAG = r"(?i)^ *(?:0|1|false|true|f|t|no|yes|n|y) *\z"
_TRACK_TIME = r"^ *\d{1,3}:[0-5]\d *\z"

_POWERS_OF_TEN = f"array({', '.join(f'{10**exponent}L' for exponent in range(19))})"


def _when_matches(text: str, pattern: str, value: str, surely: str = "false") -> str:
    return f"CASE WHEN ({surely}) OR {text} RLIKE r'{pattern}' THEN {value} END"


def _as_number(text: str, data_type: str) -> str:
    value = f"try_cast({text} AS {data_type})"
    # Fast path: if the number has as many digits as the string has bytes, the string contains only digits.
    is_all_digits = f"{value} >= get({_POWERS_OF_TEN}, octet_length({text}) - 1)"
    return _when_matches(text, _NUMBER, value, surely=is_all_digits)


def as_id(text: str) -> str:
    """Parse a 64-bit integer from ASCII digits with an optional sign, so '007' becomes 7."""
    return _as_number(text, "BIGINT")


def as_int(text: str) -> str:
    """Parse a 32-bit integer."""
    return _as_number(text, "INT")


def as_date(text: str) -> str:
    """Parse a YYYY-MM-DD date. Any suffix starting with a space or 'T' is treated as a time and ignored."""
    # Fast path: once these checks pass, the cast itself rejects non-digits in the remaining positions.
    has_date_format = (
        f"octet_length({text}) = 10 AND {text} >= '1' AND instr({text}, '-') = 5 "
        f"AND locate('-', {text}, 6) = 8 AND contains('0123456789', substr({text}, 10, 1))"
    )
    return _when_matches(
        text, _DATE, f"try_cast({text} AS DATE)", surely=has_date_format
    )


def as_time(text: str) -> str:
    """Parse a 'YYYY-MM-DD HH:MM:SS' timestamp as UTC, regardless of the session time zone."""
    return _when_matches(
        text, _TIME, f"try_cast(concat(trim({text}), 'Z') AS TIMESTAMP)"
    )


def as_flag(text: str) -> str:
    """Parse a boolean from 1, true, t, yes, y or 0, false, f, no, n (case-insensitive)."""
    regex_fallback = _when_matches(text, _FLAG, f"try_cast({text} AS BOOLEAN)")
    return (
        f"CASE {text} WHEN '0' THEN false WHEN '1' THEN true ELSE {regex_fallback} END"
    )


def as_seconds(text: str) -> str:
    """Parse a minutes:seconds track duration into total seconds."""
    minutes, seconds = (
        f"try_cast(substring_index({text}, ':', {index}) AS INT)" for index in (1, -1)
    )
    return _when_matches(text, _TRACK_TIME, f"{minutes} * 60 + {seconds}")
