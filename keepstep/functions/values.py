"""Strict parsers for amounts, timestamps and booleans. Invalid input returns null.

Spark's casts alone are too lenient: for example, they accept a bare year as a timestamp.
"""

from keepstep.model.kinds import AMOUNT, FLAG, TIME

# Accepted input formats.
_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_BOOLEAN_PATTERN = "(?i:true|t|yes|y|1|false|f|no|n|0)"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *{pattern} *\z'"


def read_amount(text: str) -> str:
    """Parse a number to four decimal places, rounding half away from zero.

    Near-zero values skip the decimal cast, which takes seconds on inputs such as 1e-9999999.
    """
    return f"""CASE WHEN {_matches_pattern(text, _NUMBER_PATTERN)}
        THEN IF(abs(try_cast({text} AS double)) < 1e-9, 0, try_cast({text} AS {AMOUNT})) END"""


def read_time(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, _DATETIME_PATTERN + _OFFSET_PATTERN)} THEN {text}
        WHEN {_matches_pattern(text, _DATETIME_PATTERN)} THEN concat(trim({text}), 'Z') END AS timestamp)"""


def read_flag(text: str) -> str:
    """Parse a boolean from true/false, t/f, yes/no, y/n or 1/0, ignoring case."""
    return f"CASE WHEN {_matches_pattern(text, _BOOLEAN_PATTERN)} THEN try_cast({text} AS {FLAG}) END"


PARSERS = {AMOUNT: read_amount, TIME: read_time, FLAG: read_flag}
