"""SQL expressions for strings, business keys and deterministic IDs."""

from collections.abc import Iterable, Mapping


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    literals = ", ".join(map(quote, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Build a CASE expression returning the first label whose condition is true, or null if none match."""
    return f"CASE {' '.join(f'WHEN {predicate} THEN {quote(label)}' for label, predicate in conditions.items())} END"


def fold(text: str) -> str:
    """Lowercase a string and trim leading and trailing spaces, but not tabs."""
    return f"lower(trim({text}))"


def key_part(text: str) -> str:
    """Normalize a business key part: trim, lowercase and replace null with an empty string."""
    return f"coalesce({fold(text)}, '')"


def business_key(*parts: str) -> str:
    """Build a pipe-delimited key from normalized parts. Null parts keep their position as empty strings."""
    return f"concat_ws('|', {', '.join(map(key_part, parts))})"


def player_key(brand: str, username: str) -> str:
    """Build the business key of a transaction's player, or null if the brand or username is null."""
    return f"concat({fold(brand)}, '|', {fold(username)})"


def is_non_blank(line: str) -> str:
    """Check whether a line contains anything other than spaces, tabs and carriage returns."""
    return rf"({line} RLIKE r'[^ \t\r]')"


def trim_payload(line: str) -> str:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return rf"btrim({line}, ' \t\r')"


def stable_uuid(*parts: str) -> str:
    """Hash the parts into a UUID-formatted ID that is stable across reruns and task retries."""
    digest = f"md5(concat_ws('|', {', '.join(parts)}))"
    return (
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    )


def stable_numeric_id(*parts: str) -> str:
    """Generate a deterministic, non-negative 63-bit ID for tables with numeric IDs."""
    return f"shiftrightunsigned(xxhash64({', '.join(parts)}), 1)"
