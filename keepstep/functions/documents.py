"""SQL expressions for reading JSON from strings or Spark variant values."""

from collections.abc import Mapping

from keepstep.functions.text import quote

# JSON writer options that preserve null fields and microsecond timestamp precision.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CORRUPT_RECORD_FIELD = "_unparsed_text"
_STRICT_JSON = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_FIELD}')"""

# Numbers with an exponent or over 38 digits are parsed as doubles, which guarantee only 15 significant digits.
_LONG_NUMBER = r"(?=-?(?:[0-9.]{16,}+[eE]|[0-9.]{39}))-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MAY_HAVE_LONG_NUMBER = "[0-9.]{16}"
_UP_TO_LONG_NUMBER = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_NUMBER})[0-9.eE+-]++)*+)({_LONG_NUMBER})"""
NUMBER_TAG = "keepstep-exact-number:"


def quote_long_numbers(json_text: str, tag: str = "") -> str:
    """Convert JSON numbers that would lose precision as doubles to strings prefixed with `tag`."""
    quoted = f"""regexp_replace({json_text}, r'{_UP_TO_LONG_NUMBER}', '$1"{tag}$2"')"""
    return f"IF({json_text} RLIKE '{_MAY_HAVE_LONG_NUMBER}', {quoted}, {json_text})"


def unquote_tagged_numbers(json_text: str) -> str:
    """Restore the numbers that `quote_long_numbers` quoted with `NUMBER_TAG`."""
    return f"""regexp_replace({json_text}, '"{NUMBER_TAG}([^"]++)"', '$1')"""


def is_object(variant: str) -> str:
    """Check whether the variant is a JSON object rather than an array, a scalar or malformed JSON."""
    return f"(try_variant_get({variant}, '$', 'struct<>') IS NOT NULL)"


def member(variant: str, field_name: str, data_type: str = "string") -> str:
    """Extract a top-level field as `data_type`, or null if it is missing or the cast fails."""
    return f"try_variant_get({variant}, '$.{field_name}', {quote(data_type)})"


def is_json_string(variant: str, field_name: str) -> str:
    """Check whether a top-level field is a JSON string."""
    return f"(schema_of_variant({member(variant, field_name, 'variant')}) <=> 'STRING')"


def is_json_true(variant: str, field_name: str) -> str:
    """Check whether a field is the JSON literal `true`, not a string or number that casts to true."""
    return f"(to_json({member(variant, field_name, 'variant')}) <=> 'true')"


def extract_json_fields(json_text: str, field_types: Mapping[str, str]) -> str:
    """Parse the fields at the given dotted paths into a struct in a single pass."""
    schema = _struct_type({**field_types, _CORRUPT_RECORD_FIELD: "string"})
    return f"from_json({json_text}, {quote(schema)}, {_STRICT_JSON})"


def fetched_cleanly(members: str) -> str:
    """Check whether `extract_json_fields` parsed a JSON object whose nesting matches the requested paths."""
    return f"({members} IS NOT NULL AND {members}.{_CORRUPT_RECORD_FIELD} IS NULL)"


def quote_field_path(path: str) -> str:
    """Quote each segment of a dotted field path with backticks."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path.split("."))


def _struct_type(field_types: Mapping[str, str]) -> str:
    fields: dict[str, str | dict] = {}
    for path, data_type in field_types.items():
        name, dot, subpath = path.partition(".")
        if dot:
            fields.setdefault(name, {})[subpath] = data_type
        else:
            fields[name] = data_type
    field_defs = (
        f"{quote_field_path(name)}: {_struct_type(field_type) if isinstance(field_type, dict) else field_type}"
        for name, field_type in fields.items()
    )
    return f"struct<{', '.join(field_defs)}>"
