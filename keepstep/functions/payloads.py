"""Vectorized Arrow UDFs for payload operations that Spark's built-in functions cannot express."""

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    rlike,
    sha2,
    to_json,
    try_parse_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_OR_NUMBER = re.compile(
    r'"(?:[^"\\]|\\.)*"|(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)
_EXPONENT_OR_LONG_NUMBER = r"[:,\[]\s*-?([0-9.]+[eE]|[0-9.]{38})"
_EXACT_DIGITS = 38
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def payload_hash(payload: Column | str) -> Column:
    """Return the MD5 hash of a JSON object's canonical form, or null for any other input.

    The canonical form is compact ASCII JSON with keys sorted recursively and floats in their shortest
    round-trip representation. Spark's `to_json` serializes both strings and numbers differently.
    """

    @arrow_udf("string")
    def canonical_md5(payloads: pa.Array) -> pa.Array:
        return _map_distinct(payloads, make_payload_hasher(), pa.string())

    return canonical_md5(payload)


def make_payload_hasher() -> Callable[[str], str | None]:
    """Return a plain Python version of `payload_hash` for tasks that already have the payload in memory."""
    # `int` rejects NaN and Infinity, which are not valid JSON.
    decode = json.JSONDecoder(parse_constant=int).decode
    encode = json.JSONEncoder(sort_keys=True, separators=(",", ":")).encode

    def compute_hash(text: str) -> str | None:
        try:
            canonical_json = encode(decode(text))
        except (ValueError, RecursionError):
            return None
        return (
            hashlib.md5(canonical_json.encode()).hexdigest()
            if canonical_json[0] == "{"
            else None
        )

    return compute_hash


def hash_canonical_json(payload: str) -> Column:
    """Return a hash that is identical for equal JSON objects, regardless of number formatting.

    The variant type normalizes key order, escapes and trailing zeros. Only the rare payloads with
    an exponent or a very long number are first sent to Python for number normalization.
    """

    @arrow_udf("string")
    def normalize_numbers(payloads: pa.Array) -> pa.Array:
        return _map_distinct(
            payloads,
            lambda text: _STRING_OR_NUMBER.sub(_normalize_number, text),
            pa.string(),
        )

    payload_to_normalize = when(
        rlike(payload, lit(_EXPONENT_OR_LONG_NUMBER)), col(payload)
    )
    canonical_json = to_json(
        try_parse_json(coalesce(normalize_numbers(payload_to_normalize), payload))
    )
    return when(rlike(payload, lit(r"^\s*\{")), unhex(sha2(canonical_json, 256)))


def extract_field_types(payload: Column | str) -> Column:
    """Return the distinct `(member_path, json_type)` pairs of a JSON object, including nested fields."""
    return_type = pa.list_(
        pa.struct({"member_path": pa.string(), "json_type": pa.string()})
    )

    def infer_field_types(text: str) -> list[tuple[str, str]]:
        document, _ = json.JSONDecoder(parse_int=float).raw_decode(text.lstrip())
        return sorted(
            {(path, _JSON_TYPES[type(value)]) for path, value in _walk_fields(document)}
        )

    @arrow_udf(from_arrow_type(return_type))
    def list_field_types(payloads: pa.Array) -> pa.Array:
        return _map_distinct(payloads, infer_field_types, return_type)

    return list_field_types(payload)


def extract_field_values(payload: Column | str) -> Column:
    """Return `(member_path, text)` pairs for a JSON object's non-empty strings, numbers and booleans."""
    return_type = pa.list_(pa.struct({"member_path": pa.string(), "text": pa.string()}))

    @arrow_udf(from_arrow_type(return_type))
    def list_field_values(payloads: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(parse_int=str, parse_float=str).decode

        def parse_field_values(text: str) -> list[tuple[str, str]] | None:
            try:
                return [
                    (path, value if isinstance(value, str) else str(value).lower())
                    for path, value in _walk_fields(decode(text))
                    if isinstance(value, str | bool) and value != ""
                ]
            except (ValueError, AttributeError, RecursionError):
                return None

        return _map_distinct(payloads, parse_field_values, return_type)

    return list_field_values(payload)


def _map_distinct(
    values: pa.Array, func: Callable[[str], object], return_type: pa.DataType
) -> pa.Array:
    """Apply `func` once per distinct value in an Arrow batch, since overlapping pulls produce many duplicates."""
    encoded = values.dictionary_encode()
    return pa.array(list(map(func, encoded.dictionary.to_pylist())), return_type).take(
        encoded.indices
    )


def _walk_fields(document: dict) -> Iterator[tuple[str, object]]:
    stack = [("", document)]
    while stack:
        prefix, current = stack.pop()
        for name, value in current.items():
            yield prefix + name, value
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))


def _normalize_number(token: re.Match) -> str:
    """Rewrite a number in plain decimal notation, or as a tagged placeholder if a variant would lose precision."""
    try:
        sign, digits, exponent = Decimal(token[1]).as_tuple()
    except (TypeError, InvalidOperation):
        return token[0]
    significand = "".join(map(str, digits)).rstrip("0")
    exponent += len(digits) - len(significand)
    normalized = f"{'-' * sign}{significand}e{exponent}" if significand else "0"
    if (
        significand
        and max(len(significand), len(significand) + exponent, -exponent)
        > _EXACT_DIGITS
    ):
        return json.dumps({"\0number": normalized})
    return f" {Decimal(normalized):f} "
