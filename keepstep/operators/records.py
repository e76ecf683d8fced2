"""Parse landed lines into typed, validated records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions import documents
from keepstep.functions.payloads import payload_hash
from keepstep.functions.text import (
    business_key,
    first_matching_label,
    fold,
    is_non_blank,
    is_in,
    trim_payload,
    quote,
)
from keepstep.functions.times import VERSION_TIME
from keepstep.functions.values import PARSERS
from keepstep.model.kinds import AMOUNT, FLAG, KINDS, TIME, RecordKind, get_value_types
from keepstep.model.layouts import BUILT_IN_LAYOUTS, Layout, get_layout_kinds
from keepstep.model.vocabulary import FEED_KEY, LINE_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    block_filter_pushdown,
    first_per_key,
    matching,
    union_all,
    without,
)
from keepstep.sources.scratch import materialize

LINE_BIT = "shiftleft(1L, line_number & 63)"

# Quarantine reason for an unparseable value of each type. The first match is reported.
_CAST_ERROR_CODES = {AMOUNT: "bad_number", TIME: "bad_timestamp", FLAG: "bad_boolean"}


def read_records(
    lines: DataFrame, config: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Deduplicate the non-blank lines and parse each into a record with `apply_layouts`."""
    return block_filter_pushdown(
        apply_layouts(
            extract_distinct_payloads(lines), select_adapter_config(config), layouts
        )
    )


def select_adapter_config(config: DataFrame) -> DataFrame:
    """Materialize the config columns for `apply_layouts`. Accurate size statistics let Spark avoid shuffling the lines."""
    return materialize(config.select(*FEED_KEY, "adapter"))


def extract_distinct_payloads(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines, deduplicated by file and line number.

    Few files are read more than once, and line numbers alone identify them. Only those files' lines
    are shuffled; all others go straight from the scan to the parser.
    """
    bitmaps = build_line_bitmaps(lines, ["object_id"], line_count="count(*)")
    reread_files = materialize(
        bitmaps.where("line_count > bit_count(seen)").select("object_id").distinct()
    )
    unique_lines, reread_lines = (
        join_fn(lines, reread_files, ["object_id"]) for join_fn in (without, matching)
    )
    return extract_payloads(union_all(unique_lines, deduplicate_lines(reread_lines)))


def extract_payloads(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines, with their trimmed text as `payload`."""
    return with_columns(
        lines.where(is_non_blank("line_text")), payload=trim_payload("line_text")
    )


def with_payload_hash(df: DataFrame) -> DataFrame:
    """Add `payload_hash`, unless the file reader has already added it."""
    return (
        df
        if "payload_hash" in df.columns
        else df.withColumn("payload_hash", payload_hash("line_text"))
    )


def deduplicate_lines(df: DataFrame) -> DataFrame:
    """Drop duplicate lines caused by reading a file more than once."""
    return first_per_key(df, LINE_KEY, "line_number")


def count_records(lines: DataFrame, group_key: str) -> DataFrame:
    """Return `record_count` per `object_id` or `batch_id`, excluding blank and duplicate lines."""
    bitmaps = build_line_bitmaps(
        lines.where(is_non_blank("line_text")), sorted({group_key, "object_id"})
    )
    return aggregate(bitmaps, [group_key], record_count="sum(bit_count(seen))")


def build_line_bitmaps(
    lines: DataFrame, keys: Sequence[str], /, **extra_aggregates: str
) -> DataFrame:
    """Encode a file's line numbers as one 64-bit `seen` bitmap per `block`, with any `extra_aggregates`.

    Duplicate lines set the same bit, so they are deduplicated before the shuffle. Supports streaming DataFrames.
    """
    blocks = with_columns(lines, block="shiftright(line_number, 6)")
    return aggregate(
        blocks, [*keys, "block"], seen=f"bit_or({LINE_BIT})", **extra_aggregates
    )


def resolve_feed_adapters(
    config: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Return the feeds whose configured layout is compatible with their entity, with that `adapter`."""
    is_compatible = " OR ".join(
        f"(adapter = {quote(layout.name)} AND {is_kind(layout.kind)})"
        for layout in layouts
    )
    return config.where(is_compatible).select(*FEED_KEY, "adapter")


def apply_layouts(
    df: DataFrame, config: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Parse each row's `line_text` using its feed's layout. Supports streaming DataFrames.

    Adds the typed value columns of the layouts' kinds, and:

    - `adapter`, `source_id`, `main_amount` and `version_time`;
    - `business_key`, null unless the record is a JSON object with a usable id;
    - `bad_column`, the first amount, time or flag column that fails to parse;
    - `is_valid`, plus `reason_code` and `rejected_payload` for records that cannot be staged.
    """
    kinds = get_layout_kinds(layouts)
    value_types = get_value_types(kinds)
    columns_by_error = {
        error_code: [name for name in value_types if value_types[name] == type_]
        for type_, error_code in _CAST_ERROR_CODES.items()
    }
    cast_columns = [name for names in columns_by_error.values() for name in names]
    parsed = with_columns(
        _with_typed_columns(_with_adapter(df, config, layouts), layouts),
        bad_column=first_matching_label(
            {
                name: f"{name} IS NULL AND trim(_text_{name}) <> ''"
                for name in cast_columns
            }
        ),
        source_id=case_by_kind({kind: kind.source_id for kind in kinds}),
        main_amount=main_amount(kinds),
        version_time=VERSION_TIME,
    )

    key_expr = case_by_kind(
        {kind: business_key("brand_key", *kind.key_parts) for kind in kinds}
    )
    rejection_rules = {
        "malformed_json": "NOT _is_object",
        "unknown_feed": "adapter IS NULL",
        "missing_key": "coalesce(trim(source_id), '') = ''",
        **{
            error_code: is_in("bad_column", names)
            for error_code, names in columns_by_error.items()
            if names
        },
    }
    validated = with_columns(
        parsed,
        business_key=f"IF(_is_object AND trim(source_id) <> '', {key_expr}, NULL)",
        reason_code=first_matching_label(rejection_rules),
    )
    return validated.selectExpr(
        f"* EXCEPT (_is_object, {', '.join(f'_text_{name}' for name in cast_columns)})",
        "reason_code IS NULL AS is_valid",
        f"IF(reason_code IS NULL, NULL, {trim_payload('line_text')}) AS rejected_payload",
    )


def is_kind(kind: RecordKind) -> str:
    return is_in("source_entity", kind.entities)


def case_by_kind(exprs_by_kind: dict[RecordKind, str]) -> str:
    """Build a CASE expression that branches on the record kind of the row's `source_entity`."""
    branches = " ".join(
        f"WHEN {is_kind(kind)} THEN {sql}" for kind, sql in exprs_by_kind.items()
    )
    return f"CASE {branches} END"


def main_amount(kinds: Sequence[RecordKind] = KINDS) -> str:
    """Build an expression that coalesces the bet amount, wallet amount and balance."""
    return f"coalesce({', '.join(kind.main_amount for kind in kinds)})"


def _with_adapter(
    df: DataFrame, config: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    joined = df.join(resolve_feed_adapters(config, layouts), list(FEED_KEY), "left")
    fallbacks = {
        layout.kind: quote(layout.name) for layout in layouts if layout.is_fallback
    }
    if not fallbacks:
        return joined
    return with_columns(joined, adapter=f"coalesce(adapter, {case_by_kind(fallbacks)})")


def _with_typed_columns(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add the value columns, `_is_object`, and the raw text of each cast value as `_text_<column>`."""
    value_types = get_value_types(get_layout_kinds(layouts))

    def build_fields_expr(layout: Layout) -> str:
        # Read amounts as variants: as a string, a JSON number would pass through a double and lose precision.
        field_types = {
            field: "variant" if value_types[column] == AMOUNT else "string"
            for column, field in layout.members.items()
        }
        fields_expr = documents.extract_json_fields(
            documents.quote_long_numbers("line_text"), field_types
        )
        return f"IF(adapter = {quote(layout.name)}, {fields_expr}, NULL)"

    layout_structs = {
        f"_members_{index}": build_fields_expr(layout)
        for index, layout in enumerate(layouts)
    }

    def build_text_expr(column: str) -> str:
        source_exprs = [
            f"string({struct_column}.{documents.quote_field_path(layout.members[column])})"
            for struct_column, layout in zip(layout_structs, layouts)
            if column in layout.members
        ]
        return (
            f"coalesce({', '.join(source_exprs or ['string(NULL)'])}) AS _text_{column}"
        )

    def build_value_expr(column: str) -> str:
        parser = (
            fold
            if column == "player_username"
            else PARSERS.get(value_types[column], str)
        )
        return f"{parser(f'_text_{column}')} AS {column}"

    raw_values = with_columns(df, **layout_structs).selectExpr(
        f"* EXCEPT ({', '.join(layout_structs)})",
        f"{' OR '.join(map(documents.fetched_cleanly, layout_structs))} AS _fits",
        *map(build_text_expr, value_types),
    )
    temp_columns = [
        "_fits",
        *(
            f"_text_{name}"
            for name, type_ in value_types.items()
            if type_ not in PARSERS
        ),
    ]
    # Reparsing is rarely needed. Doing it here also keeps this wide projection out of whole-stage code
    # generation, whose single method would grow too large for the JVM to compile.
    is_json_object = documents.fetched_cleanly(
        documents.extract_json_fields("line_text", {})
    )
    return raw_values.selectExpr(
        f"* EXCEPT ({', '.join(temp_columns)})",
        f"IF(_fits, true, {is_json_object}) AS _is_object",
        *map(build_value_expr, value_types),
    )
