"""Key operations: rule-defined keys, the latest record per key, and collision detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.batches import HAS_WINDOW
from keepstep.functions.text import key_part
from keepstep.model.kinds import KINDS, TEXT, TRANSACTION_KINDS, get_value_types
from keepstep.model.vocabulary import FEED_KEY, LINE_KEY, ROW_KEY
from keepstep.operators.frames import aggregate, with_columns, struct_of
from keepstep.operators.records import case_by_kind

# Structs that begin with these fields sort from the oldest record to the latest.
RECORD_ORDER = ("version_time", *LINE_KEY)


def with_rule_key(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule_key`, built from the columns listed in the feed's rule, or null if there is no rule.

    A field that is not a text column of `df` is treated as null.
    """
    text_columns = [
        name for name, type_ in get_value_types(KINDS).items() if type_ == TEXT
    ]
    available_columns = [
        name for name in ["brand_key", *text_columns] if name in df.columns
    ]
    field_value = (
        "CASE field "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in available_columns)
        + " END"
    )
    with_rules = df.join(
        rules.select(*FEED_KEY, "business_key_fields"), list(FEED_KEY), "left"
    )
    key_parts = f"transform(business_key_fields, field -> {key_part(field_value)})"
    return with_columns(with_rules, rule_key=f"array_join({key_parts}, '|')").drop(
        "business_key_fields"
    )


def source_rule_keys(
    records: DataFrame, batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per batch and rule key with the key's first line, for batches with a valid window."""
    keyed_records = with_rule_key(records.where("business_key IS NOT NULL"), rules)
    batch_keys = aggregate(
        keyed_records,
        ["batch_id", "rule_key"],
        first=f"min({struct_of(*LINE_KEY)})",
        record_count="count(rule_key)",
    )
    windows = batches.where(HAS_WINDOW).selectExpr(
        "batch_id", "requested_from AS scope_from", "requested_to AS scope_to"
    )
    return (
        batch_keys.where("record_count > 0")
        .join(windows, "batch_id")
        .select("*", "first.*")
        .drop("first")
    )


def latest_per_key(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, by version time and then line, with the key's `record_count`."""
    latest = aggregate(
        records,
        ROW_KEY,
        winner=f"max({struct_of(*RECORD_ORDER, *columns)})",
        record_count="count(*)",
    )
    return latest.select(*ROW_KEY, "winner.*", "record_count")


def find_key_collisions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Find transaction keys that more than one distinct raw identifier normalizes to."""

    def select_raw_identifiers(df: DataFrame, is_stored: bool) -> DataFrame:
        source_id = case_by_kind({kind: kind.source_id for kind in TRANSACTION_KINDS})
        return df.where("business_key IS NOT NULL").selectExpr(
            *ROW_KEY,
            "brand_key",
            "coalesce(platform, '') AS platform",
            f"coalesce({source_id}, '') AS source_id",
            f"{is_stored} AS is_stored",
        )

    identifier_variants = aggregate(
        select_raw_identifiers(stored, True).union(
            select_raw_identifiers(records, False)
        ),
        [*ROW_KEY, "brand_key", "platform", "source_id"],
        sightings="count(*)",
        is_stored="bool_or(is_stored)",
    )
    return aggregate(
        identifier_variants,
        ["source_entity", "business_key"],
        spelling_count="count(*)",
        spellings="sort_array(collect_list(concat_ws('|', brand_key, platform, source_id)))",
        sighting_count="sum(sightings)",
        is_stored="bool_or(is_stored)",
    ).where("spelling_count > 1")
