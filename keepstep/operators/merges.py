"""Operations on the final tables: bulk upserts, key lookups, and diffs between two states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.text import stable_uuid
from keepstep.functions.times import VERSION_TIME, is_older, utc_day
from keepstep.model.kinds import RecordKind, get_value_types
from keepstep.model.vocabulary import DELETE_FIELDS, ROW_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    matching,
    struct_of,
    union_all,
)
from keepstep.operators.keys import latest_per_key
from keepstep.operators.records import main_amount


def bulk_upsert(
    stored: DataFrame, valid_records: DataFrame, kind: RecordKind, now: str
) -> DataFrame:
    """Return the row produced by upserting each key's latest record, with its `outcome`. Nothing is deleted."""
    values_struct = struct_of(*kind.values)
    latest = latest_per_key(
        valid_records, ["batch_id", "brand_key", *kind.values]
    ).selectExpr(
        *ROW_KEY,
        "batch_id",
        "version_time",
        "brand_key AS offered_brand",
        f"{values_struct} AS offered",
    )
    joined = with_columns(
        latest.join(stored, list(ROW_KEY), "left"),
        is_stale=is_older("version_time", VERSION_TIME),
    )
    return joined.selectExpr(
        *ROW_KEY,
        f"""CASE WHEN id IS NULL THEN 'insert'
            WHEN is_source_deleted THEN 'reactivate'
            WHEN is_stale THEN 'stale'
            WHEN offered <=> {values_struct} THEN 'duplicate'
            ELSE 'update' END AS outcome""",
        f"coalesce(id, {stable_uuid(*ROW_KEY)}) AS id",
        "player_id",
        "coalesce(brand_key, offered_brand) AS brand_key",
        *(f"IF(is_stale, {name}, offered.{name}) AS {name}" for name in kind.values),
        "false AS is_source_deleted",
        *(f"IF(is_source_deleted, NULL, {name}) AS {name}" for name in DELETE_FIELDS),
        f"IF(is_source_deleted, {now}, source_reactivated_at) AS source_reactivated_at",
        "IF(is_source_deleted, batch_id, source_reactivated_batch_id)"
        " AS source_reactivated_batch_id",
    )


def find_state_differences(
    before: DataFrame, after: DataFrame, kinds: Sequence[RecordKind]
) -> DataFrame:
    """Find rows of `before` that are missing from `after` or differ in their values or delete flag."""

    def select_state(df: DataFrame, suffix: str) -> DataFrame:
        return df.selectExpr(
            *ROW_KEY,
            f"{struct_of('is_source_deleted', *get_value_types(kinds))} AS state_{suffix}",
            f"{main_amount(kinds)} AS amount_{suffix}",
            f"{VERSION_TIME} AS version_{suffix}",
            f"is_source_deleted AS deleted_{suffix}",
        )

    joined = select_state(before, "before").join(
        select_state(after, "after"), list(ROW_KEY), "left"
    )
    return joined.where("NOT (state_before <=> state_after)").selectExpr(
        "source_entity",
        "business_key",
        "IF(deleted_after IS NULL, 'remove', 'restore') AS action",
        "amount_before",
        "amount_after",
        "version_before",
        "version_after",
        "deleted_before",
        "deleted_after",
    )


def daily_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each brand's daily game totals for two states of the final table."""

    def label_rows(df: DataFrame, active_label: str, deleted_label: str) -> DataFrame:
        return df.where("source_created_at IS NOT NULL").selectExpr(
            "brand_key",
            f"{utc_day('source_created_at')} AS created_day",
            f"IF(is_source_deleted, '{deleted_label}', '{active_label}') AS counts_as",
            "bet_amount",
            "payout_amount",
        )

    def sum_amount(column: str, label: str) -> str:
        sum_expr = f"sum({column}) FILTER (WHERE counts_as = '{label}')"
        return f"CAST(coalesce({sum_expr}, 0) AS decimal(38,4))"

    return aggregate(
        union_all(
            label_rows(before, "before", "nothing"),
            label_rows(after, "after", "deleted"),
        ),
        ["brand_key", "created_day"],
        rows_before="count_if(counts_as = 'before')",
        rows_after="count_if(counts_as = 'after')",
        bet_before=sum_amount("bet_amount", "before"),
        bet_after=sum_amount("bet_amount", "after"),
        payout_before=sum_amount("payout_amount", "before"),
        payout_after=sum_amount("payout_amount", "after"),
        deleted_rows="count_if(counts_as = 'deleted')",
        deleted_bet=sum_amount("bet_amount", "deleted"),
    )


def lookup_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per distinct requested `business_key`, with its `row_state` and any stored row.

    The table is filtered to the requested keys first, so that a small lookup does not shuffle it.
    """
    requested_keys = keys.select("business_key").distinct()
    return with_columns(
        requested_keys.join(
            matching(stored, requested_keys, ["business_key"]), "business_key", "left"
        ),
        row_state="""CASE WHEN id IS NULL THEN 'absent'
            WHEN is_source_deleted THEN 'deleted' ELSE 'active' END""",
    )
