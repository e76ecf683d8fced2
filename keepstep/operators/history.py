"""Outputs derived from a timeline: delete history, row versions, audit rows and counters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, to_json

from keepstep.functions.batches import DATE_FIELD
from keepstep.functions.documents import LOSSLESS_JSON
from keepstep.functions.times import timestamp_literal
from keepstep.model.kinds import RecordKind
from keepstep.model.vocabulary import (
    DELETE_FIELDS,
    DELETE_METHOD,
    FEED_KEY,
    REACTIVATION_FIELDS,
    ROW_KEY,
    APPLY_ORDER,
)
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    struct_of,
    union_all,
    without,
)
from keepstep.operators.timeline import IS_STATE

_KEY_WINDOW = (
    f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY _rank, {', '.join(APPLY_ORDER)})"
)


def delete_history(
    timeline: DataFrame, kind: RecordKind, deleted_by: str = "batch_id"
) -> DataFrame:
    """Return one row per delete, with the row's before image both as columns and as JSON in `old_row`."""
    pre_delete_exprs = {name: f"old_deletion.{name}" for name in DELETE_FIELDS}
    pre_delete_exprs["is_source_deleted"] = "false"
    old_row = struct_of(
        *(
            f"{pre_delete_exprs.get(name, name)} AS {name}"
            for name in kind.final.columns
        )
    )
    return with_columns(
        timeline.where("outcome = 'delete'"),
        deleted_by=deleted_by,
        deleted_detected_at="source_deleted_at",
        delete_reason="source_delete_reason",
        delete_method=f"'{DELETE_METHOD}'",
    ).withColumn("old_row", to_json(expr(old_row), LOSSLESS_JSON))


def build_new_versions(
    timeline: DataFrame, kind: RecordKind, latest: DataFrame | None = None
) -> DataFrame:
    """Return the SCD Type 2 version rows that a timeline adds or closes.

    Each key's history continues from its row in `latest`, or else starts from the stored row. If another
    job has changed the row since its latest version, the stored row becomes a separate version.
    Keys that have never changed produce no rows.
    """
    tracked_columns = [
        *kind.values,
        "is_source_deleted",
        *DELETE_FIELDS,
        *REACTIVATION_FIELDS,
    ]
    versions = timeline.where(IS_STATE).selectExpr(
        *ROW_KEY,
        "IF(outcome = 'stored', 1, 2) AS _rank",
        "state_number AS version",
        "outcome AS change_type",
        *APPLY_ORDER,
        "started_at AS valid_from",
        "state_ends_at AS valid_to",
        "is_last_state AS is_current",
        "id",
        "brand_key",
        *tracked_columns,
    )
    if latest is not None:
        versions = union_all(
            with_columns(latest, _rank="0").select(versions.columns), versions
        )
        is_unchanged = f"_rank = 1 AND {struct_of(*tracked_columns)} <=> lag({struct_of(*tracked_columns)}) {_KEY_WINDOW}"
        versions = with_columns(versions, _is_known=is_unchanged).where("NOT _is_known")
        versions = with_columns(
            versions,
            version=f"first(IF(_rank = 0, version, 1)) {_KEY_WINDOW} + row_number() {_KEY_WINDOW} - 1",
            valid_to=f"lead(valid_from) IGNORE NULLS {_KEY_WINDOW}",
            is_current=f"lead(_rank) {_KEY_WINDOW} IS NULL",
        )
    return versions.where("change_type <> 'stored' OR version > 1 OR NOT is_current")


def get_all_versions(
    versions: DataFrame, stored_rows: DataFrame, kind: RecordKind
) -> DataFrame:
    """Return the persisted versions, plus version 1 of each row that has never changed."""
    unchanged = with_columns(
        without(stored_rows, versions, ROW_KEY),
        version="1",
        change_type="'stored'",
        is_current="true",
    )
    return union_all(versions, unchanged).select(kind.versions.columns)


def reactivations(timeline: DataFrame) -> DataFrame:
    """Return one row per reactivation of a soft-deleted row, with details of the delete it reversed."""
    return timeline.where("outcome = 'reactivate'").selectExpr(
        "source_entity",
        "business_key",
        "batch_id",
        "started_at AS reactivated_at",
        "old_deletion.source_deleted_at AS deleted_at",
        "old_deletion.source_deleted_batch_id AS deleted_batch_id",
        "old_deletion.source_delete_reason AS delete_reason",
        "values_changed",
    )


def count_batch_effects(timeline: DataFrame, checked_batches: DataFrame) -> DataFrame:
    """Add the number of rows checked and row counts by outcome to batches checked for delete eligibility."""
    effects = aggregate(
        timeline.where("batch_id IS NOT NULL"),
        ["batch_id"],
        checked="count_if(was_checked)",
        deleted="count_if(outcome = 'delete')",
        inserted="count_if(outcome = 'insert')",
        updated="count_if(outcome = 'update')",
        reactivated="count_if(outcome = 'reactivate')",
        stale="count_if(outcome = 'stale')",
        duplicates="count_if(outcome = 'duplicate') + sum(greatest(valid_count - 1, 0))",
    )
    return checked_batches.join(effects, "batch_id", "left").fillna(
        0, effects.columns[1:]
    )


def build_audit_rows(effects: DataFrame) -> DataFrame:
    """Build one delete-audit row for each batch returned by `count_batch_effects`."""
    return effects.selectExpr(
        *_common_audit_columns(),
        "IF(may_delete, 'completed', 'skipped') AS status",
        "skip_reason",
        "checked AS final_rows_checked",
        "IF(may_delete, staging_count, 0) AS source_rows_in_batch",
        "deleted AS rows_written_to_history",
        "deleted AS rows_marked_deleted",
        "reactivated AS rows_reactivated",
        "string(NULL) AS error_message",
    )


def build_failed_audit_rows(batches: DataFrame, error: Exception) -> DataFrame:
    """Build one delete-audit row for each batch whose run failed with `error`."""
    error_summary = f"{type(error).__name__}: {error}".strip().splitlines()[0]
    return batches.selectExpr(
        *_common_audit_columns(), "'failed' AS status"
    ).withColumn("error_message", lit(error_summary))


def _common_audit_columns() -> list[str]:
    return [
        "batch_id",
        *FEED_KEY,
        "requested_from AS creation_from",
        "requested_to AS creation_to",
        "run_type",
        f"{DATE_FIELD} AS comparison_scope",
        "started_at",
        f"{timestamp_literal()} AS completed_at",
        "false AS is_preview",
    ]


def with_counters(effects: DataFrame) -> DataFrame:
    """Populate the ledger's counter columns for the batches returned by `count_batch_effects`."""
    return with_columns(
        effects,
        raw_record_count="raw_count",
        staging_record_count="staging_count",
        quarantine_count="raw_count - staging_count",
        final_insert_count="inserted",
        final_update_count="updated",
        reactivated_count="reactivated",
        duplicate_count="duplicates",
        stale_count="stale",
    )
