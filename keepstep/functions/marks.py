"""Struct expressions for the soft-delete and reactivation fields, so each group is updated as a unit."""

from collections.abc import Sequence

from keepstep.functions.text import quote
from keepstep.model.vocabulary import (
    CDC_DELETE_REASON,
    DELETE_FIELDS,
    REACTIVATION_FIELDS,
    SNAPSHOT_DELETE_REASON,
)


def _build_struct_expr(fields: Sequence[str], *values: str) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, fields, strict=True))})"


NO_DELETION = _build_struct_expr(
    DELETE_FIELDS, "timestamp(NULL)", "string(NULL)", "string(NULL)"
)
SNAPSHOT_DELETION = _build_struct_expr(
    DELETE_FIELDS, "started_at", "batch_id", quote(SNAPSHOT_DELETE_REASON)
)
EVENT_DELETION = _build_struct_expr(
    DELETE_FIELDS, "event_time", "string(NULL)", quote(CDC_DELETE_REASON)
)
BATCH_REACTIVATION = _build_struct_expr(REACTIVATION_FIELDS, "started_at", "batch_id")
