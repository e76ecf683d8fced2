"""SQL predicates on batch ledger rows."""

from keepstep.functions.text import is_in
from keepstep.model.vocabulary import (
    ABORTED_STATUSES,
    DEFAULT_DATE_FIELD,
    IN_FLIGHT_STATUSES,
    SNAPSHOT_RUN_TYPES,
)

IS_LANDED = "(s3_key IS NOT NULL)"
IS_SNAPSHOT = is_in("run_type", SNAPSHOT_RUN_TYPES)
IS_ABORTED = is_in("status", ABORTED_STATUSES)
IS_IN_FLIGHT = is_in("status", IN_FLIGHT_STATUSES)
HAS_WINDOW = "coalesce(requested_from < requested_to, false)"
IS_SUCCESSFUL = (
    f"({IS_LANDED} AND {HAS_WINDOW} AND pagination_complete AND NOT {IS_ABORTED})"
)
IS_FAILED_WITH_WINDOW = "(status = 'failed' AND requested_from < requested_to)"

# Used when applying batches to the final tables. A batch is eligible once it has records, until it is rolled back.
IS_APPLIED = "(applied_in IS NOT NULL)"
HAS_ARRIVED = f"({IS_LANDED} OR {IS_APPLIED} OR is_undone)"

BATCH_ORDER = "struct(started_at, batch_id)"
DATE_FIELD = f"coalesce(date_field, '{DEFAULT_DATE_FIELD}')"
