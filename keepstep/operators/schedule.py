"""Create ledger rows for requested windows, and schedule each scope's next run after a cycle.

`as_of` is a SQL timestamp expression; see `keepstep.functions.times.timestamp_literal`.
"""

from pyspark.sql import DataFrame

from keepstep.functions.batches import HAS_WINDOW, IS_SNAPSHOT
from keepstep.functions.text import stable_uuid
from keepstep.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE
from keepstep.model.vocabulary import (
    DEFAULT_DATE_FIELD,
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_SLICES_PER_RUN,
    FEED_KEY,
    WINDOW_COLUMNS,
)
from keepstep.operators.frames import aggregate, with_columns, flag_matches, without

_PULL_KEY = (*FEED_KEY, "run_type", *WINDOW_COLUMNS)


def build_new_batches(
    requests: DataFrame,
    batches: DataFrame,
    config: DataFrame,
    rules: DataFrame,
    scopes: DataFrame,
    as_of: str,
) -> DataFrame:
    """Return a ledger row with status `created` for each distinct, valid request.

    Skips requests that are already being pulled or have a batch that started at `as_of`. If any requesting
    scope disallows deletes, the batch records that for the delete eligibility check.
    """
    windows = requests.withColumnsRenamed(
        {"window_from": "requested_from", "window_to": "requested_to"}
    )
    distinct_requests = aggregate(
        windows.where(HAS_WINDOW).join(
            scopes.select("scope_id", "allow_delete_reconciliation"), "scope_id", "left"
        ),
        _PULL_KEY,
        scope_id="min(scope_id)",
        scope_allows_deletes="bool_and(allow_delete_reconciliation)",
    )
    new_requests = without(
        distinct_requests,
        batches.where(f"status = 'pulling' OR started_at = {as_of}"),
        _PULL_KEY,
    )
    enriched_requests = new_requests.join(
        config.select(*FEED_KEY, "source_system"), list(FEED_KEY)
    ).join(rules.select(*FEED_KEY, "source_batch_date_field"), list(FEED_KEY), "left")
    batch_id = stable_uuid(
        *FEED_KEY,
        "run_type",
        *(f"unix_micros({timestamp})" for timestamp in (*WINDOW_COLUMNS, as_of)),
    )
    return with_columns(
        with_columns(enriched_requests, batch_id=batch_id),
        external_batch_id="concat_ws('-', 'api', brand_key, source_entity, batch_id)",
        date_field=f"coalesce(source_batch_date_field, '{DEFAULT_DATE_FIELD}')",
        status="'created'",
        is_complete_snapshot=IS_SNAPSHOT,
        pagination_complete="false",
        api_record_count="0",
        started_at=as_of,
    )


def next_turns(
    scopes: DataFrame, plan: DataFrame, config: DataFrame, rules: DataFrame, as_of: str
) -> DataFrame:
    """Return the scopes with `enabled` and `next_run_at` updated after the cycle in `plan`.

    A lookback scope is disabled once it falls outside the lookback window. A planned scope is deferred by as
    many cycles as its feed needs to run every enabled scope once, so high priorities cannot starve the others.
    """
    lookback_start_micros = f"unix_micros({as_of}) - coalesce(rolling_lookback_days, {DEFAULT_LOOKBACK_DAYS}) * {MICROS_PER_DAY}"
    lookback_settings = rules.select(
        *FEED_KEY, "rolling_lookback_days", "max_lookback_slices_per_run"
    )
    updated_scopes = with_columns(
        scopes.join(lookback_settings, list(FEED_KEY), "left"),
        enabled=f"enabled AND NOT (scope_type = 'createddate_snapshot' AND unix_micros(scope_to) <= {lookback_start_micros})",
    )
    slices_per_cycle = (
        f"coalesce(max(max_lookback_slices_per_run), {DEFAULT_SLICES_PER_RUN})"
    )
    cycles_per_feed = aggregate(
        updated_scopes,
        FEED_KEY,
        cycles=f"greatest(1, ceil(try_divide(count_if(enabled), {slices_per_cycle})))",
    )
    feed_delays = cycles_per_feed.join(config, list(FEED_KEY)).selectExpr(
        *FEED_KEY, f"cycles * pull_frequency_minutes * {MICROS_PER_MINUTE} AS wait"
    )
    return with_columns(
        flag_matches(updated_scopes, plan, ["scope_id"], "was_planned").join(
            feed_delays, list(FEED_KEY), "left"
        ),
        next_run_at=f"IF(was_planned, timestamp_micros(unix_micros({as_of}) + wait), next_run_at)",
    )
