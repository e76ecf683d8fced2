"""Control tables: each feed's settings, its watermark, and the windows to pull next.

`as_of` is a SQL timestamp expression; see `keepstep.functions.times.timestamp_literal`.
"""

from pyspark.sql import DataFrame

from keepstep.functions.batches import IS_SUCCESSFUL
from keepstep.functions.text import is_in, quote, stable_numeric_id
from keepstep.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_div,
    micros_between,
)
from keepstep.model import vocabulary
from keepstep.model.kinds import KINDS, get_entities
from keepstep.model.vocabulary import FEED_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    matching,
    union_all,
    without,
)
from keepstep.operators.ordering import top_n, with_position
from keepstep.operators.records import case_by_kind, count_records

_PULL_SETTINGS = (
    "api_endpoint",
    "pull_frequency_minutes",
    "overlap_minutes",
    "safety_delay_minutes",
    "default_run_type",
)
_SCOPE_IDENTITY = (*FEED_KEY, "scope_type", "scope_from", "scope_to")


def watermarks(
    batches: DataFrame,
    stored_watermarks: DataFrame | None = None,
    *,
    monotonic: bool = True,
) -> DataFrame:
    """Return each feed's high watermark from its successful batches and any `stored_watermarks`.

    With `monotonic=False`, use the most recent successful batch, even if it pulled an older window.
    """
    batch_watermarks = batches.where(IS_SUCCESSFUL).selectExpr(
        *FEED_KEY,
        "requested_from AS last_successful_from",
        "requested_to AS last_successful_to",
        "batch_id AS last_batch_id",
        "s3_bucket AS last_s3_bucket",
        "s3_key AS last_s3_key",
        "started_at AS updated_at",
    )
    order_by = "updated_at DESC, last_batch_id DESC"
    return first_per_key(
        (
            batch_watermarks
            if stored_watermarks is None
            else union_all(batch_watermarks, stored_watermarks)
        ),
        FEED_KEY,
        f"last_successful_to DESC, {order_by}" if monotonic else order_by,
    )


def build_worklist(
    config: DataFrame, rules: DataFrame, feed_watermarks: DataFrame
) -> DataFrame:
    """Return the enabled feeds to pull, excluding those with a disabled rule. No defaults are applied."""
    feeds = config.where("enabled").select(
        "source_system", *FEED_KEY, *_PULL_SETTINGS, "s3_bucket", "s3_prefix"
    )
    active_feeds = feeds.join(
        rules.drop("source_system"), list(FEED_KEY), "left"
    ).where("enabled IS NOT FALSE")
    return active_feeds.join(feed_watermarks, list(FEED_KEY), "left").select(
        *feeds.columns,
        "source_batch_date_field",
        "final_scope_date_column",
        "business_key_fields",
        "allow_delete_reconciliation",
        "rolling_lookback_days",
        "lookback_slice_minutes",
        "max_lookback_slices_per_run",
        "last_successful_from",
        "last_successful_to",
        "last_batch_id",
    )


def resolve_effective_config(config: DataFrame, rules: DataFrame) -> DataFrame:
    """Return all feeds, ranked by key, with their effective pull settings (null if the feed cannot be pulled)."""
    settings = {
        **{name: name for name in _PULL_SETTINGS},
        "source_batch_date_field": f"coalesce(source_batch_date_field, '{vocabulary.DEFAULT_DATE_FIELD}')",
        "allow_delete_reconciliation": "coalesce(allow_delete_reconciliation, false)",
    }
    feeds = config.join(rules.drop("enabled"), list(FEED_KEY), "full").selectExpr(
        *FEED_KEY,
        "enabled IS TRUE AS can_pull",
        *(f"IF(enabled, {sql}, NULL) AS {name}" for name, sql in settings.items()),
    )
    return with_position(feeds, ", ".join(FEED_KEY)).select(
        *FEED_KEY, "position", "can_pull", *settings
    )


def get_watermark_status(
    config: DataFrame, feed_watermarks: DataFrame, as_of: str
) -> DataFrame:
    """Return the watermark lag of each enabled feed, ranked by most recent update."""
    lag_expr = floor_div(micros_between("last_successful_to", as_of), MICROS_PER_MINUTE)
    status = (
        config.where("enabled")
        .join(feed_watermarks, list(FEED_KEY), "left")
        .selectExpr(
            *FEED_KEY,
            "last_successful_to",
            "updated_at",
            f"{lag_expr} AS lag_minutes",
            "(lag_minutes <= bigint(pull_frequency_minutes) + safety_delay_minutes) IS NOT TRUE"
            " AS is_behind",
        )
    )
    ranked = with_position(status, "updated_at DESC, brand_key, source_entity")
    return ranked.select(*FEED_KEY, "position", *status.columns[len(FEED_KEY) :])


def compute_current_windows(
    feeds: DataFrame, as_of: str, window_override: tuple[str, str] | None = None
) -> DataFrame:
    """Return the next pull window for each worklist feed, using `window_override` if given.

    By default the window runs from the watermark minus the overlap to `as_of` minus the safety delay.
    Without a watermark, it starts one pull interval before its end.
    """

    def subtract_minutes(timestamp: str, minutes: str) -> str:
        return f"timestamp_micros(unix_micros({timestamp}) - {minutes} * {MICROS_PER_MINUTE}L)"

    end = subtract_minutes(as_of, "safety_delay_minutes")
    start = f"coalesce({subtract_minutes('last_successful_to', 'overlap_minutes')}, {subtract_minutes(end, 'pull_frequency_minutes')})"
    window_from, window_to = window_override or (start, end)
    return feeds.selectExpr(
        *FEED_KEY,
        "0 AS position",
        "bigint(NULL) AS scope_id",
        "default_run_type AS run_type",
        f"{window_from} AS window_from",
        f"{window_to} AS window_to",
    )


def select_due_scopes(feeds: DataFrame, scopes: DataFrame, as_of: str) -> DataFrame:
    """Return each worklist feed's highest-priority due scopes, up to its rule's per-run limit."""
    quotas = feeds.selectExpr(
        *FEED_KEY,
        f"coalesce(max_lookback_slices_per_run, {vocabulary.DEFAULT_SLICES_PER_RUN}) AS quota",
    )
    # A constant rank limit lets Spark prune each feed's scopes before the shuffle.
    max_quota = quotas.selectExpr("coalesce(max(quota), 0)").first()[0]
    ranked = with_columns(
        scopes.where(f"enabled AND next_run_at <= {as_of}"),
        position=f"""row_number() OVER (PARTITION BY {", ".join(FEED_KEY)}
            ORDER BY priority, next_run_at, scope_from, scope_id)""",
    ).where(f"position <= {max_quota}")
    return (
        ranked.join(quotas, list(FEED_KEY))
        .where("position <= quota")
        .selectExpr(
            *FEED_KEY,
            "position",
            "scope_id",
            "scope_type AS run_type",
            "scope_from AS window_from",
            "scope_to AS window_to",
        )
    )


def generate_lookback_slices(
    rules: DataFrame, scopes: DataFrame, as_of: str
) -> DataFrame:
    """Return the complete slices in each enabled rule's lookback period, with any existing `scope_id`.

    Slices are aligned to the Unix epoch, so their boundaries are the same on every run.
    """
    lookback_start = f"unix_micros({as_of}) - rolling_lookback_days * {MICROS_PER_DAY}"
    slice_ranges = rules.where(
        "enabled AND rolling_lookback_days > 0 AND lookback_slice_minutes > 0"
    ).selectExpr(
        *FEED_KEY,
        f"greatest(lookback_slice_minutes, 1) * {MICROS_PER_MINUTE}L AS micros",
        f"{floor_div(f'{lookback_start} + micros - 1', 'micros')} AS first_slice",
        f"{floor_div(f'unix_micros({as_of})', 'micros')} - 1 AS last_slice",
    )
    slices = with_columns(
        slice_ranges.where("first_slice <= last_slice"),
        number="explode(sequence(first_slice, last_slice))",
    ).selectExpr(
        *FEED_KEY,
        "'createddate_snapshot' AS scope_type",
        "timestamp_micros(number * micros) AS scope_from",
        "timestamp_micros((number + 1) * micros) AS scope_to",
    )
    existing_scopes = aggregate(scopes, _SCOPE_IDENTITY, scope_id="min(scope_id)")
    return with_columns(
        slices.join(existing_scopes, list(_SCOPE_IDENTITY), "left"),
        is_new="scope_id IS NULL",
    )


def build_new_scopes(slices: DataFrame, as_of: str) -> DataFrame:
    """Build an enabled, immediately due scope row for each slice that has no scope yet."""
    return with_columns(
        slices.where("is_new"),
        scope_id=stable_numeric_id(*_SCOPE_IDENTITY),
        source_system=quote(vocabulary.SOURCE_SYSTEM),
        priority=str(vocabulary.DEFAULT_SCOPE_PRIORITY),
        enabled="true",
        next_run_at=as_of,
    )


def with_scope_results(scopes: DataFrame, batches: DataFrame) -> DataFrame:
    """Populate each scope's result columns from the batches with the same feed, run type and window."""
    run_stats = aggregate(
        batches.withColumnsRenamed({"run_type": "scope_type"}).selectExpr(
            "*", "requested_from AS scope_from", "requested_to AS scope_to"
        ),
        _SCOPE_IDENTITY,
        runs="count(*)",
        last="max(struct(started_at, batch_id, status, api_record_count))",
        succeeded_at=f"max(IF({IS_SUCCESSFUL}, started_at, NULL))",
    )
    return with_columns(
        scopes.join(run_stats, list(_SCOPE_IDENTITY), "left"),
        run_count="coalesce(runs, 0)",
        last_batch_id="last.batch_id",
        last_status="last.status",
        last_record_count="bigint(last.api_record_count)",
        last_run_at="greatest(last.started_at, last_run_at)",
        last_success_at="succeeded_at",
    ).drop("runs", "last", "succeeded_at")


def build_default_rules(config: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a default rule for each configured feed of a known kind that has none. Players are never deleted."""

    def key_fields_expr(kind) -> str:
        return f"array({', '.join(map(quote, ('brand_key', *kind.key_parts)))})"

    feeds_without_rules = without(
        config.where(is_in("source_entity", get_entities(KINDS))), rules, FEED_KEY
    )
    return with_columns(
        feeds_without_rules.select("source_system", *FEED_KEY),
        rule_id=stable_numeric_id(*FEED_KEY),
        source_batch_date_field=case_by_kind(
            {kind: quote(kind.date_field) for kind in KINDS}
        ),
        final_scope_date_column="'source_created_at'",
        business_key_fields=case_by_kind(
            {kind: key_fields_expr(kind) for kind in KINDS}
        ),
        allow_delete_reconciliation=case_by_kind(
            {kind: str(kind.is_transaction) for kind in KINDS}
        ),
        require_complete_snapshot="true",
        rolling_lookback_days=str(vocabulary.DEFAULT_LOOKBACK_DAYS),
        lookback_slice_minutes=str(vocabulary.DEFAULT_SLICE_MINUTES),
        max_lookback_slices_per_run=str(vocabulary.DEFAULT_SLICES_PER_RUN),
        enabled="true",
    )


def get_latest_batches(batches: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` batches with raw record counts. Lines are counted only for those batches."""
    latest_batches = top_n(batches, limit, "started_at DESC, batch_id DESC")
    counts = count_records(matching(lines, latest_batches, ["batch_id"]), "batch_id")
    return latest_batches.join(counts, "batch_id", "left").selectExpr(
        "batch_id",
        "position",
        *FEED_KEY,
        "run_type",
        *vocabulary.WINDOW_COLUMNS,
        "status",
        "is_complete_snapshot",
        "pagination_complete",
        "bigint(api_record_count) AS api_record_count",
        "coalesce(record_count, 0) AS raw_record_count",
        "s3_key",
        "error_message",
        "started_at",
    )
