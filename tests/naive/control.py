"""Reference implementations of the feed, scope, watermark, gap and constraint queries."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise, takewhile

from tests.naive.final import order_by_arrival, audit_deletes
from tests.naive.landing import first_matching_case, roll_batch_ledger, verify_manifests
from tests.naive.world import (
    MIN_TIMESTAMP,
    SNAPSHOT_RUN_TYPES,
    SOURCE_ID_COLUMNS,
    Row,
    batch_order,
    feed,
    greatest,
    group_by,
    has_window,
    is_successful,
    build_composite_key,
    parse_s3_key,
    least,
    add_row_numbers,
)

AS_OF = datetime(2026, 9, 2, tzinfo=UTC)
MINUTE = timedelta(minutes=1)


def _merge_with_null_defaults(*rows, **more):
    """Merge the rows into a dict that returns None for missing columns."""
    return defaultdict(
        lambda: None,
        {name: value for row in rows for name, value in row.items()},
        **more,
    )


def _group_by_feed(rows):
    return group_by(rows, "brand_key", "source_entity")


def _watermarks(world):
    watermarks = defaultdict(_merge_with_null_defaults)
    for key, batches in _group_by_feed(filter(is_successful, world.batches)).items():
        batch = max(batches, key=lambda batch: (batch.requested_to, batch_order(batch)))
        watermarks[key] = Row(
            last_successful_from=batch.requested_from,
            last_successful_to=batch.requested_to,
            last_batch_id=batch.batch_id,
            last_s3_bucket=batch.s3_bucket,
            last_s3_key=batch.s3_key,
            updated_at=batch.started_at,
        )
    return watermarks


def advance_watermarks(world):
    watermarks = _watermarks(world)
    for brand, entity in set(world.config) | set(map(feed, world.batches)):
        yield _merge_with_null_defaults(
            watermarks[brand, entity], brand_key=brand, source_entity=entity
        )


def feed_worklist(world):
    watermarks = _watermarks(world)
    for key, config in world.config.items():
        rule = world.rules.get(key, {})
        if config.enabled and rule.get("enabled", True):
            yield _merge_with_null_defaults(rule, config, watermarks[key])


def effective_config(world):
    defaults = {
        "source_batch_date_field": "createdDate",
        "allow_delete_reconciliation": False,
    }
    for position, key in enumerate(
        sorted(set(world.config) | set(world.rules)), start=1
    ):
        can_pull = key in world.config and world.config[key].enabled
        settings = (
            [defaults, world.rules.get(key, {}), world.config[key]] if can_pull else []
        )
        yield _merge_with_null_defaults(
            *settings,
            brand_key=key[0],
            source_entity=key[1],
            position=position,
            can_pull=can_pull,
        )


def watermark_status(world):
    watermarks, rows = _watermarks(world), []
    for key, config in sorted(world.config.items()):
        watermark = watermarks[key]["last_successful_to"]
        updated_at = watermarks[key]["updated_at"]
        lag = watermark and (AS_OF - watermark) // MINUTE
        is_behind = (
            lag is None
            or lag > config.pull_frequency_minutes + config.safety_delay_minutes
        )
        if config.enabled:
            status_row = config.but(last_successful_to=watermark, updated_at=updated_at)
            rows.append(status_row.but(lag_minutes=lag, is_behind=is_behind))
    return add_row_numbers(
        sorted(rows, key=lambda row: row.updated_at or MIN_TIMESTAMP, reverse=True)
    )


def plan_pull_cycle(world):
    due_scopes = _group_by_feed(
        scope for scope in world.scopes if scope.enabled and scope.next_run_at <= AS_OF
    )
    for feed_config in map(Row, feed_worklist(world)):
        end = AS_OF - feed_config.safety_delay_minutes * MINUTE
        if watermark := feed_config.get("last_successful_to"):
            start = watermark - feed_config.overlap_minutes * MINUTE
        else:
            start = end - feed_config.pull_frequency_minutes * MINUTE
        yield feed_config.but(
            position=0,
            scope_id=None,
            run_type=feed_config.default_run_type,
            window_from=start,
            window_to=end,
        )
        sort_columns = ("priority", "next_run_at", "scope_from", "scope_id")
        for scope in add_row_numbers(
            sorted(
                due_scopes[feed(feed_config)], key=lambda row: row.pick(*sort_columns)
            )
        ):
            if scope.position <= feed_config.get("max_lookback_slices_per_run", 2):
                yield scope.but(
                    run_type=scope.scope_type,
                    window_from=scope.scope_from,
                    window_to=scope.scope_to,
                )


def _group_duplicate_scopes(world):
    return group_by(
        world.scopes,
        "brand_key",
        "source_entity",
        "scope_type",
        "scope_from",
        "scope_to",
    )


def register_lookback_scopes(world):
    registered_scopes = _group_duplicate_scopes(world)
    for rule in world.rules.values():
        if (
            not rule.enabled
            or min(rule.rolling_lookback_days, rule.lookback_slice_minutes) <= 0
        ):
            continue
        slice_duration = rule.lookback_slice_minutes * MINUTE
        end = AS_OF - (AS_OF - datetime(1970, 1, 1, tzinfo=UTC)) % slice_duration
        while (start := end - slice_duration) >= AS_OF - timedelta(
            days=rule.rolling_lookback_days
        ):
            scope_ids = [
                row.scope_id
                for row in registered_scopes[
                    *feed(rule), "createddate_snapshot", start, end
                ]
            ]
            yield rule.but(
                scope_from=start,
                scope_to=end,
                scope_id=min(scope_ids, default=None),
                is_new=not scope_ids,
            )
            end = start


def record_scope_results(world):
    runs_by_scope = group_by(
        world.batches,
        "brand_key",
        "source_entity",
        "run_type",
        "requested_from",
        "requested_to",
    )
    for scope_key, scopes in _group_duplicate_scopes(world).items():
        runs = runs_by_scope[scope_key]
        last_run = _merge_with_null_defaults(*runs[-1:])
        for scope in scopes:
            yield scope.but(
                run_count=len(runs),
                last_batch_id=last_run["batch_id"],
                last_status=last_run["status"],
                last_record_count=last_run["api_record_count"],
                last_run_at=greatest([last_run["started_at"], scope.last_run_at]),
                last_success_at=greatest(
                    run.started_at for run in runs if is_successful(run)
                ),
            )


def add_default_rules(world):
    yield from (rule.but(is_new=False) for rule in world.rules.values())
    date_fields = {"gameTx": "createdDate", "players": "registeredDate"}
    for (brand, entity), config in world.config.items():
        if (brand, entity) not in world.rules and entity in SOURCE_ID_COLUMNS:
            platform_fields = [] if entity == "players" else ["platform"]
            yield config.but(
                source_batch_date_field=date_fields.get(entity, "transactionDate"),
                final_scope_date_column="source_created_at",
                business_key_fields=[
                    "brand_key",
                    *platform_fields,
                    SOURCE_ID_COLUMNS[entity],
                ],
                allow_delete_reconciliation=entity != "players",
                require_complete_snapshot=True,
                rolling_lookback_days=3,
                lookback_slice_minutes=60,
                max_lookback_slices_per_run=2,
                enabled=True,
                is_new=True,
            )


def latest_batches(world):
    for batch in add_row_numbers(world.batches[::-1][:20]):
        yield batch.but(raw_record_count=len(world.in_batch[batch.batch_id]))


def log_gaps_and_backfills(world):
    for batch in world.batches:
        if batch.status == "failed" and has_window(batch):
            yield batch.but(
                related_batch_id=batch.batch_id,
                gap_from=batch.requested_from,
                gap_to=batch.requested_to,
                detected_at=batch.completed_at or batch.started_at,
                reason_code="api_dumper_failed",
                severity="critical",
                backfill_status="pending",
                backfill_priority=10,
                backfill_reason="API Dumper failed; needs rerun",
            )


def _uncovered_intervals(start, end, batches):
    """Return the intervals between `start` and `end` not covered by any batch's requested window."""
    intervals = [(start, end)]
    for batch in batches:
        intervals = [
            interval
            for low, high in intervals
            for interval in (
                (low, min(high, batch.requested_from)),
                (max(low, batch.requested_to), high),
            )
            if interval[0] < interval[1]
        ]
    return intervals


def resolve_gaps(world):
    successful_by_feed = _group_by_feed(filter(is_successful, world.batches))
    for gap in log_gaps_and_backfills(world):
        later_batches = [
            batch
            for batch in successful_by_feed[feed(gap)]
            if batch.started_at > gap.started_at
        ]
        uncovered = _uncovered_intervals(gap.gap_from, gap.gap_to, later_batches)
        resolving_batch = (
            None
            if uncovered
            else next(
                batch
                for count, batch in enumerate(later_batches, start=1)
                if not _uncovered_intervals(
                    gap.gap_from, gap.gap_to, later_batches[:count]
                )
            )
        )
        yield gap.but(
            uncovered_seconds=sum(
                (high - low).total_seconds() for low, high in uncovered
            ),
            first_uncovered=uncovered[0][0] if uncovered else None,
            backfill_status="pending" if uncovered else "completed",
            resolved_by=resolving_batch and resolving_batch.batch_id,
            resolved_at=resolving_batch and resolving_batch.started_at,
        )


def open_gaps(world):
    gaps = [gap for gap in resolve_gaps(world) if gap.first_uncovered]
    return add_row_numbers(
        sorted(gaps, key=lambda gap: gap.pick("detected_at", "batch_id"), reverse=True)
    )


def _merge_intervals(batches):
    groups = []
    for batch in sorted(batches, key=lambda batch: batch.requested_from):
        if groups and batch.requested_from <= max(
            row.requested_to for row in groups[-1]
        ):
            groups[-1].append(batch)
        else:
            groups.append([batch])
    return groups


def pending_backfills(world):
    backfills = [
        gaps[0].but(
            backfill_from=gaps[0].gap_from,
            backfill_to=max(gap.gap_to for gap in gaps),
            request_count=len(gaps),
            priority=10,
            requested_at=min(gap.detected_at for gap in gaps),
        )
        for feed_gaps in _group_by_feed(open_gaps(world)).values()
        for gaps in _merge_intervals(feed_gaps)
    ]
    return add_row_numbers(
        sorted(
            backfills, key=lambda row: (row.requested_at, feed(row), row.backfill_from)
        )
    )


def find_coverage_holes(world):
    for batches in _group_by_feed(filter(has_window, world.batches)).values():
        snapshots = [
            row
            for row in batches
            if is_successful(row) and row.run_type in SNAPSHOT_RUN_TYPES
        ]
        pulls = [
            row
            for row in batches
            if is_successful(row) and row.run_type not in SNAPSHOT_RUN_TYPES
        ]
        failed_batches = [row for row in batches if row.status == "failed"]
        for previous_group, next_group in pairwise(_merge_intervals(pulls)):
            start, end = (
                max(row.requested_to for row in previous_group),
                next_group[0].requested_from,
            )
            yield next_group[0].but(
                hole_from=start,
                hole_to=end,
                snapshot_covered=not _uncovered_intervals(start, end, snapshots),
                failed_batches=sum(
                    row.requested_from < end and row.requested_to > start
                    for row in failed_batches
                ),
            )


def failed_pulls(world):
    failures = []
    for batches in group_by(
        world.batches, "brand_key", "source_entity", "run_type"
    ).values():
        for index, batch in enumerate(batches):
            if failure_streak := list(
                takewhile(lambda row: row.status == "failed", batches[index::-1])
            ):
                recovery = next(filter(is_successful, batches[index:]), None)
                failures.append(
                    batch.but(
                        failures_in_row=len(failure_streak),
                        recovered_at=recovery and recovery.started_at,
                    )
                )
    return add_row_numbers(sorted(failures, key=batch_order, reverse=True))


def gate_with_landing_evidence(world):
    mismatched_ids = {
        parse_s3_key(row.s3_key).batch_id
        for row in verify_manifests(world)
        if row.verdict != "ok"
    }
    superseded_ids = {
        batch.batch_id
        for batch, is_late in order_by_arrival(world, world.batches)
        if is_late
    }
    for batch in world.batches:
        reason = world.skip_reason(batch.batch_id) or first_matching_case(
            {
                "manifest_mismatch": batch.batch_id in mismatched_ids,
                "superseded": batch.batch_id in superseded_ids,
            }
        )
        if batch.run_type in SNAPSHOT_RUN_TYPES:
            yield batch.but(may_delete=not reason, skip_reason=reason)


def check_constraints(world):
    valid_run_types = (
        "incremental",
        "incremental_current",
        "backfill",
        "manual_replay",
        *SNAPSHOT_RUN_TYPES,
    )
    statuses_with_file = ("s3_written", "queued", "processing", "completed")
    known_object_ids = {row.object_id for row in world.objects}
    violations = set()

    def record_violations(row_id, **checks):
        violations.update(
            (name, str(row_id)) for name, is_violated in checks.items() if is_violated
        )

    for batch in world.batches:
        record_violations(
            batch.batch_id,
            batch_run_type=batch.run_type not in valid_run_types,
            batch_status=batch.status
            not in ("created", "pulling", "failed", "cancelled", *statuses_with_file),
            batch_window=not has_window(batch),
            batch_feed=feed(batch) not in world.config,
            batch_file=batch.status in statuses_with_file and batch.s3_key is None,
        )
    for scopes in _group_duplicate_scopes(world).values():
        for scope in scopes:
            record_violations(
                scope.scope_id,
                scope_window=scope.scope_from >= scope.scope_to,
                scope_unique=len(scopes) > 1,
            )
    for line in world.lines:
        record_violations(
            line.object_id,
            line_batch=line.batch_id not in world.batch,
            line_object=line.object_id not in known_object_ids,
            line_feed=feed(world.batch.get(line.batch_id, line)) != feed(line),
        )
    for row in world.games:
        record_violations(
            row.id,
            final_created=row.source_created_at is None,
            final_key=row.business_key
            != build_composite_key(row.brand_key, row.platform, row.external_id),
            final_delete=row.is_source_deleted != bool(row.source_deleted_at),
        )
    return [Row(check_name=name, row_id=row_id) for name, row_id in violations]


def open_planned_batches(world):
    plan = list(plan_pull_cycle(world))
    requests = plan + [
        row.but(
            run_type="backfill",
            scope_id=None,
            window_from=row.backfill_from,
            window_to=row.backfill_to,
        )
        for row in pending_backfills(world)
        if feed(row) in map(feed, plan)
    ]
    opened_keys = {
        (*feed(batch), *batch.pick("run_type", "requested_from", "requested_to"))
        for batch in world.batches
        if batch.status == "pulling" or batch.started_at == AS_OF
    }
    for pull_key, group in group_by(
        requests, "brand_key", "source_entity", "run_type", "window_from", "window_to"
    ).items():
        if pull_key not in opened_keys and group[0].window_from < group[0].window_to:
            yield group[0].but(
                source_system=world.config[pull_key[:2]].source_system,
                requested_from=group[0].window_from,
                requested_to=group[0].window_to,
                scope_id=least(request.scope_id for request in group),
                date_field=world.rules.get(pull_key[:2], {}).get(
                    "source_batch_date_field", "createdDate"
                ),
                status="pulling",
                pull_status="api_calling",
                is_complete_snapshot=group[0].run_type in SNAPSHOT_RUN_TYPES,
                pagination_complete=False,
                api_record_count=0,
                started_at=AS_OF,
            )


def reschedule_scopes(world):
    planned_ids = {pull.scope_id for pull in plan_pull_cycle(world)}
    delete_counts = {
        audit.batch_id: audit.rows_marked_deleted for audit in audit_deletes(world)
    }
    for key, scopes in _group_by_feed(record_scope_results(world)).items():
        rule = world.rules.get(
            key, Row(rolling_lookback_days=3, max_lookback_slices_per_run=2)
        )
        lookback_start = AS_OF - timedelta(days=rule.rolling_lookback_days)
        for scope in scopes:
            scope["enabled"] &= (
                scope.scope_type != "createddate_snapshot"
                or scope.scope_to > lookback_start
            )
        for scope in scopes:
            if scope.scope_id in planned_ids:
                n_cycles = max(
                    1,
                    -(
                        -sum(other.enabled for other in scopes)
                        // rule.max_lookback_slices_per_run
                    ),
                )
                scope["next_run_at"] = (
                    AS_OF + n_cycles * world.config[key].pull_frequency_minutes * MINUTE
                )
            yield scope.but(
                was_planned=scope.scope_id in planned_ids,
                last_delete_count=delete_counts.get(scope.last_batch_id),
            )


def archive_raw_batches(world):
    statuses = {batch.batch_id: batch.status for batch in roll_batch_ledger(world)}
    for batch_id, lines in group_by(world.lines, "batch_id").items():
        records, last_landed_at = world.in_batch[batch_id], max(
            line.landed_at for line in lines
        )
        keep_reasons = {
            "recent": last_landed_at >= datetime(2026, 9, 1, tzinfo=UTC),
            "unknown_batch": batch_id not in statuses,
            "not_completed": statuses.get(batch_id) != "completed",
            "quarantined": any(record.reason_code for record in records),
        }
        yield Row(
            batch_id=batch_id,
            last_landed_at=last_landed_at,
            file_count=len({line.object_id for line in lines}),
            record_count=len(records),
            payload_bytes=sum(len(record.payload.encode()) for record in records),
            is_archived=not any(keep_reasons.values()),
            keep_reason=first_matching_case(keep_reasons),
        )
