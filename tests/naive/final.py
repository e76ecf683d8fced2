"""Reference implementation of the final tables, applying one batch or CDC event at a time."""

from collections import Counter, defaultdict
from copy import copy
from datetime import UTC, datetime, timedelta
from functools import cache

from tests.naive.landing import first_matching_case
from tests.naive.world import (
    MIN_TIMESTAMP,
    SNAPSHOT_RUN_TYPES,
    Row,
    batch_order,
    feed,
    greatest,
    group_by,
    has_window,
    window_contains,
    drop_nulls,
    latest,
    least,
    line_order,
    main_amount,
    add_row_numbers,
    parse_record,
    row_key,
    values,
    version,
    version_time,
)

ACTIVE = Row(
    is_source_deleted=False,
    source_deleted_at=None,
    source_deleted_batch_id=None,
    source_delete_reason=None,
)


def deleted_by(batch):
    return dict(
        zip(
            ACTIVE,
            (
                True,
                batch.started_at,
                batch.batch_id,
                "missing_from_createddate_snapshot",
            ),
        )
    )


def classify_outcome(record, row):
    if row is None:
        return "insert"
    outcomes = {
        "reactivate": row.is_source_deleted,
        "stale": version(record) < version(row),
        "duplicate": values(record) == values(row),
        "update": True,
    }
    return first_matching_case(outcomes)


class FinalTables:
    def __init__(self, world, stored_rows):
        self.world = world
        self.rows = {row_key(row): row.but() for row in stored_rows}
        self.by_feed = group_by(self.rows.values(), "brand_key", "source_entity")
        self.changes = []
        self.counts = defaultdict(Counter)

    def of(self, *entities):
        return [row for row in self.rows.values() if row.source_entity in entities]

    def apply_batch(self, batch, superseded=False, respect_tombstones=False):
        records = self.world.own_records(batch)
        counts = self.counts[batch.batch_id]
        if not superseded and not self.world.skip_reason(batch.batch_id):
            snapshot_keys = {record.business_key for record in records}
            for row in self.world.in_scope(batch, self.by_feed[feed(batch)]):
                counts["checked"] += 1
                if row.business_key not in snapshot_keys:
                    self._change("delete", batch, row, deleted_by(batch))

        for candidates in group_by(
            (row for row in records if not row.reason_code), "business_key"
        ).values():
            record = latest(candidates)
            row = self.rows.get(row_key(record))
            outcome = classify_outcome(record, row)
            counts["duplicate"] += len(candidates) - 1
            if superseded and outcome == "reactivate":
                outcome = classify_outcome(record, row.but(is_source_deleted=False))
            row = row or self._insert(record, batch.batch_id)
            deleted_by_cdc = (
                row.is_source_deleted and row.source_delete_reason == "cdc_delete_event"
            )
            if (
                respect_tombstones
                and deleted_by_cdc
                and version(record) <= (row.source_deleted_at or MIN_TIMESTAMP)
            ):
                continue
            update = {} if version(record) < version(row) else values(record)
            if row.is_source_deleted and not superseded:
                update |= ACTIVE.but(
                    source_reactivated_at=batch.started_at,
                    source_reactivated_batch_id=batch.batch_id,
                )
            self._change(outcome, batch, row, update)

    def apply_event(self, event, respect_tombstones=False):
        row = self.rows.get(row_key(event)) or self._insert(event, None)
        is_tombstoned = row.is_source_deleted and event.event_time <= (
            row.source_deleted_at or MIN_TIMESTAMP
        )
        if event.event_time < version(row) or (respect_tombstones and is_tombstoned):
            return
        if event.op != "delete":
            row.update(values(event) | ACTIVE)
        elif not row.is_source_deleted:
            row.update(zip(ACTIVE, (True, event.event_time, None, "cdc_delete_event")))

    def _insert(self, source, batch_id):
        row = ACTIVE.but(
            **dict.fromkeys(
                [
                    *values(source),
                    "id",
                    "source_reactivated_at",
                    "source_reactivated_batch_id",
                ]
            ),
            brand_key=source.brand_key,
            source_entity=source.source_entity,
            business_key=source.business_key,
            first_batch_id=batch_id,
        )
        self.rows[row_key(row)] = row
        self.by_feed[feed(row)].append(row)
        return row

    def _change(self, outcome, batch, row, update):
        before = row.but()
        row.update(update)
        self.counts[batch.batch_id][outcome] += 1
        if outcome not in ("stale", "duplicate"):
            self.changes.append(
                row.but(
                    outcome=outcome,
                    before=before,
                    batch_id=batch.batch_id,
                    at=batch.started_at,
                )
            )


def apply_batches(world, stored_rows, batches):
    tables = FinalTables(world, stored_rows)
    for batch in batches:
        tables.apply_batch(batch)
    return tables


@cache
def synced(world):
    return apply_batches(world, world.stored, world.batches)


def sync_game_tx(world):
    return synced(world).of("gameTx")


def sync_wallet_tx(world):
    return synced(world).of("deposits", "withdrawals")


def sync_players(world):
    return synced(world).of("players")


def gate_snapshot_deletes(world):
    for batch_id in set(world.batch) | {line.batch_id for line in world.lines}:
        reason = world.skip_reason(batch_id)
        yield Row(
            batch_id=batch_id,
            raw_count=len(world.in_batch[batch_id]),
            staging_count=world.valid_count(batch_id),
            may_delete=not reason,
            skip_reason=reason,
        )


def write_delete_history(world):
    for change in synced(world).changes:
        if change.outcome == "delete" and change.source_entity == "gameTx":
            yield change.before.but(
                batch_id=change.batch_id,
                deleted_detected_at=change.at,
                creation_date=change.source_created_at,
                delete_reason="missing_from_createddate_snapshot",
                delete_method="soft_delete_before_final_upsert",
            )


def latest_deletes(world):
    rows = sorted(write_delete_history(world), key=lambda row: row.business_key)
    rows.sort(key=lambda row: row.pick("deleted_detected_at", "batch_id"), reverse=True)
    return add_row_numbers(rows[:20])


def version_history(world):
    initial_states = [
        row.but(outcome="stored", batch_id=None, at=None) for row in world.games
    ]
    changes = [
        change for change in synced(world).changes if change.source_entity == "gameTx"
    ]
    for states in group_by(initial_states + changes, "business_key").values():
        for version_number, (state, next_state) in enumerate(
            zip(states, [*states[1:], None]), start=1
        ):
            yield state.but(
                version=version_number,
                change_type=state.outcome,
                valid_from=state.at,
                valid_to=next_state and next_state.at,
                is_current=next_state is None,
            )


def audit_deletes(world):
    for batch in world.batches:
        reason = world.skip_reason(batch.batch_id)
        counts = synced(world).counts[batch.batch_id]
        if batch.s3_key is not None:
            yield batch.but(
                creation_from=batch.requested_from,
                creation_to=batch.requested_to,
                status="skipped" if reason else "completed",
                skip_reason=reason,
                final_rows_checked=counts["checked"],
                source_rows_in_batch=0 if reason else world.valid_count(batch.batch_id),
                rows_written_to_history=counts["delete"],
                rows_marked_deleted=counts["delete"],
                rows_reactivated=counts["reactivate"],
            )


def latest_delete_audits(world):
    return add_row_numbers(
        [row for row in audit_deletes(world) if row.run_type in SNAPSHOT_RUN_TYPES][
            ::-1
        ][:20]
    )


def count_batch_outcomes(world):
    for batch_id in world.batch:
        counts = synced(world).counts[batch_id]
        raw_count = len(world.in_batch[batch_id])
        valid_count = world.valid_count(batch_id)
        yield Row(
            batch_id=batch_id,
            raw_record_count=raw_count,
            staging_record_count=valid_count,
            quarantine_count=raw_count - valid_count,
            final_insert_count=counts["insert"],
            final_update_count=counts["update"],
            reactivated_count=counts["reactivate"],
            duplicate_count=counts["duplicate"],
            stale_count=counts["stale"],
        )


def find_reactivations(world):
    for change in synced(world).changes:
        if change.outcome == "reactivate":
            yield change.but(
                reactivated_at=change.at,
                deleted_at=change.before.source_deleted_at,
                deleted_batch_id=change.before.source_deleted_batch_id,
                delete_reason=change.before.source_delete_reason,
                values_changed=values(change) != values(change.before),
            )


def replay_to_point_in_time(world):
    cutoff = datetime(2026, 9, 1, 12, tzinfo=UTC)
    tables = apply_batches(
        world, [], [batch for batch in world.batches if batch.started_at < cutoff]
    )
    return [row.but(amount=main_amount(row)) for row in tables.rows.values()]


def rollback_failed_batches(world):
    batches_to_replay = [
        batch for batch in world.batches if batch.status not in ("failed", "cancelled")
    ]
    corrected_rows = apply_batches(world, world.stored, batches_to_replay).rows
    for key, before in synced(world).rows.items():
        after = corrected_rows.get(key)
        if not after or (values(after), after.is_source_deleted) != (
            values(before),
            before.is_source_deleted,
        ):
            yield before.but(
                action="restore" if after else "remove",
                amount_before=main_amount(before),
                amount_after=after and main_amount(after),
                version_before=version_time(before),
                version_after=after and version_time(after),
                deleted_before=before.is_source_deleted,
                deleted_after=after and after.is_source_deleted,
            )


def restate_daily_totals(world):
    def sum_column(rows, column):
        return sum(drop_nulls(row[column] for row in rows))

    dated_rows = [
        row.but(side=side, created_day=row.source_created_at.date())
        for side, rows in (("before", world.games), ("after", sync_game_tx(world)))
        for row in rows
        if row.source_created_at
    ]
    for rows in group_by(dated_rows, "brand_key", "created_day").values():
        groups = group_by(rows, "side", "is_source_deleted")
        before = groups["before", False]
        after = groups["after", False]
        deleted = groups["after", True]
        yield rows[0].but(
            rows_before=len(before),
            rows_after=len(after),
            bet_before=sum_column(before, "bet_amount"),
            bet_after=sum_column(after, "bet_amount"),
            payout_before=sum_column(before, "payout_amount"),
            payout_after=sum_column(after, "payout_amount"),
            deleted_rows=len(deleted),
            deleted_bet=sum_column(deleted, "bet_amount"),
        )


def bulk_upsert_game_tx(world):
    stored_by_key = {row.business_key: row for row in world.games}
    for key, records in group_by(world.valid_games, "business_key").items():
        record, row = latest(records), stored_by_key.get(key)
        latest_row = row if row and version(record) < version(row) else record
        yield latest_row.but(outcome=classify_outcome(record, row))


def _game_batches(world):
    return [batch for batch in world.batches if batch.source_entity == "gameTx"]


def reconcile_game_deletes(world):
    rows = [row.but(deleting=None, checked_by=[]) for row in world.games]
    by_brand = group_by(rows, "brand_key")
    for batch in _game_batches(world):
        if batch.run_type in SNAPSHOT_RUN_TYPES and world.valid_count(batch.batch_id):
            snapshot_keys = {
                (row.platform or "", row.external_id)
                for row in world.own_records(batch)
            }
            for row in by_brand[batch.brand_key]:
                if not row.is_source_deleted and window_contains(
                    batch, row.source_created_at
                ):
                    row.checked_by.append(batch.batch_id)
                    if (row.platform or "", row.external_id) not in snapshot_keys:
                        row.update(deleted_by(batch), deleting=batch)
    return rows


def explain_false_deletes(world):
    batch_orders_by_key = defaultdict(set)
    for batch in _game_batches(world):
        for record in world.in_batch[batch.batch_id]:
            batch_orders_by_key[row_key(record)].add(batch_order(batch))
    for row in reconcile_game_deletes(world):
        if batch := row.deleting:
            reason, batch_orders = (
                world.skip_reason(batch.batch_id),
                batch_orders_by_key[row_key(row)],
            )
            verdicts = {
                "unsafe_batch": reason,
                "outside_scope": not window_contains(batch, world.scope_date(row)),
                "key_spelling": batch_order(batch) in batch_orders,
                "confirmed": True,
            }
            yield row.but(
                batch_id=batch.batch_id,
                verdict=first_matching_case(verdicts),
                skip_reason=reason,
                seen_later=any(order > batch_order(batch) for order in batch_orders),
            )


def _find_missing_rows(world, stored_rows, key):
    by_feed = group_by(stored_rows, "brand_key", "source_entity")
    for batch in world.safe:
        snapshot_keys = set(map(key, world.own_records(batch)))
        for row in world.in_scope(batch, by_feed[feed(batch)]):
            if key(row) not in snapshot_keys:
                yield row.but(
                    batch_id=batch.batch_id,
                    rule_key=key(row),
                    scope_date=world.scope_date(row),
                )


def find_missing_by_rule(world):
    return _find_missing_rows(world, world.stored, world.rule_key)


def approx_missing_keys(world):
    return _find_missing_rows(world, world.games, row_key)


def count_parity(world):
    by_feed = group_by(world.stored, "brand_key", "source_entity")
    for batch in world.batches:
        records = world.in_batch[batch.batch_id]
        keys = [record.business_key for record in records if not record.reason_code]
        num_active = (
            len(world.in_scope(batch, by_feed[feed(batch)]))
            if batch.run_type in SNAPSHOT_RUN_TYPES
            else None
        )
        warnings = {
            "raw_differs": batch.api_record_count not in (None, len(records)),
            "rows_rejected": len(keys) < len(records),
            "keys_repeated": len(set(keys)) < len(keys),
            "snapshot_smaller": len(set(keys)) < (num_active or 0),
        }
        if batch.s3_key is not None:
            yield batch.but(
                raw_count=len(records),
                staging_count=len(keys),
                key_count=len(set(keys)),
                active_in_scope=num_active,
                warnings=[name for name, applies in warnings.items() if applies],
            )


def snapshot_coverage(world):
    safe_by_feed = group_by(world.safe, "brand_key", "source_entity")
    dated_rows = [
        row.but(
            scope_day=date.date(),
            checks=[
                batch.started_at
                for batch in safe_by_feed[feed(row)]
                if window_contains(batch, date)
            ],
        )
        for row in world.stored
        if not row.is_source_deleted and (date := world.scope_date(row))
    ]
    for rows in group_by(
        dated_rows, "brand_key", "source_entity", "scope_day"
    ).values():
        check_times = [checked_at for row in rows for checked_at in row.checks]
        yield rows[0].but(
            active_rows=len(rows),
            checked_rows=sum(bool(row.checks) for row in rows),
            unchecked_rows=sum(not row.checks for row in rows),
            checks=len(check_times),
            last_checked_at=greatest(check_times),
        )


def list_deleted_rows(world):
    return [
        row.but(amount=main_amount(row))
        for row in world.stored
        if row.is_source_deleted
    ]


def order_by_arrival(world, batches):
    """Return (batch, superseded) pairs for non-empty batches in arrival order."""
    lines_by_batch = group_by(world.lines, "batch_id")
    ordered_batches = sorted(
        (batch for batch in batches if lines_by_batch[batch.batch_id]),
        key=lambda batch: (
            max(line.landed_at for line in lines_by_batch[batch.batch_id]),
            batch.batch_id,
        ),
    )
    return flag_superseded(ordered_batches)


def flag_superseded(batches):
    previous_by_feed = defaultdict(list)
    for batch in batches:
        yield batch, has_window(batch) and any(
            other.started_at > batch.started_at
            and (
                window_contains(other, batch.requested_from)
                or window_contains(batch, other.requested_from)
            )
            for other in filter(has_window, previous_by_feed[feed(batch)])
        )
        previous_by_feed[feed(batch)].append(batch)


def get_run_number(line, reads):
    candidates = (read for read in reads if read.first_line <= line.line_number)
    read_at = least(
        read.read_at
        for read in candidates
        if read.last_line is None or line.line_number <= read.last_line
    )
    return 1 + sum(
        not read_at or read_at >= datetime(2026, *day, tzinfo=UTC)
        for day in ((8, 31), (9, 1))
    )


def sync_through_run(world, last_run):
    """Return the final tables after applying each batch once, with all its records read as of `last_run`."""
    reads = group_by(world.reads, "object_id")
    runs = {
        line_order(line): get_run_number(line, reads[line.object_id])
        for line in world.lines
    }
    records = [
        record for record in world.records if runs[line_order(record)] <= last_run
    ]
    if last_run == 3:
        needs_adapter = {
            feed(row): row.source_entity == "gameTx" and not world.adapter(row)
            for row in records
        }
        records = [
            parse_record(row, "game_plain") if needs_adapter[feed(row)] else row
            for row in records
        ]
    world_as_of_run = copy(world)
    world_as_of_run.in_batch = group_by(records, "batch_id")
    first_runs = {
        key: min(runs[line_order(line)] for line in lines)
        for key, lines in group_by(world.lines, "batch_id").items()
    }
    started_batches = [
        batch
        for batch in world.batches
        if first_runs.get(batch.batch_id, 4) <= last_run
    ]
    tables = FinalTables(world_as_of_run, world.stored)
    for batch, superseded in flag_superseded(
        sorted(started_batches, key=lambda batch: first_runs[batch.batch_id])
    ):
        tables.apply_batch(batch, superseded)
    return tables


def sync_in_several_runs(world):
    states = [
        FinalTables(world, world.stored),
        *(sync_through_run(world, run) for run in (1, 2, 3)),
    ]
    for key, row in states[-1].rows.items():
        yield row.but(
            amount=main_amount(row),
            first_run=[key in state.rows for state in states].index(True),
        )


def apply_in_arrival_order(world):
    tables = FinalTables(world, world.games)
    for batch, superseded in order_by_arrival(world, _game_batches(world)):
        tables.apply_batch(batch, superseded)
    return tables


def stream_reconcile_batches(world):
    return apply_in_arrival_order(world).rows.values()


def apply_cdc_changes(world):
    tables = FinalTables(world, world.games)
    for event in world.events:
        tables.apply_event(event)
    return tables.rows.values()


def sync_api_and_cdc(world):
    tables = FinalTables(world, world.games)
    operations = [
        (row.started_at, 0, row.batch_id, tables.apply_batch, row)
        for row in _game_batches(world)
    ]
    operations += [
        (row.captured_at, 1, row.log_seq, tables.apply_event, row)
        for row in world.events
    ]
    for *_, apply, row in sorted(operations):
        apply(row, respect_tombstones=True)
    return tables.rows.values()


def compare_cdc_to_snapshot(world):
    tables = FinalTables(world, world.games)
    pending_events = world.events[::-1]
    brands = {event.brand_key for event in world.events}
    for batch in world.safe:
        if batch.source_entity != "gameTx" or batch.brand_key not in brands:
            continue
        while pending_events and pending_events[-1].event_time <= batch.started_at:
            tables.apply_event(pending_events.pop())
        valid_by_key = group_by(
            (row for row in world.own_records(batch) if not row.reason_code),
            "business_key",
        )
        cdc_amounts, snapshot_amounts = (
            {row.business_key: row.pick("bet_amount", "payout_amount") for row in rows}
            for rows in (
                world.in_scope(batch, tables.by_feed[feed(batch)]),
                map(latest, valid_by_key.values()),
            )
        )
        matches = [
            cdc_amounts[key] == snapshot_amounts[key]
            for key in cdc_amounts.keys() & snapshot_amounts.keys()
        ]
        yield batch.but(
            agree_count=matches.count(True),
            differ_count=matches.count(False),
            only_cdc_count=len(cdc_amounts) - len(matches),
            only_snapshot_count=len(snapshot_amounts) - len(matches),
        )


def _nullify_values(event):
    return event.but(**dict.fromkeys(values(event)))


def combine_api_and_cdc(world):
    candidates = [
        row.but(
            origin="api",
            op="upsert",
            version_time=version_time(row),
            rank=(version(row), 0, *line_order(row)),
        )
        for row in world.valid_games
    ]
    for event in world.events:
        change = (
            _nullify_values(event) if event.op == "delete" else event.but(op="upsert")
        )
        rank = (event.event_time, 1 + (event.op == "delete"), event.log_seq)
        candidates.append(
            change.but(origin="cdc", version_time=event.event_time, rank=rank)
        )
    for rows in group_by(candidates, "business_key").values():
        origin_counts = Counter(row.origin for row in rows)
        yield max(rows, key=lambda row: row.rank).but(
            api_count=origin_counts["api"], cdc_count=origin_counts["cdc"]
        )


def lookup_final_rows(world):
    stored_by_key = {row.business_key: row for row in world.games}
    for key in {event.business_key for event in world.events if event.op == "delete"}:
        if row := stored_by_key.get(key):
            yield row.but(row_state="deleted" if row.is_source_deleted else "active")
        else:
            yield defaultdict(lambda: None, business_key=key, row_state="absent")


def stream_cdc_state(world):
    for events in group_by(world.events, "business_key").values():
        last = events[-1]
        upserts = [
            _nullify_values(last),
            *(event for event in events if event.op != "delete"),
        ]
        yield upserts[-1].but(
            last_op=last.op,
            event_time=last.event_time,
            log_seq=last.log_seq,
            is_deleted=last.op == "delete",
        )


def stream_confirm_cdc(world):
    records_by_key = group_by(world.valid_games, "business_key")
    for event in world.events:
        event_time = event.event_time
        confirmed_at = least(
            record.landed_at
            for record in records_by_key[event.business_key]
            if version(record) >= event_time
            and event_time <= record.landed_at < event_time + timedelta(days=3)
        )
        if event.op != "delete":
            yield event.but(is_confirmed=bool(confirmed_at), confirmed_at=confirmed_at)
