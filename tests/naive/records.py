"""Naive reference implementations of the staging, quarantine, profiling and player queries."""

import hashlib
import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from tests.naive.landing import first_matching_case, truncate_to_hour
from tests.naive.world import (
    SOURCE_ID_COLUMNS,
    TARGET_TABLES,
    batch_order,
    feed,
    normalize_key_part,
    greatest,
    group_by,
    has_window,
    window_contains,
    is_successful,
    build_composite_key,
    parse_json_object,
    drop_nulls,
    latest,
    line_order,
    main_amount,
    parse_record,
    read_time,
    row_key,
    values,
    version_time,
)

LEDGER_START = datetime(2026, 8, 30, tzinfo=UTC)


def stage_game_tx(world):
    return world.valid_games


def stage_wallet_tx(world):
    wallet_records = (
        record
        for record in world.valid
        if TARGET_TABLES[record.source_entity] == "wallet_tx"
    )
    return [
        record.but(transaction_type=record.source_entity[:-1])
        for record in wallet_records
    ]


def stage_players(world):
    return [record for record in world.valid if record.source_entity == "players"]


def _needs_mapping(world, record):
    return record.source_entity == "gameTx" and not world.adapter(record)


def stage_with_custom_adapter(world):
    mapped = (
        parse_record(row, "game_plain")
        for row in world.records
        if _needs_mapping(world, row)
    )
    return [record for record in mapped if not record.reason_code]


def route_adapters(world):
    for records in group_by(world.records, "brand_key", "source_entity").values():
        adapter = world.adapter(records[0])
        yield records[0].but(
            adapter=adapter,
            staging_table=adapter and TARGET_TABLES[records[0].source_entity],
            batch_count=len({record.batch_id for record in records}),
            raw_count=len(records),
            staged_count=sum(not record.reason_code for record in records),
            quarantine_count=sum(bool(record.reason_code) for record in records),
        )


def quarantine_bad_rows(world):
    return [
        row.but(reprocess_status="pending") for row in world.records if row.reason_code
    ]


def _player_key(row):
    return (
        None
        if row.player_username is None
        else build_composite_key(row.brand_key, row.player_username)
    )


def reprocess_quarantine(world):
    def get_quarantine_reason(record, player_keys):
        if record.reason_code or record.source_entity == "players":
            return record.reason_code
        return None if _player_key(record) in player_keys else "unknown_player"

    stored_keys = {player.business_key for player in world.players}
    all_keys = stored_keys | {record.business_key for record in stage_players(world)}
    for record in world.records:
        if first_reason := get_quarantine_reason(record, stored_keys):
            retried = (
                parse_record(record, "game_plain")
                if _needs_mapping(world, record)
                else record
            )
            last_reason = get_quarantine_reason(retried, all_keys)
            status = first_matching_case(
                {
                    "ignored": first_reason == "malformed_json",
                    "failed": last_reason,
                    "reprocessed": True,
                }
            )
            yield record.but(
                first_reason=first_reason,
                last_reason=last_reason,
                reprocess_status=status,
            )


def resolve_player_ids(world):
    players_by_key = {player.business_key: player for player in world.players}
    for record in world.valid:
        player = players_by_key.get(_player_key(record), {})
        resolutions = {
            "no_username": record.player_username is None,
            "unknown_player": not player,
            "deleted_player": player.get("is_source_deleted"),
            "resolved": True,
        }
        if record.source_entity != "players":
            yield record.but(
                player_id=player.get("id"), resolution=first_matching_case(resolutions)
            )


def extract_source_keys(world):
    for batch in filter(has_window, world.batches):
        keyed_records = [
            record.but(rule_key=world.rule_key(record))
            for record in world.in_batch[batch.batch_id]
            if record.business_key and feed(record) in world.rules
        ]
        for records in group_by(keyed_records, "rule_key").values():
            yield records[0].but(
                scope_from=batch.requested_from,
                scope_to=batch.requested_to,
                record_count=len(records),
            )


def fingerprint_payloads(world):
    for record in world.records:
        document = parse_json_object(record.payload, float)
        canonical_json = json.dumps(document, sort_keys=True, separators=(",", ":"))
        digest = (
            None
            if document is None
            else hashlib.md5(canonical_json.encode()).hexdigest()
        )
        yield record.but(payload_hash=digest)


def filter_records_by_window(world):
    for batch in world.batches:
        date_field = batch.date_field or "createdDate"
        for record in world.in_batch[batch.batch_id]:
            record_time = read_time((record.document or {}).get(date_field))
            if window_contains(batch, record_time):
                yield record.but(date_field=date_field, record_time=record_time)


def _summarize_record(record):
    return record.but(amount=main_amount(record), version_time=version_time(record))


def latest_version_per_key(world):
    for records in group_by(world.valid, "source_entity", "business_key").values():
        yield _summarize_record(latest(records)).but(record_count=len(records))


def stream_stage_landing(world):
    for record in world.records:
        if record.reason_code:
            yield record.but(
                target="quarantine", business_key=None, amount=None, version_time=None
            )
        else:
            yield _summarize_record(record).but(
                target=TARGET_TABLES[record.source_entity]
            )


def stream_drop_overlap(world):
    distinct_versions = {
        (row_key(record), *values(record).values()): record for record in world.valid
    }
    return map(_summarize_record, distinct_versions.values())


def stream_feed_health(world):
    records_with_hour = (
        record.but(hour_start=truncate_to_hour(record.landed_at))
        for record in world.records
    )
    for records in group_by(
        records_with_hour, "brand_key", "source_entity", "hour_start"
    ).values():
        valid_records = [record for record in records if not record.reason_code]
        yield records[0].but(
            file_count=len({record.object_id for record in records}),
            record_count=len(records),
            rejected_count=len(records) - len(valid_records),
            newest_version_time=greatest(map(version_time, valid_records)),
        )


def _to_comparable(member):
    if isinstance(member, dict):
        return frozenset(
            (name, _to_comparable(value)) for name, value in member.items()
        )
    if isinstance(member, list):
        return tuple(map(_to_comparable, member))
    return isinstance(member, bool), member


def _summarize_occurrences(records):
    return records[0].but(
        record_count=len(records),
        first_landed_at=min(record.landed_at for record in records),
        last_landed_at=max(record.landed_at for record in records),
    )


def _json_object_records(world):
    return [record for record in world.records if record.document is not None]


def duplicate_payloads(world):
    comparable_records = (
        record.but(value=_to_comparable(record.document))
        for record in _json_object_records(world)
    )
    for records in group_by(
        comparable_records, "brand_key", "source_entity", "value"
    ).values():
        if len(records) > 1:
            yield _summarize_occurrences(records).but(
                batch_count=len({row.batch_id for row in records})
            )


def profile_payload_fields(world):
    json_type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }

    def iter_fields(document, prefix=""):
        for name, value in document.items():
            yield prefix + name, json_type_names.get(type(value), "number")
            if isinstance(value, dict):
                yield from iter_fields(value, f"{prefix}{name}.")

    for records in group_by(
        _json_object_records(world), "brand_key", "source_entity"
    ).values():
        records_by_field = defaultdict(list)
        for record in records:
            for field in set(iter_fields(record.document)):
                records_by_field[field].append(record)
        for (path, json_type), matches in records_by_field.items():
            yield _summarize_occurrences(matches).but(
                member_path=path, json_type=json_type, share=len(matches) / len(records)
            )


def business_key_collisions(world):
    keyed_records = [
        row
        for row in world.records
        if row.business_key and row.source_entity != "players"
    ]
    for rows in group_by(
        world.games + world.wallets + keyed_records, "source_entity", "business_key"
    ).values():
        key_variants = {
            (
                row.brand_key,
                row.platform or "",
                row[SOURCE_ID_COLUMNS[row.source_entity]] or "",
            )
            for row in rows
        }
        if len(key_variants) > 1:
            yield rows[0].but(
                spelling_count=len(key_variants),
                spellings=sorted(map("|".join, key_variants)),
                sighting_count=len(rows),
                is_stored="id" in rows[0],
            )


def find_scope_date_moves(world):
    for rows in group_by(
        world.stored + world.valid, "source_entity", "business_key"
    ).values():
        dates = sorted(set(drop_nulls(map(world.scope_date, rows))))
        if len(dates) > 1:
            yield rows[0].but(
                distinct_dates=len(dates),
                earliest_date=dates[0],
                latest_date=dates[-1],
                crosses_day=dates[0].date() != dates[-1].date(),
            )


def earliest_record_per_key(records, sort_key):
    """Yield the earliest record for each key if it was created at or after `LEDGER_START`."""
    for rows in group_by(records, "source_entity", "business_key").values():
        earliest = min(rows, key=lambda record: (sort_key(record), line_order(record)))
        if earliest.source_created_at and earliest.source_created_at >= LEDGER_START:
            yield earliest


def late_arrival_coverage(world):
    pulled_records = [
        record for record in world.valid if record.batch_id in world.batch
    ]
    successful_by_feed = group_by(
        filter(is_successful, world.batches), "brand_key", "source_entity"
    )
    first_arrivals = []
    for record in earliest_record_per_key(
        pulled_records, lambda record: batch_order(world.batch[record.batch_id])
    ):
        batch, created_at = world.batch[record.batch_id], record.source_created_at
        earlier_batches = [
            row
            for row in successful_by_feed[feed(batch)]
            if batch_order(row) < batch_order(batch)
        ]
        delay_seconds = (batch.started_at - created_at) // timedelta(seconds=1)
        first_arrivals.append(
            batch.but(
                missed=any(window_contains(row, created_at) for row in earlier_batches),
                delay=delay_seconds,
            )
        )
    for rows in group_by(
        first_arrivals, "brand_key", "source_entity", "run_type"
    ).values():
        yield rows[0].but(
            key_count=len(rows),
            missed_count=sum(row.missed for row in rows),
            max_delay_seconds=max(row.delay for row in rows),
        )


def _active_transactions(world):
    return [row for row in world.games + world.wallets if not row.is_source_deleted]


def orphan_transactions(world):
    players_by_key = {player.business_key: player for player in world.players}
    player_ids = {player.id for player in world.players}
    for row in _active_transactions(world):
        matched_player = players_by_key.get(_player_key(row), {})
        problems = {
            "no_player_id": row.player_id is None,
            "dangling_player_id": row.player_id not in player_ids,
            "wrong_player": row.player_id != matched_player.get("id"),
            "deleted_player": matched_player.get("is_source_deleted"),
        }
        if problem := first_matching_case(problems):
            yield row.but(problem=problem, suggested_player_id=matched_player.get("id"))


def repair_player_ids(world):
    suggested_ids = {
        row_key(row): row.suggested_player_id for row in orphan_transactions(world)
    }
    for row in world.games + world.wallets:
        yield row.but(player_id=suggested_ids.get(row_key(row)) or row.player_id)


def player_money_summary(world):
    transactions_by_player = group_by(
        (row.but(owner=_player_key(row)) for row in _active_transactions(world)),
        "owner",
    )
    for player in world.players:
        rows = transactions_by_player[player.business_key]
        games = [row for row in rows if row.source_entity == "gameTx"]
        approved = group_by(
            (row for row in rows if row.get("status") == "APPROVED"), "source_entity"
        )
        if not player.is_source_deleted:
            yield player.but(
                player_id=player.id,
                game_count=len(games),
                bet_total=sum(drop_nulls(row.bet_amount for row in games)),
                payout_total=sum(drop_nulls(row.payout_amount for row in games)),
                deposit_total=sum(
                    drop_nulls(row.amount for row in approved["deposits"])
                ),
                withdrawal_total=sum(
                    drop_nulls(row.amount for row in approved["withdrawals"])
                ),
                last_activity_at=greatest(row.source_created_at for row in rows),
            )


def link_player_accounts(world):
    for accounts in group_by(world.players, "brand_key").values():
        groups = []
        for account in accounts:
            columns = ("player_external_id", "email", "mobile_number")
            identifiers = {
                (name, normalize_key_part(account[name]))
                for name in columns
                if normalize_key_part(account[name])
            }
            members = [account]
            for group in [group for group in groups if group[0] & identifiers]:
                groups.remove(group)
                identifiers, members = identifiers | group[0], members + group[1]
            groups.append((identifiers, members))
        for _, members in groups:
            group_key = min(member.business_key for member in members)
            for member in members:
                yield member.but(
                    player_id=member.id, group_key=group_key, group_size=len(members)
                )
