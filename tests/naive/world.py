"""Input tables loaded as Python rows, and helpers shared by the naive reference queries."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
SNAPSHOT_RUN_TYPES = ("createddate_snapshot", "manual_replay_snapshot")
SOURCE_ID_COLUMNS = {
    "gameTx": "external_id",
    "deposits": "reference_id",
    "withdrawals": "reference_id",
    "players": "player_username",
}
TARGET_TABLES = {
    "gameTx": "game_tx",
    "deposits": "wallet_tx",
    "withdrawals": "wallet_tx",
    "players": "players",
}
ADAPTERS = {
    "game_tx": ("game_nested", "game_flat"),
    "wallet_tx": ("wallet",),
    "players": ("player",),
}
AMOUNT_COLUMNS = (
    "bet_amount",
    "valid_bet",
    "payout_amount",
    "amount",
    "wallet_balance",
)
TIMESTAMP_COLUMNS = ("source_created_at", "source_updated_at")
FLAG_COLUMNS = ("is_active", "is_blocked", "is_verified")
LAYOUTS = {
    name: dict(pair.split("=") for pair in pairs.split())
    for name, pairs in {
        "game_nested": """external_id=id platform=platform.name round_id=vendorRoundId
            player_username=member.name provider_name=game.provider game_name=game.name
            game_type=game.type bet_amount=bet valid_bet=validBet payout_amount=payout
            source_created_at=dateTimeCreated source_updated_at=dateTimeLastUpdated""",
        "game_flat": """external_id=TransactionID player_username=PlayerAccount
            provider_name=GameProvider game_name=GameName bet_amount=TotalStakes
            payout_amount=TotalWins source_created_at=GameDate source_updated_at=UpdateDateTime""",
        "game_plain": """external_id=externalId platform=platform player_username=username
            bet_amount=betAmount payout_amount=payout source_created_at=createdDate
            source_updated_at=settledDate""",
        "wallet": """reference_id=referenceId platform=platform player_username=username
            amount=amount status=status payment_gateway=paymentGateway domain=domain
            source_created_at=transactionDate source_updated_at=updatedAt""",
        "player": """player_username=username player_external_id=playerId email=email
            mobile_number=mobile status=status is_active=isActive is_blocked=isBlocked
            is_verified=isVerified wallet_balance=balance source_created_at=registeredDate
            source_updated_at=updatedAt""",
    }.items()
}
VALUE_COLUMNS = {
    entity: list(LAYOUTS[ADAPTERS[target][0]])
    for entity, target in TARGET_TABLES.items()
}
UNPARSEABLE = object()


class Row(dict):
    """A dict whose entries can be read as attributes."""

    __getattr__ = dict.__getitem__

    def but(self, **overrides):
        return Row(self, **overrides)

    def pick(self, *columns):
        return tuple(self.get(column) for column in columns)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[columns[0]] if len(columns) == 1 else row.pick(*columns)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def greatest(values):
    return max(drop_nulls(values), default=None)


def least(values):
    return min(drop_nulls(values), default=None)


def add_row_numbers(rows):
    return [row.but(position=position) for position, row in enumerate(rows, start=1)]


def normalize_key_part(text):
    return None if text is None else text.strip(" ").lower()


def build_composite_key(*parts):
    return "|".join(normalize_key_part(part) or "" for part in parts)


def feed(row):
    return row.brand_key, row.source_entity


def row_key(row):
    return row.source_entity, row.business_key


def line_order(row):
    return row.object_id, row.line_number


def batch_order(batch):
    return batch.started_at, batch.batch_id


def version_time(row):
    return row.source_updated_at or row.source_created_at


def version(row):
    return version_time(row) or MIN_TIMESTAMP


def values(row):
    return {column: row[column] for column in VALUE_COLUMNS[row.source_entity]}


def main_amount(row):
    return next(
        iter(drop_nulls(row.pick("bet_amount", "amount", "wallet_balance"))), None
    )


def latest(records):
    return max(records, key=lambda record: (version(record), line_order(record)))


def has_window(batch):
    start, end = batch.pick("requested_from", "requested_to")
    return bool(start and end and start < end)


def window_contains(batch, timestamp):
    return bool(
        timestamp
        and has_window(batch)
        and batch.requested_from <= timestamp < batch.requested_to
    )


def is_successful(batch):
    has_landed = batch.s3_key is not None and batch.status not in (
        "failed",
        "cancelled",
    )
    return has_landed and has_window(batch) and batch.pagination_complete


def parse_json_object(text, parse_float=Decimal):
    try:
        document = json.loads(text, parse_float=parse_float, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def parse_value(column, raw_value):
    if raw_value is None:
        return None
    text = json.dumps(raw_value) if isinstance(raw_value, bool) else str(raw_value)
    if column not in AMOUNT_COLUMNS + TIMESTAMP_COLUMNS + FLAG_COLUMNS:
        return normalize_key_part(text) if column == "player_username" else text
    text = text.strip(" ")
    if not text:
        return None
    if column in FLAG_COLUMNS:
        boolean_literals = dict.fromkeys(["true", "t", "yes", "y", "1"], True)
        boolean_literals |= dict.fromkeys(["false", "f", "no", "n", "0"], False)
        return boolean_literals.get(text.lower(), UNPARSEABLE)
    if column in TIMESTAMP_COLUMNS:
        return read_time(text) or UNPARSEABLE
    if not re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text, re.ASCII):
        return UNPARSEABLE
    if abs(Decimal(text)) >= Decimal("99999999999999.99995"):
        return UNPARSEABLE
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def read_time(raw_value):
    text = str(raw_value).strip(" ")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d:\d\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_record(line, adapter):
    """Parse a line into a record, setting `business_key` if it has a key and `reason_code` if invalid."""
    document = parse_json_object(line.line_text)
    record = line.but(document=document, business_key=None, has_bad_value=False)
    if document is None or adapter is None:
        return record.but(
            reason_code="malformed_json" if document is None else "unknown_feed"
        )
    record.update(dict.fromkeys(VALUE_COLUMNS[line.source_entity]))
    for column, path in LAYOUTS[adapter].items():
        raw_value = document
        for name in path.split("."):
            raw_value = raw_value.get(name) if isinstance(raw_value, dict) else None
        record[column] = parse_value(column, raw_value)
    parse_errors = [
        reason_code
        for reason_code, columns in (
            ("bad_number", AMOUNT_COLUMNS),
            ("bad_timestamp", TIMESTAMP_COLUMNS),
            ("bad_boolean", FLAG_COLUMNS),
        )
        if UNPARSEABLE in record.pick(*columns)
    ]
    source_id = record[SOURCE_ID_COLUMNS[line.source_entity]]
    record.update(has_bad_value=bool(parse_errors), source_id=source_id)
    if not normalize_key_part(source_id):
        return record.but(reason_code="missing_key")
    platform = [] if line.source_entity == "players" else [record.platform]
    key = build_composite_key(line.brand_key, *platform, source_id)
    return record.but(
        business_key=key, reason_code=parse_errors[0] if parse_errors else None
    )


def is_data_file(key):
    return key.startswith("raw/") and key.endswith(".jsonl.gz")


def parse_s3_key(key):
    partitions = [segment.partition("=") for segment in key.split("/")[:-1]]
    for index, (brand, entity) in enumerate(zip(partitions, partitions[1:])):
        if (brand[0], entity[0]) == ("brand", "entity") and brand[2] and entity[2]:
            batch_ids = [
                value
                for name, _, value in partitions[index + 2 :]
                if name == "batch_id" and value
            ]
            if batch_ids:
                return Row(
                    brand_key=brand[2], source_entity=entity[2], batch_id=batch_ids[-1]
                )
    return Row(brand_key=None, source_entity=None, batch_id=None)


def parse_notification(body):
    """Return the S3 objects referenced in a notification body, or None if it cannot be parsed."""
    document = parse_json_object(body)
    if document is not None and isinstance(document.get("Message"), str):
        document = parse_json_object(document["Message"])
    if document is None:
        return None
    entries = document.get("Records")
    s3_objects = []
    for entry_number, entry in enumerate(
        entries if isinstance(entries, list) else [], start=1
    ):
        try:
            bucket, encoded_key = (
                entry["s3"]["bucket"]["name"],
                entry["s3"]["object"]["key"],
            )
            key = unquote_to_bytes(encoded_key.replace("+", " ")).decode()
        except (AttributeError, KeyError, TypeError, UnicodeDecodeError):
            continue
        if (
            bucket
            and key
            and encoded_key.count("%")
            == len(re.findall("%[0-9a-fA-F]{2}", encoded_key))
        ):
            s3_objects.append(
                Row(
                    entry_number=entry_number,
                    s3_bucket=bucket,
                    s3_key=key,
                    batch_id=parse_s3_key(key).batch_id,
                    event_name=entry.get("eventName"),
                    event_time=read_time(entry.get("eventTime")),
                )
            )
    return s3_objects


class World:
    def __init__(self, folder):
        self.folder = str(folder)
        self.objects = self._table("landing_objects")
        self.deliveries = sorted(
            self._table("queue_deliveries"),
            key=lambda row: row.pick("received_at", "delivery_id"),
        )
        self.batches = sorted(self._table("batch_run"), key=batch_order)
        self.batch = {batch.batch_id: batch for batch in self.batches}
        self.reads = self._table("file_reads")
        self.pages = self._table("api_pages")
        self.config = {feed(row): row for row in self._table("api_pull_config")}
        self.rules = {feed(row): row for row in self._table("entity_batch_rule")}
        self.scopes = self._table("reconciliation_scope")
        self.lines = sorted(
            {line_order(line): line for line in self._table("landing_lines")}.values(),
            key=line_order,
        )
        self.games = [
            row.but(source_entity="gameTx") for row in self._table("final_game_tx")
        ]
        self.wallets = self._table("final_wallet_tx")
        self.players = [
            row.but(source_entity="players") for row in self._table("final_players")
        ]
        self.stored = self.games + self.wallets + self.players

    def arrow_table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def _table(self, name):
        return [Row(row) for row in self.arrow_table(name).to_pylist()]

    def adapter(self, row):
        adapter = self.config.get(feed(row), {}).get("adapter")
        return (
            adapter
            if adapter in ADAPTERS.get(TARGET_TABLES.get(row.source_entity), ())
            else None
        )

    @cached_property
    def records(self):
        return [
            parse_record(line.but(payload=payload), self.adapter(line))
            for line in self.lines
            if (payload := line.line_text.strip(" \t\r"))
        ]

    @cached_property
    def valid(self):
        return [record for record in self.records if not record.reason_code]

    @cached_property
    def valid_games(self):
        return [record for record in self.valid if record.source_entity == "gameTx"]

    @cached_property
    def in_batch(self):
        return group_by(self.records, "batch_id")

    @cached_property
    def in_file(self):
        return group_by(self.records, "object_id")

    def own_records(self, batch):
        """Return the batch's records that have a business key and match the batch's feed."""
        records = self.in_batch[batch.batch_id]
        return [
            record
            for record in records
            if record.business_key and feed(record) == feed(batch)
        ]

    def valid_count(self, batch_id):
        return sum(not record.reason_code for record in self.in_batch[batch_id])

    @cached_property
    def events(self):
        """Valid CDC events, deduplicated by `log_seq` and sorted in event-time order."""
        events_by_seq = {event.log_seq: event for event in self._table("cdc_game_tx")}
        valid_events = [
            event.but(
                source_entity="gameTx",
                business_key=build_composite_key(
                    event.brand_key, event.platform, event.external_id
                ),
                player_username=normalize_key_part(event.player_username),
                source_updated_at=event.event_time,
            )
            for event in events_by_seq.values()
            if event.op in ("insert", "update", "delete")
            and normalize_key_part(event.external_id)
        ]
        return sorted(
            valid_events, key=lambda event: event.pick("event_time", "log_seq")
        )

    def skip_reason(self, batch_id):
        batch = self.batch.get(batch_id)
        records = self.in_batch[batch_id]
        if batch is None:
            return "Unknown batch_id"
        if batch.run_type not in SNAPSHOT_RUN_TYPES:
            return "run_type is not allowed to perform delete reconciliation"
        if not self.valid_count(batch_id):
            return "raw or staging rows are empty; unsafe to compare for deletes"
        rule = self.rules.get(feed(batch))
        if not (rule and rule.enabled and rule.allow_delete_reconciliation):
            return "deletes_not_allowed"
        if batch.status in ("failed", "cancelled"):
            return "batch_failed"
        if (
            not batch.pagination_complete
            or rule.require_complete_snapshot > batch.is_complete_snapshot
        ):
            return "incomplete_snapshot"
        if not has_window(batch):
            return "invalid_window"
        if len(records) < (batch.api_record_count or 0):
            return "records_missing"
        return (
            None
            if all(record.business_key for record in records)
            else "unreadable_keys"
        )

    @cached_property
    def safe(self):
        return [batch for batch in self.batches if not self.skip_reason(batch.batch_id)]

    def scope_date(self, row):
        column = self.rules.get(feed(row), {}).get("final_scope_date_column")
        return (
            row.source_updated_at
            if column == "source_updated_at"
            else row.source_created_at
        )

    def in_scope(self, batch, rows):
        """Return the active rows that match the batch's feed and fall within its window."""
        batch_feed = feed(batch)
        return [
            row
            for row in rows
            if feed(row) == batch_feed
            and not row.is_source_deleted
            and window_contains(batch, self.scope_date(row))
        ]

    def rule_key(self, row):
        string_columns = {"brand_key", *VALUE_COLUMNS[row.source_entity]} - {
            *AMOUNT_COLUMNS,
            *TIMESTAMP_COLUMNS,
            *FLAG_COLUMNS,
        }
        key_fields = self.rules[feed(row)].business_key_fields
        return build_composite_key(
            *(row[name] if name in string_columns else None for name in key_fields)
        )
