"""Generate small synthetic test tables with far more data quality issues than real data.

Low key cardinality and whole-hour timestamps make collisions, ties and boundary cases common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from urllib.parse import quote_plus

from tests.naive.world import (
    AMOUNT_COLUMNS,
    FLAG_COLUMNS,
    LAYOUTS,
    SOURCE_ID_COLUMNS,
    TARGET_TABLES,
    TIMESTAMP_COLUMNS,
    VALUE_COLUMNS,
    build_composite_key,
)

START = datetime(2026, 8, 31, 12, tzinfo=UTC)
FEED_ADAPTERS = {
    ("Ærø", "gameTx"): "game_nested",
    ("ærø", "gameTx"): "game_nested",
    ("flat", "gameTx"): "game_flat",
    ("new", "gameTx"): None,
    ("Ærø", "deposits"): "wallet",
    ("Ærø", "withdrawals"): "wallet",
    ("Ærø", "players"): "player",
    ("flat", "deposits"): "game_flat",
    ("flat", "bonuses"): "wallet",
}
IDS = ["A1", "B2", "C3", "Ü4", "55", "F6", "G7"]
MALFORMED_LINES = [
    '{"id":"A1',
    "[]",
    "null",
    "<html>",
    "7",
    '[{"id":"A1"}]',
    "{'id':'A1'}",
    '{"bet":NaN}',
    "{}",
]
# Amounts prefixed with # are serialized as unquoted JSON numbers.
EDGE_CASE_AMOUNTS = [
    "#10.50",
    "#2.00",
    "#1e1",
    "#4e-5",
    "#12345678901234.5678",
    " 1.00005 ",
    "-1.00005",
    "1E2",
    "",
    None,
]
INVALID_AMOUNTS = ["1,250.00", "NaN", "1e14", "\t1", True, "١", [1], "1\n"]
INVALID_TIMESTAMPS = [
    "2026",
    "2026-02-30T00:00:00Z",
    "2026-08-31T24:00:00",
    "2026-08-31T12:00Z",
    20260831,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _TableGenerator(seed).tables


class _TableGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.ids = count(1)
        self.tables = {}
        for feed, adapter in FEED_ADAPTERS.items():
            self.add_feed(feed, adapter)
            if feed[1] in SOURCE_ID_COLUMNS and feed[0] != "ærø":
                self.add_stored(*feed)
        weights = [8, 2, 5, 1, 3, 3, 3, 1, 1, 1]
        for feed in self.choices([*FEED_ADAPTERS, ("stray", "gameTx")], weights, k=220):
            self.add_batch(feed)
        for _ in range(150):
            self.add_event()
        for body in [
            '{"Event":"Test"}',
            '{"Message":"cut {"}',
            "[]",
            '{"Message":{},"Records":7}',
            '{"Rec',
        ]:
            self.add_message(body)
        blank_line = {
            "object_id": next(self.ids),
            "batch_id": "only blank lines",
            "line_text": " ",
        }
        self.add("landing_lines", **self.tables["landing_lines"][0] | blank_line)
        for name in ("landing_lines", "cdc_game_tx"):
            self.tables[name] += self.sample(self.tables[name], 30)
        for rows in self.tables.values():
            self.shuffle(rows)
        for object_id in sorted(
            {line["object_id"] for line in self.tables["landing_lines"]}
        ):
            self.add_reads(object_id)

    def add(self, table, **row):
        self.tables.setdefault(table, []).append(row)

    def mostly(self, default, *alternatives, share=0.12):
        return self.choice(alternatives) if self.random() < share else default

    def hour(self, hours=8):
        return START + timedelta(hours=self.randrange(hours))

    def respelled(self, text):
        return self.mostly(text, text.lower(), f" {text} ", f"{text}\t", share=0.2)

    def window(self):
        start = self.hour()
        return start, start + timedelta(hours=self.choice([1, 2, 4, 8]))

    def add_feed(self, feed, adapter):
        feed_fields = {
            "source_system": "Provider API",
            "brand_key": feed[0],
            "source_entity": feed[1],
        }
        self.add(
            "api_pull_config",
            **feed_fields,
            config_id=next(self.ids),
            adapter=adapter,
            api_endpoint=self.mostly("https://api.example", None),
            pull_frequency_minutes=self.choice([5, 2000]),
            overlap_minutes=10,
            safety_delay_minutes=self.choice([0, 5]),
            enabled=self.mostly(True, False, share=0.25),
            default_run_type="incremental",
            s3_bucket="main",
            s3_prefix=self.choice(["raw", "raw/east"]),
        )
        if feed[0] == "new" or feed == ("flat", "deposits"):
            feed_fields["brand_key"] = "Zed"
        self.add(
            "entity_batch_rule",
            **feed_fields,
            rule_id=next(self.ids),
            source_batch_date_field="when",
            final_scope_date_column=self.choice([*TIMESTAMP_COLUMNS, "other"]),
            business_key_fields=self.choice(
                [
                    ["brand_key", "platform", SOURCE_ID_COLUMNS.get(feed[1], "id")],
                    ["amount", "player_username", "nothing"],
                ]
            ),
            allow_delete_reconciliation=feed[1] != "withdrawals"
            or self.mostly(True, False),
            require_complete_snapshot=self.choice([True, False]),
            rolling_lookback_days=self.mostly(2, 0, -1),
            lookback_slice_minutes=self.choice([60, 120, 700, 0, 9000]),
            max_lookback_slices_per_run=self.randrange(4),
            enabled=feed[1] != "bonuses",
        )
        for _ in range(12):
            start, end = self.window()
            self.add(
                "reconciliation_scope",
                **feed_fields | {"brand_key": feed[0]},
                scope_id=next(self.ids),
                scope_type=self.mostly("createddate_snapshot", "backfill"),
                scope_from=start,
                scope_to=self.mostly(end, start),
                priority=self.choice([10, 100]),
                enabled=self.mostly(True, False),
                last_run_at=self.choice([None, self.hour(36)]),
                next_run_at=START + timedelta(hours=self.choice([1, 36, 37])),
            )

    def typed(self, column):
        if column in TIMESTAMP_COLUMNS:
            return self.mostly(self.hour(), None)
        if column in AMOUNT_COLUMNS:
            return self.choice([Decimal(10), Decimal("10.5"), None])
        if column in FLAG_COLUMNS:
            return self.choice([True, False, None])
        if column == "player_username":
            return self.mostly(self.respelled(self.choice([*IDS, "nobody"])), None, "")
        if column in ("player_external_id", "email", "mobile_number"):
            return self.mostly(
                self.respelled(f"V{self.randrange(12)}"), None, " ", share=0.3
            )
        return self.mostly("APPROVED", "approved", "", None, '🎲 "1e5" \\')

    def add_stored(self, brand, entity):
        platforms = (
            [[]] if entity == "players" else [["Web"], [self.choice(["", None])]]
        )
        for platform, source_id in product(platforms, self.sample([*IDS, None], 5)):
            row = {column: self.typed(column) for column in VALUE_COLUMNS[entity]}
            row.update(
                zip(["platform"], platform), **{SOURCE_ID_COLUMNS[entity]: source_id}
            )
            is_deleted = self.mostly(False, True, share=0.3)
            if self.mostly(is_deleted, True):
                row["source_deleted_at"] = self.mostly(self.hour(), None)
                row["source_delete_reason"] = self.choice(
                    ["cdc_delete_event", "by hand", None]
                )
            self.add(
                f"final_{TARGET_TABLES[entity]}",
                **row,
                id=(
                    f"player-{source_id}"
                    if entity == "players"
                    else f"row-{next(self.ids)}"
                ),
                business_key=build_composite_key(brand, *platform, source_id)
                + self.mostly("", "X", share=0.05),
                brand_key=brand,
                source_entity=entity,
                player_id=self.choice(
                    [None, "player-A1", f"player-{row['player_username']}"]
                ),
                is_source_deleted=is_deleted,
                source_reactivated_at=self.mostly(None, START),
            )

    def member(self, column, entity):
        if column == SOURCE_ID_COLUMNS[entity]:
            return self.mostly(
                self.respelled(self.choice(IDS)), 55, None, "  ", share=0.04
            )
        if column == "platform":
            return self.choice(["Web", "Web", "web ", "", None])
        if column in AMOUNT_COLUMNS:
            return self.mostly(
                self.mostly(10, *EDGE_CASE_AMOUNTS, share=0.3),
                *INVALID_AMOUNTS,
                share=0.04,
            )
        if column in FLAG_COLUMNS:
            return self.mostly(
                self.choice([True, "No", " Y ", 1, "0", "", None]), "on", 2, share=0.05
            )
        if column in TIMESTAMP_COLUMNS:
            timestamp = self.hour()
            format_variants = [
                f"{timestamp:%FT%T}Z",
                f" {timestamp:%F %T} ",
                f"{timestamp + timedelta(hours=8):%FT%T}+08:00",
                f"{timestamp - timedelta(hours=3.5):%FT%T}.000001-03:30",
            ]
            return self.mostly(
                self.mostly(self.choice(format_variants), "", None),
                *INVALID_TIMESTAMPS,
                share=0.03,
            )
        return self.typed(column)

    def payload(self, feed):
        entity = feed[1] if feed[1] in SOURCE_ID_COLUMNS else "deposits"
        document = {}
        for column, path in LAYOUTS[FEED_ADAPTERS.get(feed) or "game_plain"].items():
            *parents, name = path.split(".")
            (document.setdefault(parents[0], {}) if parents else document)[name] = (
                self.member(column, entity)
            )
        extra_fields = self.mostly(
            {},
            {"game": "flat"},
            {"member": ["x"]},
            {"a": {"b": {"c": [{}]}}, "a.b": {}},
            {"ID": 1},
        )
        fields = list((document | extra_fields).items())
        text = json.dumps(
            dict(self.sample(fields, len(fields))), ensure_ascii=self.random() < 0.5
        )
        for amount in EDGE_CASE_AMOUNTS[:5]:
            text = text.replace(f'"{amount}"', amount[1:])
        return text

    def add_batch(self, feed):
        batch_id = f"{self.choice('abc')}{next(self.ids)}"
        start, end = self.window()
        other_types = ["incremental", "backfill", "manual_replay_snapshot", "odd"]
        run_type = self.mostly("createddate_snapshot", *other_types, share=0.5)
        status = self.mostly(
            "s3_written",
            "failed",
            "failed",
            "cancelled",
            "pulling",
            "completed",
            "odd",
            share=0.45,
        )
        if run_type == "incremental" or status == "failed":
            start = self.hour(14)
            end = start + timedelta(
                hours=self.choice([1, 2]), microseconds=self.mostly(0, -1)
            )
        if self.random() < 0.02:
            start = start - timedelta(days=9000)
            end = end + timedelta(days=9000)
        prefix = f"raw/brand={feed[0]}/entity={feed[1]}/" + self.choice(
            [
                f"run_type={run_type}/date_field=/window_from={start:%Y%m%dT%H%M%S}-0330"
                "/window_to=20260230T000000+0000",
                f"creation_date={start:%F}/run_type=/run_type=second/batch_id=outer",
            ]
        )
        keys, record_count = [], 0
        for part in range(
            0 if status == "pulling" else self.mostly(1, 0, 2, 3, share=0.3)
        ):
            keys.append(f"{prefix}/batch_id={batch_id}/part {part}+é.jsonl.gz")
            record_count += self.add_file(keys[-1], batch_id, feed)
        if status == "pulling":
            self.add_pages(batch_id, feed)
        if keys and self.random() < 0.9:
            self.announce(keys)
        if self.random() < 0.97:
            self.add(
                "batch_run",
                batch_id=batch_id,
                source_system="Provider API",
                brand_key=feed[0],
                source_entity=feed[1],
                run_type=run_type,
                date_field=self.choice(
                    [
                        None,
                        "dateTimeCreated",
                        "GameDate",
                        "gamedate",
                        "updatedAt",
                        "a.b",
                    ]
                ),
                requested_from=self.mostly(start, None, end, share=0.05),
                requested_to=self.mostly(end, None, START, share=0.05),
                status=status,
                is_complete_snapshot=self.mostly(True, False),
                pagination_complete=self.mostly(True, False, share=0.05),
                api_record_count=self.mostly(
                    record_count, None, record_count + 1, 0, share=0.2
                ),
                s3_bucket=self.mostly("main", None),
                s3_key=keys[0] if keys else self.mostly(None, "raw/lost.jsonl.gz"),
                error_message=self.choice([None, 'timed out "twice"']),
                started_at=self.hour(30),
                completed_at=self.choice([None, self.hour(36)]),
            )

    def add_file(self, key, batch_id, feed):
        if self.random() < 0.04:
            key, feed = key.replace(f"entity={feed[1]}", "entity=deposits"), (
                feed[0],
                "deposits",
            )
        object_id = next(self.ids)
        landed_at = self.hour(self.mostly(36, 100))
        payloads = [
            self.mostly(self.payload(feed), *MALFORMED_LINES, share=0.03)
            for _ in range(self.randrange(8))
        ]
        payloads += [
            text.replace(": 10,", ": 1.0e1,") for text in payloads[: self.randrange(2)]
        ]
        padded_lines = [
            self.mostly(text, f" \t{text}\r") for text in payloads
        ] + self.mostly([], [" \r"], [""])
        for number, text in zip(
            sorted(self.sample(range(1, 140), len(padded_lines))), padded_lines
        ):
            self.add(
                "landing_lines",
                object_id=object_id,
                line_number=number,
                batch_id=batch_id,
                brand_key=feed[0],
                source_entity=feed[1],
                landed_at=landed_at,
                line_text=text,
            )
        object_metadata = {
            "s3_bucket": "main",
            "size_bytes": self.randrange(99),
            "landed_at": landed_at,
        }
        if self.random() < 0.96:
            listed_key = self.mostly(
                key, f"tmp/{key}", f"{key}.tmp", key.replace("brand=", "mark=")
            )
            checksum = self.mostly("aa", None)
            self.add(
                "landing_objects",
                **object_metadata,
                object_id=object_id,
                s3_key=listed_key,
                checksum_sha256=checksum,
            )
        prefix, _, file_name = key.rpartition("/")
        for _ in range(self.mostly(1, 0, 2, share=0.2)):
            manifest_fields = {
                "record_count": self.mostly(len(payloads), None, 99),
                "checksum_sha256": self.mostly("aa", "AA", None),
            }
            self.add(
                "landing_objects",
                **object_metadata | {"landed_at": self.hour(36)},
                object_id=(number := next(self.ids)),
                s3_key=f"{prefix}/manifest-{number}.json",
                manifest=self.mostly(
                    json.dumps({"file_name": file_name, **manifest_fields}),
                    '{"file_na',
                    "[]",
                    "{}",
                ),
            )
        return len(payloads)

    def add_reads(self, object_id):
        for _ in range(self.mostly(1, 0, 2, 3, share=0.4)):
            self.add(
                "file_reads",
                read_id=next(self.ids),
                object_id=object_id,
                read_at=self.hour(60) - timedelta(hours=36),
                first_line=self.mostly(1, 70, share=0.2),
                last_line=self.mostly(None, 40, 100, share=0.3),
            )

    def add_pages(self, batch_id, feed):
        total_pages = self.randrange(1, 4)
        for page in [
            *range(1, total_pages + 1),
            *self.choices(range(5), k=self.randrange(3)),
        ]:
            records = [
                self.mostly(self.payload(feed), "null", "[1]", '"text"')
                for _ in range(self.randrange(3))
            ]
            fields = [
                f'"api_success": {self.mostly("true", "false", "1", share=0.06)}',
                *self.mostly([f'"total_pages": {self.mostly(total_pages, 0, 4)}'], []),
                *self.mostly([f'"total_records": {self.mostly(total_pages, 9)}'], []),
                *self.mostly([f'"records": [{", ".join(records)}]'], []),
            ]
            self.add(
                "api_pages",
                response_id=next(self.ids),
                batch_id=self.mostly(batch_id, "unknown", share=0.04),
                page_number=page,
                fetched_at=self.hour(2),
                body=self.mostly(
                    f"{{{', '.join(fields)}}}", None, "<html>", share=0.04
                ),
            )

    def announce(self, keys):
        encoded_keys = [
            quote_plus(key, safe="/") for key in keys + self.mostly([], keys[:1])
        ]
        encoded_keys += self.mostly(
            [], [""], ["a%FF"], ["a%2"], ["a%+1"], ["a%EF%BF%BD"], share=0.2
        )
        entries = [
            {
                "eventName": "ObjectCreated:Put",
                "eventTime": self.mostly("2026-08-31T12:00:00.5Z", "soon"),
                "s3": {
                    "bucket": {"name": self.mostly("main", "", "other", share=0.06)},
                    "object": {"key": key},
                },
            }
            for key in self.sample(encoded_keys, len(encoded_keys))
        ]
        body = json.dumps({"Records": self.mostly([], [None], [{"s3": 1}]) + entries})
        for _ in range(self.mostly(1, 2)):
            self.add_message(
                self.mostly(body, json.dumps({"Message": body}), share=0.3)
            )

    def add_message(self, body):
        message_id = f"m{next(self.ids)}"
        for _ in range(self.choice([1, 1, 2, 5, 6])):
            received_at = self.hour(36) + timedelta(minutes=self.choice([0, 59]))
            self.add(
                "queue_deliveries",
                delivery_id=next(self.ids),
                message_id=message_id,
                received_at=received_at,
                finished_at=self.mostly(received_at + timedelta(minutes=1), None),
                succeeded=self.choice([True, False, False, None]),
                error_message=self.choice([None, "disk full", "timed out"]),
                body=self.mostly(body, "{}", share=0.03),
            )

    def add_event(self):
        values = {column: self.typed(column) for column in VALUE_COLUMNS["gameTx"]}
        values["platform"] = self.choice(["Web", None])
        values["external_id"] = self.mostly(
            self.respelled(self.choice([*IDS, "H8"])), None, " "
        )
        self.add(
            "cdc_game_tx",
            **values,
            log_seq=next(self.ids),
            op=self.mostly(
                self.choice(["insert", "update", "delete"]), "heartbeat", "DELETE"
            ),
            event_time=self.hour(self.mostly(8, 30)),
            captured_at=self.hour(30),
            brand_key=self.choice(["Ærø", "ærø", "flat"]),
        )
