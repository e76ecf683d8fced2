"""A fake single-brand provider for multi-batch scenario tests."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

from tests.support import write_input_tables

WINDOW_START = datetime(2026, 5, 11, 2, tzinfo=UTC)
WINDOW_END = WINDOW_START + timedelta(hours=1)
ADAPTERS = {"gameTx": "game_nested", "deposits": "wallet", "withdrawals": "wallet"}


def make_record(source_id, created_at=WINDOW_START, bet=10):
    """Build a JSON line compatible with both the game and wallet adapters."""
    timestamp = created_at and created_at.isoformat()
    return json.dumps(
        {
            "id": source_id,
            "referenceId": source_id,
            "bet": bet,
            "dateTimeCreated": timestamp,
            "transactionDate": timestamp,
        }
    )


class FakeSource:
    def __init__(self, folder):
        self.folder = folder
        self.numbers = count(1)
        feeds = [
            {
                "brand_key": "acme",
                "source_entity": entity,
                "adapter": adapter,
                "enabled": True,
                "s3_bucket": "main",
                "s3_prefix": "raw",
                "final_scope_date_column": "source_created_at",
                "allow_delete_reconciliation": True,
                "require_complete_snapshot": True,
            }
            for entity, adapter in ADAPTERS.items()
        ]
        write_input_tables(folder, api_pull_config=feeds, entity_batch_rule=feeds)

    def pull(self, batch_id, lines, entity="gameTx", **overrides):
        """Land a complete snapshot of the test window, applying `overrides` to its `batch_run` row."""
        batch = {
            "batch_id": batch_id,
            "source_system": "Provider API",
            "brand_key": "acme",
            "source_entity": entity,
            "run_type": "createddate_snapshot",
            "requested_from": WINDOW_START,
            "requested_to": WINDOW_END,
            "status": "s3_written",
            "is_complete_snapshot": True,
            "pagination_complete": True,
            "api_record_count": len(lines),
            "s3_key": f"raw/brand=acme/entity={entity}/batch_id={batch_id}/part-0001.jsonl.gz",
            "started_at": WINDOW_END + timedelta(minutes=next(self.numbers)),
        }
        write_input_tables(self.folder, batch_run=[batch | overrides])
        return self.land(batch_id, lines, entity)

    def land(self, batch_id, lines, entity="gameTx", number=None):
        """Land a new file or append to file `number`. A one-character line expands to a record with that ID."""
        number = number or next(self.numbers)
        file_metadata = {
            "object_id": number,
            "batch_id": batch_id,
            "brand_key": "acme",
            "source_entity": entity,
            "landed_at": WINDOW_END + timedelta(minutes=number),
        }
        payloads = [make_record(line) if len(line) == 1 else line for line in lines]
        rows = [
            file_metadata | {"line_number": index, "line_text": text}
            for index, text in enumerate(payloads, start=1)
        ]
        write_input_tables(self.folder, landing_lines=rows)
        return number


def state(warehouse, table_spec):
    """Return the final table's sorted source IDs as one string, lowercasing those of soft-deleted rows."""
    rows = (
        warehouse.read(table_spec.final)
        .select(table_spec.source_id, "is_source_deleted")
        .collect()
    )
    return "".join(
        source_id.lower() if is_deleted else source_id
        for source_id, is_deleted in sorted(rows)
    )
