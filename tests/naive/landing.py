"""Reference implementation of API pagination, landing files, manifests and the arrival queue."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import count

from tests.naive.world import (
    SNAPSHOT_RUN_TYPES,
    Row,
    parse_notification,
    feed,
    greatest,
    group_by,
    has_window,
    is_data_file,
    parse_json_object,
    drop_nulls,
    least,
    parse_s3_key,
    add_row_numbers,
    parse_record,
)


def _successful_pages(world, batch_id):
    responses = [page for page in world.pages if page.batch_id == batch_id]
    responses.sort(key=lambda page: page.pick("fetched_at", "response_id"))
    latest_by_page = {
        page.page_number: parse_json_object(page.body) or {} for page in responses
    }
    return {
        page_number: body
        for page_number, body in latest_by_page.items()
        if body.get("api_success") is True
    }


def _read_pages(world, batch_id):
    """Return an API pull's records grouped by page, or an empty list if the pull is incomplete."""
    successful_pages = _successful_pages(world, batch_id)
    pages = []
    for page_number in count(1):
        if page_number not in successful_pages:
            return []
        pages.append(successful_pages[page_number].get("records", []))
        if page_number >= successful_pages[page_number].get("total_pages", 1):
            return pages


def land_api_pulls(world):
    for batch in world.batches:
        if batch.status != "pulling":
            continue
        pages = _read_pages(world, batch.batch_id) if has_window(batch) else []
        folder = pages and (
            f"{world.config.get(feed(batch), {}).get('s3_prefix', 'raw')}"
            f"/source_system=provider_api/brand={batch.brand_key}/entity={batch.source_entity}"
            f"/run_type={batch.run_type}/date_field={batch.date_field or 'createdDate'}"
            f"/window_from={batch.requested_from:%Y%m%dT%H%M%S%z}"
            f"/window_to={batch.requested_to:%Y%m%dT%H%M%S%z}/batch_id={batch.batch_id}"
        )
        yield batch.but(
            status="s3_written" if pages else "failed",
            page_count=len(pages),
            api_record_count=sum(map(len, pages)),
            is_complete_snapshot=bool(pages) and batch.run_type in SNAPSHOT_RUN_TYPES,
            folder=folder or None,
        )


def pulled_records(world):
    """Map (batch ID, record number) to (page number, deserialized record)."""
    return {
        (batch.batch_id, record_number): page_and_record
        for batch in world.batches
        for record_number, page_and_record in enumerate(
            (
                (page_number, record)
                for page_number, records in enumerate(
                    _read_pages(world, batch.batch_id), start=1
                )
                for record in records
            ),
            start=1,
        )
    }


def pulled_key(world, batch_id, payload):
    batch = world.batch[batch_id]
    line = Row(
        brand_key=batch.brand_key, source_entity=batch.source_entity, line_text=payload
    )
    return parse_record(line, world.adapter(batch)).business_key


def check_pagination(world):
    response_counts = Counter(page.batch_id for page in world.pages)
    pulling_batch_ids = {
        batch.batch_id for batch in world.batches if batch.status == "pulling"
    }
    for batch_id in pulling_batch_ids | set(response_counts):
        successful_pages = _successful_pages(world, batch_id)
        expected_pages = max(
            (body.get("total_pages", 1) for body in successful_pages.values()),
            default=1,
        )
        pages_in_range = [
            body
            for page, body in successful_pages.items()
            if 1 <= page <= expected_pages
        ]
        first_missing_page = next(
            (
                page
                for page in range(1, expected_pages + 1)
                if page not in successful_pages
            ),
            None,
        )
        record_count = sum(len(body.get("records", [])) for body in pages_in_range)
        reported_totals = set(
            drop_nulls(body.get("total_records") for body in pages_in_range)
        )
        verdicts = {
            "pages_missing": first_missing_page,
            "source_changed": len(reported_totals) > 1,
            "count_mismatch": reported_totals - {record_count},
            "empty": not record_count,
            "complete": True,
        }
        yield Row(
            batch_id=batch_id,
            responses=response_counts[batch_id],
            expected_pages=expected_pages,
            good_pages=len(pages_in_range),
            first_missing_page=first_missing_page,
            record_count=record_count,
            total_records=greatest(reported_totals),
            verdict=first_matching_case(verdicts),
        )


def first_matching_case(cases):
    return next((name for name, applies in cases.items() if applies), None)


def _data_files(world):
    return [
        row.but(**parse_s3_key(row.s3_key))
        for row in world.objects
        if is_data_file(row.s3_key)
    ]


def parse_landing_paths(world):
    def try_parse(parser, text, expected_length):
        try:
            return parser(text) if len(text or "") == expected_length else None
        except ValueError:
            return None

    def parse_timestamp(text):
        return try_parse(
            lambda text: datetime.strptime(text, "%Y%m%dT%H%M%S%z"), text, 20
        )

    for file in _data_files(world):
        folders = reversed(file.s3_key.split("/")[:-1]) if file.batch_id else []
        get_partition_value = dict(
            folder.split("=", 1) for folder in folders if "=" in folder
        ).get
        yield file.but(
            is_parsed=bool(file.batch_id),
            run_type=get_partition_value("run_type") or None,
            date_field=get_partition_value("date_field") or None,
            window_from=parse_timestamp(get_partition_value("window_from")),
            window_to=parse_timestamp(get_partition_value("window_to")),
            creation_date=try_parse(
                date.fromisoformat, get_partition_value("creation_date"), 10
            ),
        )


def build_manifests(world):
    by_batch = group_by(_data_files(world), "batch_id")
    for batch in world.batches:
        files = sorted(
            by_batch[batch.batch_id], key=lambda file: file.pick("s3_key", "object_id")
        )
        if batch.s3_key is not None:
            yield batch.but(
                window_from=batch.requested_from,
                window_to=batch.requested_to,
                file_count=len(files),
                size_bytes=sum(file.size_bytes for file in files),
                record_count=sum(len(world.in_file[file.object_id]) for file in files),
                files=[
                    f"{file.s3_key.split('/')[-1]}:{file.checksum_sha256 or ''}"
                    for file in files
                ],
            )


def _join_files_to_manifests(world):
    files = {file.pick("s3_bucket", "s3_key"): file for file in _data_files(world)}
    manifests = {}
    for row in sorted(world.objects, key=lambda row: row.object_id):
        document = parse_json_object(row.manifest) or {}
        if document.get("file_name"):
            key = f"{row.s3_key.rpartition('/')[0]}/{document['file_name']}"
            manifests[row.s3_bucket, key] = row.but(
                record_count=document.get("record_count"),
                checksum_sha256=document.get("checksum_sha256"),
            )
    for location in files.keys() | manifests.keys():
        file, manifest = files.get(location, {}), manifests.get(location, {})
        checksums = drop_nulls(
            [file.get("checksum_sha256"), manifest.get("checksum_sha256")]
        )
        yield Row(s3_bucket=location[0], s3_key=location[1]), file, manifest, checksums


def verify_manifests(world):
    rows = []
    for location, file, manifest, checksums in _join_files_to_manifests(world):
        actual_count = len(world.in_file[file.object_id]) if file else None
        verdicts = {
            "missing_file": not file,
            "no_manifest": not manifest,
            "count_mismatch": manifest.get("record_count") != actual_count,
            "checksum_unknown": len(checksums) < 2,
            "checksum_mismatch": len(set(checksums)) > 1,
            "ok": True,
        }
        rows.append(
            location.but(
                manifest_count=manifest.get("record_count"),
                actual_count=actual_count,
                verdict=first_matching_case(verdicts),
                folder=location.s3_key.rpartition("/")[0],
            )
        )
    for folder_rows in group_by(rows, "s3_bucket", "folder").values():
        for row in folder_rows:
            yield row.but(folder_ok=all(other.verdict == "ok" for other in folder_rows))


def stream_pair_manifests(world):
    for location, file, manifest, checksums in _join_files_to_manifests(world):
        not_ready_reason = first_matching_case(
            {
                "awaiting_manifest": not manifest,
                "awaiting_file": not file,
                "checksum_mismatch": len(set(checksums)) > 1,
            }
        )
        yield location.but(
            file_object_id=file.get("object_id"),
            manifest_object_id=manifest.get("object_id"),
            state=not_ready_reason or "ready",
            ready_at=(
                None if not_ready_reason else max(file.landed_at, manifest.landed_at)
            ),
            record_count=manifest.get("record_count"),
        )


def register_files(world):
    for file in _data_files(world):
        error = first_matching_case(
            {
                "bad_path": not file.batch_id,
                "unknown_batch": file.batch_id not in world.batch,
            }
        )
        yield file.but(
            error_code=error,
            load_status="failed" if error else "loaded",
            line_count=0 if error else len(world.in_file[file.object_id]),
        )


def latest_files(world):
    files = sorted(
        _data_files(world), key=lambda file: file.pick("landed_at", "object_id")
    )
    for file in add_row_numbers(files[::-1][:5]):
        yield file.but(line_count=len(world.in_file[file.object_id]))


def landing_volume(world):
    sizes_by_group = defaultdict(list)
    for file in _data_files(world):
        day = file.landed_at.date()
        rollup_keys = [file.source_entity or "unknown", day.replace(day=1), day]
        for depth, level in enumerate(["total", "entity", "month", "day"]):
            sizes_by_group[level, *rollup_keys[:depth], *[None] * (3 - depth)].append(
                file.size_bytes
            )
    for group, file_sizes in sizes_by_group.items():
        yield Row(
            zip(("level", "source_entity", "landed_month", "landed_day"), group),
            file_count=len(file_sizes),
            size_bytes=sum(file_sizes),
            avg_file_bytes=sum(file_sizes) / len(file_sizes),
        )


def decode_arrival_events(world):
    return [
        row.but(**entry)
        for row in world.deliveries
        for entry in parse_notification(row.body) or []
    ]


def _attempts(world):
    unique_attempts = {
        row.pick("delivery_id", "s3_bucket", "s3_key"): row
        for row in decode_arrival_events(world)
    }
    return list(unique_attempts.values())


def _status(attempts):
    if any(attempt.succeeded for attempt in attempts):
        return "completed"
    return "failed" if len(attempts) >= 5 else "processing"


def _last_error(attempts, default=None):
    return [default, *drop_nulls(attempt.error_message for attempt in attempts)][-1]


def log_arrivals(world):
    for attempts in group_by(_attempts(world), "s3_bucket", "s3_key").values():
        yield attempts[0].but(
            first_delivery_id=attempts[0].delivery_id,
            delivery_count=len(attempts),
            duplicate_count=len({attempt.message_id for attempt in attempts}) - 1,
            status=_status(attempts),
            completed_at=least(
                attempt.finished_at for attempt in attempts if attempt.succeeded
            ),
        )


def dead_letters(world):
    for attempts in group_by(_attempts(world), "s3_bucket", "s3_key").values():
        if _status(attempts) == "failed":
            yield attempts[0].but(
                attempts=len(attempts),
                first_attempt_at=attempts[0].received_at,
                last_attempt_at=attempts[-1].received_at,
                last_error=_last_error(attempts),
            )


def find_lost_arrivals(world):
    def get_locations(rows):
        return {row.pick("s3_bucket", "s3_key") for row in rows}

    stored_locations = get_locations(world.objects)
    notified_locations = get_locations(_attempts(world))
    ledger_locations = {
        location for location in get_locations(world.batches) if None not in location
    }
    for location in (
        get_locations(_data_files(world)) | notified_locations | ledger_locations
    ):
        batch_id = parse_s3_key(location[1]).batch_id
        problems = {
            "missing_object": location not in stored_locations,
            "bad_path": not batch_id,
            "unknown_batch": batch_id not in world.batch,
            "never_announced": location not in notified_locations,
        }
        if problem := first_matching_case(problems):
            yield Row(
                s3_bucket=location[0],
                s3_key=location[1],
                batch_id=batch_id,
                in_store=location in stored_locations,
                is_announced=location in notified_locations,
                problem=problem,
            )


def roll_batch_ledger(world):
    by_batch = group_by(_attempts(world), "batch_id")
    for batch in world.batches:
        attempts = by_batch[batch.batch_id]
        row = batch.but(
            delivery_count=len({attempt.delivery_id for attempt in attempts})
        )
        if attempts and batch.status in ("s3_written", "queued", "processing"):
            file_statuses = set(
                map(_status, group_by(attempts, "s3_bucket", "s3_key").values())
            )
            status = min(file_statuses, key=["failed", "processing", "completed"].index)
            last_activity_at = max(
                attempt.finished_at or attempt.received_at for attempt in attempts
            )
            row.update(
                status=status,
                completed_at=None if status == "processing" else last_activity_at,
                error_message=_last_error(attempts, batch.error_message),
            )
        yield row


def truncate_to_hour(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def queue_backlog(world):
    hourly_counts = defaultdict(
        lambda: Row(deliveries=0, failed_deliveries=0, opened=0, closed=0)
    )
    for deliveries in group_by(world.deliveries, "message_id").values():
        hourly_counts[truncate_to_hour(deliveries[0].received_at)]["opened"] += 1
        if closed_at := least(
            row.finished_at or row.received_at for row in deliveries if row.succeeded
        ):
            hourly_counts[truncate_to_hour(closed_at)]["closed"] += 1
        for row in deliveries:
            hourly_counts[truncate_to_hour(row.received_at)]["deliveries"] += 1
            hourly_counts[truncate_to_hour(row.received_at)][
                "failed_deliveries"
            ] += not row.succeeded
    backlog = 0
    for hour, counts in sorted(hourly_counts.items()):
        backlog += counts.opened - counts.closed
        yield counts.but(hour_start=hour, backlog=backlog)


def process_arrival_messages(world):
    object_ids = {
        row.pick("s3_bucket", "s3_key"): row.object_id for row in world.objects
    }
    for message_id, deliveries in group_by(world.deliveries, "message_id").items():
        entries = parse_notification(deliveries[0].body)
        error, loaded_files = "bad_message" if entries is None else None, []
        for entry in entries or []:
            object_id = object_ids.get(entry.pick("s3_bucket", "s3_key"))
            records = world.in_file[object_id]
            errors = {
                "bad_path": not entry.batch_id,
                "missing_object": object_id is None,
                "unknown_batch": entry.batch_id not in world.batch,
                "malformed_json": any(record.document is None for record in records),
                "unknown_feed": not world.adapter(parse_s3_key(entry.s3_key)),
                "bad_value": any(record.has_bad_value for record in records),
            }
            if error := first_matching_case(errors):
                break
            loaded_files.append(records)
        yield Row(
            message_id=message_id,
            acknowledged=not error,
            error_code=error,
            files_announced=len(entries or []),
            files_loaded=len(loaded_files),
            records_loaded=sum(map(len, loaded_files)),
            loaded=[record for records in loaded_files for record in records],
        )
