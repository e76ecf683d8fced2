"""Command-line interface: `python -m keepstep WAREHOUSE COMMAND [options]`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keepstep import plans
from keepstep.functions.batches import IS_ABORTED
from keepstep.functions.catalog import register_functions
from keepstep.functions.text import is_in
from keepstep.jobs import (
    arrivals,
    changes,
    control,
    cycle,
    landing,
    merges,
    recovery,
    reports,
    retention,
    staging,
    sync,
)
from keepstep.model.kinds import ALL_TABLES, kind_named
from keepstep.model.layouts import Layout
from keepstep.model.tables import SHARED_TABLES
from keepstep.session import session_builder
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse
from keepstep.streaming import changes as change_streams
from keepstep.streaming import landing as landing_streams
from keepstep.streaming import reconcile, worker
from keepstep.streaming.runner import Pace, await_queries


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries in `keepstep.plans` that require only `spark` and `folder`, keyed by name."""
    module_names = (
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: func
        for module in map(importlib.import_module, module_names)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if _get_required_params(func) == ["spark", "folder"]
    }


def show_query(warehouse: Warehouse, name: str, target: str | None = None) -> None:
    """Run a built-in query. Show the first rows, or write the full result to the new directory `target`."""
    queries = get_builtin_queries()
    if name not in queries:
        raise SystemExit(f"no query {name}; choose from {', '.join(sorted(queries))}")
    _write_or_show(queries[name](warehouse.spark, warehouse.folder.location), target)


def run_sql(warehouse: Warehouse, statement: str, target: str | None = None) -> None:
    """Run a SQL query with all tables and SQL functions, such as `make_business_key`, registered."""
    register_functions(warehouse.spark)
    for table in ALL_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    _write_or_show(warehouse.spark.sql(statement), target)


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        (df.orderBy("position") if "position" in df.columns else df).show(truncate=60)


def roll_back(warehouse: Warehouse, batch_ids: Sequence[str] = ()) -> None:
    """Roll back the given batches (default: all failed and cancelled batches)."""
    batch_filter = is_in("batch_id", batch_ids) if batch_ids else IS_ABORTED
    recovery.roll_back(warehouse, views.read_ledger(warehouse).where(batch_filter))


def compact(warehouse: Warehouse) -> None:
    """Compact the tables written only by jobs, reducing the files and changes to merge on read."""
    for table in ALL_TABLES:
        if table not in SHARED_TABLES:
            warehouse.compact(table)


COMMANDS: dict[str, Callable] = {
    "add-default-rules": control.add_default_rules,
    "register-scopes": control.register_lookback_scopes,
    "plan-pulls": control.plan_pulls,
    "open-planned": cycle.open_planned_batches,
    "open-batch": cycle.open_batch,
    "reschedule-scopes": cycle.reschedule_scopes,
    "land-pulls": landing.land_pulls,
    "refresh-listing": landing.refresh_listing,
    "load-raw": landing.load_raw_files,
    "register-files": landing.register_files,
    "rebuild-manifests": landing.rebuild_manifests,
    "stage": staging.stage,
    "reprocess-quarantine": staging.reprocess_quarantine,
    "extract-keys": staging.extract_rule_keys,
    "sync": sync.sync,
    "bulk-upsert": merges.bulk_upsert,
    "delete-leniently": merges.delete_leniently,
    "link-players": merges.link_players,
    "apply-changes": changes.apply_changes,
    "sync-with-changes": changes.sync_with_changes,
    "compare-changes": changes.compare_with_snapshots,
    "replay": recovery.replay,
    "roll-back": roll_back,
    "advance-watermarks": control.advance_watermarks,
    "record-scope-results": control.record_scope_results,
    "log-gaps": control.log_gaps,
    "resolve-gaps": control.resolve_gaps,
    "log-arrivals": arrivals.log_arrivals,
    "collect-dead-letters": arrivals.collect_dead_letters,
    "roll-ledger": arrivals.roll_ledger,
    "check-constraints": reports.check_constraints,
    "restate-totals": reports.restate_daily_totals,
    "archive-raw": retention.archive_raw,
    "compact": compact,
    "stream-worker": worker.process_messages,
    "stream-stage": landing_streams.stage_arrivals,
    "stream-reconcile": reconcile.reconcile,
    "stream-drop-overlap": landing_streams.drop_overlap,
    "stream-feed-health": landing_streams.watch_feed_health,
    "stream-pair-manifests": landing_streams.pair_manifests,
    "stream-change-state": change_streams.track_state,
    "stream-change-quarantine": change_streams.quarantine_events,
    "stream-confirm-changes": change_streams.confirm_changes,
    "query": show_query,
    "sql": run_sql,
}


def _layout_file(path: str) -> Layout:
    try:
        return Layout.from_config(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, KeyError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


# Maps job parameters to CLI options. Each command exposes only the options in its job's signature.
_OPTIONS = {
    "name": ("--name", {"help": "the query to run"}),
    "statement": ("--statement", {"help": "a SELECT statement"}),
    "batch_id": ("--batch-id", {"help": "only this batch"}),
    "batch_ids": ("--batch-ids", {"nargs": "+", "metavar": "ID"}),
    "feed": (
        "--feed",
        {"nargs": 2, "metavar": ("BRAND", "ENTITY"), "help": "only this feed"},
    ),
    "kind": ("--kind", {"type": kind_named, "help": "game_tx, wallet_tx or players"}),
    "kinds": (
        "--kinds",
        {"type": kind_named, "nargs": "+", "help": "game_tx, wallet_tx, players"},
    ),
    "landing_root": (
        "--landing-root",
        {"help": "the folder that holds the landing buckets"},
    ),
    "target": ("--target", {"help": "a folder that does not exist yet"}),
    "as_of": (
        "--as-of",
        {"type": datetime.fromisoformat, "help": "ISO time; default: now"},
    ),
    "since": (
        "--since",
        {"type": datetime.fromisoformat, "help": "ISO time; skip older files"},
    ),
    "until": ("--until", {"type": datetime.fromisoformat, "help": "ISO time"}),
    "cutoff": (
        "--cutoff",
        {"type": datetime.fromisoformat, "help": "ISO time; keep what landed since"},
    ),
    "run_type": ("--run-type", {"help": "default: that of the feed's config"}),
    "window_from": (
        "--from",
        {"type": datetime.fromisoformat, "help": "ISO time; needs --to"},
    ),
    "window_to": (
        "--to",
        {"type": datetime.fromisoformat, "help": "ISO time; needs --from"},
    ),
    "input_ended": (
        "--input-ended",
        {"action": "store_true", "help": "no further file will come"},
    ),
    "restage": (
        "--restage",
        {"action": "store_true", "help": "replace what was staged before"},
    ),
    "require_known_player": (
        "--require-known-player",
        {"action": "store_true", "help": "quarantine orphans"},
    ),
    "retry_failed": (
        "--retry-failed",
        {"action": "store_true", "help": "also those that failed a retry"},
    ),
    "check_manifests": (
        "--check-manifests",
        {"action": "store_true", "help": "delete only if all files match"},
    ),
    "allow_deletes": (
        "--no-deletes",
        {"action": "store_false", "help": "upsert only, whatever the rules say"},
    ),
    "pace": (
        "--every",
        {
            "type": Pace,
            "metavar": "INTERVAL",
            "help": "such as '1 minute'; default: drain and end",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Streaming commands block until the query terminates."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("keepstep").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    warehouse = Warehouse(spark, options.pop("warehouse")).with_layouts(
        *options.pop("layout")
    )
    if "state_partitions" in options:
        options["pace"] = replace(
            options.get("pace", Pace()),
            state_partitions=options.pop("state_partitions"),
        )
    result = COMMANDS[options.pop("command")](warehouse, **options)
    if isinstance(result, StreamingQuery):
        await_queries(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keepstep")
    parser.add_argument("warehouse", help="the folder that holds the tables")
    parser.add_argument(
        "--layout",
        type=_layout_file,
        action="append",
        default=[],
        help="a further layout, as a JSON file",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in filter(
            _OPTIONS.__contains__, inspect.signature(job).parameters
        ):
            flag, kwargs = _OPTIONS[parameter]
            subparser.add_argument(
                flag,
                dest=parameter,
                required=parameter in _get_required_params(job),
                **kwargs,
            )
            if parameter == "pace":
                subparser.add_argument(
                    "--state-partitions",
                    type=int,
                    help="fixed by a stateful stream's first start",
                )
    return parser


def _get_required_params(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
