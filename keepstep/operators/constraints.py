"""Constraints that a database would enforce, checked over file-based tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.batches import HAS_WINDOW, IS_IN_FLIGHT, IS_LANDED
from keepstep.functions.text import business_key, is_in, quote
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import BATCH_STATUSES, FEED_KEY, RUN_TYPES
from keepstep.operators.frames import aggregate, flag_matches, union_all


def find_violations(df: DataFrame, row_id: str, /, **checks: str) -> DataFrame:
    """Return `check_name` and `row_id` for each check that is false or null for a row, in one pass."""
    failed_checks = ", ".join(
        f"IF({condition}, NULL, {quote(name)})" for name, condition in checks.items()
    )
    return df.selectExpr(
        f"explode(array({failed_checks})) AS check_name", f"string({row_id}) AS row_id"
    ).where("check_name IS NOT NULL")


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` that is true when another row has the same `keys`."""
    duplicate_keys = aggregate(df, keys, copies="count(*)").where("copies > 1")
    return flag_matches(df, duplicate_keys, keys, flag_column)


def check_tables(
    batches: DataFrame,
    config: DataFrame,
    scopes: DataFrame,
    lines: DataFrame,
    objects: DataFrame,
    game_rows: DataFrame,
) -> DataFrame:
    """Return all constraint violations in the batch ledger, scopes, landed lines and final game table."""
    files = lines.select("object_id", "batch_id", *FEED_KEY).distinct()
    files = flag_matches(files, objects, ["object_id"], "is_listed")
    batch_feeds = batches.selectExpr(
        "batch_id", "struct(brand_key, source_entity) AS pulled_feed"
    )
    return union_all(
        find_violations(
            flag_matches(batches, config, FEED_KEY, "is_configured"),
            "batch_id",
            batch_run_type=is_in("run_type", RUN_TYPES),
            batch_status=is_in("status", BATCH_STATUSES),
            batch_window=HAS_WINDOW,
            batch_feed="is_configured",
            batch_file=f"{IS_LANDED} OR NOT ({IS_IN_FLIGHT} OR status = 'completed')",
        ),
        find_violations(
            flag_duplicates(
                scopes,
                [*FEED_KEY, "scope_type", "scope_from", "scope_to"],
                "is_repeated",
            ),
            "scope_id",
            scope_window="scope_from < scope_to",
            scope_unique="NOT is_repeated",
        ),
        find_violations(
            files.join(batch_feeds, "batch_id", "left"),
            "object_id",
            line_batch="pulled_feed IS NOT NULL",
            line_object="is_listed",
            line_feed="pulled_feed IS NULL OR pulled_feed = struct(brand_key, source_entity)",
        ).distinct(),
        find_violations(
            game_rows,
            "id",
            final_created="source_created_at IS NOT NULL",
            final_key=f"business_key = {business_key('brand_key', *GAME.key_parts)}",
            final_delete="is_source_deleted = (source_deleted_at IS NOT NULL)",
        ),
    )
