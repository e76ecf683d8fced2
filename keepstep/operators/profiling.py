"""Feed profiling: duplicate payloads, JSON fields, arrival lag and approximate statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from keepstep.functions.batches import (
    BATCH_ORDER,
    DATE_FIELD,
    HAS_WINDOW,
    IS_SUCCESSFUL,
)
from keepstep.functions.payloads import extract_field_types, hash_canonical_json
from keepstep.functions.times import MICROS_PER_SECOND, floor_div, micros_between
from keepstep.functions.values import read_time
from keepstep.model.vocabulary import FEED_KEY, LINE_KEY, ROW_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    block_filter_pushdown,
    struct_of,
)
from keepstep.operators.intervals import join_windows
from keepstep.operators.records import extract_distinct_payloads
from keepstep.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%; the quantile sketch has a rank error of 0.1%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def filter_records_in_window(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the records that fall within their batch's window, based on the batch's date field."""
    windows = batches.where(HAS_WINDOW).selectExpr(
        "batch_id", *WINDOW_COLUMNS, f"{DATE_FIELD} AS date_field"
    )
    with_date_text = with_columns(
        extract_distinct_payloads(lines).join(windows, "batch_id"),
        date_text="json_tuple(line_text, date_field)",
    )
    # `json_tuple` alone would also accept some malformed JSON.
    with_record_time = with_columns(
        with_date_text,
        record_time=f"IF(try_parse_json(line_text) IS NULL, NULL, {read_time('date_text')})",
    )
    in_window = block_filter_pushdown(with_record_time).where(
        "requested_from <= record_time AND record_time < requested_to"
    )
    return in_window.select(*LINE_KEY, "batch_id", "date_field", "record_time")


def find_duplicate_payloads(lines: DataFrame) -> DataFrame:
    """Find JSON objects that a feed delivered on multiple lines, reporting the first line of each."""
    hashed_payloads = block_filter_pushdown(
        extract_distinct_payloads(lines).withColumn(
            "digest", hash_canonical_json("line_text")
        )
    )
    payload_counts = aggregate(
        hashed_payloads.where("digest IS NOT NULL"),
        ["digest", *FEED_KEY],
        first=f"min({struct_of(*LINE_KEY)})",
        record_count="count(*)",
        batch_count="count(DISTINCT batch_id)",
        first_landed_at="min(landed_at)",
        last_landed_at="max(landed_at)",
    )
    return payload_counts.where("record_count > 1").selectExpr(
        "first.*", "* EXCEPT (digest, first)"
    )


def payload_fields(lines: DataFrame) -> DataFrame:
    """Return the record count and the first and last landing time per feed, field and JSON type.

    Records are first grouped by the schema that Spark infers, so that fields are extracted from
    only one sample per feed and schema.
    """
    with_schema = block_filter_pushdown(
        with_columns(
            extract_distinct_payloads(lines),
            shape="schema_of_variant(try_parse_json(line_text))",
        )
    )
    schema_stats = materialize(
        aggregate(
            with_columns(
                with_schema.where("startswith(shape, 'OBJECT')"),
                shape="unhex(md5(shape))",
            ),
            ["shape", *FEED_KEY],
            example="any_value(line_text)",
            records="count(*)",
            first_landed_at="min(landed_at)",
            last_landed_at="max(landed_at)",
        )
    )
    field_stats = aggregate(
        schema_stats.select("*", inline(extract_field_types("example"))),
        [*FEED_KEY, "member_path", "json_type"],
        record_count="sum(records)",
        first_landed_at="min(first_landed_at)",
        last_landed_at="max(last_landed_at)",
    )
    feed_totals = aggregate(schema_stats, FEED_KEY, feed_records="sum(records)")
    return field_stats.join(feed_totals, list(FEED_KEY)).selectExpr(
        *FEED_KEY,
        "member_path",
        "json_type",
        "record_count",
        "record_count / feed_records AS share",
        "first_landed_at",
        "last_landed_at",
    )


def count_first_seen_keys(
    valid_records: DataFrame, batches: DataFrame, since: str
) -> DataFrame:
    """Count keys created at or after `since`, by the feed and run type of the pull that first saw them.

    `missed_count` counts the keys that an earlier successful pull should already have returned.
    """
    pulls = batches.select("batch_id", *FEED_KEY, "run_type", "started_at")
    occurrence_struct = struct_of(
        "started_at", "batch_id", *LINE_KEY, "source_created_at", "pull"
    )
    occurrences = valid_records.select(
        *ROW_KEY, *LINE_KEY, "batch_id", "source_created_at"
    ).join(
        pulls.selectExpr(
            "batch_id", "started_at", f"{struct_of(*FEED_KEY, 'run_type')} AS pull"
        ),
        "batch_id",
    )
    first_seen = materialize(
        aggregate(occurrences, ROW_KEY, first=f"min({occurrence_struct})")
        .select("first.*", "first.pull.*")
        .drop("pull")
        .where(f"source_created_at >= {since}")
    )
    windows = aggregate(
        batches.where(IS_SUCCESSFUL),
        [*FEED_KEY, *WINDOW_COLUMNS],
        first_pull=f"min({BATCH_ORDER})",
    )
    late_arrivals = join_windows(
        first_seen, windows, "source_created_at", where=f"first_pull < {BATCH_ORDER}"
    )
    group_keys = [*FEED_KEY, "run_type"]
    missed_counts = aggregate(
        late_arrivals, group_keys, missed="count(DISTINCT object_id, line_number)"
    )
    delay_seconds = floor_div(
        micros_between("source_created_at", "started_at"), MICROS_PER_SECOND
    )
    first_seen_stats = aggregate(
        first_seen,
        group_keys,
        key_count="count(*)",
        max_delay_seconds=f"max({delay_seconds})",
    )
    return first_seen_stats.join(missed_counts, group_keys, "left").selectExpr(
        *group_keys,
        "key_count",
        "coalesce(missed, 0) AS missed_count",
        "max_delay_seconds",
    )


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Count each feed's keyed records and estimate their distinct keys and players with HyperLogLog."""

    def estimate_cardinality(column: str) -> str:
        # The sketch ignores empty strings, so prefix every value.
        return f"hll_sketch_estimate(hll_sketch_agg(concat('.', {column}), {_SKETCH_BITS}))"

    return aggregate(
        records.where("business_key IS NOT NULL"),
        FEED_KEY,
        record_count="count(*)",
        distinct_keys=estimate_cardinality("business_key"),
        distinct_players=estimate_cardinality("player_username"),
    )


def estimate_arrival_lag(valid_records: DataFrame, since: str) -> DataFrame:
    """Estimate per-feed quantiles of the lag between a record's creation and its first landing."""
    arrival_struct = struct_of("landed_at", *LINE_KEY, "brand_key", "source_created_at")
    first_arrivals = aggregate(
        valid_records, ROW_KEY, first=f"min({arrival_struct})"
    ).select("*", "first.*")
    lags = with_columns(
        first_arrivals.where(f"source_created_at >= {since}"),
        lag=f"{micros_between('source_created_at', 'landed_at')} / {MICROS_PER_SECOND}",
    )
    return aggregate(
        lags,
        FEED_KEY,
        key_count="count(*)",
        quantiles=f"percentile_approx(lag, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        max_seconds="max(lag)",
    ).selectExpr(
        *FEED_KEY,
        "key_count",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_seconds",
    )


def find_heavy_hitter_players(
    valid_records: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Find players that account for at least `min_percent` of their brand's records.

    Partial aggregation reduces a heavy hitter to one row per task, so exact counts cost no more
    than a sketch would.
    """
    player_counts = aggregate(
        valid_records.where("brand_key IS NOT NULL AND player_username IS NOT NULL"),
        ["brand_key", "player_username"],
        estimated_records="count(*)",
    )
    brand_totals = aggregate(
        player_counts, ["brand_key"], brand_records="sum(estimated_records)"
    )
    return (
        player_counts.join(brand_totals, "brand_key")
        .where(f"estimated_records * 100 >= brand_records * {min_percent}")
        .select("brand_key", "player_username", "brand_records", "estimated_records")
    )
