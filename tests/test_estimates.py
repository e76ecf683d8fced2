"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter

from tests.naive.records import earliest_record_per_key
from tests.naive.world import Row, feed, group_by, drop_nulls


def by_feed(table):
    return {feed(row): row for row in map(Row, table.to_pylist())}


def test_approx_distinct_counts_are_within_five_percent(world, result):
    estimates = by_feed(result("approx_distinct_keys"))
    records_by_feed = group_by(
        (row for row in world.records if row.business_key), "brand_key", "source_entity"
    )
    assert estimates.keys() == records_by_feed.keys()
    for feed_key, records in records_by_feed.items():
        assert estimates[feed_key].record_count == len(records)
        for metric, column in (
            ("distinct_keys", "business_key"),
            ("distinct_players", "player_username"),
        ):
            exact_count = len(set(drop_nulls(record[column] for record in records)))
            assert abs(estimates[feed_key][metric] - exact_count) <= 0.05 * exact_count


def test_lag_quantile_rank_error_is_within_one_percent(world, result):
    estimates = by_feed(result("approx_arrival_lag"))
    first_arrivals = group_by(
        earliest_record_per_key(world.valid, lambda record: record.landed_at),
        "brand_key",
        "source_entity",
    )
    assert estimates.keys() == first_arrivals.keys()
    for feed_key, records in first_arrivals.items():
        lags = [
            (record.landed_at - record.source_created_at).total_seconds()
            for record in records
        ]
        assert estimates[feed_key].pick("key_count", "max_seconds") == (
            len(lags),
            max(lags),
        )
        for percentile in (50, 90, 99):
            estimate = estimates[feed_key][f"p{percentile}_seconds"]
            assert (
                sum(lag < estimate for lag in lags)
                <= (percentile + 1) / 100 * len(lags) + 1
            )
            assert (
                sum(lag <= estimate for lag in lags)
                >= (percentile - 1) / 100 * len(lags) - 1
            )


def test_heavy_hitters_have_at_least_five_percent_of_brand_records(world, result):
    player_records = [
        record for record in world.valid_games if record.player_username is not None
    ]
    brand_counts = Counter(record.brand_key for record in player_records)
    player_counts = Counter(
        record.pick("brand_key", "player_username") for record in player_records
    )
    assert {
        tuple(row.values()) for row in result("approx_heavy_players").to_pylist()
    } == {
        (brand, player, brand_counts[brand], count)
        for (brand, player), count in player_counts.items()
        if count * 20 >= brand_counts[brand]
    }
