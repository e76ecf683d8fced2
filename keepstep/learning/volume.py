"""Forecast the record count of a pull."""

from pyspark.sql import DataFrame

from keepstep.functions.batches import IS_SUCCESSFUL
from keepstep.functions.times import MICROS_PER_HOUR, micros_between
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import aggregate, with_columns
from keepstep.sources.scratch import materialize

# Prior strength: a group's own history outweighs the pooled estimate once it has about this many records.
_PRIOR_RECORDS = 10


def forecast_volume(batches: DataFrame, training_cutoff: str) -> DataFrame:
    """Compute `expected_count` and `is_short` for successful batches started at or after `training_cutoff`.

    The expected count is the window length times the feed's hourly rate. The rate starts at the global
    rate and is adjusted by entity, brand and feed in turn, so a feed without history falls back on feeds
    with the same entity or brand. Only batches started before `training_cutoff` are used for training.
    """
    successful_batches = with_columns(
        batches.where(f"{IS_SUCCESSFUL} AND api_record_count IS NOT NULL"),
        hours=f"{micros_between(*WINDOW_COLUMNS)} / {MICROS_PER_HOUR}",
        is_past=f"started_at < {training_cutoff}",
    )
    feed_totals = materialize(
        aggregate(
            successful_batches,
            FEED_KEY,
            past_records="sum(IF(is_past, greatest(api_record_count, 0), 0))",
            past_hours="sum(CAST(IF(is_past, hours, 0) AS decimal(20,10)))",
        )
    )
    total_records, total_hours = feed_totals.selectExpr(
        "sum(past_records)", "double(sum(past_hours))"
    ).first()
    rates = with_columns(
        feed_totals, rate=f"double({total_records / total_hours if total_hours else 0})"
    )

    def build_smoothed_ratio(observed: str, expected: str) -> str:
        return (
            f"({observed} + {_PRIOR_RECORDS}) / double({expected} + {_PRIOR_RECORDS})"
        )

    # Decimal sums are order-independent, so reruns produce bit-identical results.
    expected = "CAST(rate * past_hours AS decimal(26,6))"
    for group_column in ("source_entity", "brand_key"):
        factors = aggregate(
            rates,
            [group_column],
            factor=build_smoothed_ratio("sum(past_records)", f"sum({expected})"),
        )
        rates = with_columns(
            rates.join(factors, group_column), rate="rate * factor"
        ).drop("factor")
    rates = with_columns(
        rates, rate=f"rate * {build_smoothed_ratio('past_records', expected)}"
    )

    return (
        successful_batches.where("NOT is_past")
        .join(rates, list(FEED_KEY))
        .selectExpr(
            "batch_id",
            *FEED_KEY,
            "bigint(api_record_count) AS api_record_count",
            "rate * hours AS expected_count",
            "api_record_count < expected_count / 2 AS is_short",
        )
    )
