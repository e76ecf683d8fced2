"""Predict which snapshot deletes are false positives, based on past reactivations."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from keepstep.functions.batches import BATCH_ORDER
from keepstep.functions.text import quote
from keepstep.functions.times import MICROS_PER_HOUR, micros_between
from keepstep.model.vocabulary import FEED_KEY, ROW_TIMESTAMP_COLUMNS, WINDOW_COLUMNS
from keepstep.operators.frames import aggregate, with_columns, flag_matches
from keepstep.operators.intervals import join_windows
from keepstep.operators.ordering import with_position
from keepstep.operators.scopes import SCOPE_DATE
from keepstep.operators.timeline import PARTITION_BY_KEY
from keepstep.sources.scratch import materialize

# Columns that the timeline must track.
COLUMNS = (*ROW_TIMESTAMP_COLUMNS, "payout_amount", "status")

_UNSETTLED = "IF(source_entity = 'gameTx', payout_amount IS NULL, status <=> 'PENDING')"

# Features available at delete time. Truncated snapshots delete many rows, concentrated at the end of
# the window. When windows are scoped by update time, a row leaves its window as soon as it is settled.
FEATURES = {
    "share_of_scope_deleted": "deleted / checked",
    "rows_deleted_together": "ln(deleted)",
    "past_last_listed_row": "scope_date > last_listed",
    "scope_date_can_move": "scoped_by_update",
    "unsettled_and_movable": f"scoped_by_update AND {_UNSETTLED}",
    "age_of_row": f"log1p(greatest({micros_between('scope_date', 'started_at')} / {MICROS_PER_HOUR}, 0))",
}


def build_delete_examples(timeline: DataFrame, gated_batches: DataFrame) -> DataFrame:
    """Return one example per delete in the timeline, with its `FEATURES` and outcome.

    `came_back` marks rows that were later reactivated, and `is_decided` marks known outcomes: a delete
    whose window no later snapshot has covered is neither confirmed nor refuted.
    """
    snapshots = gated_batches.where("may_delete")
    reactivated_later_sql = f"""bool_or(outcome = 'reactivate') OVER (
        {PARTITION_BY_KEY} ORDER BY applied_at DESC, batch_id DESC ROWS UNBOUNDED PRECEDING)"""
    events = with_columns(
        timeline.where("was_checked OR outcome = 'reactivate'"),
        came_back=reactivated_later_sql,
    )
    checked_rows = materialize(
        events.where("was_checked")
        .join(snapshots.select("batch_id", "scoped_by_update"), "batch_id")
        .select(
            "batch_id",
            "business_key",
            *FEED_KEY,
            *COLUMNS,
            "started_at",
            "outcome",
            "came_back",
            "scoped_by_update",
        )
        .selectExpr("*", f"{SCOPE_DATE} AS scope_date")
    )
    snapshot_stats = aggregate(
        checked_rows,
        ["batch_id"],
        checked="count(*)",
        deleted="count_if(outcome = 'delete')",
        last_listed="max(IF(outcome = 'delete', NULL, scope_date))",
    )
    deletes = checked_rows.where("outcome = 'delete'")
    windows = aggregate(
        snapshots, [*FEED_KEY, *WINDOW_COLUMNS], last_pull=f"max({BATCH_ORDER})"
    )
    rechecked = join_windows(
        deletes, windows, "scope_date", where=f"last_pull > {BATCH_ORDER}"
    )
    flagged = flag_matches(
        deletes, rechecked, ["batch_id", "business_key"], "was_rechecked"
    )
    return flagged.join(snapshot_stats, "batch_id").selectExpr(
        *FEED_KEY,
        "business_key",
        "batch_id",
        "started_at AS deleted_at",
        "came_back",
        "came_back OR was_rechecked AS is_decided",
        *(f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items()),
    )


def score(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `false_probability` and `main_sign`, its top contributing feature, to `examples`.

    Fits a logistic regression. If `training` does not contain both classes, every example gets
    the Laplace-smoothed reactivation rate instead.
    """
    total_count, reactivated_count, *feature_means = training.selectExpr(
        "count(*)", "count_if(came_back)", *(f"avg({name})" for name in FEATURES)
    ).first()
    if reactivated_count in (0, total_count):
        base_rate = (reactivated_count + 1) / (total_count + 2)
        return with_columns(
            examples, false_probability=f"double({base_rate})", main_sign="string(NULL)"
        )

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = assembler.transform(with_columns(training, label="double(came_back)"))
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(labelled)
    weights = model.coefficients.toArray()
    weighted_sum_sql = " + ".join(
        f"double({weight}) * {name}" for weight, name in zip(weights, FEATURES)
    )
    contributions_sql = ", ".join(
        f"struct(double({weight}) * ({name} - {mean}) AS push, {quote(name)} AS name)"
        for weight, name, mean in zip(weights, FEATURES, feature_means)
    )
    return with_columns(
        examples,
        false_probability=f"round(1 / (1 + exp(-({model.intercept} + {weighted_sum_sql}))), 6)",
        main_sign=f"greatest({contributions_sql}).name",
    )


def rank_active_deletes(examples: DataFrame) -> DataFrame:
    """Rank the deletes still in effect by descending `false_probability`, with confirmed deletes last."""
    examples = materialize(examples)
    scored = score(examples.where("is_decided"), examples.where("NOT came_back"))
    active_deletes = scored.drop("came_back", *FEATURES).withColumnRenamed(
        "is_decided", "is_confirmed"
    )
    return with_position(
        active_deletes,
        "is_confirmed, false_probability DESC, source_entity, business_key",
    )
