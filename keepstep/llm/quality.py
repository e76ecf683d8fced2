"""Classify document quality by perplexity under a language model trained on trusted text.

Perplexity is not comparable across languages, so each document is classified by its quantile among
documents in the same language.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from keepstep.llm.kneser_ney import score, train
from keepstep.llm.storage import materialize, stores_result
from keepstep.operators.frames import aggregate, with_columns, union_all

# Maximum number of ids to broadcast. Broadcasting the ids is much cheaper than shuffling the texts.
_BROADCAST_IDS = 2**23


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and threshold selection."""

    order: int = 3
    # Minimum number of shards. The actual count scales with the amount of trusted text.
    shards: int = 16
    # Cost of rejecting one trusted document, relative to keeping one bad document.
    rejection_cost: float = 2.0
    # Quantile threshold for languages without held-out labels.
    default_quantile: float = 0.99
    # Histogram bins per unit of log-perplexity, used to compute quantiles.
    resolution: int = 200


@stores_result
def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score and classify (doc_id, text, lang) rows. `labels` holds `quality` for a subset: 1 for trusted, 0 for bad.

    The model is trained on all trusted documents. Documents are kept up to a per-language perplexity quantile,
    taken from `quantiles` or else chosen to minimise the misclassification cost on all labelled documents.
    Threshold fitting uses leave-one-out perplexity for trusted documents, because the model underestimates
    perplexity on its training data. Returns one row per input row: doc_id, lang, n_tokens, perplexity, quantile
    (the fraction of same-language documents that score better), max_quantile and kept. Tied documents get the
    same `quantile` and `kept` values.

    Null text is treated as empty, and a null language forms its own group. Rows with the same id (including
    null) get their combined perplexity. Conflicting labels resolve to the lowest quality, and null labels are
    ignored. Without trusted text, all documents tie and are kept. Empty input returns an empty result.
    """
    labels = materialize(
        aggregate(
            labels.select("doc_id", "quality").dropna(),
            ["doc_id"],
            is_trusted="min(quality) > 0",
        )
    )
    model = train(
        select_training_texts(documents, labels.where("is_trusted")),
        settings.order,
        settings.shards,
    )
    scores = score(documents, model).withColumnRenamed("doc_id", "scored_id")
    format_bin_sql = (
        f"struct(lang, floor(-{{}} / n_tokens * {settings.resolution}) AS step)".format
    )
    scored_df = materialize(
        with_columns(
            documents.select("doc_id", "lang").join(
                scores, expr("doc_id <=> scored_id")
            ),
            perplexity="exp(-log_probability / n_tokens)",
            bin=format_bin_sql("log_probability"),
            left_out_bin=format_bin_sql("left_out_log_probability"),
        ).select("doc_id", "lang", "n_tokens", "perplexity", "bin", "left_out_bin")
    )
    bins = _compute_quantiles(
        scored_df.join(labels, "doc_id", "left"), settings, quantiles or {}
    )
    return (
        scored_df.join(bins, "bin")
        .drop("bin", "left_out_bin")
        .selectExpr("*", "quantile < max_quantile AS kept")
    )


def select_training_texts(documents: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return the id and full text of every trusted document."""
    ids = trusted_df.select("doc_id")
    if ids.count() <= _BROADCAST_IDS:
        ids = broadcast(ids)
    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def _compute_quantiles(
    scored_df: DataFrame, settings: QualitySettings, overrides: Mapping[str, float]
) -> DataFrame:
    """Compute `quantile` and `max_quantile` per bin. Per-language windows run over bins, not individual documents."""
    observations = union_all(
        scored_df.selectExpr("bin", "true AS is_document", "NOT is_trusted AS is_bad"),
        scored_df.where("is_trusted").selectExpr(
            "left_out_bin AS bin", "true AS is_good"
        ),
    )
    bins = aggregate(
        observations,
        ["bin"],
        n="count_if(is_document)",
        good="count_if(is_good)",
        bad="count_if(is_bad)",
    )
    lang_window = "OVER (PARTITION BY bin.lang)"
    running_window = "OVER (PARTITION BY bin.lang ORDER BY bin.step)"
    thresholds = with_columns(
        bins,
        quantile=f"(sum(n) {running_window} - n) / sum(n) {lang_window}",
        share_kept=f"sum(n) {running_window} / sum(n) {lang_window}",
        cost=f"sum(bad) {running_window} + {settings.rejection_cost} * (sum(good) {lang_window} - sum(good) {running_window})",
    )
    fitted_quantile_sql = f"IF(sum(good + bad) {lang_window} > 0, max_by(share_kept, struct(-cost, bin.step)) {lang_window}, NULL)"
    override_exprs = [
        when(col("bin.lang") == lang, quantile) for lang, quantile in overrides.items()
    ]
    max_quantile = coalesce(
        *override_exprs, expr(fitted_quantile_sql), lit(settings.default_quantile)
    )
    return thresholds.select("bin", "quantile", max_quantile.alias("max_quantile"))
