"""Detect personally identifiable information (PII) using weak supervision.

Regex patterns generate candidate spans, and format, gazetteer and context labelers vote on each one.
Expectation-maximisation estimates each labeler's reliability from the votes across the corpus. The
resulting soft labels train a logistic span classifier that also uses shape features. Both models are
fitted on counts of distinct feature patterns, whose number is bounded regardless of corpus size. All text
and span processing uses DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    when,
    zip_with,
)

from keepstep.llm.label_model import fit_logistic, fit_reliabilities
from keepstep.llm.pii_labelers import CANDIDATE_PATTERNS, CandidatePattern, votes
from keepstep.llm.storage import materialize, stores_result
from keepstep.operators.frames import aggregate, with_columns

_CONTEXT_CHARACTERS = 40

# Low-cardinality features that the classifier uses in addition to the votes.
_SHAPE_FEATURES = {
    "length": "int(least(log2(length(found)), 6))",
    "stands_alone": r"int(before RLIKE r'(?:^|\s)\z')",
    "follows_colon": r"int(before RLIKE r':\s*\z')",
}


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds by (feature, value), and the probabilities of each labeler's three votes on false and true spans."""

    coefficients: dict[tuple[str, int], float]
    reliabilities: dict[str, np.ndarray]

    def log_odds(self) -> Column:
        terms = [
            when(col(feature) == value, weight).otherwise(0.0)
            for (feature, value), weight in self.coefficients.items()
        ]
        return F.aggregate(
            array(lit(0.0), *terms), lit(0.0), lambda acc, term: acc + term
        )


def detect_pii(
    documents: DataFrame, proposers: Sequence[CandidatePattern] = CANDIDATE_PATTERNS
) -> DataFrame:
    """Return doc_id and `spans` for each input row: a list of (kind, start, stop, is_base) with code point offsets.

    Spans are sorted by start, then by the order of `proposers`. Valid matches of base patterns are always
    reported. Other spans are reported only if the classifier accepts them and they do not overlap a valid
    base match.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate document ids
    are passed through. Empty input returns an empty result.
    """
    candidates = vote_on_spans(documents, proposers)
    is_accepted = col("is_base") | (fit_classifier(candidates).log_odds() > 0)
    spans = candidates.select(
        "row",
        "doc_id",
        "proposer",
        "start",
        "stop",
        "is_base",
        is_accepted.alias("is_accepted"),
    )

    window_template = (
        "OVER (PARTITION BY row ORDER BY start {} ROWS UNBOUNDED PRECEDING)"
    )
    spans = with_columns(
        spans,
        base_before=f"max(IF(is_base, stop, 0)) {window_template.format('ASC, is_base DESC')}",
        base_after=f"min(IF(is_base, start, NULL)) {window_template.format('DESC')}",
    ).withColumn(
        "kind", get(lit([proposer.kind for proposer in proposers]), col("proposer"))
    )
    span_filter = "is_base OR (is_accepted AND base_before <= start AND stop <= coalesce(base_after, stop))"
    spans_sql = f"sort_array(collect_list(struct(start, proposer, kind, stop, is_base)) FILTER (WHERE {span_filter}))"
    return aggregate(spans, ["row", "doc_id"], spans=spans_sql).selectExpr(
        "doc_id",
        "transform(spans, span -> struct(span.kind, span.start, span.stop, span.is_base)) AS spans",
    )


@stores_result
def vote_on_spans(
    documents: DataFrame, proposers: Sequence[CandidatePattern] = CANDIDATE_PATTERNS
) -> DataFrame:
    """Return each candidate span with its labeler votes and shape features.

    A document with no candidates produces one row with a null `proposer`.
    """

    def select_by_proposer(values: list[Column]) -> Column:
        return coalesce(
            *(
                when(col("proposer") == index, value)
                for index, value in enumerate(values)
            )
        )

    votes_col = select_by_proposer(
        [
            struct(*(vote.alias(name) for name, vote in votes(p).items()))
            for p in proposers
        ]
    )
    is_base = col("proposer").isin(
        [index for index, proposer in enumerate(proposers) if proposer.is_base]
    )
    return (
        _find_candidate_spans(documents, proposers)
        .withColumns(
            {
                "votes": votes_col,
                "shape": struct(
                    *(expr(sql).alias(name) for name, sql in _SHAPE_FEATURES.items())
                ),
            }
        )
        .withColumn(
            "is_base", coalesce(is_base & (col("votes.format") > 0), lit(False))
        )
        .drop("found", "before")
    )


def fit_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model and then the classifier on span counts grouped by feature pattern."""
    labelers = candidates.schema["votes"].dataType.names
    features = [
        "proposer",
        *(f"votes.{name}" for name in labelers),
        *(f"shape.{name}" for name in _SHAPE_FEATURES),
    ]
    patterns = (
        candidates.where("proposer IS NOT NULL")
        .groupBy(*features, "is_base")
        .count()
        .collect()
    )
    if not patterns:
        return SpanClassifier({}, {})
    table = np.array(sorted(patterns, key=repr), float)
    values = table[:, :-2]
    is_base = table[:, -2] > 0
    counts = table[:, -1]
    proposer_indices = values[:, 0].astype(int)
    vote_matrix = values[:, 1 : 1 + len(labelers)]
    soft_labels, reliabilities = fit_reliabilities(
        vote_matrix, proposer_indices, counts, is_base
    )

    levels = [
        (index, value)
        for index, column in enumerate(values.T)
        for value in np.unique(column[~np.isnan(column)])
    ]
    one_hot = np.stack(
        [values[:, index] == value for index, value in levels], axis=1
    ).astype(float)
    # Log-scale the sample weights so that very frequent patterns do not dominate rare ones.
    coefficients = fit_logistic(one_hot, soft_labels, np.log1p(counts))
    return SpanClassifier(
        {
            (features[index], int(value)): float(weight)
            for (index, value), weight in zip(levels, coefficients)
        },
        dict(zip(labelers, reliabilities)),
    )


def _find_candidate_spans(
    documents: DataFrame, proposers: Sequence[CandidatePattern]
) -> DataFrame:
    """Return all regex matches with their offsets, computed as cumulative sums of match and gap lengths.

    Matches are materialised before the window's shuffle. This keeps the generated row ids stable, as they
    distinguish rows with the same doc_id.
    """
    prefilter_columns = {
        pattern: f"needs_{index}"
        for index, pattern in enumerate(dict.fromkeys(p.needs for p in proposers))
    }
    texts = documents.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    texts = texts.withColumns(
        {
            name: col("text").rlike(pattern)
            for pattern, name in prefilter_columns.items()
        }
    )
    texts = texts.withColumns(
        {
            f"found_{index}": when(
                col(prefilter_columns[p.needs]),
                regexp_extract_all("text", lit(p.pattern), 0),
            )
            for index, p in enumerate(proposers)
        }
    )
    matches = flatten(
        array_compact(
            array(
                *(
                    _extract_matches_with_gaps(index, p)
                    for index, p in enumerate(proposers)
                )
            )
        )
    )
    matches_df = materialize(
        texts.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            matches.alias("matches"),
        )
    )
    stop_sql = "sum(gap + length(found)) OVER (PARTITION BY row, proposer ORDER BY place ROWS UNBOUNDED PRECEDING)"
    return (
        matches_df.selectExpr(
            "row", "doc_id", "posexplode_outer(matches) AS (place, match)"
        )
        .select("row", "doc_id", "place", "match.*")
        .selectExpr(
            "row", "doc_id", "proposer", "found", "before", f"int({stop_sql}) AS stop"
        )
        .selectExpr("*", "stop - length(found) AS start")
    )


def _extract_matches_with_gaps(index: int, proposer: CandidatePattern) -> Column:
    """Return one pattern's matches, each with the length and trailing text of the gap since the previous match."""
    matches = col(f"found_{index}")

    def build_match_struct(match_text: Column, gap: Column) -> Column:
        left_context = right(gap, lit(_CONTEXT_CHARACTERS))
        return struct(
            lit(index).alias("proposer"),
            match_text.alias("found"),
            length(gap).alias("gap"),
            left_context.alias("before"),
        )

    gaps = F.slice(split("text", proposer.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, build_match_struct))
