"""Allow or block URLs using explicit rules, falling back to the labels of URLs with the same path template.

Each host has a tree of path segments. Segments that look auto-generated, or are rare among their
siblings, become wildcards. At each level, siblings whose bad-URL rate does not differ significantly
from the median are merged, so their subtrees pool their labels. A template is blocked if its
smoothed bad-URL rate is high. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from keepstep.llm.joins import skew_join_totals
from keepstep.llm.storage import materialize, stores_result
from keepstep.operators.frames import aggregate, with_columns


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`. The verdict is allow or block."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates."""

    # Minimum number of URLs a segment needs under its parent to form its own branch.
    min_support: int = 5
    # Number of standard errors by which a branch must differ from the sibling median to avoid being merged.
    max_deviation: float = 3.0
    # Pseudo-count that smooths a template's rate towards its host's, and a host's towards the global rate.
    smoothing: float = 4.0
    # Templates with a smoothed bad-URL rate at or above this threshold are blocked.
    reject_from: float = 0.7
    # Maximum tree depth, or None to use full paths. Deeper paths are truncated and end in `**`.
    max_depth: int | None = None


# Wildcards and the auto-generated segment patterns they replace. File extensions are preserved.
_WILDCARDS = {
    "{uuid}": "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "{date}": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "{number}": "[0-9]++",
    "{hex}": "[0-9a-fA-F]{12,}+",
}
_SUM_AGGREGATES = {name: f"sum({name})" for name in ("n_urls", "n_labelled", "n_bad")}


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify (page_id, url, is_bad) rows as allow or block, where is_bad is a nullable label.

    Returns one row per input row: page_id, host, path, rule, verdict, template and bad_share. The longest
    matching rule applies, with ties broken by list order. A rule's verdict also serves as the URL's label.
    URLs that match no rule are classified by template; if there are no labels at all, nothing is blocked.

    A null URL, or one without `://`, has an empty host and path. Null and duplicate IDs are passed through,
    and duplicate rows are each counted. Empty input produces an empty result.
    """
    url_pattern = r"://([^/?#]*+)([^?#]*+)"
    url = coalesce("url", lit(""))
    ascii_upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed_df = pages_df.select(
        "page_id",
        "is_bad",
        translate(
            regexp_extract(url, url_pattern, 1), ascii_upper, ascii_upper.lower()
        ).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    annotated_df = parsed_df.withColumns(
        {
            "rule": _match_longest_rule(rules),
            "shape": _normalize_path_segments(settings.max_depth),
        }
    )
    urls_df = materialize(
        with_columns(
            annotated_df,
            is_bad="coalesce(rule.verdict = 'block', CAST(is_bad AS boolean))",
        )
    )
    return urls_df.join(
        learn_templates(urls_df, settings), ["host", "shape"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, IF(bad_share >= {settings.reject_from}, 'block', 'allow')) AS verdict",
        "template",
        "bad_share",
    )


@stores_result
def learn_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the template and its smoothed bad-URL rate per (host, shape), given (host, shape, is_bad) rows."""
    counts_df = aggregate(
        urls,
        ["host", "shape"],
        n_urls="count(*)",
        n_labelled="count(is_bad)",
        n_bad="count_if(is_bad)",
    )
    frontier_df = materialize(
        with_columns(
            counts_df, leaf="monotonically_increasing_id()", template="''", rest="shape"
        )
    )
    global_rate = frontier_df.selectExpr("sum(n_bad) / (sum(n_labelled) + 1)").first()[
        0
    ]
    leaves_df = frontier_df.where("size(rest) = 0")
    while not (pending_df := frontier_df.where("size(rest) > 0")).isEmpty():
        frontier_df = _extend_templates(pending_df, settings)
        leaves_df = leaves_df.unionByName(frontier_df.where("size(rest) = 0"))

    smoothed_expr = (
        f"(n_bad + {settings.smoothing}D * {{}}) / (n_labelled + {settings.smoothing}D)"
    )
    hosts_df = aggregate(leaves_df, ["host"], **_SUM_AGGREGATES).selectExpr(
        "host", f"{smoothed_expr.format(global_rate or 0)} AS host_share"
    )
    templates_df = skew_join_totals(
        aggregate(leaves_df, ["host", "template"], **_SUM_AGGREGATES),
        hosts_df,
        ["host"],
    )
    scored_df = templates_df.selectExpr(
        "host", "template", f"{smoothed_expr.format('host_share')} AS bad_share"
    )
    return skew_join_totals(
        leaves_df.select("host", "shape", "template"), scored_df, ["host", "template"]
    )


@stores_result
def _extend_templates(leaves: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Move segments from each leaf's `rest` to its template, up to and including the next fork below its parent.

    A parent's leaves remain siblings until they fork, so all levels down to the fork are evaluated at once and
    long paths need no more iterations than short ones. Uses only aggregations and joins, as a parent may be huge.
    """
    # Identify the parent by digest to avoid repeating a long template for every segment below it.
    segments_df = with_columns(
        leaves, parent="unhex(sha2(host || template, 256))"
    ).selectExpr(
        "leaf", "parent", *_SUM_AGGREGATES, "posexplode(rest) AS (level, segment)"
    )
    group_keys = ["parent", "level"]
    children_df = with_columns(
        aggregate(segments_df, [*group_keys, "segment"], **_SUM_AGGREGATES),
        is_common=f"n_urls >= {settings.min_support}",
        share="try_divide(n_bad, n_labelled)",
    )
    sibling_stats_df = aggregate(
        children_df,
        group_keys,
        n_children="count(*)",
        usual="percentile(round(share, 2), 0.5) FILTER (WHERE is_common)",
    )
    # A pseudo-count of 0.5 per class keeps the standard error positive when the median rate is 0 or 1.
    expected_rate = "((usual * n_labelled + 0.5) / (n_labelled + 1))"
    std_error = f"sqrt(try_divide({expected_rate} * (1 - {expected_rate}), n_labelled))"
    is_separate_branch = f"is_common AND (n_children = 1 OR abs(share - usual) > {settings.max_deviation} * {std_error})"
    branches_df = materialize(
        skew_join_totals(children_df, sibling_stats_df, group_keys).selectExpr(
            *group_keys, "segment", f"IF({is_separate_branch}, segment, '*') AS branch"
        )
    )
    forks_df = aggregate(
        branches_df, group_keys, is_fork="min(branch) <> max(branch)"
    ).where("is_fork")
    first_forks_df = aggregate(forks_df, ["parent"], fork="min(level)")
    resolved_df = skew_join_totals(
        branches_df, first_forks_df, ["parent"], "left"
    ).where("fork IS NULL OR level <= fork")
    steps_df = aggregate(
        segments_df.join(resolved_df, [*group_keys, "segment"]),
        ["leaf"],
        steps="sort_array(collect_list(struct(level, branch)))",
    )
    return with_columns(
        leaves.join(steps_df, "leaf"),
        template="concat(template, '/', array_join(steps.branch, '/'))",
        rest="slice(rest, size(steps) + 1, size(rest))",
    ).select(leaves.columns)


def _normalize_path_segments(max_depth: int | None) -> Column:
    """Split the path into segments, using wildcards for auto-generated ones and anything beyond `max_depth`, if set."""

    def normalize_segment(segment: Column, level: Column) -> Column:
        for wildcard, pattern in _WILDCARDS.items():
            segment = regexp_replace(
                segment, rf"^{pattern}(?=(?:\.[A-Za-z][A-Za-z0-9]{{0,4}})?\z)", wildcard
            )
        return (
            segment
            if max_depth is None
            else when(level < max_depth, segment).otherwise("**")
        )

    segments = split("path", "/", -1 if max_depth is None else max_depth + 2)
    return transform(F.slice(segments, 2, size(segments)), normalize_segment)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
