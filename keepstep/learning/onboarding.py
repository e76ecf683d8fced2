"""Infer a feed's date field, business key and field mapping from its payloads.

The values of each JSON field are profiled. Feeds that already have a layout provide a reference
profile and known field names for each staging column. Fields are then matched one-to-one to
columns by name and profile similarity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from keepstep.functions.payloads import extract_field_values
from keepstep.functions.text import quote
from keepstep.functions.values import read_time
from keepstep.model.kinds import KINDS
from keepstep.model.layouts import BUILT_IN_LAYOUTS, Layout
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import aggregate, with_columns
from keepstep.operators.records import (
    case_by_kind,
    extract_distinct_payloads,
    resolve_feed_adapters,
)
from keepstep.sources.scratch import materialize

# Each count is normalized to a fraction (0 to 1) of the field's values.
_PROFILE_METRICS = {
    "times": "count(moment)",
    "numbers": "count(try_cast(text AS double))",
    "flags": "count_if(text IN ('true', 'false'))",
    "with_digits": "count_if(text RLIKE '[0-9]')",
    "with_points": "count_if(contains(text, '.') AND moment IS NULL)",
    "unique_in_batch": "least(hll_sketch_estimate(hll_sketch_agg(text, 8)), count(*))",
}
_MIN_SCORE = 0.55
_MAX_COLUMNS = max(len(kind.values) for kind in KINDS)
_KIND = case_by_kind({kind: quote(kind.name) for kind in KINDS})


def suggest_rules(
    lines: DataFrame,
    batches: DataFrame,
    config: DataFrame,
    rules: DataFrame,
    layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
) -> DataFrame:
    """Return one suggested rule per feed that has sent JSON objects.

    `needs_setup` marks the feeds that lack an adapter or a rule. For the others, `matches_rule`
    indicates whether the suggestion agrees with the existing rule. `field_mapping` is JSON
    that `Layout` accepts as its `members`.
    """
    adapters = resolve_feed_adapters(config, layouts)
    profiles = materialize(
        _profile_fields(lines, batches).join(adapters, list(FEED_KEY), "left")
    )
    mappings = _assign_fields_to_columns(_score_candidates(profiles, layouts))
    date_fields = aggregate(
        profiles,
        [*FEED_KEY, "adapter"],
        best="min(IF(in_window > 0, struct(-in_window AS rank, mean_time, member_path), NULL))",
    )
    key_parts = case_by_kind(
        {kind: f"array({', '.join(map(quote, kind.key_parts))})" for kind in KINDS}
    )
    suggestions = with_columns(
        date_fields.join(mappings, list(FEED_KEY), "left"),
        date_field="best.member_path",
        key_fields=f"concat(array('brand_key'), array_intersect({key_parts}, chosen.column))",
    )
    return suggestions.join(rules, list(FEED_KEY), "left").selectExpr(
        *FEED_KEY,
        "adapter IS NULL OR rule_id IS NULL AS needs_setup",
        "date_field AS source_batch_date_field",
        "-best.rank AS date_field_share",
        "key_fields AS business_key_fields",
        "to_json(map_from_entries(sort_array(arrays_zip(chosen.column, chosen.member_path)))) AS field_mapping",
        "array_min(chosen.score) AS weakest_match",
        """date_field = source_batch_date_field AND key_fields = array_intersect(
            business_key_fields, array_append(chosen.column, 'brand_key')) AS matches_rule""",
    )


def _profile_fields(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute profile metrics (`traits`) and the fraction of values within the batch window, per feed and field."""
    payloads = extract_distinct_payloads(lines).join(
        batches.select("batch_id", *WINDOW_COLUMNS), "batch_id", "left"
    )
    field_values = payloads.select(
        "batch_id",
        *FEED_KEY,
        *WINDOW_COLUMNS,
        inline(extract_field_values("line_text")),
    )
    batch_stats = aggregate(
        with_columns(
            field_values, moment=f"IF(contains(text, ':'), {read_time('text')}, NULL)"
        ),
        ["batch_id", "member_path", *FEED_KEY],
        total="count(*)",
        in_window="count_if(requested_from <= moment AND moment < requested_to)",
        seconds="sum(decimal(unix_seconds(moment) DIV 100))",
        **_PROFILE_METRICS,
    )
    profiles = aggregate(
        batch_stats,
        [*FEED_KEY, "member_path"],
        traits=f"array({', '.join(f'sum({name}) / sum(total)' for name in _PROFILE_METRICS)})",
        in_window="sum(in_window) / sum(total)",
        mean_time="try_divide(sum(seconds), sum(times))",
    )
    return with_columns(profiles, kind=_KIND)


def _score_candidates(profiles: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Score each field against each column of its record kind, keeping pairs that reach `_MIN_SCORE`.

    Each field joins to one row per column, so the fan-out is bounded by the staging table's column count.
    """
    known_mappings_sql = ", ".join(
        f"{quote(f'{layout.name}:{field}')}, {quote(column)}"
        for layout in layouts
        for field, column in {
            field: column for column, field in layout.members.items()
        }.items()
    )
    mapped_profiles = with_columns(
        profiles,
        column=f"try_element_at(map({known_mappings_sql}), adapter || ':' || member_path)",
    )
    column_profiles = aggregate(
        mapped_profiles.where("column IS NOT NULL"),
        ["kind", "column"],
        typical=f"array({', '.join(f'avg(traits[{index}])' for index in range(len(_PROFILE_METRICS)))})",
        names="collect_set(member_path)",
    )
    field_tokens = _tokenize_name("member_path")
    reference_tokens = _tokenize_name("name")
    jaccard = f"size(array_intersect({field_tokens}, {reference_tokens})) / size(array_union({field_tokens}, {reference_tokens}))"
    name_similarity = (
        f"array_max(transform(array_append(names, column), name -> {jaccard}))"
    )
    profile_similarity = (
        "1 - array_max(zip_with(traits, typical, (a, b) -> abs(a - b)))"
    )
    scored = with_columns(
        profiles.join(column_profiles, "kind"),
        score=f"round(({name_similarity} + {profile_similarity}) / 2, 4)",
    )
    return scored.where(f"score >= {_MIN_SCORE}")


def _assign_fields_to_columns(candidates: DataFrame) -> DataFrame:
    """Greedily select each feed's matches (`chosen`) by descending score, using each field and column at most once.

    Other columns take at most one field each, so only a column's top `_MAX_COLUMNS` candidates are needed.
    """
    top_candidates = with_columns(
        candidates,
        place=f"""row_number() OVER (
            PARTITION BY {", ".join(FEED_KEY)}, column ORDER BY score DESC, member_path DESC)""",
    ).where(f"place <= {_MAX_COLUMNS}")
    ranked = aggregate(
        top_candidates,
        FEED_KEY,
        ranked="sort_array(collect_list(struct(score, column, member_path)), false)",
    )
    return ranked.selectExpr(
        *FEED_KEY,
        """aggregate(ranked, slice(ranked, 1, 0), (taken, next) -> IF(
            array_contains(taken.column, next.column)
                OR array_contains(taken.member_path, next.member_path),
            taken, concat(taken, array(next)))) AS chosen""",
    )


def _tokenize_name(name: str) -> str:
    """Return SQL that splits a camelCase, dotted or snake_case name into lowercase tokens."""
    return (
        f"split(lower(regexp_replace({name}, '([a-z0-9])([A-Z])', '$1 $2')), '[ ._-]+')"
    )
