"""Check paginated API responses for completeness and extract their records."""

from pyspark.sql import DataFrame

from keepstep.functions import paths
from keepstep.functions.batches import DATE_FIELD, HAS_WINDOW, IS_SNAPSHOT
from keepstep.functions.documents import (
    NUMBER_TAG,
    is_json_true,
    member,
    quote_long_numbers,
    unquote_tagged_numbers,
)
from keepstep.functions.text import quote
from keepstep.model.vocabulary import DEFAULT_KEY_PREFIX, FEED_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    struct_of,
    union_all,
    without,
)
from keepstep.operators.ordering import (
    before,
    running_inclusive,
    with_running_aggregates,
)
from keepstep.sources.scratch import materialize

_RECORDS = member("document", "records", "array<variant>")
_PAGE_SUMMARY_COLUMNS = ("is_good", "total_pages", "total_records", "record_count")
_PAGES_PER_SLICE = 1024


def summarize_latest_responses(responses: DataFrame) -> DataFrame:
    """Summarize the latest response for each page, with the page's response count as `responses`.

    Response bodies are summarized map-side, so that they are never shuffled.
    """
    summaries = with_columns(
        with_columns(responses, document="try_parse_json(body)"),
        is_good=is_json_true("document", "api_success"),
        total_pages=f"coalesce({member('document', 'total_pages', 'bigint')}, 1)",
        total_records=member("document", "total_records", "bigint"),
        record_count=f"coalesce(array_size({_RECORDS}), 0)",
    )
    pages = aggregate(
        summaries,
        ["batch_id", "page_number"],
        responses="count(*)",
        last=f"max({struct_of('fetched_at', 'response_id', *_PAGE_SUMMARY_COLUMNS)})",
    )
    return materialize(pages.select("batch_id", "page_number", "responses", "last.*"))


def get_complete_pull_pages(responses: DataFrame) -> DataFrame:
    """Return the pages of each pull that succeeded from page 1 through the first page reported as the last.

    `records_before` counts the batch's records on earlier pages.
    """
    pages_with_counts = with_running_aggregates(
        summarize_latest_responses(responses).where("is_good AND page_number >= 1"),
        ["batch_id"],
        ["page_number"],
        f"page_number DIV {_PAGES_PER_SLICE}",
        pages_so_far=running_inclusive("sum", "1"),
        records_before=before("sum", "record_count"),
    )
    contiguous_pages = materialize(
        pages_with_counts.where("pages_so_far = page_number")
    )
    last_pages = aggregate(
        contiguous_pages.where("page_number >= total_pages"),
        ["batch_id"],
        last_page="min(page_number)",
    )
    return contiguous_pages.join(last_pages, "batch_id").where(
        "page_number <= last_page"
    )


def extract_page_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Explode the given pages into one JSON line per record, numbered sequentially within each batch."""
    page_responses = responses.join(
        pages.select("response_id", "records_before"), "response_id"
    )
    exploded = with_columns(
        page_responses,
        document=f"try_parse_json({quote_long_numbers('body', NUMBER_TAG)})",
    ).selectExpr(
        "batch_id",
        "page_number",
        "records_before",
        f"posexplode({_RECORDS}) AS (index, record)",
    )
    return exploded.selectExpr(
        "batch_id",
        "records_before + index + 1 AS record_number",
        "page_number",
        f"coalesce({unquote_tagged_numbers('to_json(record)')}, 'null') AS line_text",
    )


def compute_pull_results(
    active_pulls: DataFrame, pages: DataFrame, config: DataFrame, default_bucket: str
) -> DataFrame:
    """Return each pull's ledger row updated from its pages, with `page_count` and `folder`."""
    totals = aggregate(
        pages, ["batch_id"], pages="count(*)", records="sum(record_count)"
    )
    s3_locations = config.selectExpr(*FEED_KEY, "s3_bucket AS feed_bucket", "s3_prefix")
    evaluated_pulls = with_columns(
        active_pulls.join(totals, "batch_id", "left").join(
            s3_locations, list(FEED_KEY), "left"
        ),
        lands=f"{HAS_WINDOW} AND pages IS NOT NULL",
        folder=paths.build_batch_prefix(
            f"coalesce(s3_prefix, '{DEFAULT_KEY_PREFIX}')", DATE_FIELD
        ),
    )
    return with_columns(
        evaluated_pulls,
        status="IF(lands, 's3_written', 'failed')",
        error_message=f"""CASE WHEN NOT {HAS_WINDOW} THEN 'the requested window is not valid'
            WHEN NOT lands THEN 'a page is missing or was refused' ELSE error_message END""",
        page_count="IF(lands, pages, 0)",
        api_record_count="IF(lands, records, 0)",
        pagination_complete="lands",
        is_complete_snapshot=f"lands AND {IS_SNAPSHOT}",
        folder="IF(lands, folder, NULL)",
        s3_bucket=f"IF(lands, coalesce(feed_bucket, {quote(default_bucket)}), NULL)",
        s3_key=f"IF(lands, {_part_file_key('1')}, NULL)",
    )


def build_file_lines(
    pulls: DataFrame, records: DataFrame, records_per_file: int
) -> DataFrame:
    """Build the lines of the output data files. Large pulls span several files; empty pulls still get one."""
    part_number = f"coalesce(record_number - 1, 0) DIV {records_per_file} + 1"
    return pulls.join(records, "batch_id", "left").selectExpr(
        "s3_bucket",
        f"{_part_file_key(part_number)} AS s3_key",
        "record_number AS line_number",
        "line_text",
    )


def check_pagination(responses: DataFrame, batches: DataFrame) -> DataFrame:
    """Check each pull for missing pages, source changes during pagination, and record count mismatches."""
    pages = summarize_latest_responses(responses)
    pulls = aggregate(
        union_all(pages, batches.where("status = 'pulling'").select("batch_id")),
        ["batch_id"],
        responses="coalesce(sum(responses), 0)",
        expected_pages="coalesce(max(IF(is_good, total_pages, NULL)), 1)",
    )
    successful_pages = pages.where("is_good AND page_number >= 1").drop("responses")
    totals = aggregate(
        successful_pages.join(pulls, "batch_id").where("page_number <= expected_pages"),
        ["batch_id"],
        good_pages="count(*)",
        record_count="sum(record_count)",
        total_records="max(total_records)",
        least_total="min(total_records)",
    )
    # The first missing page is either page 1 or the one after a successful page.
    candidates = union_all(
        pulls.selectExpr("batch_id", "1L AS page_number"),
        successful_pages.selectExpr("batch_id", "page_number + 1L AS page_number"),
    )
    first_gaps = aggregate(
        without(candidates, successful_pages, ["batch_id", "page_number"]),
        ["batch_id"],
        first_hole="min(page_number)",
    )
    pull_stats = pulls.join(totals, "batch_id", "left").join(first_gaps, "batch_id")
    return pull_stats.fillna(0, ["good_pages", "record_count"]).selectExpr(
        "batch_id",
        "responses",
        "expected_pages",
        "good_pages",
        "IF(first_hole <= expected_pages, first_hole, NULL) AS first_missing_page",
        "record_count",
        "total_records",
        """CASE WHEN first_missing_page IS NOT NULL THEN 'pages_missing'
            WHEN least_total < total_records THEN 'source_changed'
            WHEN total_records <> record_count THEN 'count_mismatch'
            WHEN record_count = 0 THEN 'empty'
            ELSE 'complete' END AS verdict""",
    )


def _part_file_key(part_number: str) -> str:
    return f"format_string('%s/part-%04d{paths.DATA_SUFFIX}', folder, {part_number})"
