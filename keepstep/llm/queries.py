"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes a full table."""

from collections.abc import Sequence
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from keepstep.llm.copies import mark_duplicates
from keepstep.llm.embeddings import link_similar
from keepstep.llm.flow import compute_capped_targets
from keepstep.llm.jaccard import group_similar
from keepstep.llm.mixing import mix_sources, count_words_by_source
from keepstep.llm.pieces import round_trip, resolve_tokenizer_path
from keepstep.llm.pii import detect_pii
from keepstep.llm.pii_labelers import CANDIDATE_PATTERNS
from keepstep.llm.quality import classify_quality
from keepstep.llm.secret_scan import GENERIC_RULES, scan_versions
from keepstep.llm.storage import materialize
from keepstep.llm.suffixes import remove_duplicate_substrings
from keepstep.llm.urls import UrlRule, filter_urls
from keepstep.operators.frames import with_columns
from keepstep.sources.scratch import scratch_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
PIECE_MODEL = "piece_bpe_32k.model"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    return classify_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans and its counts of emails, host addresses, card numbers and phone numbers."""
    pii_df = detect_pii(read_table(spark, sf_dir, "documents"))
    return _build_span_report(
        pii_df,
        [pattern.kind for pattern in CANDIDATE_PATTERNS if pattern.is_base],
        "span.is_base",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its path template.

    When no rule matches, the label is derived from the page content. A page is bad if it has very little
    text, or if symbols make up more than 5% of its text. Pages without HTML are unlabelled.
    """
    pages_df = with_columns(
        read_table(spark, sf_dir, "pages"),
        shown="regexp_replace(html, '<[^<>]*+>', '')",
    )
    is_bad_expr = "octet_length(shown) < 200 OR 20 * regexp_count(shown, '[!#$%&*|]') > octet_length(shown)"
    return filter_urls(with_columns(pages_df, is_bad=is_bad_expr), URL_RULES)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of earlier ones, with a digest of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's number of near-duplicates with the same label, and its group's representative."""
    return link_similar(read_table(spark, sf_dir, "embeddings"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per generic rule and all detected spans, starting from an empty ledger."""
    findings_df = scan_versions(
        read_table(spark, sf_dir, "documents"), scratch_path(spark), keys=["doc_id"]
    )
    kinds = tuple(rule.kind for rule in GENERIC_RULES)
    return _build_span_report(findings_df, kinds, f"span.kind IN {kinds}")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the representative and size of each document's exact-duplicate group."""
    marked_df = mark_duplicates(read_table(spark, sf_dir, "documents"))
    return with_columns(marked_df, text_sha256="lower(hex(digest))").drop("digest")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the first document in its near-duplicate group."""
    return group_similar(read_table(spark, sf_dir, "documents"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token IDs and the decoded text."""
    return encode_and_decode(read_table(spark, sf_dir, "documents")).drop("ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    return build_weighted_mix(read_table(spark, sf_dir, "documents"))


def encode_and_decode(documents_df: DataFrame) -> DataFrame:
    """Return each text's packed token IDs, with digests of the IDs and the decoded text."""
    return round_trip(
        documents_df, resolve_tokenizer_path(PIECE_MODEL), packed=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def build_weighted_mix(documents_df: DataFrame) -> DataFrame:
    """Allocate the total word count across sources, cycling `SOURCE_WEIGHTS` in code point order, nulls last."""
    word_count_expr = r"coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)"
    counts_df = materialize(
        documents_df.selectExpr(
            "doc_id",
            f"{word_count_expr} AS size",
            "array(CAST(source AS string)) AS sources",
        )
    )
    sizes = count_words_by_source(counts_df)
    targets = compute_capped_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), sum(sizes.values()), MAX_EPOCHS
    )
    source_totals = pa.table(
        [list(sizes), list(sizes.values()), [targets[source] for source in sizes]],
        schema=pa.schema(
            {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
        ),
    )
    return (
        mix_sources(counts_df, targets, MAX_EPOCHS)
        .join(
            broadcast(documents_df.sparkSession.createDataFrame(source_totals)),
            expr("sources[0] <=> source"),
        )
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )
    )


def _build_span_report(
    spans_df: DataFrame, base_kinds: Sequence[str], is_base_expr: str
) -> DataFrame:
    """Count the base spans by kind, and serialize spans as comma-separated `kind:start:stop` values."""
    serialize_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"
    return with_columns(
        spans_df, base=f"filter(spans, span -> {is_base_expr})"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_template.format('base')}, 256) AS base_sha256",
        f"{serialize_template.format('spans')} AS spans",
    )
