from collections import defaultdict
from hashlib import sha256
from random import Random

import duckdb
import pytest

from keepstep.llm import queries
from keepstep.llm.copies import drop_duplicates, heavy_hitters, mark_duplicates
from keepstep.llm.documents import TEXT_DIGEST
from tests.llm.corpus import to_multiset, documents, edge_case_rows

TEXTS = (
    ["hot"] * 200
    + ["warm"] * 70
    + ["Hot", "hot "]
    + [f"cold {i % 150}" for i in range(300)]
)
ROWS = list(enumerate(Random(1).sample(TEXTS, len(TEXTS)))) + edge_case_rows()


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("counters", [1, 9, 4096])
def test_mark_duplicates_is_independent_of_heavy_hitters(spark, counters):
    by_text = expected_groups(ROWS)
    expected = [
        (
            doc_id,
            *by_text[text or ""],
            doc_id == by_text[text or ""][0],
            sha256((text or "").encode()).digest(),
        )
        for doc_id, text in ROWS
    ]
    assert to_multiset(
        mark_duplicates(documents(spark, ROWS), counters).collect()
    ) == to_multiset(expected)


def test_heavy_hitters_finds_all_digests_above_frequency_threshold(spark):
    digests = documents(spark, ROWS).selectExpr("doc_id", f"{TEXT_DIGEST} AS digest")
    actual = heavy_hitters(digests, 9).select("keep_id", "group_size").collect()
    assert to_multiset(actual) == to_multiset(
        expected_groups(ROWS)[text] for text in ("hot", "warm")
    )


@pytest.mark.parametrize("counters", [9, 4096])
def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark, counters):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_duplicates(input_df, counters)
    assert deduplicated_df.columns == input_df.columns
    assert to_multiset(
        (row.text or "", row.doc_id, row.digest) for row in deduplicated_df.collect()
    ) == to_multiset(
        (text, keep_id, "extra") for text, (keep_id, _) in expected_groups(ROWS).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_duplicates(documents(spark, [])).collect()
        == drop_duplicates(documents(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    result = queries.exact_copies(spark, sample_folder)
    assert result.columns == expected.columns
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())
