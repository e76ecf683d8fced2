import re
from hashlib import sha256
from math import inf
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepstep.llm import queries
from keepstep.llm.suffix_sort import multikey_quicksort
from keepstep.llm.suffixes import remove_duplicate_substrings
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def brute_force(rows, length=50):
    """Yield the doc_id, size in bytes, removed spans and retained bytes for each distinct row."""
    texts = {(doc_id, (text or "").encode()) for doc_id, text in rows}
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_ids.get(text[start : start + length], inf) < (
                inf if doc_id is None else doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def make_corpus():
    """Build texts with boilerplate (in about a third), near-duplicates, periodic patterns and repeats near the length threshold."""
    rng = Random(4)
    boilerplate = random_text(rng, 7)
    base_text = random_text(rng, 150)
    letters = "".join(rng.choices("abcdefghij", k=120))
    texts = [
        *(
            f"{random_text(rng, rng.randrange(6))} {boilerplate} {random_text(rng, rng.randrange(6))}"
            for _ in range(120)
        ),
        *(apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(40)),
        *(random_text(rng, rng.randrange(60)) for _ in range(100)),
        *("".join(rng.choices("ab", [30, 1], k=200)) for _ in range(20)),
        *(
            letters[:49],
            letters[:49],
            letters[1:51],
            f"<{letters[1:51]}>",
            f"<{letters[60:109]}>",
            letters[60:],
        ),
        *(
            letters[:25],
            letters[25:50],
            "\x00" * 70,
            "\x00" * 60,
            "x" * 90,
            "abc" * 40,
            "bca" * 30,
        ),
    ]
    return list(enumerate(rng.sample(texts, len(texts)))) + edge_case_rows()


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"bucket_suffixes": 500, "block_bytes": 5000},
        {"length": 16, "block_bytes": 20_000},
        {"length": 101},
    ],
)
def test_substring_deduplication_matches_brute_force(spark, options):
    result = remove_duplicate_substrings(
        documents(spark, make_corpus()), **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force(make_corpus(), options.get("length", 50))
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short")], [(1, "only once " * 4 + "and no more than that")]]
)
def test_input_without_duplicates_is_unchanged(spark, rows):
    result = remove_duplicate_substrings(documents(spark, rows)).collect()
    assert [(row.doc_id, row.kept.decode()) for row in result] == rows


def test_repeated_passages_query_matches_brute_force(
    spark, sample_folder, sample_texts
):
    result_df = queries.repeated_passages(spark, sample_folder)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(sample_texts)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([bytes(8), b"\xff" * 8, b"abcdefgh", b"bbcdefga"]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_sorts_rows_and_computes_common_prefix_lengths(rows):
    keys = np.frombuffer(b"".join(map(b"".join, rows)), np.uint8).reshape(-1, 24)
    order, lcp_lengths = multikey_quicksort(keys)
    sorted_rows = [rows[index] for index in order]
    assert sorted_rows == sorted(rows) and sorted(order) == list(range(len(rows)))
    for previous_row, row, n_bytes in zip(
        sorted_rows, sorted_rows[1:], lcp_lengths[1:]
    ):
        assert n_bytes == 8 * max(
            count for count in range(4) if previous_row[:count] == row[:count]
        )
